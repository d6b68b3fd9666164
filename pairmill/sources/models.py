"""Save and load models in MLlib's native format, which any Spark application can read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    NaiveBayesModel,
)
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import SparkSession

from pairmill.execution import run_concurrently

# Classifier names used in model paths and reports.
LOGISTIC_REGRESSION = "logistic_regression"
LINEAR_SVC = "linear_svc"
NAIVE_BAYES = "naive_bayes"

_MODEL_TYPES = {
    LOGISTIC_REGRESSION: LogisticRegressionModel,
    LINEAR_SVC: LinearSVCModel,
    NAIVE_BAYES: NaiveBayesModel,
}
CLASSIFIERS = tuple(_MODEL_TYPES)

# Names of the tuned linear classifiers, which can share a directory with the untuned models.
TUNED_MODEL_NAMES = {LOGISTIC_REGRESSION: "logreg_cv", LINEAR_SVC: "svm_cv"}


def save_model(model: Model, path: str) -> None:
    """Save a fitted model or pipeline with its params, overwriting any existing one."""
    model.write().overwrite().save(path)


def save_models(
    spark: SparkSession, models: Mapping[str, Model], models_dir: str
) -> None:
    """Save each model to `<models_dir>/<name>`."""
    tasks = (
        partial(save_model, model, f"{models_dir}/{name}")
        for name, model in models.items()
    )
    run_concurrently(spark, *tasks)


def load_classifier(models_dir: str, name: str) -> Model:
    """Load the classifier saved as `name`, a value from `CLASSIFIERS` or `TUNED_MODEL_NAMES`."""
    if name in TUNED_MODEL_NAMES.values():
        return CrossValidatorModel.load(f"{models_dir}/{name}").bestModel
    return _MODEL_TYPES[name].load(f"{models_dir}/{name}")
