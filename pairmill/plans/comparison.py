"""Comparison: metrics and training time for tuned versus default hyperparameters."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.execution import run_concurrently
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators.classifiers import fit_classifiers
from pairmill.operators.linear_models import LinearModel
from pairmill.operators.metrics import accuracy, row_count
from pairmill.plans.training import evaluate
from pairmill.plans.tuning import tune
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import TUNED_MODEL_NAMES, load_classifier, save_models
from pairmill.sources.reports import write_report
from pairmill.sources.tables import create_small_dataframe
from pairmill.workspace import temporary_stages

_HYPERPARAMS_SCHEMA = "model string, reg_param double, elastic_net double, max_iter int"


def _get_hyperparams(name: str, model: Model) -> dict[str, object]:
    if not isinstance(model, LinearModel):
        return {"model": name, "reg_param": None, "elastic_net": None, "max_iter": None}
    return {
        "model": name,
        "reg_param": model.getRegParam(),
        "elastic_net": (
            model.getElasticNetParam() if model.hasParam("elasticNetParam") else 0.0
        ),
        "max_iter": model.getMaxIter(),
    }


@temporary_stages()
def compare_with_tuned(
    spark: SparkSession,
    features: FeatureFolder,
    models_dir: str,
    metrics_dir: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and tune on the full training set and evaluate all five models, overwriting any output.

    The models are reloaded from `models_dir` for evaluation. Returns the exported report, in which
    `elapsed_s` is the duration of a model's fit, or of its grid search including the refit.
    """
    default_models, durations = fit_classifiers(features.read_train(spark))
    save_models(spark, default_models, models_dir)
    searches = tune(spark, features, models_dir, fraction=1, seed=seed).searches
    durations |= {
        TUNED_MODEL_NAMES[name]: search.seconds for name, search in searches.items()
    }

    loaders = (partial(load_classifier, models_dir, name) for name in durations)
    models = dict(zip(durations, run_concurrently(spark, *loaders)))
    hyperparams = create_small_dataframe(
        spark, [_get_hyperparams(*item) for item in models.items()], _HYPERPARAMS_SCHEMA
    )
    report = hyperparams.join(
        evaluate(models, durations, features.read_test(spark)), "model"
    ).select(
        *hyperparams.columns,
        col("train_time_s").alias("elapsed_s"),
        row_count().alias("test_rows"),
        accuracy().alias("accuracy"),
        "roc_auc_margin",
    )
    return write_report(report, metrics_dir)
