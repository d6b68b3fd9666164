"""Training and scoring for the logistic regression, linear SVC and naive Bayes classifiers."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairmill.execution import timed
from pairmill.functions.vectors import with_ml_vectors
from pairmill.operators import naive_bayes
from pairmill.operators.feature_profile import profile_features
from pairmill.operators.linear_models import (
    TrainingSet,
    linear_svc,
    logistic_regression,
)
from pairmill.sources.models import LINEAR_SVC, LOGISTIC_REGRESSION, NAIVE_BAYES
from pairmill.workspace import temporary_stages

log = logging.getLogger(__name__)

LINEAR_ESTIMATORS = {LOGISTIC_REGRESSION: logistic_regression, LINEAR_SVC: linear_svc}


@temporary_stages()
def fit_classifiers(examples: DataFrame) -> tuple[dict[str, Model], dict[str, float]]:
    """Fit every classifier with its default settings. Return the models and fit times in seconds.

    Models are fitted sequentially and timed individually. The naive Bayes time includes its single
    pass over the examples. Preparing the training set for the linear models is logged separately.
    """
    profile, profile_seconds = timed(profile_features, examples)
    training_set, prepare_seconds = timed(TrainingSet.prepare, examples, profile)
    log.info(
        "Prepared %d examples for %d tasks in %.2f s",
        profile.rows,
        training_set.tasks,
        prepare_seconds,
    )

    models, fit_seconds = {}, {}
    for name, estimator in LINEAR_ESTIMATORS.items():
        models[name], fit_seconds[name] = timed(training_set.fit, estimator())
    models[NAIVE_BAYES], naive_bayes_seconds = timed(naive_bayes.from_profile, profile)
    fit_seconds[NAIVE_BAYES] = profile_seconds + naive_bayes_seconds
    return models, fit_seconds


def score(model: Model, examples: DataFrame) -> DataFrame:
    """Add the class scores `raw_0` and `raw_1` and the `prediction` to a DataFrame.

    For a linear model, `raw_1` is the decision function value and `raw_0` is its negation.
    For naive Bayes they are joint log-likelihoods. A tie predicts 0. To score plain vectors with
    several models, convert them using `with_ml_vectors` first.
    """
    transformed = model.transform(with_ml_vectors(examples))
    raw_scores = transformed.select(
        *examples.columns, vector_to_array("rawPrediction").alias("raw")
    )
    return (
        raw_scores.withColumns({"raw_0": col("raw")[0], "raw_1": col("raw")[1]})
        .withColumn("prediction", (col("raw_1") > col("raw_0")).cast("int"))
        .drop("raw")
    )


def union_by_model(dfs_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's name as a `model` column."""
    tagged_dfs = (
        df.select(lit(name).alias("model"), "*") for name, df in dfs_by_model.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
