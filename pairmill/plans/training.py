"""Training: fit, save and compare the three classifiers on stored features."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.execution import run_concurrently, timed
from pairmill.functions.vectors import with_ml_vectors
from pairmill.operators.classifiers import fit_classifiers, score, union_by_model
from pairmill.operators.linear_models import LinearModel
from pairmill.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    with_weighted_metrics,
)
from pairmill.operators.roc import roc_auc_by_score_and_margin
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import save_models
from pairmill.sources.reports import read_report, write_report
from pairmill.sources.tables import create_small_dataframe
from pairmill.workspace import stage, temporary_stages

log = logging.getLogger(__name__)

_METRICS_COLUMN_TYPES = {
    "model": "string",
    "train_time_s": "double",
    "infer_time_s": "double",
    "accuracy": "double",
    "f1": "double",
    "precision_w": "double",
    "recall_w": "double",
    "roc_auc": "double",
    "roc_auc_margin": "double",
    **dict.fromkeys(CONFUSION_CELLS, "bigint"),
}


def _schema(columns: list[str]) -> str:
    return ", ".join(f"{name} {_METRICS_COLUMN_TYPES[name]}" for name in columns)


@temporary_stages()
def train_and_compare(
    spark: SparkSession, features: FeatureFolder, models_dir: str, metrics_dir: str
) -> DataFrame:
    """Fit each classifier, save it under its name and export its test metrics.

    Overwrites existing output and returns the stored metrics, one row per model.
    """
    models, train_times = fit_classifiers(features.read_train(spark))
    save_models(spark, models, models_dir)
    results = evaluate(models, train_times, features.read_test(spark))
    return write_report(
        with_weighted_metrics(results).select(*_METRICS_COLUMN_TYPES), metrics_dir
    )


def read_metrics(spark: SparkSession, metrics_dir: str) -> DataFrame:
    """Read the metrics exported by `train_and_compare`."""
    return read_report(spark, metrics_dir, _schema(list(_METRICS_COLUMN_TYPES)))


def evaluate(
    models: Mapping[str, Model], train_times: Mapping[str, float], test: DataFrame
) -> DataFrame:
    """Return one row per model with its timings, confusion counts and both ROC AUCs on `test`.

    Each model scores the test set once. `infer_time_s` includes materialising those scores, and
    all metrics are then computed from them.
    """
    spark = test.sparkSession
    test = with_ml_vectors(test.select("features", "label"))
    scores, results = {}, {}
    for name, model in models.items():
        scored = score(model, test).select("label", "raw_0", "raw_1", "prediction")
        scores[name], infer_time = timed(stage, scored, "test-scores")
        timings = {"train_time_s": train_times[name], "infer_time_s": infer_time}
        defaults = {
            "roc_auc": None,
            "roc_auc_margin": None,
            **dict.fromkeys(CONFUSION_CELLS, 0),
        }
        results[name] = {"model": name, **timings, **defaults}

    all_scores = union_by_model(scores)
    linear_names = [
        name for name, model in models.items() if isinstance(model, LinearModel)
    ]
    confusion_rows, auc_rows = run_concurrently(
        spark,
        lambda: confusion_counts(all_scores, ["model"]).collect(),
        lambda: roc_auc_by_score_and_margin(
            all_scores, ["model"], col("model").isin(linear_names)
        ).collect(),
    )
    for row in confusion_rows + auc_rows:
        results[row.model].update(row.asDict())
    for row in confusion_rows:
        log.info(
            "%s: [[tn, fp], [fn, tp]] = %s",
            row.model,
            [[row.tn, row.fp], [row.fn, row.tp]],
        )
    columns = [
        "model",
        "train_time_s",
        "infer_time_s",
        "roc_auc",
        "roc_auc_margin",
        *CONFUSION_CELLS,
    ]
    return create_small_dataframe(spark, list(results.values()), _schema(columns))
