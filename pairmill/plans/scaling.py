"""Scaling benchmark: training time and ROC AUC by data size and shuffle partition count."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct

from pairmill.execution import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    session_setting,
    timed,
)
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators import text_classifier
from pairmill.operators.linear_models import REG_PARAM
from pairmill.operators.pairs import (
    PAIR_KEY,
    example_id,
    is_trainable,
    filter_first_queries,
)
from pairmill.operators.roc import roc_auc
from pairmill.operators.sampling import in_train
from pairmill.operators.text_classifier import fit_text_classifier, score_texts
from pairmill.operators.tfidf import FeatureSettings
from pairmill.sources.pair_dataset import read_pairs
from pairmill.sources.reports import write_report
from pairmill.sources.tables import create_small_dataframe
from pairmill.workspace import stage, temporary_stages

log = logging.getLogger(__name__)

GridPoint = tuple[int, int]

_GRID_POINT_KEY = ["shuffle_partitions", "max_queries"]
_SCHEMA = (
    "mode string, shuffle_partitions int, max_queries int, subset_rows bigint, train_rows bigint, "
    "train_time_s double, auc double"
)


@dataclass(frozen=True)
class ScalingSettings:
    """The benchmark grid and the classifier hyperparameters used at every grid point.

    Attributes:
        shuffle_partitions: Values of `spark.sql.shuffle.partitions` to benchmark.
        query_limits: Data sizes to benchmark, each as the first N queries ordered by key.
        reg_param: L2 regularisation strength of the logistic regression.
        max_iter: Maximum number of training iterations.
        seed: Seed for the train/test split. A pair is in the same split at every grid point.
    """

    shuffle_partitions: tuple[int, ...] = (4, 8, 16)
    query_limits: tuple[int, ...] = (5_000, 10_000, 20_000)
    reg_param: float = REG_PARAM
    max_iter: int = text_classifier.MAX_ITER
    seed: int = DEFAULT_SEED


@temporary_stages()
def measure_scaling(
    spark: SparkSession,
    dataset_dir: str,
    report_path: str,
    ladder: ScalingSettings = ScalingSettings(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Fit and evaluate a text classifier at each grid point, and export one row per point.

    Fits run sequentially so that their timings are comparable. `train_time_s` covers the whole
    pipeline, from the training texts to the fitted classifier.
    """
    subset = filter_first_queries(
        read_pairs(spark, dataset_dir), max(ladder.query_limits)
    )
    is_train = in_train(PAIR_KEY, seed=ladder.seed).alias("trains")
    trainable = subset.filter(is_trainable()).select(
        *PAIR_KEY, "text", "label", "place", is_train
    )
    pairs = stage(trainable, "ladder-pairs")
    sizes = _subset_sizes(pairs, ladder.query_limits)

    rows_by_point, models = {}, {}
    for partitions, limit in product(ladder.shuffle_partitions, ladder.query_limits):
        key = dict(zip(_GRID_POINT_KEY, (partitions, limit)))
        row = {
            "mode": "scalability",
            **key,
            **sizes[limit],
            "train_time_s": 0.0,
            "auc": None,
        }
        if row["train_rows"]:
            train = pairs.filter((col("place") <= limit) & col("trains"))
            model, seconds = timed(_fit_grid_point, train, partitions, ladder, settings)
            models[partitions, limit], row["train_time_s"] = model, seconds
        log.info(
            "%s: %d rows trained in %.2f s", key, row["train_rows"], row["train_time_s"]
        )
        rows_by_point[partitions, limit] = row

    for key, auc in _compute_test_aucs(models, pairs.filter(~col("trains"))).items():
        rows_by_point[key]["auc"] = auc
    results = create_small_dataframe(spark, list(rows_by_point.values()), _SCHEMA)
    decimal_casts = {
        "train_time_s": col("train_time_s").cast("decimal(14, 4)"),
        "auc": col("auc").cast("decimal(7, 6)"),
    }
    write_report(results.withColumns(decimal_casts), report_path)
    return results


def _subset_sizes(
    pairs: DataFrame, query_limits: tuple[int, ...]
) -> dict[int, dict[str, int]]:
    counts = (
        struct(
            count_if(col("place") <= limit).alias("subset_rows"),
            count_if((col("place") <= limit) & col("trains")).alias("train_rows"),
        )
        for limit in query_limits
    )
    return {
        limit: size.asDict()
        for limit, size in zip(query_limits, pairs.agg(*counts).first())
    }


def _fit_grid_point(
    train: DataFrame,
    partitions: int,
    ladder: ScalingSettings,
    settings: FeatureSettings,
) -> PipelineModel:
    """Fit a text classifier using `partitions` tasks for feature extraction and each iteration."""
    with (
        session_setting(train.sparkSession, SHUFFLE_PARTITIONS, partitions),
        session_setting(
            train.sparkSession, "spark.sql.files.minPartitionNum", partitions
        ),
    ):
        # Pass an explicit count so that AQE does not coalesce the partitions being benchmarked.
        train_df = train.repartition(partitions, example_id())
        return fit_text_classifier(
            train_df, settings, ladder.reg_param, ladder.max_iter, partitions
        )


def _compute_test_aucs(
    models: Mapping[GridPoint, PipelineModel], test: DataFrame
) -> dict[GridPoint, float | None]:
    """Compute ROC AUC on each grid point's test pairs. Scoring is untimed, so runs concurrently."""
    if not models:
        return {}

    def score_point(partitions: int, limit: int) -> DataFrame:
        documents = test.filter(col("place") <= limit).select("text", "label")
        key_cols = (
            lit(value).alias(name)
            for name, value in zip(_GRID_POINT_KEY, (partitions, limit))
        )
        scored = score_texts(models[partitions, limit], documents)
        return stage(scored.select(*key_cols, "label", "raw_1"), "ladder-scores")

    scores = run_concurrently(
        test.sparkSession, *(partial(score_point, *point) for point in models)
    )
    auc_rows = roc_auc(reduce(DataFrame.unionByName, scores), _GRID_POINT_KEY).collect()
    return {(row.shuffle_partitions, row.max_queries): row.roc_auc for row in auc_rows}
