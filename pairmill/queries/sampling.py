"""Queries for splits, folds, samples and subsets.

All results are deterministic regardless of row order and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.operators import sampling
from pairmill.operators.pairs import PAIR_KEY, is_labelled_text, filter_first_queries
from pairmill.operators.quality import split_leakage, subset_sizes
from pairmill.plans.baseline import SAMPLE_ROWS
from pairmill.plans.scaling import ScalingSettings
from pairmill.plans.tuning import TUNE_FRACTION
from pairmill.sources.tables import read_table

QUERY_LIMITS = ScalingSettings().query_limits


def _split(spark: SparkSession, data_dir: str, keys: Sequence[str]) -> DataFrame:
    pairs = read_table(spark, data_dir, "labelled_pairs").filter(is_labelled_text())
    return sampling.with_split(pairs.select(*PAIR_KEY, "label"), keys)


def split_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled pairs to an 80/20 train/test `split` by pair key."""
    return _split(spark, data_dir, PAIR_KEY)


def split_by_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled pairs to an 80/20 train/test `split` by `qid`, so no query is in both."""
    return _split(spark, data_dir, ["qid"])


def split_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test pairs whose query or passage is also in the training set, per split strategy."""
    pairs = read_table(spark, data_dir, "labelled_pairs").filter(is_labelled_text())
    train_filters = {
        "row": sampling.in_train(PAIR_KEY),
        "query": sampling.in_train(["qid"]),
    }
    report = split_leakage(pairs.select(*PAIR_KEY), train_filters)
    return report.select("split_by", "key", "test_pairs", "seen_in_train", "share")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training example to one of the three cross-validation folds used for tuning."""
    examples = read_table(spark, data_dir, "train_features").select(
        "example_id", "label"
    )
    return sampling.with_fold(examples, ["example_id"])


def sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all training examples, flagging the 50% tuning sample with `in_sample`."""
    in_sample = sampling.in_sample(["example_id"], TUNE_FRACTION).alias("in_sample")
    return read_table(spark, data_dir, "train_features").select(
        "example_id", "label", in_sample
    )


def sample_fixed_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform sample of 20,000 training examples used to fit the baseline."""
    examples = read_table(spark, data_dir, "train_features")
    return sampling.fixed_size_sample(examples, ["example_id"], SAMPLE_ROWS).select(
        "example_id",
        "label",
        "features.indices",
        col("features.values").alias("weights"),
    )


def pairs_of_first_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs for the first 5,000 queries by `qid`, the smallest scaling subset."""
    pairs = read_table(spark, data_dir, "labelled_pairs")
    return filter_first_queries(pairs, min(QUERY_LIMITS)).select(
        *PAIR_KEY, "text", "label"
    )


PAIRS_OF_FIRST_QUERIES_SQL = f"""
SELECT qid, docid, text, label FROM labelled_pairs
QUALIFY dense_rank() OVER (ORDER BY qid) <= {min(QUERY_LIMITS)}
"""


def ladder_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the queries, pairs and examples in each subset of the scaling experiment."""
    return subset_sizes(read_table(spark, data_dir, "labelled_pairs"), QUERY_LIMITS)


LADDER_ROW_COUNTS_SQL = f"""
SELECT max_queries, count(DISTINCT qid) AS query_count, max(qid) AS last_qid,
       count(qid) AS pair_count, count(text) FILTER (label = 1) AS positives,
       count(text) FILTER (label = 0) AS negatives
FROM (SELECT unnest({list(QUERY_LIMITS)}) AS max_queries)
LEFT JOIN (SELECT *, dense_rank() OVER (ORDER BY qid) AS place FROM labelled_pairs)
    ON place <= max_queries
GROUP BY max_queries
"""
