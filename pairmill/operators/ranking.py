"""Top-N selection and key indexing without sorting a whole table or group in a single task."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, xxhash64

from pairmill.functions.numbers import array_literal
from pairmill.workspace import stage

# Fixed, because positions must not depend on the size of the cluster.
_INDEX_BUCKETS = 8192


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows of each group, with their 1-based rank as `place`.

    Spark applies limits of up to 1,000 within each task before the shuffle, so even a very large
    group shuffles at most `count` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def first_keys(df: DataFrame, key: str, count: int | None) -> DataFrame:
    """Return the `count` smallest distinct values of `key`, with their 1-based rank as `place`.

    Strings compare byte by byte, so "10" comes before "9". Keys are range-partitioned and sorted
    within each partition. If `count` is None, all keys are ranked.
    """
    keys_df = df.select(key).dropna().distinct()
    bucketed_keys = keys_df.repartitionByRange(key).withColumn(
        "slot", spark_partition_id()
    )
    indexed_keys, _ = _index_keys_by_bucket(
        bucketed_keys, key, sys.maxsize if count is None else count
    )
    return indexed_keys.select(key, (col("position") + 1).alias("place"))


def index_keys(keys_df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Assign a contiguous 0-based `position` to distinct keys and return them with their count.

    Positions depend only on the set of keys. They are ordered by hash bucket to avoid a global sort.
    """
    bucket = pmod(xxhash64(key), _INDEX_BUCKETS).cast("int")
    return _index_keys_by_bucket(keys_df.select(key, bucket.alias("slot")), key)


def _index_keys_by_bucket(
    bucketed_keys: DataFrame, key: str, count: int = sys.maxsize
) -> tuple[DataFrame, int]:
    """Index keys per `slot` bucket, collecting only bucket sizes to compute the global offsets."""
    local_index = F.row_number().over(Window.partitionBy("slot").orderBy(key)) - 1
    staged_keys = stage(
        bucketed_keys.withColumn("in_slot", local_index).filter(col("in_slot") < count),
        "numbered",
    )

    bucket_sizes = dict(staged_keys.groupBy("slot").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                bucket_sizes.get(bucket, 0)
                for bucket in range(max(bucket_sizes, default=0))
            ),
        ]
    )
    position = array_literal(offsets, "bigint")[col("slot")] + col("in_slot")
    indexed_keys = staged_keys.filter(position < count).select(
        key, position.alias("position")
    )
    return indexed_keys, min(sum(bucket_sizes.values()), count)
