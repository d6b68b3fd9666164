"""Many-to-one joins that handle key skew by salting.

Adaptive Query Execution (AQE) splits a skewed join only if both sides come directly from a shuffle.
A side that was just deduplicated by key does not, so these joins salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from pairmill.execution import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_parallelism,
)
from pairmill.operators.key_filter import prefilter

# Reduces a DataFrame to one row per key, preserving the given key columns.
Reduce = Callable[[DataFrame, Sequence[str]], DataFrame]

# Size of a fixed-width row field: a numeric value or a pointer to a variable-length value.
_SLOT_BYTES = 8

_SAMPLE_FRACTION = 0.01

# Salt buckets are sized so that roughly this many add up to an average task's workload.
_SALT_BUCKETS_PER_TASK = 4


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda item: _estimate_value_bytes(item, data_type.elementType)
        )
        return coalesce(
            aggregate(sizes, slot_bytes, lambda total, size: total + size), slot_bytes
        )
    return slot_bytes


def _estimate_fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of `df` is within the session's broadcast threshold.

    A small file can decompress to gigabytes of repetitive text, so an estimate below the threshold
    is verified by scanning the data.
    """
    if not _estimate_fits_broadcast(df):
        return False
    (size_bytes,) = df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()
    return (size_bytes or 0) <= get_broadcast_threshold(df.sparkSession)


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects only partitioning, never results."""
    return df.sample(_SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys that need multiple salt buckets, with the count in `pieces`, or None if none do.

    The total bucket budget is fixed, which bounds the number of hot keys regardless of data size.
    They are collected to the driver once so that both sides of a join use the same list.
    """
    spark = sample.sparkSession
    total_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(spark)
    key_counts = sample.groupBy(*keys).count()
    key_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    num_buckets = ceil(key_fraction * total_buckets).cast("int").alias("pieces")
    hot_keys = key_counts.select(*keys, num_buckets).filter(col("pieces") > 1).toArrow()
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _with_salt_bucket_counts(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hot_keys = hot_keys.toDF(*(f"_hot_{name}" for name in hot_keys.columns))
    join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    num_buckets = coalesce("_hot_pieces", lit(1)).alias("_pieces")
    return df.join(broadcast(hot_keys), join_condition, "left").select(
        *df.columns, num_buckets
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    key_sample: DataFrame | None = None,
    deduplicate: Reduce = lambda lookup_df, _: lookup_df,
    merge_tasks: bool = True,
) -> DataFrame:
    """Join `df` to a `lookup_df` with one row per key, using an inner join or any left join type.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise both sides are
    shuffled: hot keys are salted across several tasks, and only their lookup rows are replicated.

    If the lookup table has duplicate keys, pass a `deduplicate` function. It runs after salting, so
    its output is already partitioned by the join keys and both steps share one shuffle.

    Hot keys are detected from a sample of `df`. If `df` is expensive to compute, pass a cheaper
    `key_sample` with the same hot keys.

    Spark coalesces shuffle partitions by compressed size. Disable `merge_tasks` for narrow rows,
    which compress so well that a coalesced partition would have far more rows to sort.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(deduplicate(lookup_df, join_keys)), join_keys, how)
    is_size_underestimated = _estimate_fits_broadcast(lookup_df)
    hot_keys = find_hot_keys(
        sample_for_skew(df) if key_sample is None else key_sample, join_keys
    )
    if hot_keys is not None:
        # The partition ID spreads out duplicate rows. Unlike rand(), it is stable on task retry.
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), "_pieces").cast("int")
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        df = _with_salt_bucket_counts(df, hot_keys, join_keys).select(
            *df.columns, salt.alias("_piece")
        )
        lookup_df = _with_salt_bucket_counts(lookup_df, hot_keys, join_keys).select(
            *lookup_df.columns, all_salts.alias("_piece")
        )
        join_keys = [*join_keys, "_piece"]
    lookup_df = deduplicate(lookup_df, join_keys)
    if not merge_tasks:
        df = df.repartition(get_parallelism(df.sparkSession), *join_keys)
    # Force a sort-merge join if Spark would broadcast the lookup table based on a low estimate.
    return df.join(
        lookup_df.hint("merge") if is_size_underestimated else lookup_df, join_keys, how
    ).drop("_piece")


def prefilter_if_large(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Apply `prefilter` unless `df` is too small to justify the extra scan of `keys_df`."""
    return df if _estimate_fits_broadcast(df) else prefilter(df, keys_df, on)
