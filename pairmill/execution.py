"""Small helpers for running, sizing and timing Spark actions."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Approximate maximum number of input splits read by each coalesced task.
SPLITS_PER_TASK = 4


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def _get_sql_conf(spark: SparkSession) -> Any:
    return spark._jsparkSession.sessionState().conf()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return _get_sql_conf(spark).autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses compressed sizes and ignores filters."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def count_input_splits(df: DataFrame) -> int:
    """Return the number of full-sized input splits in the source tables of `df`."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sql_conf = _get_sql_conf(df.sparkSession)
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    if sql_conf.defaultSizeInBytes() in sizes:
        return df.rdd.getNumPartitions()
    return math.ceil(sum(sizes) / sql_conf.filesMaxPartitionBytes())


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, ahead of an aggregation with large partial results.

    Each task emits a full sketch or vector regardless of how many rows it reads. The task count
    still scales with the input, so no task reads more than a few splits.
    """
    min_partitions = math.ceil(count_input_splits(df) / SPLITS_PER_TASK)
    return df.coalesce(max(get_parallelism(df.sparkSession), min_partitions))


def timed(action: Callable[..., T], *args: Any) -> tuple[T, float]:
    """Call `action` and return its result and the elapsed time in seconds."""
    start = time.perf_counter()
    result = action(*args)
    return result, time.perf_counter() - start


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent actions, all or `at_once` at a time, and return their results in order.

    Each inherits a copy of the caller's job group and tags, so cancellation propagates to it.
    """
    pool = ThreadPoolExecutor(max_workers=at_once or len(actions))
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)
