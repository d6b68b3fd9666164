"""Running this package's NumPy code in Spark tasks, and storing what lies between the steps."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from pathlib import Path
from typing import ParamSpec
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from pairmill.execution import get_parallelism, session_setting
from pairmill.llm.arrays import slice_by_weight
from pairmill.sources import files
from pairmill.workspace import new_folder, shared_folder, temporary_stages

P = ParamSpec("P")

# Text is worked on in chunks of this size, whose temporary arrays stay in the processor's caches.
CHUNK_BYTES = 1 << 18

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Let the session's Python workers import this library, even where it is not installed."""
    package = Path(__file__).resolve().parents[1]
    # A library that is not a folder came in an archive, which Spark has handed out already.
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    path = f"{shared_folder(spark)}/pairmill/library-{uuid.uuid4().hex}.zip"
    spark.sparkContext.addPyFile(files.write_bytes(spark, path, content.getvalue()))
    _contexts_with_package.add(spark.sparkContext)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in chunks of about `size` bytes of `column`. A longer row stays whole."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for rows in slice_by_weight(lengths, size):
            yield batch[rows]


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `work` on the Arrow batches of each partition."""
    ship_package_to_workers(rows.sparkSession)
    return rows.mapInArrow(work, schema)


def map_chunks(
    rows: DataFrame,
    column: str,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run `work` on one chunk of the rows after another; see `in_chunks`."""
    return map_batches(
        rows, lambda batches: map(work, iter_chunks(batches, column)), schema
    )


def assign_shard(key: Column, total: int, per_shard: int) -> Column:
    """Deals a hashed `key` to a `shard`, of which there are enough for `per_shard` of `total`."""
    return (
        pmod(key, lit(max(1, math.ceil(total / per_shard)))).cast("int").alias("shard")
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Partition by `keys` over all cores, for work that is heavy for the bytes that it reads."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def distribute_shards_round_robin(rows: DataFrame) -> DataFrame:
    """Give the partitions their shards in turn. By a hash, some would get several times as many."""
    return rows.repartitionById(get_parallelism(rows.sparkSession), "shard")


def map_shards(
    rows: DataFrame, work: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `work` on all rows of each `shard`, whose size the caller has bounded."""
    ship_package_to_workers(rows.sparkSession)
    return (
        distribute_shards_round_robin(rows)
        .groupBy("shard")
        .applyInArrow(lambda shard: work(shard), schema)
    )


def total(rows: DataFrame, amount: Column | str) -> int:
    """The sum of an integer column; 0 without rows."""
    return rows.agg(F.sum(amount)).first()[0] or 0


def _store_at(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with session_setting(spark, _RELEASE_SHUFFLES, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage with a table in the shared folder, and free the shuffles that led to it."""
    return _store_at(rows, new_folder(rows.sparkSession, purpose))


def stored_result(step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function `store` the table that it returns and remove all others that it stored."""

    @wraps(step)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        arguments = (*args, *kwargs.values())
        spark = next(
            rows.sparkSession for rows in arguments if isinstance(rows, DataFrame)
        )
        path = new_folder(spark, step.__name__.strip("_"))
        with temporary_stages():
            return _store_at(step(*args, **kwargs), path)

    return run
