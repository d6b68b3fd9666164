"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when this process exits."""
    return tempfile.TemporaryDirectory(prefix="pairmill-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode. In that case, fall back to a temporary directory that lasts
    until the process exits, without changing the session configuration.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    return Path(_get_process_temp_dir().name).as_uri()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory.

    Inside a `temporary_stages` block, the path is deleted when the block exits.
    """
    path = f"{shared_folder(spark)}/pairmill/{purpose}-{uuid.uuid4().hex}"
    if cleanup := _cleanup.get():
        fs, hadoop_path = files.resolve_hadoop_path(spark, path)
        cleanup.callback(fs.delete, hadoop_path, True)
    return path


def stage(
    rows: DataFrame,
    purpose: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize `rows` as Parquet in a `new_folder` and read it back, using `schema` if given.

    This avoids recomputation downstream and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_folder(spark, purpose)
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(schema or rows.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged by a block or decorated job when it exits.

    A DataFrame returned by an operator or query may still read staged tables. To clean them up
    safely, both make the call and consume its result within this block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()
