"""Utilities for metadata files on any file system that Spark is configured to use."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file, overwriting any existing one, and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_json(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small JSON file, overwriting any existing one."""
    write_bytes(spark, path, json.dumps(note, sort_keys=True).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a file written by `write_json`. Return `{}` if it is missing or partially written."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of `path`, or `[]` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staging directory `draft` to `path`, which must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(f"Could not publish {draft} as {path}.")


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a data file under `path` is added, removed or rewritten.

    The executors sum a hash of each non-empty file's metadata without opening any files.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    metadata_hash = xxhash64("path", "length", "modificationTime").cast(
        "decimal(28, 0)"
    )
    return str(listing.agg(F.sum(metadata_hash)).first()[0])
