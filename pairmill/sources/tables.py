"""Tables in a data directory, each stored as a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_EXAMPLES_SCHEMA = (
    "example_id bigint, features struct<size: int, indices: array<int>, values: array<double>>, "
    "label int"
)

SCHEMAS = {
    "search_queries": "qid string, query string",
    "passages": "docid string, passage string",
    "qrels": "qid string, unused string, docid string, relevance int",
    "tsv_lines": "line_id bigint, file_name string, line string",
    "labelled_pairs": (
        "qid string, docid string, query string, passage string, text string, label int"
    ),
    "train_features": _EXAMPLES_SCHEMA,
    "test_features": _EXAMPLES_SCHEMA,
    "scored_pairs": (
        "qid string, docid string, model string, label int, raw_0 double, raw_1 double, "
        "prediction int, scored_at timestamp"
    ),
    "stop_words": "word string",
}

# Stop words are embedded in query plans and saved models, so the list must stay small.
MAX_STOP_WORDS = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read the queries, judgements and passages from `data_dir`, in that order."""
    names = ("search_queries", "qrels", "passages")
    return tuple(read_table(spark, data_dir, name) for name in names)


def read_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words from `data_dir`."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def collect_stop_words(words: DataFrame) -> tuple[str, ...]:
    """Collect sorted words from a one-column DataFrame. Raise if it exceeds `MAX_STOP_WORDS`."""
    rows = words.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS} words.")
    return tuple(sorted(word for (word,) in rows if word))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {name: [row[name] for row in rows] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)
