"""Helpers that implement the document input and output conventions in the package docstring."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"

# Column types that cannot be ordered, and so are ignored when comparing duplicate rows.
_UNORDERABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null `key` and keep the smallest row for each key.

    The duplicate check reads only the key column, so full rows are not shuffled if keys are unique.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter(col("count") > 1).count():
        return df
    packed = df.select(key, struct("*").alias("row"))
    orderable_cols = (
        col("row")[name]
        for name, dtype in df.dtypes
        if not _UNORDERABLE_TYPE_PATTERN.search(dtype)
    )
    return (
        packed.groupBy(key)
        .agg(min_by("row", struct(*orderable_cols)).alias("row"))
        .select("row.*")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Return one row per document, with `doc_id` cast to long and a non-null `text`."""
    return deduplicate_by_key(documents).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def select_text_bytes(documents: DataFrame) -> DataFrame:
    """Like `select_texts`, but return the text as UTF-8 bytes."""
    return select_texts(documents).withColumn("text", col("text").cast("binary"))


def join_annotations(
    documents: DataFrame, doc_annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents with their annotations on `doc_id`, using a sort-merge join.

    Neither side is broadcast, because compressed size is a poor estimate of in-memory size.
    """
    return documents.join(doc_annotations.hint("merge"), "doc_id", how)


def _pack_row_struct(documents: DataFrame) -> DataFrame:
    """Deduplicate documents and pack all columns into a `row` struct to avoid name collisions."""
    return deduplicate_by_key(documents).select("doc_id", struct("*").alias("row"))


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `exclusions`."""
    filtered = _pack_row_struct(documents).join(
        exclusions.select("doc_id"), "doc_id", "left_anti"
    )
    return filtered.select("row.*")


def apply_text_edits(
    documents: DataFrame, edits: DataFrame, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace the text with `edit_fn(text, edit)` where `edits` has an `edit` for the `doc_id`.

    Edited documents with no words left are dropped.
    """
    row = col("row")
    is_edited = col("edit").isNotNull()
    text = when(is_edited, edit_fn(row["text"], col("edit"))).otherwise(row["text"])
    edited = join_annotations(_pack_row_struct(documents), edits).select(
        "*", evaluate_once(text).alias("text")
    )

    row = row.withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_edited, length).otherwise(col("row.n_chars"))
        )
    filtered = edited.filter(~is_edited | col("text").rlike(WORD_CHAR_PATTERN))
    return filtered.select(row.alias("row")).select("row.*")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, by the CRC-32 of its id string modulo `num_folds`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def evaluate_once(value: Column) -> Column:
    """Wrap a selected column so Spark evaluates it once instead of inlining it in later filters."""
    return explode(array(value))


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once however often `fn` references it."""
    return transform(array(value), lambda x: fn(x))[0]


def one_based_range(count: Column) -> Column:
    """Return the integers from 1 to `count` inclusive, or an empty array if `count` is below 1."""
    return when(count > 0, sequence(lit(1), count)).otherwise(array())
