"""Helpers for splitting and removing document lines, which are LF-delimited and numbered from 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
)

from pairmill.llm.corpus import WORD_CHAR_PATTERN, bind, apply_text_edits


def split_lines(text: Column | str) -> Column:
    """Split a text into lines, including blank ones."""
    return split(text, "\n")


def explode_lines(texts: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per line containing a word: `doc_id`, `extra_cols`, `number` and `line`."""
    lines = texts.select(
        "doc_id", *extra_cols, posexplode(split_lines("text")).alias("number", "line")
    )
    return lines.filter(col("line").rlike(WORD_CHAR_PATTERN))


def without_lines(text: Column, numbers: Column) -> Column:
    """Return the text without the lines at the given line numbers."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = array_except(sequence(lit(0), size(lines) - 1), numbers)
        return array_join(
            transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return bind(split_lines(text), join_remaining_lines)


def remove_lines(documents: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove from each document the lines listed in `removed_lines` for its `doc_id`."""
    edits = removals.filter(size("removed_lines") > 0)
    edits = edits.select("doc_id", col("removed_lines").alias("edit"))
    return apply_text_edits(documents, edits, without_lines)
