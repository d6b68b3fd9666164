"""Arithmetic on labels, scores and counts."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, from_json, lit, try_divide, when

BINARY_LABELS = (0, 1)


def is_binary_label(column: str) -> Column:
    """Check whether a label or prediction is 0 or 1."""
    return col(column).isin(*BINARY_LABELS)


def is_finite(column: str) -> Column:
    """Check whether a score is finite. Spark orders NaN above infinity, so NaN also fails."""
    return (col(column) > float("-inf")) & (col(column) < float("inf"))


def margin() -> Column:
    """Return the raw score of class 1 minus that of class 0."""
    return col("raw_1") - col("raw_0")


def sum_if(condition: Column, count: Column | str) -> Column:
    """Sum `count` over the rows matching `condition`, returning 0 if none match."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(when(condition, count)), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM in one call. `lit` makes one per element."""
    values_json = json.dumps(values.tolist(), separators=(",", ":"))
    return from_json(lit(values_json), f"array<{element_type}>")
