"""Classification metrics derived from confusion counts computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from pairmill.functions.numbers import is_binary_label, safe_divide

# Maps each confusion matrix cell to its (label, prediction). Class 1 is positive.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def is_classified() -> Column:
    """Return a predicate for rows with a valid binary label and prediction."""
    return is_binary_label("label") & is_binary_label("prediction")


def confusion_counts(predictions: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group.

    Accepts a batch or streaming DataFrame with `label` and `prediction` columns.
    """
    counts = (
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            name
        )
        for name, (label, prediction) in CONFUSION_CELLS.items()
    )
    return predictions.filter(is_classified()).groupBy(*by).agg(*counts)


def to_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Reshape counts into two rows per group, with `label`, `predicted_0` and `predicted_1`."""

    def build_row(label: int, predicted_0: str, predicted_1: str) -> Column:
        return struct(
            lit(label).alias("label"),
            col(predicted_0).alias("predicted_0"),
            col(predicted_1).alias("predicted_1"),
        )

    matrix = inline(array(build_row(0, "tn", "fp"), build_row(1, "fn", "tp")))
    return counts.select("*", matrix).drop(*CONFUSION_CELLS)


def row_count() -> Column:
    """Compute the total row count from confusion counts."""
    return col("tn") + col("fp") + col("fn") + col("tp")


def accuracy() -> Column:
    """Compute the fraction of correct predictions from confusion counts."""
    return safe_divide(col("tp") + col("tn"), row_count())


def _compute_class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add `accuracy`, and the `precision`, `recall` and `f1` of class 1. Treat 0/0 as 0."""
    positive_metrics = _compute_class_metrics(col("tp"), col("fp"), col("fn"))
    return counts.withColumns({"accuracy": accuracy(), **positive_metrics})


def with_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add `row_count`, `accuracy`, `f1`, `precision_w` and `recall_w`.

    The last three are averaged over both classes, weighted by support (rows per true label).
    """
    tn, fp, fn, tp = (col(name) for name in CONFUSION_CELLS)
    positive_metrics = _compute_class_metrics(tp, fp, fn)
    negative_metrics = _compute_class_metrics(tn, fn, fp)

    def compute_weighted_average(metric: str) -> Column:
        weighted_sum = positive_metrics[metric] * (tp + fn) + negative_metrics[
            metric
        ] * (tn + fp)
        return safe_divide(weighted_sum, row_count())

    return counts.withColumns(
        {
            "row_count": row_count(),
            "accuracy": accuracy(),
            "f1": compute_weighted_average("f1"),
            "precision_w": compute_weighted_average("precision"),
            "recall_w": compute_weighted_average("recall"),
        }
    )
