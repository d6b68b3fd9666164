"""ROC curves and AUC per group, such as per model, without sorting a group in a single task.

Each group's scores are range-partitioned by quantile, and the ranges are sorted independently.
Combining them requires only a small number of per-range totals.

The inputs have a `label` and scores. Labels other than 0 and 1 and non-finite scores are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    get,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from pairmill.execution import (
    coalesce_for_aggregation,
    count_input_splits,
    get_parallelism,
)
from pairmill.functions.numbers import array_literal, is_binary_label, is_finite, margin
from pairmill.operators.joins import lookup_join
from pairmill.workspace import stage

BINS = 1000

# Range boundaries are accurate to within a tenth of a range.
_QUANTILE_ACCURACY = 10

_LABEL_COUNT_COLUMNS = ("positives", "negatives")


def _with_score_range(
    scores: DataFrame, by: Sequence[str], num_ranges: int
) -> DataFrame:
    """Add a `range` that increases with `score` and holds about 1/`num_ranges` of a group's rows.

    A score equal to a boundary gets its own range, so frequent ties cannot skew another range.
    """
    quantiles = array_literal(np.arange(1, num_ranges + 1) / num_ranges, "double")
    bounds = array_distinct(
        percentile_approx("score", quantiles, num_ranges * _QUANTILE_ACCURACY)
    )
    group_bounds = (
        coalesce_for_aggregation(scores).groupBy(*by).agg(bounds.alias("cuts"))
    )
    # Materialize the boundaries, because recomputing the sketch may produce different ones.
    binned = lookup_join(scores, stage(group_bounds, "score-cuts"), by).withColumn(
        "below", lit(0)
    )

    # Binary search for the number of boundaries below the score.
    for bit in reversed(range(num_ranges.bit_length())):
        probe = col("below") + 2**bit
        is_below_score = get("cuts", probe - 1) < col("score")
        binned = binned.withColumn(
            "below", when(is_below_score, probe).otherwise(col("below"))
        )
    on_boundary = get("cuts", "below").eqNullSafe(col("score")).cast("int")
    return binned.select(
        *scores.columns, (2 * col("below") + on_boundary).alias("range")
    )


def _count_labels(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    return scores.groupBy(*by).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _with_tied_wins(counts: DataFrame) -> DataFrame:
    """Add `wins`, the Mann-Whitney U statistic, counting each tied positive-negative pair as 0.5."""
    return counts.withColumn("wins", col("positives") / 2 * col("negatives"))


def _merge_wins(subtotals: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Merge each group's subtotals, adding a win per positive and lower-ranked negative."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lower_negatives = F.sum("negatives").over(running_window) - col("negatives")
    wins = col("wins") + col("positives").cast("double") * lower_negatives
    totals = (F.sum(name).alias(name) for name in (*_LABEL_COUNT_COLUMNS, "wins"))
    return subtotals.withColumn("wins", wins).groupBy(*by).agg(*totals)


def _auc_expr() -> Column:
    return try_divide("wins", col("positives").cast("double") * col("negatives"))


def _select_valid_scores(
    scored: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    valid_df = scored.filter(is_binary_label("label") & is_finite(score_col))
    # Adding 0.0 normalizes negative zero.
    return valid_df.select(*by, "label", (col(score_col) + 0.0).alias("score"))


def choose_num_ranges(scored: DataFrame) -> int:
    """Choose enough ranges to use all cores and limit each range to one input split's size."""
    return max(4 * get_parallelism(scored.sparkSession), count_input_splits(scored))


def _compute_exact_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    binned = _with_score_range(scores, by, choose_num_ranges(scores))
    per_score = _with_tied_wins(_count_labels(binned, [*by, "range", "score"]))
    per_group = _merge_wins(
        _merge_wins(per_score, [*by, "range"], "score"), by, "range"
    )
    return per_group.select(*by, "positives", "negatives", _auc_expr().alias("roc_auc"))


def roc_auc(
    scored: DataFrame, by: Sequence[str], score_col: str = "raw_1"
) -> DataFrame:
    """Return `positives`, `negatives` and exact `roc_auc` (null if a class is absent) per group."""
    return _compute_exact_auc(_select_valid_scores(scored, by, score_col), by)


def roc_auc_by_score_and_margin(
    scored: DataFrame, by: Sequence[str], is_linear: Column | None = None
) -> DataFrame:
    """Compute `roc_auc` from `raw_1` and `roc_auc_margin` from `raw_1 - raw_0` per group.

    The two are equal for linear models, so groups matching `is_linear` are ranked only once. For
    naive Bayes only the margin measures class separation, because each raw score mostly reflects
    the length of the text.
    """
    valid_df = scored.filter(
        is_binary_label("label") & is_finite("raw_0") & is_finite("raw_1")
    )
    margin_score = margin() if is_linear is None else when(~is_linear, margin())
    score_exprs = {"roc_auc": col("raw_1"), "roc_auc_margin": margin_score}
    scores = valid_df.withColumns(score_exprs).unpivot(
        [*by, "label"], list(score_exprs), "way", "score"
    )
    auc_exprs = (
        F.max(when(col("way") == metric, col("roc_auc"))).alias(metric)
        for metric in score_exprs
    )
    return (
        _compute_exact_auc(scores.filter(col("score").isNotNull()), [*by, "way"])
        .groupBy(*by, "positives", "negatives")
        .agg(*auc_exprs)
        .withColumn("roc_auc_margin", coalesce("roc_auc_margin", "roc_auc"))
    )


def binned_roc_auc(
    scored: DataFrame, by: Sequence[str], score_col: str = "raw_1", bins: int = BINS
) -> DataFrame:
    """Approximate `roc_auc` without shuffling scores, by treating those in the same bin as tied.

    The error is at most about 1/`bins`, regardless of score scale or class balance.
    """
    binned = _with_score_range(_select_valid_scores(scored, by, score_col), by, bins)
    per_group = _merge_wins(
        _with_tied_wins(_count_labels(binned, [*by, "range"])), by, "range"
    )
    return per_group.select(*by, "positives", "negatives", _auc_expr().alias("roc_auc"))


def _counts_per_threshold(
    scored: DataFrame, by: Sequence[str], score_col: str
) -> DataFrame:
    """Count each group's labels at each `threshold`, at or above it, and in total."""
    binned = _with_score_range(
        _select_valid_scores(scored, by, score_col), by, choose_num_ranges(scored)
    )
    range_keys = [*by, "range"]
    group_window = Window.partitionBy(*by)
    higher_ranges = group_window.orderBy(desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = _count_labels(binned, range_keys).select(
        *range_keys,
        *(
            F.sum(name).over(higher_ranges).alias(f"higher_{name}")
            for name in _LABEL_COUNT_COLUMNS
        ),
        *(
            F.sum(name).over(group_window).alias(f"all_{name}")
            for name in _LABEL_COUNT_COLUMNS
        ),
    )

    def cumulative_count(count_col: str) -> Column:
        range_window = Window.partitionBy(*range_keys).orderBy(desc("score"))
        running_total = F.sum(count_col).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return running_total + coalesce(f"higher_{count_col}", lit(0))

    return (
        _count_labels(binned, [*range_keys, "score"])
        .join(offsets, range_keys)
        .withColumns(
            {"tp": cumulative_count("positives"), "fp": cumulative_count("negatives")}
        )
        .withColumnRenamed("score", "threshold")
    )


def roc_points(
    scored: DataFrame, by: Sequence[str], score_col: str = "raw_1"
) -> DataFrame:
    """Return `tp`, `fp`, `tpr` and `fpr` at or above each distinct score `threshold` per group."""
    tpr = try_divide("tp", "all_positives").alias("tpr")
    fpr = try_divide("fp", "all_negatives").alias("fpr")
    return _counts_per_threshold(scored, by, score_col).select(
        *by, "threshold", "tp", "fp", tpr, fpr
    )


def precision_recall(
    scored: DataFrame, by: Sequence[str], score_col: str = "raw_1"
) -> DataFrame:
    """Return `average_precision`, `best_f1` and `best_threshold` for each group with a positive.

    Scores at or above a threshold are predicted as 1. Ties in F1 go to the highest threshold.
    """
    tp = col("tp")
    predicted = col("tp") + col("fp")
    actual = col("all_positives")
    best = F.max(struct((2 * tp / (predicted + actual)).alias("f1"), "threshold"))
    return (
        _counts_per_threshold(scored, by, score_col)
        .filter(col("positives") > 0)
        .groupBy(*by)
        .agg(
            F.sum(col("positives") / actual * (tp / predicted)).alias(
                "average_precision"
            ),
            best["f1"].alias("best_f1"),
            best["threshold"].alias("best_threshold"),
        )
    )
