"""Exact text length statistics from histograms.

Text length has low cardinality, so counting rows per length is a single cheap aggregation. Exact
medians and quantiles can be computed from the small result without a sketch or a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    try_divide,
    when,
)

MEDIAN = 50


def length_histogram(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `texts` per group, `field` and character `length`. Null texts have a null length."""
    lengths = df.select(*by, *(length(field).alias(field) for field in fields))
    return (
        lengths.unpivot(list(by), list(fields), "field", "length")
        .groupBy(*by, "field", "length")
        .agg(count("*").alias("texts"))
    )


def length_statistics(
    histogram: DataFrame, by: Sequence[str], percentiles: Sequence[int] = (MEDIAN,)
) -> DataFrame:
    """Compute `missing`, `present`, `len_mean`, `len_max` and `len_p<percent>` per histogram group.

    Quantiles use the nearest-rank method: the smallest length whose cumulative count reaches the
    given percentage of non-null texts.
    """
    non_null_count = when(col("length").isNotNull(), col("texts")).otherwise(0)
    group_window = Window.partitionBy(*by)
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum(non_null_count).over(group_window.orderBy("length")),
            "total": F.sum(non_null_count).over(group_window),
        }
    )

    def compute_quantile(percent: int) -> Column:
        meets_threshold = col("up_to") * 100 >= col("total") * percent
        return F.min(when(meets_threshold, col("length"))).alias(f"len_p{percent}")

    return cumulative_counts.groupBy(*by).agg(
        F.sum(col("texts") - non_null_count).alias("missing"),
        F.sum(non_null_count).alias("present"),
        try_divide(F.sum(col("length") * col("texts")), F.sum(non_null_count)).alias(
            "len_mean"
        ),
        F.max("length").alias("len_max"),
        *(compute_quantile(percent) for percent in percentiles),
    )


def length_quantiles(
    df: DataFrame, field: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per `percent` with its `text_length` quantile and the field's `text_count`."""
    statistics = length_statistics(
        length_histogram(df, [field]), ["field"], percentiles
    )
    quantiles = [
        struct(
            lit(percent).alias("percent"), F.max(f"len_p{percent}").alias("text_length")
        )
        for percent in percentiles
    ]
    # A global aggregation returns one row even when the input is empty.
    return statistics.agg(
        coalesce(F.max("present"), lit(0)).alias("text_count"),
        array(*quantiles).alias("quantiles"),
    ).select(lit(field).alias("field"), "text_count", inline("quantiles"))
