"""Data quality: export the pair dataset's null, label and text length stats for a dashboard."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pairmill.execution import run_concurrently
from pairmill.functions.numbers import sum_if
from pairmill.operators.lengths import length_histogram, length_statistics
from pairmill.sources.pair_dataset import read_pairs
from pairmill.sources.reports import write_report
from pairmill.workspace import stage, temporary_stages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReports:
    """The three exported reports, each stored in a directory of the same name."""

    missingness: DataFrame
    label_distribution: DataFrame
    text_length_stats: DataFrame

    def overview(self) -> DataFrame:
        """Return the label distribution with dataset-level statistics repeated on every row."""
        missing = self.missingness.select(struct("*")).scalar().alias("missing")
        lengths = self.text_length_stats.select(struct("*")).scalar().alias("lengths")
        combined = self.label_distribution.select("*", missing, lengths)
        return combined.select("label", "count", "missing.*", "lengths.*")


@temporary_stages()
def export_quality(
    spark: SparkSession, dataset_dir: str, out_dir: str
) -> QualityReports:
    """Export all three reports in a single pass over the dataset, overwriting existing output."""
    pairs = read_pairs(spark, dataset_dir)
    histogram = stage(
        length_histogram(pairs, ["query", "passage"], by=["label"]), "lengths"
    )
    reports = {
        "missingness": _missingness(histogram),
        "label_distribution": _label_distribution(histogram),
        "text_length_stats": _text_length_stats(histogram),
    }
    writes = (
        partial(write_report, df, f"{out_dir}/{name}") for name, df in reports.items()
    )
    stored_reports = QualityReports(
        **dict(zip(reports, run_concurrently(spark, *writes)))
    )
    log.info("Stored %s in %s", ", ".join(reports), out_dir)
    return stored_reports


def _is_field(field: str) -> Column:
    return col("field") == field


def _missingness(histogram: DataFrame) -> DataFrame:
    is_text_null = col("length").isNull()
    return histogram.agg(
        sum_if(_is_field("query") & is_text_null, "texts").alias("missing_query"),
        sum_if(_is_field("passage") & is_text_null, "texts").alias("missing_passage"),
        sum_if(_is_field("query") & col("label").isNull(), "texts").alias(
            "missing_label"
        ),
    )


def _label_distribution(histogram: DataFrame) -> DataFrame:
    # The histogram counts each pair once per field, so filter to one to avoid double counting.
    return (
        histogram.filter(_is_field("query"))
        .groupBy("label")
        .agg(F.sum("texts").alias("count"))
    )


def _text_length_stats(histogram: DataFrame) -> DataFrame:
    def get_field_stat(field: str, statistic: str) -> Column:
        return F.max(when(_is_field(field), col(statistic)))

    return length_statistics(histogram, ["field"]).agg(
        get_field_stat("query", "len_p50").alias("query_len_median"),
        get_field_stat("passage", "len_p50").alias("passage_len_median"),
        get_field_stat("query", "len_mean").alias("query_len_mean"),
        get_field_stat("passage", "len_mean").alias("passage_len_mean"),
        get_field_stat("passage", "len_max").alias("passage_len_max"),
    )
