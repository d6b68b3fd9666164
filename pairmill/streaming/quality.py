"""Data quality metrics for a stream of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, length, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from pairmill.streaming.arrivals import StreamTarget
from pairmill.streaming.batch_table import BatchTable

_SCHEMA = (
    "label int, pair_count bigint, missing_query bigint, missing_passage bigint, "
    "query_len_mean double, passage_len_mean double, passage_len_max int"
)


def _table(target: StreamTarget) -> BatchTable:
    def get_latest_metrics(metrics: DataFrame) -> DataFrame:
        latest_row = max_by(struct("*"), "pair_count").alias("newest")
        return metrics.groupBy("label").agg(latest_row).select("newest.*")

    return BatchTable(target.table, _SCHEMA, get_latest_metrics)


def track_quality(pairs: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain pair counts, null text counts and text length statistics per label.

    The streaming state holds one row per label, and each batch writes only the updated rows.
    """
    query_len = length("query")
    passage_len = length("passage")
    metrics = pairs.groupBy("label").agg(
        count("*").alias("pair_count"),
        count_if(query_len.isNull()).alias("missing_query"),
        count_if(passage_len.isNull()).alias("missing_passage"),
        avg(query_len).alias("query_len_mean"),
        avg(passage_len).alias("passage_len_mean"),
        F.max(passage_len).alias("passage_len_max"),
    )
    writer = metrics.writeStream.outputMode("update")
    return target.start(writer.foreachBatch(_table(target).append))


def read_quality(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the quality metrics as of the last committed batch."""
    return _table(target).read(spark)
