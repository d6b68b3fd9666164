"""Score streaming examples and compute daily metrics from a streaming score log."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pairmill.operators.classifiers import score
from pairmill.operators.metrics import CONFUSION_CELLS, accuracy, confusion_counts
from pairmill.streaming.arrivals import StreamTarget
from pairmill.streaming.batch_table import BatchTable
from pairmill.workspace import temporary_stages

_MICROS_PER_DAY = 86_400_000_000

_SCORES_SCHEMA = (
    "example_id bigint, label int, raw_0 double, raw_1 double, prediction int"
)
_DAILY_CONFUSION_SCHEMA = (
    "model string, score_date date, tn bigint, fp bigint, fn bigint, tp bigint"
)


def score_stream(
    examples: DataFrame, model: Model, target: StreamTarget
) -> StreamingQuery:
    """Score each example and append the results to the target table."""
    table = BatchTable(target.table, _SCORES_SCHEMA)

    @temporary_stages()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(score(model, batch_df).drop("features"), batch_id)

    return target.start(examples.writeStream.foreachBatch(write_batch))


def read_scores(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the scores from all committed batches."""
    return BatchTable(target.table, _SCORES_SCHEMA).read(spark)


def _daily_table(target: StreamTarget) -> BatchTable:
    def get_latest_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("model", "score_date").agg(
            *(F.max(c).alias(c) for c in CONFUSION_CELLS)
        )

    return BatchTable(target.table, _DAILY_CONFUSION_SCHEMA, get_latest_counts)


def track_daily_confusion(scores: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain confusion counts per model and UTC date of `scored_at`. Accuracy is derived on read.

    No watermark is set, because late rows must always count towards their event date. State grows
    by only one row per model and day, and each batch writes only the updated rows.
    """
    # Derive the date from the epoch, because casting to date would use the session time zone.
    utc_date = date_from_unix_date(
        floor(unix_micros("scored_at") / _MICROS_PER_DAY).cast("int")
    )
    dated_scores = scores.filter(col("scored_at").isNotNull()).withColumn(
        "score_date", utc_date
    )
    writer = confusion_counts(
        dated_scores, ["model", "score_date"]
    ).writeStream.outputMode("update")
    return target.start(writer.foreachBatch(_daily_table(target).append))


def read_daily_confusion(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the daily confusion counts and accuracy as of the last committed batch."""
    daily_metrics = _daily_table(target).read(spark).withColumn("accuracy", accuracy())
    return daily_metrics.select(
        "model", "score_date", "tp", "fp", "fn", "tn", "accuracy"
    )
