"""Streaming file sources and sink configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from pairmill.sources.tables import SCHEMAS


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_parquet_stream(
    spark: SparkSession, input_path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_path` with the named table's fixed schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(input_path)
    )


def read_text_stream(
    spark: SparkSession, input_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files from `input_path` as a single `line` column."""
    return _create_stream_reader(spark, files_per_batch).text(input_path).toDF("line")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from `data_dir` as a stream."""
    # A streaming source needs a directory or a glob, and a glob can also match a single file.
    return read_parquet_stream(spark, f"{data_dir}/{{{table}.parquet}}", table)


@dataclass(frozen=True)
class StreamTarget:
    """A stream's output table and checkpoint, which must always be kept together.

    Attributes:
        folder: Parent directory of the table and the checkpoint.
        interval: Processing-time trigger interval, such as "5 minutes". If None, the stream
            processes all available data and then stops, which suits scheduled runs.
    """

    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if it exists."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=self.interval).start()
