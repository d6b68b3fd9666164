"""Incrementally maintain a passage table from incoming collection files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairmill.operators.pairs import deduplicate_texts
from pairmill.sources.delivery import COLLECTION, parse_lines
from pairmill.streaming.arrivals import StreamTarget
from pairmill.streaming.batch_table import BatchTable


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return deduplicate_texts(passages, "docid", "passage")


def _table(target: StreamTarget) -> BatchTable:
    return BatchTable(target.table, COLLECTION.schema, _deduplicate_passages)


def merge_collection(lines: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Deduplicate the stream by `docid`, keeping the minimum `passage` as the batch jobs do."""
    table = _table(target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_deduplicate_passages(batch_df), batch_id)

    return target.start(
        parse_lines(lines, COLLECTION).writeStream.foreachBatch(write_batch)
    )


def read_collection(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read the deduplicated passages as of the last committed batch."""
    return _table(target).read(spark)
