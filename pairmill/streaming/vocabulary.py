"""Incrementally update document frequencies from a stream of pairs without rescanning old text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairmill.functions.text import MIN_DOC_FREQ
from pairmill.operators.pairs import is_labelled_text
from pairmill.operators.terms import count_terms, with_idf
from pairmill.streaming.arrivals import StreamTarget
from pairmill.streaming.batch_table import BatchTable


def _table(target: StreamTarget) -> BatchTable:
    def sum_doc_freqs(counts: DataFrame) -> DataFrame:
        return counts.groupBy("term").agg(F.sum("df").alias("df"))

    return BatchTable(target.table, "term string, df bigint", sum_doc_freqs)


def track_vocabulary(
    pairs: DataFrame, stop_words: Sequence[str], target: StreamTarget
) -> StreamingQuery:
    """Add each batch's document frequencies and document count to the running totals."""
    table = _table(target)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(count_terms(batch_df, stop_words).select("term", "df"), batch_id)

    documents = pairs.filter(is_labelled_text()).select("text")
    return target.start(documents.writeStream.foreachBatch(write_batch))


def read_vocabulary(
    spark: SparkSession, target: StreamTarget, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return every `term` seen so far with its `df`, its `idf` and the `document_count`.

    Each new document changes every IDF, so only counts are stored and IDF is computed on read.
    """
    return with_idf(_table(target).read(spark), min_doc_freq)
