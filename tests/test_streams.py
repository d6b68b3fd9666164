"""Tests that streaming results are unaffected by micro-batch boundaries, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pairmill.operators import naive_bayes
from pairmill.queries import streams as definitions
from pairmill.sources import files
from pairmill.sources.delivery import COLLECTION, filter_file_lines
from pairmill.sources.tables import read_raw_tables, read_table
from pairmill.streaming import collection, positives, quality, scoring, vocabulary
from pairmill.streaming.arrivals import (
    StreamTarget,
    read_text_stream,
    read_parquet_stream,
)
from pairmill.streaming.batch_table import BatchTable
from tests.support import tables
from tests.support.results import assert_matches_sql, collect_sorted_rows


def merge_collection(lines, target, _data_dir):
    return collection.merge_collection(filter_file_lines(lines, COLLECTION), target)


def grow_positives(qrels, target, data_dir):
    queries_df, _, passages_df = read_raw_tables(qrels.sparkSession, data_dir)
    return positives.append_positive_pairs(qrels, queries_df, passages_df, target)


def track_quality(pairs, target, _data_dir):
    return quality.track_quality(pairs, target)


def track_vocabulary(pairs, target, _data_dir):
    return vocabulary.track_vocabulary(pairs, tables.STOP_WORDS, target)


def score_arrivals(examples, target, data_dir):
    model = naive_bayes.fit(
        read_table(examples.sparkSession, data_dir, "train_features")
    )
    return scoring.score_stream(examples, model, target)


def track_confusion(scored, target, _data_dir):
    return scoring.track_daily_confusion(scored, target)


# Query name -> (input table, function that starts the stream, function that reads its output).
STREAMS = {
    "stream_collection_merge": (
        "tsv_lines",
        merge_collection,
        collection.read_collection,
    ),
    "stream_positive_pairs": ("qrels", grow_positives, positives.read_positive_pairs),
    "stream_quality_counts": ("labelled_pairs", track_quality, quality.read_quality),
    "stream_term_idf": ("labelled_pairs", track_vocabulary, vocabulary.read_vocabulary),
    "stream_score_examples": ("test_features", score_arrivals, scoring.read_scores),
    "stream_daily_confusion": (
        "scored_pairs",
        track_confusion,
        scoring.read_daily_confusion,
    ),
}


def remove_last_commit(target):
    """Delete the latest checkpoint commit to simulate a crash after a batch's output is written."""
    commit = max(Path(target.checkpoint, "commits").glob("[0-9]"))
    commit.with_name(f".{commit.name}.crc").unlink()
    commit.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_and_replays(spark, odd_dir, tmp_path, name):
    table, start_stream, read_output = STREAMS[name]
    input_dir = tmp_path / "inbox"
    target = StreamTarget(str(tmp_path / "target"))
    assert collect_sorted_rows(read_output(spark, target)) == []
    for part in (2, 0, 1):
        tables.write_file(
            input_dir / f"{part}.parquet", table, tables.ROWS[table][part::3]
        )
        start_stream(
            read_parquet_stream(spark, str(input_dir), table), target, odd_dir
        ).awaitTermination()
        remove_last_commit(target)
    assert_matches_sql(
        read_output(spark, target), getattr(definitions, f"{name.upper()}_SQL"), odd_dir
    )


@pytest.mark.parametrize(
    ("name", "folder"),
    [("stream_term_idf", "/table/"), ("stream_positive_pairs", "/keys/")],
)
def test_interrupted_write_causes_no_data_loss(
    spark, odd_dir, tmp_path, monkeypatch, name, folder
):
    table, start_stream, read_output = STREAMS[name]
    input_dir = tmp_path / "inbox"
    target = StreamTarget(str(tmp_path / "target"))
    publish = files.publish

    def ingest_batch(file_name, rows):
        tables.write_file(input_dir / file_name, table, rows)
        start_stream(
            read_parquet_stream(spark, str(input_dir), table), target, odd_dir
        ).awaitTermination()

    def simulate_partial_write(session, staging_path, path):
        if folder in path:
            next(Path(staging_path).glob("*.parquet")).unlink()
            raise InterruptedError
        publish(session, staging_path, path)

    ingest_batch("0.parquet", tables.ROWS[table][::3])
    rows_before = collect_sorted_rows(read_output(spark, target))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish", simulate_partial_write)
        ingest_batch("1.parquet", tables.ROWS[table][1::3])
    assert (collect_sorted_rows(read_output(spark, target)) == rows_before) == (
        folder == "/table/"
    )
    ingest_batch("2.parquet", tables.ROWS[table][2::3])
    assert_matches_sql(
        read_output(spark, target), getattr(definitions, f"{name.upper()}_SQL"), odd_dir
    )


def test_bytes_written_scale_with_batch_size_not_table_size(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = StreamTarget(str(tmp_path / "target"))

    def ingest_batch(file_name, lines):
        stream_df = read_text_stream(
            spark, tables.write_delivery(input_dir, {file_name: lines})
        )
        collection.merge_collection(stream_df, target).awaitTermination()
        return {
            (file, file.stat().st_size)
            for file in Path(target.folder).rglob("*.parquet")
        }

    files_before = ingest_batch(
        "first.tsv", [f"{docid}\told" for docid in range(100_000)]
    )
    files_after = ingest_batch(
        "second.tsv", [f"{docid}\tnew" for docid in range(99_950, 100_050)]
    )
    assert files_before < files_after
    assert 100 * sum(size for _, size in files_after - files_before) < sum(
        size for _, size in files_before
    )
    counts_df = collection.read_collection(spark, target).groupBy("passage").count()
    assert collect_sorted_rows(counts_df) == [("new", 100), ("old", 99_950)]


def test_compaction_limits_file_count_and_deletes_only_current_run_batches(
    spark, tmp_path
):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    previous_run_table, table = (
        BatchTable(f"{tmp_path}/table", "id long, n long", sum_by_id) for _ in "12"
    )
    for batch_id in range(13):
        batch_df = spark.range(3, numPartitions=1).selectExpr("id", "1L AS n")
        (table if batch_id else previous_run_table).append(batch_df, batch_id)
        assert collect_sorted_rows(table.read(spark)) == [
            (key, batch_id + 1) for key in range(3)
        ]
    assert len(table.read(spark).inputFiles()) < 4
    assert (tmp_path / "table/batches=0_0").exists()
    assert not (tmp_path / "table/batches=1_1").exists()


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = StreamTarget(str(tmp_path / "target"), interval="0.1 seconds")
    input_dir.mkdir()
    stream = quality.track_quality(
        read_parquet_stream(spark, str(input_dir), "labelled_pairs", 1), target
    )
    try:
        for count in (1, 2):
            pair = ("1", str(count), "query", "passage", "text", 1)
            staging_path = tables.write_file(
                tmp_path / "upload.parquet", "labelled_pairs", [pair]
            )
            Path(staging_path).rename(input_dir / f"{count}.parquet")
            stream.processAllAvailable()
            assert collect_sorted_rows(
                quality.read_quality(spark, target), "pair_count"
            ) == [(count,)]
    finally:
        stream.stop()
