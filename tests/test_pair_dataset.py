"""Tests for building and writing the pair dataset."""

from collections import Counter

import pytest

from pairmill.execution import session_setting
from pairmill.operators.dataset import PairSettings
from pairmill.operators.negatives import build_pool
from pairmill.plans.ingest import export_sample, ingest
from pairmill.queries.pairs import (
    build_complete_pairs,
    export_pair_sample,
    ingest_first_queries,
    ingest_pair_dataset,
)
from pairmill.sources.pair_dataset import write_pairs
from pairmill.sources.tables import read_table
from tests.support import tables, text_math
from tests.support.results import create_df, sort_rows, collect_sorted_rows


def get_keys_with_label(label, rows):
    return [(qid, docid) for qid, docid, *_, row_label in rows if row_label == label]


def assert_texts_match_keys(rows, queries, passages):
    for qid, docid, query, passage, text, _ in rows:
        assert (query, passage) == (queries[qid], passages[docid])
        assert text == text_math.build_pair_text(query, passage)


@pytest.fixture(scope="module")
def delivered():
    queries, qrels, passages = text_math.parse_delivery(tables.FILES)
    return (
        text_math.get_min_text_by_key(queries),
        qrels,
        text_math.get_min_text_by_key(passages),
    )


def test_ingest_writes_all_positives_and_samples_negatives_from_tiny_pool(
    spark, odd_dir, delivered
):
    queries, qrels, passages = delivered
    positives, judged_docids = text_math.get_positives_and_candidate_pool(
        qrels, queries
    )
    rows = collect_sorted_rows(ingest_pair_dataset(spark, odd_dir))

    assert get_keys_with_label(1, rows) == sorted(
        pair for pair in positives if pair[1] in passages
    )
    (only_candidate,) = {docid for _, docid in get_keys_with_label(0, rows)}
    assert only_candidate in judged_docids
    assert get_keys_with_label(0, rows) == sorted(
        {(qid, only_candidate) for qid, _ in positives} - positives
    )
    assert_texts_match_keys(rows, queries, passages)


def test_ingest_first_queries_samples_three_negatives_from_tiny_pool(
    spark, odd_dir, delivered
):
    queries, qrels, passages = delivered
    positives, judged_docids = text_math.get_positives_and_candidate_pool(
        qrels, queries
    )
    ranked_rows = collect_sorted_rows(ingest_first_queries(spark, odd_dir))
    rows = [row[:-1] for row in ranked_rows]

    assert all(
        sorted(queries)[query_rank - 1] == qid for qid, *_, query_rank in ranked_rows
    )
    assert get_keys_with_label(1, rows) == sorted(
        pair for pair in positives if pair[1] in passages
    )
    pool = build_pool(create_df(spark, zip(judged_docids), "docid string"), at_least=3)
    pool_docids = passages.keys() & {
        docid for docid, _ in collect_sorted_rows(pool.passages)
    }
    assert pool.size == 3
    assert get_keys_with_label(0, rows) == sorted(
        {(qid, docid) for qid, _ in positives for docid in pool_docids} - positives
    )
    assert_texts_match_keys(rows, queries, passages)


def test_ingest_with_query_limit_overwrites_previous_output(
    spark, raw_dir, odd_dir, tmp_path, delivered
):
    queries, qrels, passages = delivered
    dataset_dir = str(tmp_path / "pairs")
    sample_dir = str(tmp_path / "sample")
    previous_pairs = read_table(spark, odd_dir, "labelled_pairs")
    export_sample(write_pairs(previous_pairs, dataset_dir), sample_dir)

    settings = PairSettings(max_queries=12, negatives_per_query=4, pool_fraction=1)
    result = ingest(spark, raw_dir, dataset_dir, sample_dir, settings)

    rows = collect_sorted_rows(result.pairs)
    positives, _ = text_math.get_positives_and_candidate_pool(
        qrels, sorted(queries)[:12]
    )
    assert get_keys_with_label(1, rows) == sorted(
        pair for pair in positives if pair[1] in passages
    )
    assert max(Counter(qid for qid, _ in get_keys_with_label(0, rows)).values()) == 4
    assert positives.isdisjoint(get_keys_with_label(0, rows))
    assert result.label_counts == Counter(row[-1] for row in rows)
    assert {partition_dir.name for partition_dir in tmp_path.glob("pairs/label=*")} == {
        "label=0",
        "label=1",
    }
    assert collect_sorted_rows(spark.read.parquet(sample_dir)) == rows


def test_empty_input_produces_empty_dataset(spark, empty_dir):
    assert collect_sorted_rows(ingest_pair_dataset(spark, empty_dir)) == []


def test_complete_pairs_have_both_texts_and_one_negative_per_query(spark, odd_dir):
    queries, passages = (
        text_math.get_min_text_by_key(
            [row for row in tables.ROWS[table] if row[1] is not None]
        )
        for table in ("search_queries", "passages")
    )
    qrels = [row for row in tables.ROWS["qrels"] if row[2] in passages]
    positives, judged_docids = text_math.get_positives_and_candidate_pool(
        qrels, queries
    )
    rows = collect_sorted_rows(build_complete_pairs(spark, odd_dir))

    negatives = get_keys_with_label(0, rows)
    assert get_keys_with_label(1, rows) == sorted(positives)
    assert [qid for qid, _ in negatives] == sorted({qid for qid, _ in positives})
    assert {docid for _, docid in negatives} <= judged_docids
    assert positives.isdisjoint(negatives)
    assert_texts_match_keys(rows, queries, passages)


def test_overwrite_removes_stale_label_partitions(spark, odd_dir, tmp_path):
    pairs = read_table(spark, odd_dir, "labelled_pairs")
    unlabelled = pairs.filter("label IS NULL")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        write_pairs(pairs, str(tmp_path))
        assert collect_sorted_rows(
            write_pairs(unlabelled, str(tmp_path))
        ) == collect_sorted_rows(unlabelled)


def test_exported_sample_contains_unmodified_input_rows(spark, odd_dir, tmp_path):
    pairs = read_table(spark, odd_dir, "labelled_pairs")
    sample_rows = collect_sorted_rows(export_sample(pairs, str(tmp_path), rows=99))
    assert len(set(sample_rows)) == len(sample_rows) == 99
    assert set(sample_rows) < set(tables.ROWS["labelled_pairs"])


def test_exported_sample_of_small_dataset_contains_all_rows(spark, odd_dir):
    assert collect_sorted_rows(export_pair_sample(spark, odd_dir)) == sort_rows(
        tables.ROWS["labelled_pairs"]
    )
