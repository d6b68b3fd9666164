"""Test the output columns and digests of the predefined corpus queries on sample data."""

import hashlib
import math
import re
import zlib

import pyarrow.parquet as pq
import pytest
import tokenizers

from pairmill.llm import queries, tasks
from pairmill.llm.__main__ import main
from pairmill.llm.bpe import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import assert_agrees_with_sql
from tests.support.results import collect_sorted_rows


def read_column_by_key(data_dir, table, key_col, value_col):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row[key_col]: row[value_col] for row in rows}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_key(sample_dir, "documents", "doc_id", "text")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_nearest_embeddings(spark, sample_dir):
    vectors = read_column_by_key(sample_dir, "embeddings", "vec_id", "embedding")
    neighbours = brute_force.nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    expected = {
        (query_id, *hit) for query_id, hits in neighbours.items() for hit in hits
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, sample_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected) < len(expected.intersection(actual)) / 0.9


def test_near_duplicate_groups(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert_agrees_with_sql(groups_df, queries.NEAR_DUPLICATE_GROUPS_SQL, sample_dir)


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, texts
):
    held_out_ids = {doc_id for doc_id in texts if fold(doc_id, 7) == 2}
    expected = brute_force.unigram_scores(texts, held_out_ids)
    rows = queries.language_model_scores(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in rows} == held_out_ids
    assert all(row[2:6] == pytest.approx(expected[row.doc_id]) for row in rows)
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_repeated_passage_removal(spark, sample_dir, texts):
    assert collect_sorted_rows(queries.repeated_passage_removal(spark, sample_dir)) == [
        (doc_id, size, size - len(remaining_bytes), len(spans), sha256(remaining_bytes))
        for doc_id, size, spans, remaining_bytes in brute_force.repeated_passages(
            texts, 100
        )
    ]


def test_token_round_trip(spark, sample_dir, texts):
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path())
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        outputs = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(token_ids), *(sha256(output.encode()) for output in outputs))
        )
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == expected


def test_packed_sequence_count_is_near_optimal(spark, sample_dir):
    token_counts = brute_force.count_tokens_per_sequence(
        queries.packed_sequences(spark, sample_dir).collect()
    )
    assert (
        max(token_counts) <= 4_096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4_096) + 1
    )


def test_quality_scores_are_accurate_on_held_out_labels(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(row.held_out == (fold(row.doc_id, 5) == 0) for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.9 * len(
        eval_rows
    )
    assert all(
        fold(row.doc_id, 5)
        for row in queries.read_training_labels(spark, sample_dir).collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_line_removal,
        queries.document_licenses,
        queries.quality_rule_verdicts,
    ],
)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, texts, monkeypatch, capsys, query
):
    original_store_at = tasks._store_at
    monkeypatch.setattr(
        tasks, "_store_at", lambda df, path: df.explain() or original_store_at(df, path)
    )
    result_df = query(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert collect_sorted_rows(result_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(texts)
    ]


def test_cli_runs_query_by_name_and_writes_result(spark, sample_dir, texts, tmp_path):
    main(["token_round_trip", sample_dir, f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(texts)
