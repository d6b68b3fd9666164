"""Tests for negative sampling: candidate eligibility and sampling uniformity."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode, lit, sort_array

from pairmill.functions.draws import sample_distinct_integers
from pairmill.operators import negatives
from pairmill.queries.pairs import (
    draw_negatives,
    draw_several_negatives,
    sample_negative_pool,
)
from tests.support import tables, text_math
from tests.support.results import assert_binomial, create_df, collect_sorted_rows

POSITIVES, JUDGED = text_math.get_positives_and_candidate_pool(
    tables.ROWS["qrels"], text_math.get_min_text_by_key(tables.ROWS["search_queries"])
)


def create_keys_df(spark, count, column_name):
    return spark.range(count).select(col("id").cast("string").alias(column_name))


@pytest.fixture(scope="module")
def pool_of_twenty(spark):
    return negatives.build_pool(create_keys_df(spark, 20, "docid"), fraction=1)


def test_every_judged_passage_is_eligible_for_pool(spark, odd_dir):
    docids = [
        docid for docid, _ in collect_sorted_rows(sample_negative_pool(spark, odd_dir))
    ]
    assert docids == sorted(JUDGED)


def test_pool_matches_sampling_fraction_and_has_contiguous_positions(spark):
    docids = create_keys_df(spark, 50_000, "docid")
    pool = negatives.build_pool(docids.union(docids), fraction=0.1)
    assert_binomial(pool.size, 50_000, 0.1)
    assert collect_sorted_rows(pool.passages, "position") == [
        (position,) for position in range(pool.size)
    ]
    assert collect_sorted_rows(pool.passages, "docid") == collect_sorted_rows(
        docids.filter(negatives.in_pool(0.1))
    )


def test_sampled_candidate_is_rejected_iff_positive(spark, odd_dir):
    rows = collect_sorted_rows(draw_negatives(spark, odd_dir))
    assert [row[:2] for row in rows] == sorted(
        Counter(qid for qid, _ in POSITIVES).items()
    )
    assert len({docid for _, _, docid, _ in rows} & JUDGED) == 1
    assert all(
        is_accepted == ((qid, docid) not in POSITIVES)
        for qid, _, docid, is_accepted in rows
    )
    assert {is_accepted for *_, is_accepted in rows} == {True, False}


def test_each_query_gets_three_distinct_negatives(spark, odd_dir):
    rows = collect_sorted_rows(draw_several_negatives(spark, odd_dir))
    qids = sorted({qid for qid, _ in POSITIVES})
    pairs = {(qid, docid) for qid, _, docid in rows}
    assert [row[:2] for row in rows] == [
        (qid, sample_number) for qid in qids for sample_number in (1, 2, 3)
    ]
    assert len(pairs) == len(rows)
    assert pairs.isdisjoint(POSITIVES)
    assert {docid for _, docid in pairs} <= JUDGED


def test_candidates_are_sampled_uniformly(spark, pool_of_twenty):
    positives = create_keys_df(spark, 10_000, "qid").withColumn("docid", lit("0"))
    samples = negatives.sample_candidates(positives, pool_of_twenty, per_query=2)
    counts = dict(samples.groupBy("docid").count().collect())
    assert len(counts) == 20
    for count in counts.values():
        assert_binomial(count, 10_000, 2 / 20)


@pytest.mark.parametrize("block_size", [3, negatives.BLOCK_SIZE])
def test_sampling_excluding_positives_is_uniform(spark, pool_of_twenty, block_size):
    positive_docids = [str(docid) for docid in range(12)]
    positives = create_keys_df(spark, 3_000, "qid").withColumn(
        "docid", explode(lit(positive_docids))
    )
    samples = negatives.sample_excluding_positives(
        positives, pool_of_twenty, 2, block_size=block_size
    )
    counts = dict(samples.groupBy("docid").count().collect())
    assert set(counts) == {str(docid) for docid in range(12, 20)}
    for count in counts.values():
        assert_binomial(count, 3_000, 2 / 8)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("block_size", [1, 4, negatives.BLOCK_SIZE])
def test_returns_all_non_positives_when_sample_size_exceeds_pool(
    spark, pool_of_twenty, block_size
):
    pairs = [(f"first {n}", str(docid)) for n in range(1, 21) for docid in range(n)]
    positives = create_df(
        spark, [*pairs, ("first 0", "not pooled")], "qid string, docid string"
    )
    samples = negatives.sample_excluding_positives(
        positives, pool_of_twenty, 25, block_size=block_size
    )
    docids_by_qid = defaultdict(list)
    for qid, docid in collect_sorted_rows(samples, "qid", col("docid").cast("int")):
        docids_by_qid[qid].append(docid)
    assert docids_by_qid == {f"first {n}": list(range(n, 20)) for n in range(20)}


def test_sample_distinct_integers_is_uniform_over_subsets(spark):
    subset = sort_array(sample_distinct_integers(3, lit(5), 42, "test", "id"))
    counts = {
        tuple(key): n
        for key, n in spark.range(20_000).groupBy(subset).count().collect()
    }
    assert set(counts) == set(combinations(range(5), 3))
    for count in counts.values():
        assert_binomial(count, 20_000, 1 / 10)


@pytest.mark.parametrize(
    "query", [draw_negatives, draw_several_negatives, sample_negative_pool]
)
def test_sampling_returns_no_rows_without_judgements(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
