"""Tests that each judgement has one outcome and only relevant ones are shuffled per pair."""

from itertools import product

import pytest

from pairmill.operators.quality import count_judgement_outcomes
from tests.support.results import create_df, collect_sorted_rows, count_shuffled_rows

pytestmark = pytest.mark.usefixtures("no_broadcast")


def compute_outcomes(spark, judgements, qids, docids):
    return count_judgement_outcomes(
        create_df(
            spark, judgements, "qid string, docid string, relevance int"
        ).coalesce(2),
        create_df(spark, zip(qids), "qid string"),
        create_df(spark, zip(docids), "docid string"),
    )


def test_non_relevant_judgements_are_aggregated_before_shuffle(spark):
    keys = [str(n) for n in range(100)]
    judgements = list(product(keys, keys, [0]))
    outcomes = compute_outcomes(spark, judgements, keys, keys)
    assert count_shuffled_rows(outcomes) < len(judgements) / 5
    assert dict(collect_sorted_rows(outcomes))["not_relevant"] == len(judgements)


@pytest.mark.parametrize("sampled", [0.0, 1.0], ids=["plain", "salted"])
def test_null_unknown_and_duplicate_keys_get_first_matching_outcome(
    spark, monkeypatch, sampled
):
    monkeypatch.setattr("pairmill.operators.joins._SAMPLE_FRACTION", sampled)
    judged_keys = ["17", "", "017", None]
    known_keys = ["17", "17", "", None]
    judgements = list(product(judged_keys, judged_keys, [None, -1, 0, 1, 1, 3]))
    assert dict(
        collect_sorted_rows(compute_outcomes(spark, judgements, known_keys, known_keys))
    ) == {
        "null_key": 42,
        "unknown_query": 18,
        "not_relevant": 18,
        "unknown_passage": 6,
        "positive": 4,
        "repeated": 8,
    }


def test_all_outcome_counts_are_zero_without_judgements(spark):
    assert (
        collect_sorted_rows(compute_outcomes(spark, [], ["1"], ["1"]), "row_count")
        == [(0,)] * 6
    )
