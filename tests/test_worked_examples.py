"""Tests for queries on a small synthetic dataset, using hand-computed results instead of SQL."""

from datetime import datetime, timezone
from math import log, log2, nan, sqrt

import pytest

from pairmill import queries
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans.scoring import score_by_similarity
from pairmill.sources.tables import read_raw_tables
from tests.support import tables
from tests.support.results import sort_rows, collect_sorted_rows, up_to_rounding

MONDAY, TUESDAY = (datetime(2024, 1, day, tzinfo=timezone.utc) for day in (1, 2))
LONG_TEXT = "dog " * 300

ROWS = {
    "search_queries": [
        ("1", "cat dog"),
        ("1", "zebra"),
        ("2", None),
        ("3", "the"),
        (None, "lost"),
    ],
    "passages": [
        ("a", "cat cat dog"),
        ("b", "Cat"),
        ("b", None),
        ("c", LONG_TEXT),
        ("d", None),
    ],
    "qrels": [
        *[
            ("1", "0", "a", 1),
            ("1", "0", "a", 1),
            ("1", "0", "a", 0),
            ("1", "Q0", "b", 0),
        ],
        *[("2", None, "d", 2), ("2", "0", "x", 1), ("3", "0", "a", None)],
        *[("01", "0", "c", 1), ("1", "0", None, 1), (None, "0", "a", 1)],
    ],
    "labelled_pairs": [
        ("9", "a", None, None, "Cat cat isn't", 1),
        ("10", "a", None, None, "café cat dog", 0),
        ("10", "b", None, None, "the dog", 0),
        ("11", "a", None, None, "The", 0),
        ("11", "b", None, None, " [SEP] ", None),
        ("11", "c", None, None, "\t", None),
        ("11", "d", None, None, "  ", None),
        ("12", "d", None, None, None, 1),
    ],
    "scored_pairs": [
        ("1", "a", "m", 0, 0.0, 3.0, 1, MONDAY),
        ("1", "b", "m", 1, 0.0, 2.0, 1, MONDAY),
        ("1", "c", "m", 0, 0.0, 2.0, 1, MONDAY),
        ("1", "d", "m", 1, 2.0, 1.0, 0, MONDAY),
        ("2", "a", "m", 0, 0.0, nan, 0, None),
        ("1", "a", "n", 0, 1.0, 0.0, 0, TUESDAY),
        ("1", "a", "n", 0, 0.0, 1.0, 1, None),
        ("1", "b", "n", 0, 1.0, -0.0, 0, MONDAY),
    ],
    "stop_words": [("The",), ("t",)],
}

# Four pairs have non-null text and label; "cat" and "dog" each have a document frequency of 2.
IDF = log(5 / 3)
ASCII_TOKENS = [
    ("9", "a", ["cat", "cat", "isn", "t"], 4),
    ("10", "b", ["the", "dog"], 2),
    ("11", "a", ["the"], 1),
    ("11", "b", ["sep"], 1),
    ("11", "c", [], 0),
    ("11", "d", [], 0),
]

EXPECTED = {
    "judgements_of_known_queries": [*ROWS["qrels"][:7], ("1", "0", None, 1)],
    "never_relevant_pairs": [("1", "b", 0, 1), ("3", "a", 0, 1)],
    "needed_passages": [("a", "cat cat dog"), ("b", "Cat"), ("d", None)],
    "assemble_judged_pairs": [
        ("1", "a", "cat dog", "cat cat dog", "cat dog [SEP] cat cat dog", 1),
        ("1", "b", "cat dog", "Cat", "cat dog [SEP] Cat", 0),
        ("2", "d", None, None, "", 1),
    ],
    "ladder_row_counts": [
        (limit, 4, "9", 8, 1, 3) for limit in (5_000, 10_000, 20_000)
    ],
    "tokenize_text": [*ASCII_TOKENS, ("10", "a", ["caf", "cat", "dog"], 3)],
    "tokenize_unicode": [*ASCII_TOKENS, ("10", "a", ["café", "cat", "dog"], 3)],
    "term_idf": [
        ("caf", 1, 1, 0),
        ("cat", 2, 3, IDF),
        ("dog", 2, 2, IDF),
        ("isn", 1, 1, 0),
    ],
    "tfidf_term_weights": [
        *[
            ("9", "a", "cat", 2, 2 * IDF),
            ("9", "a", "isn", 1, 0),
            ("10", "b", "dog", 1, IDF),
        ],
        *[
            ("10", "a", "caf", 1, 0),
            ("10", "a", "cat", 1, IDF),
            ("10", "a", "dog", 1, IDF),
        ],
    ],
    "top_terms_by_label": [
        *[(0, 1, "dog", 2, 2), (0, 2, "caf", 1, 1), (0, 3, "cat", 1, 1)],
        *[(1, 1, "cat", 1, 2), (1, 2, "isn", 1, 1)],
    ],
    "naive_bayes_term_weights": [
        ("cat", 2, log((IDF + 1) / (3 * IDF + 2)), log((2 * IDF + 1) / (2 * IDF + 2))),
        ("dog", 2, log((2 * IDF + 1) / (3 * IDF + 2)), log(1 / (2 * IDF + 2))),
    ],
    "roc_curve": [
        *[("m", 3, 0, 1, 0, 0.5), ("m", 2, 1, 2, 0.5, 1), ("m", 1, 2, 2, 1, 1)],
        *[("n", 1, 0, 1, None, 1 / 3), ("n", 0, 0, 3, None, 1)],
    ],
    "worst_mistakes": [
        ("m", 0, 1, "1", "a", 3, "cat dog", "cat cat dog"),
        ("m", 0, 2, "1", "c", 2, "cat dog", LONG_TEXT),
        ("m", 1, 1, "1", "d", 1, "cat dog", None),
        ("n", 0, 1, "1", "a", 1, "cat dog", "cat cat dog"),
    ],
    "accuracy_by_passage_length": [
        *[("m", -1, 1, 0, 1), ("m", 0, 3, 2 / 3, 2.5), ("m", 1000, 1, 0, 2)],
        ("n", 0, 3, 2 / 3, 1 / 3),
    ],
    "top_passages_per_query": [
        *[("m", "1", 1, "a", 3), ("m", "1", 2, "b", 2), ("m", "1", 3, "c", 2)],
        *[("n", "1", 1, "a", 1), ("n", "1", 2, "b", -1)],
    ],
    # Model m ranks its relevant pairs 2nd and 4th; a score tie makes the precision cutoffs 3 and 4.
    "precision_recall_summary": [("m", (1 / 3 + 2 / 4) / 2, 2 / 3, -1)],
    "ranking_metrics": [
        ("m", 1, 1 / 2, 1, (1 / log2(3) + 1 / log2(5)) / (1 + 1 / log2(3)))
    ],
    "compare_model_errors": [("m", "n", 2, 1, 0, 1, 0, -1 / 2, 1)],
    # "cat" and "dog" have equal IDF, so this is the cosine similarity of (1, 1) to (2, 1) and (1, 0).
    "score_pair_similarity": [
        ("1", "a", 1, 2, 3 / sqrt(10)),
        ("1", "b", 0, 1, 1 / sqrt(2)),
        ("3", "a", None, 0, 0),
    ],
    "raw_input_quality": [
        ("search_queries", 5, 1, 1, 3, 1, 1),
        ("passages", 5, 0, 2, 4, 1, 0),
        ("qrels", 10, 2, 1, 6, 1, 1),
    ],
    "judgement_losses": [
        *[("null_key", 2), ("unknown_query", 1), ("not_relevant", 3)],
        *[("unknown_passage", 1), ("positive", 2), ("repeated", 1)],
    ],
    "negative_passage_reuse": [("a", 2, 1, 2 / 3), ("b", 1, 0, 1 / 3)],
    "dataset_summary": [
        (None, 3, 3 / 8, 1, 3),
        (0, 3, 3 / 8, 2, 2),
        (1, 2, 2 / 8, 2, 2),
    ],
    "length_quantiles_approx": [
        *(
            ("query", percent, 4, n)
            for percent, n in {5: 3, 25: 3, 50: 4, 75: 5, 99: 7}.items()
        ),
        *(
            ("passage", p, 3, n)
            for p, n in {5: 3, 25: 3, 50: 11, 75: 1200, 99: 1200}.items()
        ),
    ],
    "empty_text_report": [
        *[(None, "empty", 1), (None, "no_tokens", 1), (None, "only_separator", 1)],
        *[
            (0, "only_stop_words", 1),
            (0, "usable", 2),
            (1, "null_text", 1),
            (1, "usable", 1),
        ],
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return tables.write_folder(tmp_path_factory.mktemp("worked"), ROWS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, data_dir, name):
    expected = [tuple(map(up_to_rounding, row)) for row in sort_rows(EXPECTED[name])]
    assert (
        collect_sorted_rows(queries.get_queries_by_name()[name](spark, data_dir))
        == expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_similarity_reports_auc_when_both_labels_are_present(
    spark, data_dir, empty_dir, tmp_path
):
    for input_dir, expected_auc, expected_count in (
        (data_dir, 1.0, 3),
        (empty_dir, None, 0),
    ):
        settings = FeatureSettings(stop_words=("the",))
        result = score_by_similarity(
            *read_raw_tables(spark, input_dir), str(tmp_path), settings
        )
        assert (result.roc_auc, result.scores.count()) == (expected_auc, expected_count)
