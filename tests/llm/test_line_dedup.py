"""Test the edit-distance join against brute-force Levenshtein distances for all line pairs."""

import random

import pytest
from pyspark.sql.functions import col

from pairmill.llm.edit_distance import (
    bigram_parity,
    edit_distance,
    may_be_within_distance,
)
from pairmill.llm.line_dedup import (
    EditSettings,
    drop_repeated_lines,
    repeated_lines,
    build_report,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, assert_documents, create_documents_df
from tests.support.results import create_df, collect_sorted_rows

ALPHABET = "abé😀 "


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        index = rng.choice([0, len(line), *range(len(line))])
        line = (
            line[:index]
            + rng.choice(["", "", *ALPHABET])
            + line[index + rng.randrange(2) :]
        )
    return line


def deduplicate_lines(texts):
    duplicate_keys = {row[:2] for row in brute_force.repeated_lines(texts, 2, 20)}
    lines_by_doc = {
        doc_id: enumerate((text or "").split("\n")) for doc_id, text in texts.items()
    }
    return {
        doc_id: "\n".join(
            line for number, line in lines if (doc_id, number) not in duplicate_keys
        )
        for doc_id, lines in lines_by_doc.items()
    }


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_banded_edit_distance_is_exact_up_to_limit(spark, limit):
    rng = random.Random(limit)
    lines = [
        "".join(rng.choices(ALPHABET, k=rng.choice([0, 1, 3, 9, 80])))
        for _ in range(1_500)
    ]
    pairs = [
        (line, add_typos(rng, line, rng.randrange(2 * limit + 3))) for line in lines
    ]
    a, b = col("a"), col("b")
    prefilter = may_be_within_distance(bigram_parity(a), bigram_parity(b), limit)
    pairs_df = create_df(spark, pairs, "a string, b string")
    distances_df = pairs_df.select(a, b, edit_distance(a, b, limit), prefilter)
    for left, right, distance, is_candidate in distances_df.collect():
        assert distance == min(brute_force.levenshtein(left, right), limit + 1)
        assert is_candidate or distance > limit


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("max_edits", "crowd_size"), [(1, 1), (2, 2), (2, 1_000), (4, 1_000)]
)
def test_finds_all_duplicates_across_line_lengths_and_bucket_sizes(
    spark, max_edits, crowd_size
):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices(ALPHABET, k=length)) for length in range(3, 100, 2)
    ]
    lines = [add_typos(rng, line, rng.randint(0, max_edits)) for line in originals * 5]
    texts = {doc_id: "\n".join(lines[doc_id::20]) for doc_id in range(20)}
    duplicates_df = repeated_lines(
        create_documents_df(spark, texts), EditSettings(max_edits, 8, crowd_size)
    )
    assert collect_sorted_rows(duplicates_df) == brute_force.repeated_lines(
        texts, max_edits, 8
    )


def test_handles_dirty_input(messy):
    rows = {row.doc_id: row for row in build_report(messy).collect()}
    assert {doc_id: row.text for doc_id, row in rows.items()} == deduplicate_lines(
        EDGE_CASE_TEXTS
    )
    assert rows[12][1:6] == (10, 2, 0, 2, [(1, 12, 0, 0), (2, 12, 0, 0)])
    assert rows[-1][1:6] == (1, 0, 0, 0, [])


def test_handles_empty_input(no_documents):
    assert collect_sorted_rows(build_report(no_documents)) == []


def test_removes_duplicate_lines_and_drops_emptied_documents(messy):
    expected = {**deduplicate_lines(EDGE_CASE_TEXTS), -1: None, 11: None}
    assert expected.pop(7) == ""
    assert_documents(drop_repeated_lines(messy), messy, expected)
