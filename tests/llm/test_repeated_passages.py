"""Test suffix sorting and passage deduplication against a brute-force set of all windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pairmill.llm.arrays import flatten_bytes
from pairmill.llm.minimizers import window_runs
from pairmill.llm.repeated_passages import drop_repeated_passages, report
from pairmill.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_documents,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.results import collect_sorted_rows


def generate_repetitive_text(seed, num_fragments):
    """Generate text from a few distinct fragments, so many suffixes share long prefixes."""
    rng = random.Random(seed)
    return "".join(
        rng.choices(["a", "b", "ab" * 9, "a" * 40, "é", "\0"], k=num_fragments)
    )


@pytest.mark.parametrize("shallow", [0, 8, 24, 1_000])
@pytest.mark.parametrize("length", [8, 13, 100])
def test_sorts_suffixes_within_buckets(length, shallow):
    data = generate_repetitive_text(length, 300).encode()
    starts = np.random.default_rng(1).permutation(len(data) - length + 1)
    sizes = np.array([1, 0, 700, len(starts) - 701])
    order, differs_from_prev = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, length, sizes, shallow
    )

    buckets = np.repeat(np.arange(len(sizes)), sizes)
    sort_keys = [
        (bucket, data[start : start + length]) for bucket, start in zip(buckets, starts)
    ]
    expected = sorted(sort_keys)
    assert sorted(order) == list(range(len(starts)))
    assert [sort_keys[index] for index in order] == expected
    assert differs_from_prev.tolist() == [
        curr != prev for curr, prev in zip(expected, [None, *expected])
    ]


@pytest.mark.parametrize(("window", "gram"), [(30, 8), (30, 25), (30, 30), (100, 32)])
def test_runs_cover_each_window_once_and_equal_windows_share_key(window, gram):
    texts = [
        text.encode()
        for text in (
            generate_repetitive_text(1, 200),
            "",
            "short",
            "z" * 3_000,
            generate_text(1, 50),
        )
    ]
    runs = window_runs(*flatten_bytes(pa.array(texts)), window, gram)
    key_by_window = {}
    covered = []
    for text_index, start, num_windows, key, may_repeat in zip(*runs):
        run_windows = [
            texts[text_index][offset : offset + window]
            for offset in range(start, start + num_windows)
        ]
        covered += [
            (text_index, offset) for offset in range(start, start + num_windows)
        ]
        assert {
            key_by_window.setdefault(window_bytes, key) for window_bytes in run_windows
        } == {key}
        assert may_repeat or len(set(run_windows)) == len(run_windows)
    starts = [range(len(text) - window + 1) for text in texts]
    assert covered == [
        (text_index, offset)
        for text_index, offsets in enumerate(starts)
        for offset in offsets
    ]


def test_report_matches_brute_force_on_edge_cases(messy):
    assert collect_sorted_rows(report(messy)) == brute_force.repeated_passages(
        EDGE_CASE_TEXTS, 100
    )


def test_empty_input_returns_no_rows(no_documents):
    assert collect_sorted_rows(report(no_documents)) == []


def test_match_requires_min_bytes_within_one_document(spark):
    passage = "".join(f"{n:02}" for n in range(50))
    long_text = generate_text("fragments", 12_000)
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage[:50],
        passage[50:],
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                "q" * 100,
                "r" * 101,
                long_text,
                replace_random_words(long_text, 1, 40),
            ]
        )
    )
    expected = brute_force.repeated_passages(texts, 100)
    assert [row[2] for row in expected[:7]] == [
        [],
        [],
        [(1, 101)],
        [],
        [],
        [],
        [(1, 101)],
    ]
    assert collect_sorted_rows(report(create_documents_df(spark, texts))) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_deduplicates_frequent_passages_across_shards(spark):
    common_passage = generate_text("common", 9)
    texts = {
        -n: f"{generate_text(n, 6)} {common_passage} {generate_repetitive_text(n, 6)}"
        for n in range(300)
    }
    report_df = report(
        create_documents_df(spark, texts), min_bytes=40, windows_per_shard=400
    )
    assert collect_sorted_rows(report_df) == brute_force.repeated_passages(texts, 40)


def test_removes_repeated_passages_from_documents(messy):
    expected = {}
    for doc_id, _, spans, remaining_bytes in brute_force.repeated_passages(
        EDGE_CASE_TEXTS, 100
    ):
        if not spans or remaining_bytes.strip():
            expected[doc_id] = (
                remaining_bytes.decode() if spans else EDGE_CASE_TEXTS[doc_id]
            )
    assert_documents(drop_repeated_passages(messy), messy, expected)


def test_does_not_split_multibyte_characters(spark):
    # The characters around the passage differ in one of their two UTF-8 bytes.
    passage = generate_text("between", 30)
    documents_df = create_documents_df(spark, {1: f"é{passage}é", 2: f"aĩ{passage}èb"})
    assert_documents(
        drop_repeated_passages(documents_df), documents_df, {1: f"é{passage}é", 2: "ab"}
    )
