"""Test the quality rules against brute-force counts and hand-computed results."""

import random

import pytest

from pairmill.llm.quality_rules import RuleSettings, assess, clean_documents
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_documents,
    create_documents_df,
    create_dirty_documents_df,
    generate_text,
)
from tests.support.results import collect_sorted_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_brute_force_on_edge_cases_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "<b>", "a b a b a", "\n", "\t"]
    repetitive_texts = {
        n: " ".join(rng.choices(fragments, k=n % 60)) for n in range(100, 400)
    }
    texts = {**EDGE_CASE_TEXTS, **repetitive_texts}
    actual = collect_sorted_rows(
        assess(create_dirty_documents_df(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (n, *brute_force.compute_rule_counts(text)) for n, text in sorted(texts.items())
    ]


def test_detects_repetition_at_end_of_long_text(spark):
    text = " ".join(f"w{n % 150_000}" for n in range(150_010))
    assert collect_sorted_rows(
        assess(create_documents_df(spark, {1: text})), "n_repeat_words"
    ) == [(20,)]


def test_empty_input_returns_no_rows(no_documents):
    assert collect_sorted_rows(assess(no_documents)) == []


def test_drops_documents_that_fail_rules(messy):
    expected = {
        n: text
        for n, text in EDGE_CASE_TEXTS.items()
        if not brute_force.compute_rule_counts(text)[-1]
    }
    assert_documents(clean_documents(messy), messy, expected)


@pytest.mark.usefixtures("no_broadcast")
def test_detects_boilerplate_by_per_host_document_frequency(spark):
    def make_footer(n):
        return f"{'PAGE' if n % 2 else ' page '} {n} of the site {generate_text('footer', 30, per_line=30)}"

    # The footer appears in six null-host documents, and twice each in five from the other host.
    texts = {
        n: f"{generate_text(n, 40, per_line=40)}\n{make_footer(n)}" for n in range(5)
    }
    texts[5] = f"{make_footer(5)}\nlittle else"
    texts |= {
        n: f"{make_footer(n)}\n{generate_text(n, 300)}\n{make_footer(n)}"
        for n in range(10, 15)
    }
    documents_df = create_documents_df(
        spark, texts, source=lambda n: None if n < 10 else "other"
    )

    assert collect_sorted_rows(
        assess(documents_df), "doc_id", "kept", "removed_lines", "n_words_left"
    ) == [
        *((n, True, [1], 40) for n in range(5)),
        (5, False, [0], 2),
        *((n, True, [], 370) for n in range(10, 15)),
    ]
    expected = {
        n: text if n >= 10 else text.split("\n")[0]
        for n, text in texts.items()
        if n != 5
    }
    assert_documents(clean_documents(documents_df), documents_df, expected)


@pytest.mark.parametrize(("max_documents", "removed"), [(8, 0), (7, 8)])
def test_large_host_uses_absolute_document_threshold(spark, max_documents, removed):
    texts = {n: "shared line" if n < 8 else generate_text(n, 9) for n in range(800)}
    result_df = assess(
        create_documents_df(spark, texts),
        rules=RuleSettings(max_documents=max_documents),
    )
    assert result_df.filter("size(removed_lines) > 0").count() == removed
