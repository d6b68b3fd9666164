"""Test license scanning against brute-force Dice coefficients over all templates."""

import random
import textwrap
from itertools import combinations_with_replacement, pairwise

import pytest

from pairmill.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    read_templates,
    build_standard_templates,
)
from pairmill.llm.licenses import MAX_TEMPLATE_CHARS, find_licenses, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_dirty_documents_df,
    generate_text,
)
from tests.support.results import collect_sorted_rows


def get_longest_license_text(license_id):
    texts = (
        " ".join(text.split())
        for name, text in build_standard_templates()
        if name == license_id
    )
    return max(texts, key=len)


def dice(left, right):
    a, b = (set(zip(text.split(), text.split()[1:])) for text in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_notices_headers_and_full_texts_in_dirty_input(spark):
    # The copyright holders and files are synthetic.
    comment = textwrap.indent(
        textwrap.fill(get_longest_license_text("BSD-2-Clause"), 60), " * "
    )
    cases = {
        20: (
            f"{generate_text(1, 200)}\nReleased under the MIT License.\n{generate_text(2, 50)}",
            ["MIT"],
        ),
        21: (
            "Nice. LICENSED  under the Apache Licence - version 2.0! Bye.",
            ["Apache-2.0"],
        ),
        22: (
            f"/*\n * Copyright Acme\n *\n{comment}\n */\n{generate_text(3, 900)}",
            ["BSD-2-Clause"],
        ),
        23: (
            get_longest_license_text("BSD-3-Clause").replace(
                "copyright holder", "Acme"
            ),
            ["BSD-3-Clause"],
        ),
        24: (
            textwrap.fill(get_longest_license_text("ISC"), 1, break_long_words=False),
            ["ISC"],
        ),
        25: (
            "All rights reserved. Licensed under CC BY 4.0",
            ["CC-BY-4.0", ALL_RIGHTS_RESERVED],
        ),
        26: ("// SPDX-License-Identifier: GPL-2.0\nint main;", ["GPL-2.0"]),
        27: ("This work is licensed under the Acme License.", []),
        28: (
            "They argued about the MIT License for hours, and all rights were forgotten.",
            [],
        ),
    }
    texts = {**EDGE_CASE_TEXTS, **{doc_id: text for doc_id, (text, _) in cases.items()}}
    rows = scan_licenses(create_dirty_documents_df(spark, texts)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        _, expected = cases.get(row.doc_id, (None, []))
        assert (row.license, row.licenses) == (next(iter(expected), None), expected)


@pytest.mark.parametrize("percent", [50, 85])
def test_size_filter_has_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(40)]
    templates = [
        (f"L{n}", " ".join(rng.choices(vocabulary, k=n))) for n in range(4, 60, 3)
    ]
    texts = {}
    for doc_id in range(400):
        words = rng.choice(templates)[1].split()
        prefix_length = rng.randint(len(words) // 3, len(words))
        suffix_length = rng.choice([0, 1, 2, 5, 20])
        texts[doc_id] = " ".join(
            words[:prefix_length] + rng.choices(vocabulary, k=suffix_length)
        )

    best_scores = {
        n: max(dice(text, template) for _, template in templates)
        for n, text in texts.items()
    }
    expected = {
        n: score if score >= percent / 100 else None for n, score in best_scores.items()
    }
    result_df = scan_licenses(create_documents_df(spark, texts), templates, percent)
    assert dict(collect_sorted_rows(result_df, "doc_id", "dice")) == expected


def test_detects_licenses_within_other_legal_text(spark):
    # Synthetic files built from the published license texts.
    header = """
        This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version.

        This program is distributed in the hope that it will be useful,
        but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
        GNU General Public License for more details.

        You should have received a copy of the GNU General Public License
        along with this program.  If not, see <https://www.gnu.org/licenses/>."""
    names = "MIT", "BSD-3-Clause", "Apache-2.0"
    mit, bsd, apache = (
        textwrap.fill(get_longest_license_text(name), 72) for name in names
    )
    repeated_notice = "This work is licensed under the MIT License.\n" * 3_000
    texts = {
        1: header,
        2: f"{mit}\n\n{bsd}",
        3: f"{mit}\n" * 3,
        4: apache,
        5: repeated_notice,
    }
    assert collect_sorted_rows(scan_licenses(create_documents_df(spark, texts))) == [
        (1, "GPL-3.0", 1.0, ["GPL-3.0"], 1),
        (2, "BSD-3-Clause", 1.0, ["BSD-3-Clause", "MIT"], 2),
        (3, "MIT", 1.0, ["MIT"], 3),
        (4, "Apache-2.0", 1.0, ["Apache-2.0"], 1),
        (5, "MIT", 1.0, ["MIT"], 3_000),
    ]


@pytest.mark.parametrize("percent", [50, 85])
def test_selects_best_non_overlapping_sentence_spans(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(12)]
    templates = [
        (f"L{n}", " ".join(rng.choices(vocabulary, k=n))) for n in range(3, 30, 4)
    ]
    texts, expected = {}, []
    for doc_id in range(100):
        words = " ".join(text for _, text in rng.choices(templates, k=3)).split()
        words = [word if rng.random() < 0.95 else "other" for word in words]
        split_points = sorted(rng.sample(range(1, len(words)), len(words) // 3))
        lines = [
            words[start:end] for start, end in pairwise([0, *split_points, len(words)])
        ]
        texts[doc_id] = "\n".join(map(" ".join, lines))

        matches, covered_lines = [], set()
        for first, last in combinations_with_replacement(range(len(lines)), 2):
            passage = sum(lines[first : last + 1], [])
            best_score = max(
                dice(" ".join(passage), template) for _, template in templates
            )
            for _, template in templates:
                a = set(pairwise(passage))
                b = set(pairwise(template.split()))
                if 200 * len(a & b) >= percent * (len(a) + len(b)):
                    matches.append(
                        (len(a ^ b) - len(a & b), last - first, first, last, best_score)
                    )
        for *_, first, last, best_score in sorted(matches):
            if covered_lines.isdisjoint(range(first, last + 1)):
                covered_lines.update(range(first, last + 1))
                expected.append((doc_id, first, last, best_score))

    matches_df = find_licenses(create_documents_df(spark, texts), templates, percent)
    assert collect_sorted_rows(matches_df, "doc_id", "first", "last", "dice") == sorted(
        expected
    )


def test_custom_templates_break_ties_by_name(spark, tmp_path):
    for name in ("Second", "First"):
        (tmp_path / f"{name}.txt").write_text("Do as you please.")
    result_df = scan_licenses(
        create_documents_df(spark, {1: "do as you please"}),
        read_templates(str(tmp_path)),
    )
    assert collect_sorted_rows(result_df, "license", "dice") == [("First", 1.0)]


def test_handles_empty_inputs_and_rejects_oversized_templates(spark, no_documents):
    assert collect_sorted_rows(scan_licenses(no_documents)) == []
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, {1: "any text"}), [])
    ) == [(1, None, None, [], 0)]
    with pytest.raises(ValueError, match="at most"):
        scan_licenses(no_documents, [("Huge", "x" * (MAX_TEMPLATE_CHARS + 1))])
