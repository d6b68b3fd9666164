"""Small test corpora covering edge cases and dirty rows. All texts are synthetic."""

import random

import duckdb
import pytest

from tests.support.results import create_df, sort_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string, n_chars long"

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row, edit, line, number, key, host, words, shard, node, score, kept, ids, start, length, "
    "spans, component_id, held_out, license, label, n_words"
).split(", ")

_SYLLABLES = "ka lo mi ter su an vel dor pi ne ü ça ro ben hi go".split()


def generate_text(seed, num_words, per_line=12):
    """Generate lines of random words, deterministic per seed and dissimilar across seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def replace_random_words(text, seed, num_words):
    """Return the text with `num_words` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = f"new{rng.random():.6f}"
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text("first", 60),
    -1: None,
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "one",
    3: "ONE",
    4: "Two words\n\n",
    5: "Ünï ünï İ ΟΔΟΣ é é 日本語 😀 no break \x00 \x1c\x85  <|endoftext|> it's",
    6: generate_text("twin", 90),
    7: generate_text("twin", 90),
    8: "echo " * 700,
    9: "x" * 5_000,
    10: generate_text("long", 30_000, per_line=3_000),
    11: None,
    12: "# menu | home\n" * 3 + generate_text("menu", 40) + "\n \n \n",
    2**63 - 1: generate_text("first", 60) + " and more",
}


def create_documents_df(spark, texts, source=lambda doc_id: "host"):
    """Create a multi-partition documents DataFrame from a mapping of doc_id to text."""
    rows = [
        (doc_id, text, source(doc_id), None if text is None else len(text))
        for doc_id, text in texts.items()
    ]
    return create_df(spark, rows, SCHEMA).coalesce(3)


def create_dirty_documents_df(spark, texts=EDGE_CASE_TEXTS):
    """Create documents with duplicate rows, key conflicts, null IDs and colliding column names."""
    dirty_rows = [
        (None, "lost", "host", 4),
        (None, None, None, None),
        (6, "終 sorts last", None, None),
    ]
    df = create_documents_df(spark, texts)
    df = df.union(df.filter("doc_id IN (-1, 2, 6)")).union(
        create_df(spark, dirty_rows, SCHEMA)
    )
    conflicting_exprs = (
        f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "with.dot"]
    )
    return df.coalesce(3).selectExpr("*", "map(1, 2) AS unordered", *conflicting_exprs)


def assert_documents(result_df, input_df, expected_texts):
    """Assert that the result has the input schema, expected texts and unchanged extra columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(
        expected_texts.items()
    )
    for row in rows:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert all(row[name] == name for name in input_df.columns[5:])


def assert_agrees_with_sql(result_df, sql, data_dir):
    """Assert that the result matches the DuckDB query on its selected columns, within tolerance."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        expected_rows = [
            pytest.approx(row, rel=1e-9) for row in sort_rows(expected.fetchall())
        ]
        assert collect_sorted_rows(result_df, *expected.columns) == expected_rows
