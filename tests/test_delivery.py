"""Tests for reading and validating raw input files."""

import pytest

from pairmill.plans.validation import validate
from pairmill.queries.delivery import read_quoted_tsv
from pairmill.sources import delivery
from tests.support import tables, text_math
from tests.support.results import sort_rows, read_csv_report, collect_sorted_rows

# Synthetic lines for comparing parsing with quoting enabled and disabled.
QUOTED_LINES = ['1\t"a\tb"', '2\t"unclosed', "3\tplain", '4\tsay "hi"']


def test_files_are_parsed_as_tab_delimited(spark, raw_dir):
    expected = text_math.parse_delivery(tables.FILES)
    for df, rows in zip(delivery.read_files(spark, raw_dir), expected, strict=True):
        assert collect_sorted_rows(df) == sort_rows(rows)


@pytest.mark.parametrize(
    ("quoted", "texts"),
    [
        (False, ['"a', '"unclosed', "plain", 'say "hi"']),
        (True, ["a\tb", "unclosed", "plain", 'say "hi"']),
    ],
)
def test_quoting_is_optional_and_never_spans_lines(spark, tmp_path, quoted, texts):
    raw_dir = tables.write_delivery(
        tmp_path, {delivery.QUERIES.file_name: QUOTED_LINES}
    )
    queries = delivery.read_file(spark, raw_dir, delivery.QUERIES, quoted)
    assert collect_sorted_rows(queries) == list(zip("1234", texts))


def test_read_quoted_tsv_reads_all_three_files(spark, odd_dir):
    df = read_quoted_tsv(spark, odd_dir)
    row_counts = map(len, text_math.parse_delivery(tables.FILES))
    assert dict(df.groupBy("file_name").count().collect()) == dict(
        zip(tables.FILES, row_counts)
    )
    assert (tables.EDGE_CASE_TEXTS[-1],) in collect_sorted_rows(df, "passage")


def test_read_lines_and_unpack_round_trip(spark, raw_dir, tmp_path):
    lines = delivery.read_lines(spark, raw_dir)
    copy_dir = str(tmp_path / "copy")
    delivery.unpack(lines, copy_dir)
    expected = [
        (name, line) for name, file_lines in tables.FILES.items() for line in file_lines
    ]
    assert collect_sorted_rows(
        delivery.read_lines(spark, copy_dir), "file_name", "line"
    ) == sort_rows(expected)


def test_validation_quarantines_malformed_lines_unchanged_and_counts_them(
    spark, tmp_path
):
    # Synthetic input; most lines are intentionally malformed.
    files = {
        "queries.train.tsv": ["1\tsound", "2\t", " \t", ""],
        "qrels.train.tsv": ["1\t0\t1\t", "1\t0\t\t1", "1\t0\t1\t1.0", "1 0 1 1"],
        "collection.tsv": ['1\t"a\tb"'],
    }
    lines = delivery.read_lines(spark, tables.write_delivery(tmp_path / "raw", files))
    validate(lines, str(tmp_path))
    assert dict(
        spark.read.parquet(f"{tmp_path}/quarantine").select("line", "fault").collect()
    ) == {
        " \t": "blank",
        "": "blank",
        "1\t0\t\t1": "missing_key",
        "1\t0\t1\t1.0": "bad_relevance",
        "1 0 1 1": "too_few_fields",
        '1\t"a\tb"': "too_many_fields",
    }
    counts = read_csv_report(tmp_path / "fault_counts")
    assert len(counts) == 5
    assert {
        "file_name": "queries.train.tsv",
        "fault": "blank",
        "line_count": "2",
    } in counts
