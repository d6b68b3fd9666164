"""Helpers for creating small DataFrames and for collecting and comparing results."""

import csv
import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from pairmill.sources.tables import create_small_dataframe
from tests.support.tables import COLUMNS


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return [_sort_key(item) for item in value]
    return [value is not None, round(value, 6) if isinstance(value, float) else value]


def sort_rows(rows):
    """Return rows as a sorted list of tuples, with nulls first."""
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(df.select(*columns or ["*"]).collect())


def _count_exchange_rows(node):
    if node.nodeName().endswith("QueryStage"):
        return _count_exchange_rows(node.plan())
    children = node.children()
    is_shuffle = node.nodeName() == "Exchange"
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
    )
    return rows_written + sum(
        _count_exchange_rows(children.apply(n)) for n in range(children.size())
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and count the rows written by all shuffles in its plan."""
    df.collect()
    return _count_exchange_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def up_to_rounding(value):
    """Wrap floats in `pytest.approx` to tolerate rounding error; return other values unchanged."""
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns and rows match the SQL result, ignoring row order and rounding error."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    rows = collect_sorted_rows(df)
    assert len(rows) == expected.num_rows
    for row, expected_row in zip(
        rows, sort_rows(record.values() for record in expected.to_pylist())
    ):
        assert list(map(type, row)) == list(map(type, expected_row))
        assert row == expected_row or row == tuple(map(up_to_rounding, expected_row))


def assert_binomial(count, trials, probability):
    """Assert that `count` is within five standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def read_csv_report(report_dir):
    """Read the rows of a report, which must consist of exactly one CSV file."""
    (path,) = Path(report_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))
