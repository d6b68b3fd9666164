"""Tests that each query with an SQL definition returns the same result as that SQL."""

import inspect

import pytest

from pairmill import queries
from tests.support.results import assert_matches_sql


def _iter_sql_definitions():
    for name, query in queries.get_queries_by_name().items():
        if sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None):
            yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_iter_sql_definitions()))


def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, shuffled_dir, query, sql):
    assert_matches_sql(query(spark, shuffled_dir), sql, shuffled_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
