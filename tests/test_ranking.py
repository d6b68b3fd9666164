"""Tests for ranking the first N keys in byte order across sorted range partitions."""

import pytest

from pairmill.execution import session_setting
from pairmill.operators.ranking import first_keys
from tests.support.results import collect_sorted_rows

NUM_KEYS = 59_000


@pytest.mark.parametrize("count", [0, 11, 50_001, 10 * NUM_KEYS, None])
def test_first_keys_are_distinct_and_in_byte_order(spark, count):
    df = spark.range(2 * NUM_KEYS).selectExpr(
        f"nullif(string(id % {NUM_KEYS}), '0') AS key"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        ranked_df = first_keys(df, "key", count)
    expected = enumerate(sorted(map(str, range(1, NUM_KEYS)))[:count], start=1)
    assert collect_sorted_rows(ranked_df, "place", "key") == list(expected)
    assert ranked_df.dtypes == [("key", "string"), ("place", "bigint")]
