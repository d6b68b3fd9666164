"""Tests that lookup joins match regular joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, spark_partition_id, struct

from pairmill.execution import (
    SHUFFLE_PARTITIONS,
    estimate_size_bytes,
    get_parallelism,
    session_setting,
)
from pairmill.operators.joins import fits_broadcast, find_hot_keys, lookup_join
from pairmill.operators.key_filter import prefilter
from pairmill.workspace import stage
from tests.support.results import collect_sorted_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and a sixth have a null key."""
    return spark.range(0, NUM_ROWS, 1, 16).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 <> 1 THEN id % 2000 END AS key",
        "if(id % 3 = 0, 0, id) AS payload",
    )


@pytest.fixture
def table(spark):
    return spark.range(1_500).selectExpr("id AS key", "id * 2 AS value")


def test_only_frequent_keys_are_hot(spark, skewed):
    assert collect_sorted_rows(find_hot_keys(skewed, ["key"]), "key") == [(None,), (7,)]
    assert find_hot_keys(spark.range(NUM_ROWS), ["id"]) is None


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(skewed, table, how):
    assert collect_sorted_rows(
        lookup_join(skewed, table, "key", how)
    ) == collect_sorted_rows(skewed.join(table, "key", how))


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_is_distributed_across_partitions(spark, skewed, table):
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, SHUFFLE_PARTITIONS, 32),
    ):
        joined = lookup_join(skewed, table, "key", "left")
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(count("*"), F.max("value"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < NUM_ROWS / 6


@pytest.mark.usefixtures("no_broadcast")
def test_lookup_join_can_disable_partition_coalescing(spark, skewed, table):
    joined = lookup_join(skewed, table, "key", "left", merge_tasks=False)
    assert joined.rdd.getNumPartitions() == get_parallelism(spark)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(table, "key", "left")
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = prefilter(spark.range(1_000_000), spark.range(0, 1_000_000, 5), "id")
    true_positives, false_positives = filtered.agg(
        *(count_if(cond) for cond in (filtered.id % 5 == 0, filtered.id % 5 > 0))
    ).first()
    assert true_positives == 200_000 and false_positives < 2_000


def test_small_file_of_long_texts_is_not_broadcast(spark, skewed, table, capsys):
    texts = stage(
        table.selectExpr("key", "repeat('same words ', 2000) AS text"), "texts"
    )
    assert estimate_size_bytes(texts) < 1_000_000
    assert fits_broadcast(table) and not fits_broadcast(texts)
    assert not fits_broadcast(texts.select(struct(array("text"))))

    lookup_join(skewed, texts, "key").explain()
    assert "SortMergeJoin" in capsys.readouterr().out
