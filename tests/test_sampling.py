"""Tests that splits, folds and samples are unbiased and reproducible."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from pairmill.execution import session_setting
from pairmill.operators import sampling
from pairmill.queries import pairs as pair_queries
from pairmill.queries import sampling as queries
from tests.support import tables
from tests.support.results import assert_binomial, sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.split_by_row,
        queries.split_by_query,
        queries.assign_folds,
        queries.sample_fraction,
        pair_queries.draw_negatives,
        pair_queries.build_complete_pairs,
    ],
)
def test_sampling_ignores_row_order_partitioning_and_join_strategy(
    spark, odd_dir, shuffled_dir, query
):
    expected = collect_sorted_rows(query(spark, odd_dir))
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", 3),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        assert collect_sorted_rows(query(spark, shuffled_dir)) == expected


def test_splits_samples_and_folds_are_unbiased_and_independent(spark):
    df = sampling.with_fold(sampling.with_split(spark.range(60_000), ["id"]), ["id"])
    counts_df = df.groupBy(
        "split", "fold", sampling.in_sample(["id"], 0.5), col("id") % 2
    ).count()
    counts = counts_df.collect()
    assert len(counts) == 2 * 3 * 2 * 2
    for split, *_, count in counts:
        assert_binomial(count, 60_000, {"train": 0.8, "test": 0.2}[split] / 3 / 2 / 2)


def test_different_seeds_produce_independent_splits(spark):
    in_both = sampling.in_train(["id"], 0.5, seed=1) & sampling.in_train(
        ["id"], 0.5, seed=2
    )
    assert_binomial(spark.range(10_000).filter(in_both).count(), 10_000, 0.25)


@pytest.mark.usefixtures("spark")
def test_rejects_train_ratio_above_one():
    with pytest.raises(ValueError, match="from 0 to 1"):
        sampling.in_train(["id"], train_ratio=80)


@pytest.mark.parametrize(
    ("query", "most_sides"), [(queries.split_by_row, 2), (queries.split_by_query, 1)]
)
def test_query_spans_train_and_test_only_when_split_by_row(
    spark, odd_dir, query, most_sides
):
    rows = collect_sorted_rows(query(spark, odd_dir))
    splits_per_query = Counter(
        qid for qid, _ in {(qid, split) for qid, _, _, split in rows}
    )
    assert [row[:2] for row in rows] == sorted(tables.LABELLED_TEXTS)
    assert max(splits_per_query.values()) == most_sides


def test_leakage_report_counts_test_pairs_with_key_in_train_set(spark, odd_dir):
    expected = []
    for strategy, query in {
        "row": queries.split_by_row,
        "query": queries.split_by_query,
    }.items():
        rows = query(spark, odd_dir).collect()
        for key in ("qid", "docid"):
            train_keys = {row[key] for row in rows if row.split == "train"}
            leaked = [row[key] in train_keys for row in rows if row.split == "test"]
            expected.append(
                (strategy, key, len(leaked), sum(leaked), sum(leaked) / len(leaked))
            )
    assert collect_sorted_rows(
        queries.split_leakage_report(spark, odd_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize("size", [0, 1, 999, 1_000, 1_001])
def test_fixed_size_sample_returns_exact_row_count(spark, size):
    sample = collect_sorted_rows(
        sampling.fixed_size_sample(spark.range(1_000), ["id"], size)
    )
    assert len(set(sample)) == len(sample) == min(size, 1_000)


def test_fixed_size_sample_is_uniform_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_sorted_rows(
            sampling.fixed_size_sample(
                spark.range(0, 50_000, 1, partitions), ["id"], 5_000
            )
        )
        for partitions in (1, 7)
    )
    assert single_partition_sample == multi_partition_sample
    for decile in range(10):
        assert_binomial(
            sum(key // 5_000 == decile for (key,) in single_partition_sample),
            5_000,
            0.1,
        )


def test_sampled_examples_are_unchanged(spark, odd_dir):
    expected = [
        (example_id, label, vector["indices"], vector["values"])
        for example_id, vector, label in tables.ROWS["train_features"]
    ]
    assert collect_sorted_rows(queries.sample_fixed_size(spark, odd_dir)) == sort_rows(
        expected
    )
