"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from pairmill.execution import (
    SPLITS_PER_TASK,
    coalesce_for_aggregation,
    get_parallelism,
    session_setting,
)
from pairmill.operators.roc import choose_num_ranges
from pairmill.queries import (
    evaluation,
    features,
    models,
    pairs,
    quality,
    sampling,
    terms,
)
from pairmill.sources.delivery import QRELS, faulty_lines, parse_lines
from pairmill.sources.tables import read_table
from pairmill.workspace import cached, stage


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        terms.remove_stop_words,
        features.hashed_term_counts,
        features.tfidf_fit_on_train,
        sampling.split_by_query,
        sampling.assign_folds,
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "times"),
    [
        (terms.remove_stop_words, 1),
        (terms.top_terms_by_label, 1),
        (quality.empty_text_report, 0),
    ],
)
def test_avoids_redundant_tokenization(plan_of, query, times):
    assert plan_of(query).count("regexp_extract_all") == times


@pytest.mark.parametrize(
    "step", [faulty_lines, lambda lines: parse_lines(lines, QRELS).dropna()]
)
def test_lines_are_split_once(plan_of, step):
    assert (
        plan_of(lambda *args: step(read_table(*args, "tsv_lines"))).count("split(") == 1
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "query", [pairs.draw_negatives, pairs.draw_several_negatives, evaluation.roc_curve]
)
def test_avoids_cross_joins_and_single_partition_shuffles(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(query)
    )


@pytest.mark.parametrize("copies", [1, 100])
def test_vectors_stay_in_jvm_regardless_of_input_size(
    spark, odd_dir, tmp_path, plan_of, copies
):
    noisy_values_sql = "transform(features.values, value -> value + rand())"
    noisy_features = col("features").withField("values", expr(noisy_values_sql))
    for name in ("train_features", "test_features"):
        examples_df = read_table(spark, odd_dir, name).select(
            "*", explode(lit([0] * copies))
        )
        examples_df.withColumn("features", noisy_features).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    plan = plan_of(lambda *_: models.score_naive_bayes(spark, str(tmp_path)))
    assert not re.search("python|json", plan, re.IGNORECASE)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("query", [pairs.assemble_judged_pairs, pairs.needed_passages])
def test_passages_are_filtered_at_scan_and_shuffled_once(plan_of, monkeypatch, query):
    monkeypatch.setattr("pairmill.operators.joins._SAMPLE_FRACTION", 1.0)
    plan = plan_of(query)
    assert ("_piece" in plan) == (query is pairs.assemble_judged_pairs)
    (passage_attr,) = re.findall(
        r"partial_min\(passage#.*\n.*\nResults.*(min#\d+)", plan
    )
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    assert (
        sum(
            passage_attr in columns or "passage#" in columns
            for columns in shuffle_inputs
        )
        == 1
    )
    assert re.search(r"xxhash64\(docid.*_bits", plan)


def test_coalesced_and_range_partition_counts_scale_with_input(spark):
    staged_df = stage(spark.range(100_000).selectExpr("xxhash64(id) AS noise"), "noise")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 2_000), cached(
        staged_df
    ) as df:
        num_splits = staged_df.rdd.getNumPartitions()
        assert num_splits > 10 * get_parallelism(spark)
        assert (
            coalesce_for_aggregation(df).rdd.getNumPartitions()
            > 0.9 * num_splits / SPLITS_PER_TASK
        )
        assert choose_num_ranges(df.filter("noise > 0")) > 0.9 * num_splits


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of(evaluation.top_passages_per_query)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThan(relevance,0)" in plan_of(pairs.positive_pairs)
    assert "ReadSchema: struct<example_id:bigint,label:int>" in plan_of(
        sampling.sample_fraction
    )


def test_label_filter_uses_partition_pruning(plan_of):
    plan = plan_of(lambda *args: pairs.store_pairs_by_label(*args).filter("label = 1"))
    assert re.search(r"PartitionFilters: .*\(label#\d+ = 1\)", plan)
