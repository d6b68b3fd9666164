"""Score log diagnostics: error analysis and ranking results for each model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    lit,
    log2,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pairmill.functions.numbers import (
    array_literal,
    is_binary_label,
    is_finite,
    margin,
    safe_divide,
    sum_if,
)
from pairmill.operators.metrics import is_classified
from pairmill.operators.pairs import PAIR_KEY, attach_texts, get_texts_for_keys
from pairmill.operators.ranking import top_per_group
from pairmill.workspace import stage

MISSING_PASSAGE_BIN = -1


def accuracy_by_length(
    scored: DataFrame,
    passages: DataFrame,
    bin_width: int = 100,
    last_bin_start: int = 1000,
) -> DataFrame:
    """Compute `accuracy` and the mean class-1 score per model and passage length bin.

    `length_from` is the bin's lower bound. The last bin is open-ended, and `MISSING_PASSAGE_BIN`
    holds rows without passage text. Scores are pre-aggregated per passage to avoid join skew.
    """
    finite_score = when(is_finite("raw_1"), col("raw_1"))
    passage_stats = (
        scored.filter(is_classified())
        .groupBy("model", "docid")
        .agg(
            F.count("*").alias("rows"),
            count_if(col("label") == col("prediction")).alias("right"),
            F.sum(finite_score).alias("score_sum"),
            F.count(finite_score).alias("scores"),
        )
    )
    lengths = get_texts_for_keys(scored, passages, "docid", "passage").select(
        "docid", F.length("passage").alias("length")
    )
    length = col("length")
    bin_start = when(length >= last_bin_start, last_bin_start).otherwise(
        length - length % bin_width
    )
    return (
        passage_stats.join(lengths, "docid", "left")
        .groupBy(
            "model", coalesce(bin_start, lit(MISSING_PASSAGE_BIN)).alias("length_from")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("right") / F.sum("rows")).alias("accuracy"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_raw_1"),
        )
    )


def most_confident_mistakes(
    scored: DataFrame, queries: DataFrame, passages: DataFrame, count: int = 50
) -> DataFrame:
    """Return the top `count` misclassified pairs by `confidence` per model and true label.

    Texts are joined only for the selected pairs, and are null where missing.
    """
    is_misclassified = is_classified() & (col("label") != col("prediction"))
    errors = (
        scored.filter(is_misclassified & is_finite("raw_0") & is_finite("raw_1"))
        .groupBy("model", "label", *PAIR_KEY)
        .agg(F.max(F.abs(margin())).alias("confidence"))
    )
    top_errors = top_per_group(
        errors, ["model", "label"], [desc("confidence"), *PAIR_KEY], count
    )
    return attach_texts(stage(top_errors, "mistakes"), queries, passages, "left")


def error_comparison(scored: DataFrame) -> DataFrame:
    """Compare the errors of every two models on the pairs both scored, with McNemar's statistic.

    Uses the latest row per model and pair, breaking ties by higher label, then higher prediction.
    Pairs are first counted by outcome pattern, so the pairwise comparison runs on only a few rows.
    """
    latest = F.max(struct("scored_at", "label", "prediction"))
    pattern_counts = (
        scored.filter(is_classified())
        .groupBy(*PAIR_KEY, "model")
        .agg((latest["label"] == latest["prediction"]).alias("is_right"))
        .groupBy(*PAIR_KEY)
        .agg(sort_array(collect_list(struct("model", "is_right"))).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    a_correct = col("a.is_right")
    b_correct = col("b.is_right")
    conditions = {
        "shared_pairs": lit(True),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return (
        pattern_counts.withColumn("a", explode("verdicts"))
        .withColumn("b", explode("verdicts"))
        .filter(col("a.model") < col("b.model"))
        .groupBy(col("a.model").alias("model_a"), col("b.model").alias("model_b"))
        .agg(
            *(
                sum_if(condition, "count").alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("accuracy_gap", (only_a - only_b) / col("shared_pairs"))
        .withColumn("chi_square", safe_divide((only_a - only_b) ** 2, only_a + only_b))
    )


def get_top_passages(scored: DataFrame, count: int = 3) -> DataFrame:
    """Return the top `count` passages by `margin` per model and query, ranked from 1 in `place`.

    Pairs scored more than once are deduplicated, keeping the highest margin.
    """
    margins = (
        scored.filter(is_finite("raw_0") & is_finite("raw_1"))
        .groupBy("model", *PAIR_KEY)
        .agg(F.max(margin()).alias("margin"))
    )
    return top_per_group(margins, ["model", "qid"], [desc("margin"), "docid"], count)


def compute_ranking_metrics(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute each model's mean `mrr`, `recall` and `ndcg` over its top `k` passages per query.

    Passages are ranked as in `get_top_passages`, and are relevant if any of their rows has label 1.
    Only queries with a relevant passage are included; `query_count` reports how many there are.
    """
    group_keys = ["model", "qid"]
    valid_scores = scored.filter(
        is_binary_label("label") & is_finite("raw_0") & is_finite("raw_1")
    )
    pairs = valid_scores.groupBy(*group_keys, "docid").agg(
        F.max(margin()).alias("margin"), bool_or(col("label") == 1).alias("is_relevant")
    )
    relevant_counts = (
        pairs.filter("is_relevant")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("relevant"))
    )
    hit_stats = (
        top_per_group(pairs, group_keys, [desc("margin"), "docid"], k)
        .filter("is_relevant")
        .groupBy(*group_keys)
        .agg(
            F.min("place").alias("first_place"),
            F.count("*").alias("hits"),
            F.sum(1 / log2(col("place") + 1)).alias("gain"),
        )
    )
    ideal_dcg = array_literal(np.cumsum(1 / np.log2(np.arange(k) + 2)), "double")
    query_metrics = {
        "mrr": 1 / col("first_place"),
        "recall": col("hits") / col("relevant"),
        "ndcg": col("gain") / ideal_dcg[least("relevant", lit(k)) - 1],
    }
    mean_exprs = (
        avg(zeroifnull(metric)).alias(name) for name, metric in query_metrics.items()
    )
    return (
        relevant_counts.join(hit_stats, group_keys, "left")
        .groupBy("model")
        .agg(F.count("*").alias("query_count"), *mean_exprs)
    )
