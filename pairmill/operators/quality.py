"""Data quality metrics for the raw inputs and the pair dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    trim,
    try_divide,
    unhex,
    when,
)

from pairmill.functions.numbers import is_binary_label, sum_if
from pairmill.functions.text import SEPARATOR_TERM, has_term
from pairmill.operators.joins import lookup_join, sample_for_skew
from pairmill.operators.pairs import (
    PAIR_KEY,
    distinct_keys,
    all_not_null,
    is_relevant,
    is_trainable,
    filter_first_queries,
)


def profile_key_quality(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return a single-row summary of null keys, null values, and duplicate and conflicting keys.

    A key is conflicting if it has multiple distinct non-null values. Strings are compared by their
    SHA-256 digest to avoid shuffling the full text.
    """
    is_string = dict(df.dtypes)[value_col] == "string"
    digest = unhex(sha2(value_col, 256)) if is_string else col(value_col)
    key_stats = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        count_if(~all_not_null(value_col)).alias("null_values"),
        (F.min(digest) != F.max(digest)).alias("conflicts"),
    )
    has_key = all_not_null(*keys)
    return key_stats.agg(
        sum_if(lit(True), "rows").alias("row_count"),
        sum_if(~has_key, "rows").alias("null_key_rows"),
        sum_if(lit(True), "null_values").alias("null_value_rows"),
        count_if(has_key).alias("distinct_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        count_if(has_key & col("conflicts")).alias("conflicting_keys"),
    )


def _select_outcome_keys(qrels: DataFrame) -> DataFrame:
    """Select the keys that determine a judgement's outcome.

    Both keys are set to null if either is null, and `docid` is kept only for relevant judgements.
    """
    has_key = all_not_null(*PAIR_KEY)
    return qrels.select(
        when(has_key, col("qid")).alias("qid"),
        when(has_key & is_relevant(), col("docid")).alias("docid"),
    )


def count_judgement_outcomes(
    qrels: DataFrame, queries: DataFrame, passages: DataFrame
) -> DataFrame:
    """Count the judgements that become positive pairs and those dropped at each preceding step.

    Only relevant judgements are shuffled per pair. The rest are aggregated to one count per query.
    """

    def flag_known_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
        known_keys = distinct_keys(lookup_df, key).withColumn("known", lit(True))
        sample = _select_outcome_keys(sample_for_skew(qrels))
        return lookup_join(df, known_keys, key, "left", sample, merge_tasks=False)

    is_known = all_not_null("known")
    drop_reason = (
        when(~all_not_null("qid"), "null_key")
        .when(~is_known, "unknown_query")
        .when(~all_not_null("docid"), "not_relevant")
    )
    pairs = (
        _select_outcome_keys(qrels).groupBy(*PAIR_KEY).agg(F.count("*").alias("rows"))
    )
    pairs = flag_known_keys(pairs, queries, "qid").select(
        "docid", "rows", drop_reason.alias("loss")
    )
    pairs = flag_known_keys(pairs, passages, "docid")

    is_retained = ~all_not_null("loss")
    outcomes = {
        "null_key": sum_if(col("loss") == "null_key", "rows"),
        "unknown_query": sum_if(col("loss") == "unknown_query", "rows"),
        "not_relevant": sum_if(col("loss") == "not_relevant", "rows"),
        "unknown_passage": sum_if(is_retained & ~is_known, "rows"),
        "positive": count_if(is_retained & is_known),
        "repeated": sum_if(is_retained & is_known, col("rows") - 1),
    }
    totals = pairs.agg(*(count.alias(name) for name, count in outcomes.items()))
    return totals.unpivot([], list(outcomes), "outcome", "row_count")


def label_summary(pairs: DataFrame) -> DataFrame:
    """Return the pair count, `share` and distinct query and passage counts per label.

    Null labels form their own group.
    """
    total_pairs = pairs.agg(F.count("*")).scalar()
    return (
        pairs.groupBy("label")
        .agg(
            F.count("*").alias("pair_count"),
            count_distinct("qid").alias("query_count"),
            count_distinct("docid").alias("passage_count"),
        )
        .withColumn("share", col("pair_count") / total_pairs)
    )


def negative_reuse(pairs: DataFrame) -> DataFrame:
    """Return the pair counts and share of all negatives for each passage used as a negative."""
    is_negative = col("label") == 0
    total_negatives = pairs.filter(is_negative).agg(F.count("*")).scalar()
    return (
        pairs.filter(is_binary_label("label"))
        .groupBy("docid")
        .agg(
            count_if(is_negative).alias("negative_pairs"),
            count_if(~is_negative).alias("positive_pairs"),
        )
        .filter(col("negative_pairs") > 0)
        .withColumn("negative_share", col("negative_pairs") / total_negatives)
    )


def split_leakage(pairs: DataFrame, splits: Mapping[str, Column]) -> DataFrame:
    """Count the test pairs whose query or passage also appears in the training set.

    `splits` maps split names to predicates that select training rows. Returns one row per split
    (`split_by`) and `key`, with the `test_pairs` and `seen_in_train` counts and the leaked `share`.
    """
    unpivoted_keys = pairs.withColumns(splits).unpivot(
        list(splits), list(PAIR_KEY), "key", "value"
    )
    value_counts = unpivoted_keys.groupBy("key", "value").agg(
        F.count("*").alias("pairs"), *(count_if(name).alias(name) for name in splits)
    )

    def summarise_leakage(split_name: str) -> Column:
        test_count = col("pairs") - col(split_name)
        return struct(
            lit(split_name).alias("split_by"),
            F.sum(test_count).alias("test_pairs"),
            sum_if(col(split_name) > 0, test_count).alias("seen_in_train"),
        )

    return (
        value_counts.groupBy("key")
        .agg(array(*map(summarise_leakage, splits)).alias("splits"))
        .select("key", inline("splits"))
        .withColumn("share", try_divide("seen_in_train", "test_pairs"))
    )


def with_text_state(pairs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add `state`: "usable", or the first reason the text is unusable for classification."""
    state = (
        when(has_term("text", [*stop_words, SEPARATOR_TERM]), "usable")
        .when(has_term("text", stop_words), "only_separator")
        .when(has_term("text", []), "only_stop_words")
        .when(trim("text") != "", "no_tokens")
        .when(all_not_null("text"), "empty")
        .otherwise("null_text")
    )
    return pairs.withColumn("state", state)


def subset_sizes(pairs: DataFrame, query_limits: Sequence[int]) -> DataFrame:
    """Count queries, pairs and examples in the first `max_queries` qids, for each query limit.

    The subsets are nested, so only the largest is selected and aggregated per query.
    """
    label = when(is_trainable(), col("label")).alias("label")
    query_stats = (
        filter_first_queries(pairs.select("qid", label), max(query_limits))
        .groupBy("qid", "place")
        .agg(
            F.count("*").alias("pair_count"),
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )

    def summarise_subset(limit: int) -> Column:
        in_subset = col("place") <= limit
        return struct(
            lit(limit).alias("max_queries"),
            count_if(in_subset).alias("query_count"),
            F.max(when(in_subset, col("qid"))).alias("last_qid"),
            *(
                sum_if(in_subset, name).alias(name)
                for name in ("pair_count", "positives", "negatives")
            ),
        )

    subsets = query_stats.agg(
        array(*map(summarise_subset, query_limits)).alias("subsets")
    )
    return subsets.select(inline("subsets"))
