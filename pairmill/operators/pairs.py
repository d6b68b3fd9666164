"""Build (query, passage) pairs with their texts from raw queries, judgements and passages.

Any input may contain duplicate or null keys. Keys are strings and are compared exactly, so "17",
"017" and "17 " are three distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from pairmill.functions.numbers import is_binary_label
from pairmill.functions.text import build_pair_text
from pairmill.operators.joins import prefilter_if_large, lookup_join, sample_for_skew
from pairmill.operators.ranking import first_keys
from pairmill.workspace import cached

PAIR_KEY = ("qid", "docid")


def deduplicate_texts(
    df: DataFrame, key: str, text_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per non-null key with its minimum text in byte order and any `extra_aggs`.

    Using the minimum makes the result independent of row order. The text is null only if all texts
    for the key are null.
    """
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(text_col).alias(text_col), *extra_aggs)
    )


def get_texts_for_keys(
    keys_df: DataFrame, texts: DataFrame, key: str, text_col: str
) -> DataFrame:
    """Return one text per key in both `texts` and `keys_df`, shuffling each text at most once."""
    deduplicated_texts = deduplicate_texts(
        prefilter_if_large(texts, keys_df, key), key, text_col
    )
    return deduplicated_texts.join(distinct_keys(keys_df, key), key, "left_semi")


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct key combinations, excluding any that contain a null."""
    return df.select(*keys).filter(all_not_null(*keys)).distinct()


def all_not_null(first_col: str, *other_cols: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike `dropna`, it supports pushdown."""
    is_not_null = col(first_col).isNotNull()
    return is_not_null & all_not_null(*other_cols) if other_cols else is_not_null


def filter_known_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, key_sample: DataFrame | None = None
) -> DataFrame:
    """Return rows of `df` whose `key` exists in `lookup_df`, which may contain duplicate keys."""
    return lookup_join(df, distinct_keys(lookup_df, key), key, "left_semi", key_sample)


def is_relevant() -> Column:
    """Return a predicate for judgements with a positive grade. Null grades are not relevant."""
    return col("relevance").isNotNull() & (col("relevance") > 0)


def relevant_pairs(qrels: DataFrame) -> DataFrame:
    """Return the distinct pairs with at least one relevant judgement."""
    return distinct_keys(qrels.filter(is_relevant()), *PAIR_KEY)


def judged_pairs(qrels: DataFrame) -> DataFrame:
    """Return one row per judged pair with its max `relevance`, `judgements` count and `label`."""
    return (
        qrels.filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(F.max("relevance").alias("relevance"), count("*").alias("judgements"))
        .withColumn("label", is_relevant().cast("int"))
    )


def judged_passages(qrels: DataFrame, queries: DataFrame) -> DataFrame:
    """Return the distinct docids judged for a query in `queries`, regardless of grade."""
    return distinct_keys(
        filter_known_keys(qrels.select(*PAIR_KEY), queries, "qid"), "docid"
    )


def _min_text_per_key(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    (text_col,) = set(texts.columns) - set(keys)
    return texts.groupBy(*keys).agg(F.min(text_col).alias(text_col))


def attach_texts(
    pairs: DataFrame,
    queries: DataFrame,
    passages: DataFrame,
    how: str = "inner",
    key_sample: DataFrame | None = None,
) -> DataFrame:
    """Add each pair's `query`, `passage` and classifier `text`.

    An inner join drops pairs with an unmatched key, and a left join keeps them with null texts.
    Passages are joined last to avoid shuffling pairs with the long passage text attached.
    """
    key_sample = sample_for_skew(pairs) if key_sample is None else key_sample
    enriched_pairs = pairs
    with cached(key_sample.select(*PAIR_KEY)) as sample:
        for texts, key, text_col in (
            (queries, "qid", "query"),
            (passages, "docid", "passage"),
        ):
            lookup_df = prefilter_if_large(
                texts.filter(all_not_null(key)).select(key, text_col), pairs, key
            )
            enriched_pairs = lookup_join(
                enriched_pairs, lookup_df, key, how, sample, _min_text_per_key
            )
    pair_text = build_pair_text("query", "passage").alias("text")
    return enriched_pairs.select(*pairs.columns, "query", "passage", pair_text)


def filter_first_queries(df: DataFrame, max_queries: int) -> DataFrame:
    """Filter to the first `max_queries` qids in byte order, adding their 1-based rank as `place`."""
    return lookup_join(df, first_keys(df, "qid", max_queries), "qid")


def example_id() -> Column:
    """Return a 64-bit hash of the pair key as an ID that is stable across runs."""
    return xxhash64(*PAIR_KEY)


def with_example_id(pairs: DataFrame) -> DataFrame:
    """Add each pair's `example_id`."""
    return pairs.withColumn("example_id", example_id())


def is_labelled_text() -> Column:
    """Return a predicate for pairs with the non-null text and label that an example requires."""
    return all_not_null("text", "label")


def is_trainable() -> Column:
    """Return a predicate for pairs with non-null text and a valid binary label."""
    return all_not_null("text") & is_binary_label("label")
