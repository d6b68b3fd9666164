"""The labelled pair dataset: judged positives, sampled negatives and their texts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators import negatives
from pairmill.operators.joins import lookup_join, sample_for_skew
from pairmill.operators.pairs import (
    PAIR_KEY,
    attach_texts,
    all_not_null,
    judged_pairs,
    filter_known_keys,
)
from pairmill.operators.ranking import first_keys
from pairmill.workspace import stage


@dataclass(frozen=True)
class PairSettings:
    """Settings for building a pair dataset.

    Attributes:
        max_queries: The maximum number of queries to use, in key order. None uses all.
        negatives_per_query: The number of negatives to sample for each query with a positive.
        pool_fraction: The fraction of judged passages eligible as negatives. A classifier can
            inflate its score by memorizing a small pool; 1 avoids this bias.
        avoid_positives: Sample only from passages that are not relevant to the query. Otherwise,
            sampled passages that are relevant are discarded.
        require_texts: Ignore queries and passages with null text, and their judgements.
        number_queries: Add a `place` column with the 1-based rank of the query in key order.
        seed: The random seed for pool selection and negative sampling.
    """

    max_queries: int | None = None
    negatives_per_query: int = 1
    pool_fraction: float = negatives.POOL_FRACTION
    avoid_positives: bool = False
    require_texts: bool = False
    number_queries: bool = False
    seed: int = DEFAULT_SEED


def build_pairs(
    queries: DataFrame,
    qrels: DataFrame,
    passages: DataFrame,
    settings: PairSettings = PairSettings(),
) -> DataFrame:
    """Build one row per pair, with label 1 if judged relevant and 0 if sampled as a negative.

    Pairs are selected using only their keys, and texts are joined once at the end. That join drops
    pairs whose passage is not in the collection.
    """
    if settings.require_texts:
        queries = queries.filter(all_not_null("query"))
        passages = passages.filter(all_not_null("passage"))
    selected_queries = queries
    if settings.max_queries is not None or settings.number_queries:
        selected_queries = first_keys(queries, "qid", settings.max_queries)

    judged = filter_known_keys(
        judged_pairs(qrels), selected_queries, "qid", sample_for_skew(qrels)
    )
    if settings.require_texts:
        judged = filter_known_keys(judged, passages, "docid", sample_for_skew(qrels))
    judged = stage(judged.select(*PAIR_KEY, "label"), "judged-pairs")

    positives = judged.filter(col("label") == 1)
    sampled_negatives = _sample_negatives(judged, positives, settings).select(
        *PAIR_KEY, lit(0).alias("label")
    )
    pairs = positives.unionByName(sampled_negatives)
    if settings.number_queries:
        pairs = lookup_join(
            pairs, selected_queries, "qid", key_sample=sample_for_skew(positives)
        )
    return attach_texts(stage(pairs, "chosen-pairs"), queries, passages)


def _sample_negatives(
    judged: DataFrame, positives: DataFrame, settings: PairSettings
) -> DataFrame:
    per_query = settings.negatives_per_query
    seed = settings.seed
    pool = negatives.build_pool(
        judged, settings.pool_fraction, seed, at_least=per_query
    )
    if settings.avoid_positives:
        return negatives.sample_excluding_positives(positives, pool, per_query, seed)
    return negatives.sample_candidates(positives, pool, per_query, seed).filter("kept")
