"""Negative sampling without a cross join of queries and candidates.

Candidates form an indexed pool. Each query samples pool positions by hashing its key, and an
equi-join maps those positions to passages, so the cost scales with the number of samples.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from pairmill.functions.draws import (
    DEFAULT_SEED,
    chance,
    sample_distinct_integers,
    draw,
)
from pairmill.operators.joins import prefilter_if_large, lookup_join
from pairmill.operators.pairs import PAIR_KEY, distinct_keys
from pairmill.operators.ranking import index_keys
from pairmill.workspace import stage

POOL_FRACTION = 0.001

# Maximum number of pool positions stored in a single row for one query.
BLOCK_SIZE = 1 << 18


@dataclass(frozen=True)
class NegativePool:
    """Candidate negatives, each with a `docid` and a `position` in the range [0, `size`)."""

    passages: DataFrame
    size: int


def in_pool(fraction: float = POOL_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that samples a `docid` into the pool, regardless of its frequency."""
    return chance(fraction, seed, "pool", "docid")


def build_pool(
    judged_pairs: DataFrame,
    fraction: float = POOL_FRACTION,
    seed: int = DEFAULT_SEED,
    at_least: int = 1,
) -> NegativePool:
    """Sample a candidate pool from the docids in `judged_pairs`.

    The `at_least` passages with the lowest sampling hashes are always included. This only matters
    when the sample would otherwise be smaller, which is typical for small collections.
    """
    docids = distinct_keys(judged_pairs, "docid")
    pool = NegativePool(*index_keys(docids.filter(in_pool(fraction, seed)), "docid"))
    if pool.size >= at_least or fraction == 1:
        return pool
    return NegativePool(
        *index_keys(
            docids.orderBy(draw(seed, "pool", "docid")).limit(at_least), "docid"
        )
    )


def sample_candidates(
    positives: DataFrame,
    pool: NegativePool,
    per_query: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample passages for each query from the whole pool, without replacement.

    `positives` must be deduplicated. Returns `qid`, its `positives` count, the sampled `docid` and
    `kept`, which is false if the passage is a positive for that query. Rejected candidates are not
    resampled, so a query can end up with fewer than `per_query` negatives.
    """
    positions = sample_distinct_integers(
        per_query, lit(pool.size), seed, "negative", "qid"
    )
    samples = (
        positives.groupBy("qid")
        .agg(count("*").alias("positives"))
        .withColumn("position", explode(positions))
    )
    filtered_positives = prefilter_if_large(positives, pool.passages, "docid")
    positive_flags = filtered_positives.select(
        *PAIR_KEY, lit(True).alias("is_positive")
    )
    return (
        lookup_join(samples, pool.passages, "position")
        .join(positive_flags, list(PAIR_KEY), "left")
        .select("qid", "positives", "docid", col("is_positive").isNull().alias("kept"))
    )


def sample_excluding_positives(
    positives: DataFrame,
    pool: NegativePool,
    per_query: int = 1,
    seed: int = DEFAULT_SEED,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Sample passages for each query from the pool, excluding that query's positives.

    `positives` must be deduplicated. Returns `qid`, a 1-based `pick` and `docid`. Each query gets
    `per_query` distinct passages, or all available ones if there are fewer, even when most of the
    pool is relevant to it. Ranks are sampled among the available positions, then offset to skip
    the positions of the query's positives.
    """
    blocks = stage(
        _collect_positive_positions(positives, pool, block_size), "taken-positions"
    )
    ranks = _sample_available_ranks(blocks, pool.size, per_query, seed, block_size)

    # The pool position a rank would map to if its own block contained no positives.
    base_position = col("rank") + col("taken_before")
    skipped_positions = F.filter(
        "taken", lambda position, index: position - index <= base_position
    )
    positions = ranks.join(blocks, ["qid", "block"]).select(
        "qid", "pick", (base_position + F.size(skipped_positions)).alias("position")
    )
    # Sampling is uniform, so the join is not skewed even if the pool is too large to broadcast.
    return positions.join(pool.passages, "position").select("qid", "pick", "docid")


def _collect_positive_positions(
    positives: DataFrame, pool: NegativePool, block_size: int
) -> DataFrame:
    """Collect the sorted pool positions of positives, with one row per query and block.

    A query with no positives in the pool gets one empty block.
    """
    indexed_positives = lookup_join(
        positives.select(*PAIR_KEY), pool.passages, "docid", "left"
    )
    block = floor(coalesce("position", lit(0)) / block_size).alias("block")
    return indexed_positives.groupBy("qid", block).agg(
        sort_array(collect_list("position")).alias("taken")
    )


def _sample_available_ranks(
    blocks: DataFrame, pool_size: int, per_query: int, seed: int, block_size: int
) -> DataFrame:
    """Sample ranks among each query's available positions and assign each rank to a block.

    A rank maps to the query's last block that starts at or before it, falling back to the first.
    """
    query_window = Window.partitionBy("qid")
    ordered_window = query_window.orderBy("block")
    available_before = col("block") * block_size - col("taken_before")
    rank_ranges = (
        blocks.select("qid", "block", F.size("taken").alias("count"))
        .withColumn("taken_before", F.sum("count").over(ordered_window) - col("count"))
        .select(
            "qid",
            "block",
            "taken_before",
            (pool_size - F.sum("count").over(query_window)).alias("free"),
            when(row_number().over(ordered_window) > 1, available_before)
            .otherwise(0)
            .alias("first_rank"),
            coalesce(lead(available_before).over(ordered_window), lit(pool_size)).alias(
                "end_rank"
            ),
        )
    )
    ranks = sample_distinct_integers(per_query, col("free"), seed, "negative", "qid")
    return (
        rank_ranges.select("*", posexplode(ranks).alias("index", "rank"))
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .select(
            "qid", "block", "taken_before", "rank", (col("index") + 1).alias("pick")
        )
    )
