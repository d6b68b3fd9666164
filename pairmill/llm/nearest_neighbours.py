"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Each vector is hashed to one bucket per table, and each query probes several buckets per table. Both
are shuffled by cell, a group of adjacent buckets, where candidates are scored exactly. Skewed cells
are split into blocks on both sides to bound the number of vectors a task holds.

The number of probes needed depends on the data, so it is tuned to reach the target recall on a
bounded sample of queries, whose ground truth is computed by brute force.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    hypot,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    transform,
    xxhash64,
)

from pairmill.llm import reranking
from pairmill.llm.arrays import to_list_array, slice_by_weight, get_parent_indices, runs
from pairmill.llm.corpus import deduplicate_by_key
from pairmill.llm.cross_polytope import CrossPolytopeTables
from pairmill.llm.reranking import HITS_SCHEMA, to_matrix
from pairmill.llm.tasks import (
    map_batches,
    repartition_across_cores,
    store,
    stored_result,
)

NUM_NEIGHBOURS = 20

_MIN_BITS = 4
_PROBES_PER_BATCH = 1 << 16

# A cell groups 2**_CELL_BITS adjacent buckets of one table.
_CELL_BITS = 4

_BLOCK_KEY = ["cell", "vectors_block", "queries_block"]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexSettings:
    """Parameters for building and probing the LSH index.

    Attributes:
        tables: The number of hash tables, each of which holds every vector.
        bucket_size: The target number of vectors per bucket, which determines the bucket count.
        recall: The fraction of the sampled queries' true neighbours that the probes must find.
        sample_size: The maximum number of queries searched by brute force to estimate recall.
        block_size: The approximate limit on vectors, and on queries, that a task holds at once.
        seed: The random seed for the rotations and the query sample.
    """

    tables: int = 8
    bucket_size: int = 256
    recall: float = 0.97
    sample_size: int = 200
    block_size: int = 16_384
    seed: int = 42


@dataclass(frozen=True)
class _LshIndex:
    """Inner product LSH tables for vectors with size up to `dimensions` and norm up to `radius`.

    An extra coordinate, which is 0 for queries, maps all vectors onto a sphere. Maximizing the
    inner product then amounts to minimizing the angle (Neyshabur and Srebro, 2015).
    """

    tables: CrossPolytopeTables
    dimensions: int
    radius: float

    def homes(self, vectors: pa.Array) -> np.ndarray:
        scaled = to_matrix(vectors, self.dimensions) / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self.tables.buckets(np.column_stack([scaled, extra_coordinate]))

    def probed(self, queries: pa.Array, probes: int) -> np.ndarray:
        matrix = to_matrix(queries, self.dimensions + 1)
        return self.tables.buckets(
            matrix / np.hypot.reduce(matrix, axis=1)[:, None], probes
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for non-zero vectors whose elements are all finite."""

    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    deduplicated = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long"), "embedding"), "vec_id"
    )
    return deduplicated.filter(
        forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    )


def _merge(hits: DataFrame, count: int) -> DataFrame:
    sorted_hits = hits.repartition("query_id").sortWithinPartitions("query_id")
    schema = "query_id long, rank int, vec_id long, score double"
    return map_batches(sorted_hits, partial(reranking.merge_hits, count=count), schema)


def _find_exact_neighbours(
    vectors: DataFrame, queries: pa.Table, dimensions: int, count: int
) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one scan over all vectors."""
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = to_matrix(queries["embedding"].combine_chunks(), dimensions)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (b["vec_id"].to_numpy(), to_matrix(b["embedding"], dimensions))
            for b in batches
        )
        hits = (
            h
            for block in blocks
            for h in reranking.compare(query_ids, query_matrix, *block, count)
        )
        yield reranking.pack_hits(reranking.best(hits, count))

    return _merge(map_batches(vectors, scan_batches, HITS_SCHEMA), count)


def _estimate_probe_count(
    index: _LshIndex,
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    settings: IndexSettings,
) -> int:
    """Return the fewest probes per table that reach the target recall on a query sample."""
    shuffled_queries = queries.orderBy(xxhash64(lit(settings.seed), "vec_id"))
    sample = shuffled_queries.limit(settings.sample_size).toArrow().sort_by("vec_id")
    ground_truth = _find_exact_neighbours(vectors, sample, index.dimensions, count)
    ground_truth = vectors.join(broadcast(ground_truth), "vec_id").toArrow()
    if not ground_truth.num_rows:
        return 1
    neighbour_buckets = index.homes(ground_truth["embedding"].combine_chunks())
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )

    for log2_probes in range(index.tables.bits + 1):
        probed = index.probed(sample["embedding"].combine_chunks(), 1 << log2_probes)
        is_hit = np.array(
            [
                (probed[i] == buckets).any(axis=0)
                for i, buckets in zip(query_indices, neighbour_buckets)
            ]
        )
        recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
        if recalls[-1] >= settings.recall:
            break
    probes = int(np.searchsorted(recalls, settings.recall)) + 1
    logger.info(
        "%d probes per table reach a recall of %.3f.", probes, recalls[probes - 1]
    )
    return probes


def _with_buckets(
    df: DataFrame, index: _LshIndex, probes: int | None = None
) -> DataFrame:
    """Add `buckets`: each vector's index buckets, or the buckets to probe if `probes` is given."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_costs = np.full(len(batch), (probes or 1) + index.dimensions)
            for chunk in (
                batch[row_slice]
                for row_slice in slice_by_weight(row_costs, _PROBES_PER_BATCH)
            ):
                embeddings = chunk["embedding"]
                buckets = (
                    index.probed(embeddings, probes)
                    if probes
                    else index.homes(embeddings)
                )
                bucket_lists = to_list_array(
                    buckets.ravel(), np.arange(len(chunk) + 1) * buckets[0].size
                )
                yield chunk.append_column("buckets", bucket_lists)

    return map_batches(df, hash_batches, f"{df.schema.toDDL()}, buckets array<long>")


def _explode_by_cell(hashed: DataFrame) -> DataFrame:
    """Explode to one row per vector and `cell`, keeping only the buckets in that cell."""
    cells = array_distinct(
        transform("buckets", lambda bucket: shiftright(bucket, _CELL_BITS))
    )
    cell_buckets = F.filter(
        "buckets", lambda bucket: shiftright(bucket, _CELL_BITS) == col("cell")
    )
    return hashed.select("*", explode(cells).alias("cell")).withColumn(
        "buckets", cell_buckets
    )


def _salt_and_replicate(
    df: DataFrame, skewed_cells: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Salt each row into one block of `side` and replicate it to every block of `other_side`."""
    num_blocks, num_other_blocks = (
        coalesce(name, lit(1)) for name in (side, other_side)
    )
    salted = (
        df.join(skewed_cells, "cell", "left")
        .withColumn(f"{side}_block", pmod(xxhash64("vec_id"), num_blocks))
        .withColumn(
            f"{other_side}_block", explode(sequence(lit(0), num_other_blocks - 1))
        )
    )
    return repartition_across_cores(
        salted.select(*_BLOCK_KEY, "vec_id", "embedding", "buckets"), *_BLOCK_KEY
    )


def _group_by_bucket(
    block: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return a block's ids, its embedding matrix and a mapping from bucket to row indices."""
    bucket_lists = block["buckets"].combine_chunks()
    buckets = bucket_lists.flatten().to_numpy()
    row_indices = get_parent_indices(bucket_lists.value_lengths().to_numpy())
    order = np.argsort(buckets)
    starts, _ = runs(buckets[order])
    rows_by_bucket = dict(
        zip(buckets[order[starts]].tolist(), np.split(row_indices[order], starts[1:]))
    )
    matrix = to_matrix(block["embedding"].combine_chunks(), dimensions)
    return block["vec_id"].to_numpy(), matrix, rows_by_bucket


def _search_block(
    queries: pa.Table, vectors: pa.Table, dimensions: int, count: int
) -> pa.Table:
    query_ids, query_matrix, queries_by_bucket = _group_by_bucket(queries, dimensions)
    vector_ids, vector_matrix, vectors_by_bucket = _group_by_bucket(vectors, dimensions)

    def iter_hits() -> Iterator[np.ndarray]:
        for bucket in queries_by_bucket.keys() & vectors_by_bucket.keys():
            query_rows = queries_by_bucket[bucket]
            vector_rows = vectors_by_bucket[bucket]
            yield from reranking.compare(
                query_ids[query_rows],
                query_matrix[query_rows],
                vector_ids[vector_rows],
                vector_matrix[vector_rows],
                count,
            )

    return pa.Table.from_batches(
        [reranking.pack_hits(reranking.best(iter_hits(), count))]
    )


@stored_result
def _probe(
    index: _LshIndex,
    indexed: DataFrame,
    queries: DataFrame,
    probes: int,
    count: int,
    block_size: int,
) -> DataFrame:
    sides = {
        "vectors": _explode_by_cell(indexed),
        "queries": _explode_by_cell(
            store(_with_buckets(queries, index, probes), "probes")
        ),
    }
    vector_blocks, query_blocks = (
        df.groupBy("cell").agg(ceil(F.count("*") / block_size).alias(side))
        for side, df in sides.items()
    )
    skewed_cells = vector_blocks.join(query_blocks, "cell", "full").filter(
        greatest(*sides) > 1
    )
    skewed_cells = store(skewed_cells, "crowded-cells")
    hits = (
        _salt_and_replicate(sides["queries"], skewed_cells, "queries", "vectors")
        .groupBy(*_BLOCK_KEY)
        .cogroup(
            _salt_and_replicate(
                sides["vectors"], skewed_cells, "vectors", "queries"
            ).groupBy(*_BLOCK_KEY)
        )
        .applyInArrow(
            lambda q, v: _search_block(q, v, index.dimensions, count), HITS_SCHEMA
        )
    )
    return _merge(hits, count)


@stored_result
def search(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = NUM_NEIGHBOURS,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's `count` approximate nearest neighbours in `embeddings`.

    Both inputs must have `vec_id` and `embedding` columns.

    Returns:
        `query_id`, 1-based `rank`, `vec_id` and `score`, the double-precision inner product. Ties
        go to the smaller id, and self-matches are excluded. Queries with too few candidates are
        retried with more probes, so they return fewer than `count` rows only if no more exist.

    Null, empty and zero vectors are dropped, as are vectors with null or non-finite elements.
    Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep their
    smallest vector. Other columns are ignored, and empty input produces an empty result.
    """
    vectors = filter_valid_vectors(embeddings)
    queries = filter_valid_vectors(queries)
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    max_dimensions = coalesce(F.max(size("embedding")), lit(1))
    num_vectors, dimensions, radius = vectors.agg(
        F.count("*"), max_dimensions, F.max(norm)
    ).first()
    dimensions = max(dimensions, queries.agg(max_dimensions).first()[0])
    bits = max(_MIN_BITS, round(math.log2(max(num_vectors, 1) / settings.bucket_size)))
    tables = CrossPolytopeTables(dimensions + 1, settings.tables, bits, settings.seed)
    index = _LshIndex(tables, dimensions, radius or 1.0)

    indexed = store(_with_buckets(vectors, index), "indexed-vectors")
    probes = _estimate_probe_count(index, vectors, queries, count, settings)
    results = None
    while True:
        hits = _probe(index, indexed, queries, probes, count, settings.block_size)
        results = hits if results is None else results.unionByName(hits)
        completed_ids = hits.filter(col("rank") == count).select(
            col("query_id").alias("vec_id")
        )
        queries = store(
            queries.join(completed_ids, "vec_id", "left_anti"), "short-queries"
        )
        if probes >= 1 << bits or not queries.count():
            return results
        retry_ids = queries.select(col("vec_id").alias("query_id"))
        results = results.join(retry_ids, "query_id", "left_anti")
        probes = 4 * probes
