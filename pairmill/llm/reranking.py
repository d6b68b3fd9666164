"""Exact inner products between blocks of queries and candidates, and the best few per query."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pairmill.llm.arrays import to_binary_array, flatten_bytes, concat_ranges, runs

# A neighbour that was found for a query. Lists of them travel as binary values.
HIT_DTYPE = np.dtype([("query_id", "<i8"), ("vec_id", "<i8"), ("score", "<f8")])
HITS_SCHEMA = "query_id long, hits binary"

_SCORES_PER_BATCH = 1 << 19
_HITS_PER_BATCH = 1 << 19


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, with zeros after the end of a short one."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def rank_hits(hits: np.ndarray) -> np.ndarray:
    """Each hit's place, from 0, among the consecutive hits of its query."""
    return concat_ranges(0, runs(hits["query_id"])[1])


def best(parts: Iterable[np.ndarray], count: int) -> np.ndarray:
    """Each query's `count` best different hits in order: by score, ties to the smaller id."""

    def reduced(hits: np.ndarray) -> np.ndarray:
        hits = hits[np.lexsort((hits["vec_id"], -hits["score"], hits["query_id"]))]
        hits = hits[runs(hits["query_id"], hits["vec_id"])[0]]
        return hits[rank_hits(hits) < count]

    waiting, size = [np.empty(0, HIT_DTYPE)], 0
    for part in parts:
        waiting.append(part)
        if (size := size + len(part)) > _HITS_PER_BATCH:
            waiting = [reduced(np.concatenate(waiting))]
            size = 0
    return reduced(np.concatenate(waiting))


def _select_top_k_candidates(
    ids: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """The rows that can be among a query's `count` best.

    Equal vectors tie, so only their smallest ids can, and one more in case the query is among them.
    """
    rows = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    original = np.unique(rows, return_inverse=True)[1]
    order = np.lexsort((ids, original))
    return order[concat_ranges(0, runs(original[order])[1]) <= count]


def compare(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> Iterator[np.ndarray]:
    """Hits that include each query's `count` best among the vectors with another id.

    A matrix product makes the shortlist. Its rounding depends on the shape of the block, so the
    shortlist is scored again term by term, which gives a pair the same score wherever it meets.
    """
    if not len(ids):
        return
    contenders = _select_top_k_candidates(ids, vectors, count)
    ids = ids[contenders]
    vectors = vectors[contenders]
    step = max(1, _SCORES_PER_BATCH // len(ids))
    rounding = 4 * vectors.shape[1] * np.finfo(float).eps * np.abs(vectors).max()
    for start in range(0, len(query_ids), step):
        own_ids = query_ids[start : start + step]
        own = queries[start : start + step]
        is_other = own_ids[:, None] != ids
        scores = np.where(is_other, own @ vectors.T, -np.inf)
        last = max(len(ids) - count, 0)
        floor = np.partition(scores, last, axis=1)[:, last] - rounding * np.abs(
            own
        ).sum(axis=1)
        query, candidate = np.nonzero(is_other & ~(scores < floor[:, None]))

        exact = np.zeros(len(query))
        for of_queries, of_vectors in zip(own.T, vectors.T):
            exact += of_queries[query] * of_vectors[candidate]
        yield np.rec.fromarrays([own_ids[query], ids[candidate], exact], HIT_DTYPE)


def pack_hits(hits: np.ndarray) -> pa.RecordBatch:
    """Hits in order of their query as rows of `HITS_SCHEMA`."""
    starts, _ = runs(hits["query_id"])
    packed = to_binary_array(np.ascontiguousarray(hits), np.append(starts, len(hits)))
    return pa.record_batch({"query_id": hits["query_id"][starts], "hits": packed})


def merge_hits(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """From rows of `HITS_SCHEMA` in order of their query to its best hits, each with its `rank`."""

    def ranked(hits: np.ndarray) -> pa.RecordBatch:
        rank = (rank_hits(hits) + 1).astype(np.int32)
        columns = {"query_id": hits["query_id"], "rank": rank}
        return pa.record_batch(
            {**columns, "vec_id": hits["vec_id"], "score": hits["score"]}
        )

    unfinished = np.empty(0, HIT_DTYPE)
    for batch in batches:
        hits = best(
            [unfinished, flatten_bytes(batch["hits"])[0].view(HIT_DTYPE)], count
        )
        may_go_on = hits["query_id"] == hits["query_id"][-1]
        yield ranked(hits[~may_go_on])
        unfinished = hits[may_go_on]
    yield ranked(unfinished)
