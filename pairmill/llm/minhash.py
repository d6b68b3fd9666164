"""MinHash sketches and exact Jaccard comparisons of the shingle sets of texts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, get

from pairmill.llm.arrays import (
    to_list_array,
    sum_lists,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    runs,
)
from pairmill.llm.components import to_star_edges
from pairmill.llm.tasks import iter_chunks
from pairmill.llm.words import TokenizedTexts, to_sorted_sets, hash_shingles

# Number of permutations in a signature, which holds the set's minimum hash under each one.
SIGNATURE_LENGTH = 128

# A sketch keeps a few bits from each of a larger number of MinHash values (b-bit MinHash). They are
# stored in bit planes: each word holds the same bit of 64 values, so all 64 are compared at once.
_SKETCH_HASHES = 256
_BIT_PLANES = 4
_WORDS_PER_PLANE = _SKETCH_HASHES // 64
_SKETCH_WORDS = _BIT_PLANES * _WORDS_PER_PLANE

# A pair is pruned only if its sketches miss the threshold by this many standard deviations.
_SKETCH_DEVIATIONS = 4

_PERMUTATION_MULTIPLIERS = (
    mix64(np.arange(1, _SKETCH_HASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
)

SKETCH_SCHEMA = "doc_id long, n_shingles long, high long, low long, signature array<int>, sketch array<long>"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets."""
    words = TokenizedTexts.of(texts)
    return to_sorted_sets(*hash_shingles(words.hashes(), words.offsets, width))


def sketch_chunk(chunk: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Compute a `SKETCH_SCHEMA` row per document. `high` and `low` identify its shingle set."""
    shingles, offsets = build_shingle_sets(chunk["text"], width)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = shingles.astype(np.uint32) | 1
    starts = offsets[non_empty]
    minhashes = np.zeros((len(chunk), _SKETCH_HASHES), np.uint32)
    minhashes[non_empty] = np.transpose(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _PERMUTATION_MULTIPLIERS
        ]
    )

    bits = mix64(minhashes.astype(np.uint64)).astype(np.uint8)
    planes = [np.packbits(bits >> plane & 1, axis=1) for plane in range(_BIT_PLANES)]
    sketches = np.hstack(planes).ravel().view(np.int64)
    rows = np.arange(len(chunk) + 1)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "high": sum_lists(shingles, offsets).view(np.int64),
            "low": sum_lists(mix64(shingles), offsets).view(np.int64),
            "signature": to_list_array(
                minhashes[:, :SIGNATURE_LENGTH].ravel().view(np.int32),
                rows * SIGNATURE_LENGTH,
            ),
            "sketch": to_list_array(sketches, rows * _SKETCH_WORDS),
        }
    )


def sketches_may_match(left: Column, right: Column, percent: int) -> Column:
    """Check whether two sketches are consistent with a Jaccard similarity of at least `percent`."""

    def count_mismatches(word_index: int) -> Column:
        indices = range(word_index, _SKETCH_WORDS, _WORDS_PER_PLANE)
        diff_bits = (
            get(left, index).bitwiseXOR(get(right, index)) for index in indices
        )
        return bit_count(reduce(Column.bitwiseOR, diff_bits))

    mismatch_prob = (1 - percent / 100) * (1 - 0.5**_BIT_PLANES)
    stddev = math.sqrt(_SKETCH_HASHES * mismatch_prob * (1 - mismatch_prob))
    max_mismatches = _SKETCH_HASHES * mismatch_prob + _SKETCH_DEVIATIONS * stddev
    return reduce(add, map(count_mismatches, range(_WORDS_PER_PLANE))) <= math.ceil(
        max_mismatches
    )


class _ShardShingleSets:
    """The full shingle sets of one shard's documents, probed by one document at a time."""

    def __init__(self, chunks: Iterable[pa.RecordBatch], width: int) -> None:
        self._width, chunks = width, list(chunks)
        sets = [build_shingle_sets(chunk["text"], width) for chunk in chunks]
        self._shingles = np.concatenate([shingles for shingles, _ in sets])
        self._sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
        self._starts = lengths_to_offsets(self._sizes)

        table = pa.Table.from_batches(chunks)
        self._components = table["component_id"].to_numpy()
        node_lists = table["nodes"].combine_chunks()
        nodes = node_lists.flatten().to_numpy()
        members = get_parent_indices(node_lists.value_lengths().to_numpy())
        order = np.argsort(nodes)
        self._nodes = nodes[order]
        self._members = members[order]

    def links(
        self, probes: Iterable[pa.RecordBatch], percent: int
    ) -> Iterator[tuple[int, int]]:
        """Yield an edge from each probe's component to every matching component in this shard."""
        for chunk in probes:
            shingles, offsets = build_shingle_sets(chunk["text"], self._width)
            rows = chunk.select(["component_id", "nodes"]).to_pylist()
            for probe, probe_shingles in zip(rows, np.split(shingles, offsets[1:-1])):
                for matched_id in self._components_like(
                    probe_shingles, probe["nodes"], percent
                ):
                    yield probe["component_id"], matched_id

    def _components_like(
        self, shingles: np.ndarray, nodes: list[int], percent: int
    ) -> list[int]:
        """Return components with a set in `nodes` that is at least `percent` Jaccard-similar."""
        starts, ends = (
            np.searchsorted(self._nodes, nodes, side) for side in ("left", "right")
        )
        candidates = np.unique(self._members[concat_ranges(starts, ends - starts)])
        sizes = self._sizes[candidates]
        candidate_shingles = self._shingles[
            concat_ranges(self._starts[candidates], sizes)
        ]
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        num_shared = sum_lists(is_shared, lengths_to_offsets(sizes))
        is_match = 100 * num_shared >= percent * (len(shingles) + sizes - num_shared)
        return np.unique(self._components[candidates[is_match]]).tolist()


def _split_by_shard_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        key_columns = (
            chunk[name].to_numpy(zero_copy_only=False) for name in ("shard", "visits")
        )
        yield from map(chunk.slice, *runs(*key_columns))


def confirm_links(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges between components whose documents have Jaccard similarity of at least `percent`.

    Rows must be grouped by shard: first the shard's own documents, which are held in memory, then
    the probes flagged by `visits`, which are streamed. Each has `component_id`, `nodes` and `text`.
    """

    def get_group_key(chunk: pa.RecordBatch) -> tuple[int, bool]:
        return chunk["shard"][0].as_py(), chunk["visits"][0].as_py()

    for (_, is_probe), chunks in groupby(
        _split_by_shard_and_role(batches), get_group_key
    ):
        if not is_probe:
            shard_sets = _ShardShingleSets(chunks, width)
        else:
            yield to_star_edges(shard_sets.links(chunks, percent))
