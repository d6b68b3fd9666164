"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each hash applies a random rotation to a unit vector and returns the nearest signed axis. The
rotation is three rounds of random sign flips and a fast Hadamard transform. A bucket id
concatenates several hashes; the last may use only a subset of the axes, to support any bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SIGN_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column; its length must be a power of 2."""
    length, count = vectors.shape
    for level in range(length.bit_length() - 1):
        upper, lower = vectors.reshape(1 << level, 2, -1).swapaxes(0, 1)
        vectors = np.stack([upper + lower, upper - lower], axis=1)
    return vectors.reshape(length, count) * length**-0.5


@dataclass(frozen=True)
class CrossPolytopeTables:
    """Independent LSH tables for unit vectors of size `dimensions`, with 2 ** `bits` buckets each."""

    dimensions: int
    tables: int
    bits: int
    seed: int

    def _nearness(self, vectors: np.ndarray, table_id: int) -> Iterator[np.ndarray]:
        """Yield the vectors' inner products with the signed axes of each hash in a table."""
        padded_dim = 1 << (self.dimensions - 1).bit_length()
        padded = np.zeros((padded_dim, len(vectors)), np.float32)
        padded[: self.dimensions] = vectors.T
        rng = np.random.default_rng([self.seed, table_id])
        for bits_used in range(0, self.bits, padded_dim.bit_length()):
            rotated = padded
            for signs in rng.choice(np.float32([-1, 1]), (_SIGN_ROUNDS, padded_dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << self.bits - bits_used - 1].T
            yield np.hstack([projections, -projections])

    def _probe_table(
        self, vectors: np.ndarray, table_id: int, probes: int
    ) -> np.ndarray:
        """Return each vector's `probes` lowest-cost buckets in one table.

        A bucket's cost is the sum of squared similarity gaps between its axes and the nearest axes.
        """
        buckets, costs = np.full((len(vectors), 1), table_id), np.zeros(
            (len(vectors), 1), np.float32
        )
        for similarities in self._nearness(vectors, table_id):
            squared_gaps = (similarities.max(axis=1, keepdims=True) - similarities) ** 2
            axes = _get_lowest_cost_indices(squared_gaps, probes)
            # Prune by rank: i * j combinations are at least as good as the i-th best partial
            # bucket paired with the j-th best axis.
            min_ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            bucket_idx, axis_idx = np.nonzero(min_ranks <= probes)
            buckets = buckets[:, bucket_idx] * similarities.shape[1] + axes[:, axis_idx]
            costs = costs[:, bucket_idx] + np.take_along_axis(
                squared_gaps, axes[:, axis_idx], axis=1
            )
            best = _get_lowest_cost_indices(costs, probes)
            buckets, costs = (
                np.take_along_axis(arr, best, axis=1) for arr in (buckets, costs)
            )
        return buckets

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top `probes` buckets per vector and table, with the vector's own bucket first.

        A bucket id stores the table id in its high bits, above the hash bits.
        """
        return np.stack(
            [self._probe_table(vectors, n, probes) for n in range(self.tables)], axis=1
        )


def _get_lowest_cost_indices(costs: np.ndarray, count: int) -> np.ndarray:
    if count == 1:
        return costs.argmin(axis=1, keepdims=True)
    return np.argsort(costs, axis=1, kind="stable")[:, :count]
