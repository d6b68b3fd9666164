"""The word class hierarchy that lets a language model predict a unit in a few small decisions.

Every unit points to a head, its parent. The first units are their own heads (the roots), and the
model predicts one of these first. If other units share that head, it then predicts a member of that
class. Oversized classes are split using groups: internal nodes that represent no token and head
their own subclasses.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np

from pairmill.llm.arrays import lengths_to_offsets


def split_large_classes(
    heads: np.ndarray, masses: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `heads` and `masses` with enough groups appended that no class exceeds `max_size`.

    The rarest members are grouped, so that few tokens need an extra prediction step. A group's mass
    is the sum of its members' masses.
    """
    next_id, sizes = len(heads), np.bincount(heads)
    classes = np.split(np.argsort(heads, kind="stable"), np.cumsum(sizes)[:-1])
    num_groups = sum(
        math.ceil((size - max_size) / (max_size - 1))
        for size in sizes[sizes > max_size]
    )
    heads = np.pad(heads.astype(np.int32), (0, num_groups))
    masses = np.pad(masses, (0, num_groups))
    for head in np.flatnonzero(sizes > max_size):
        members = classes[head][1:]
        while (excess := len(members) + 1 - max_size) > 0:
            members = members[np.argsort(masses[members], kind="stable")]
            group_ids = next_id + np.arange(
                min(math.ceil(excess / (max_size - 1)), len(members) // max_size)
            )
            moved, members = np.split(
                members, [min(excess + len(group_ids), max_size * len(group_ids))]
            )
            heads[moved], heads[group_ids] = (
                next_id + np.arange(len(moved)) // max_size,
                head,
            )
            masses[group_ids] = np.add.reduceat(
                masses[moved], np.arange(0, len(moved), max_size)
            )
            members = np.append(members, group_ids)
            next_id = next_id + len(group_ids)
    return heads, masses


class WordClasses:
    """The word classes defined by `heads`, with the unigram `noise` distribution within each.

    Attributes:
        top: The number of root units (their own heads). A root's class ID equals its unit ID.
        class_of: The ID of the class that each unit belongs to.
        members: Unit IDs, sorted by class.
        starts: The start offset of each class in `members`, followed by the final end offset.
        noise: The total noise mass of each class.
    """

    def __init__(self, heads: np.ndarray, noise: np.ndarray) -> None:
        self.top = np.count_nonzero(heads == np.arange(len(heads)))
        self._heads, class_of, sizes = np.unique(
            heads, return_inverse=True, return_counts=True
        )
        self.class_of = class_of.astype(np.int32)
        self._is_choice = sizes > 1
        self.members = self.order(class_of).astype(np.int32)
        self.starts = lengths_to_offsets(sizes)
        self.noise = np.bincount(class_of, noise)
        self._noise_before = np.append(0, np.cumsum(noise[self.members]))
        self._noise_before[-1] = np.inf

    def order(self, classes: np.ndarray) -> np.ndarray:
        """Return the stable argsort of class IDs. Narrow integer types sort in linear time."""
        return np.argsort(
            classes.astype(np.min_scalar_type(len(self._heads))), kind="stable"
        )

    def paths(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's root class, and the token position and target of each later step."""
        classes = self.class_of.take(units)
        positions = [np.flatnonzero(self._is_choice.take(classes))]
        targets = [units.take(positions[0])]
        pending = np.flatnonzero(classes >= self.top)
        while len(pending):
            positions.append(pending)
            targets.append(self._heads.take(classes[pending]))
            classes[pending] = self.class_of.take(targets[-1])
            pending = pending[classes[pending] >= self.top]
        order = np.argsort(positions := np.concatenate(positions), kind="stable")
        return (
            classes,
            positions.take(order),
            np.concatenate(targets, dtype=np.int32).take(order),
        )

    @cached_property
    def _guide(self) -> tuple[float, np.ndarray]:
        """The scale that buckets cumulative noise, and the index of each bucket's first member."""
        scale = 2 * len(self.members) / self.noise.sum()
        buckets = (self._noise_before[1:-1] * scale).astype(np.intp)
        end_counts = np.bincount(buckets + 1, minlength=2 * len(self.members) + 2)
        return scale, np.cumsum(end_counts, dtype=np.int32)

    def rivals(self, targets: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
        """Sample negatives for each target at its row of `quantiles` of its class's noise."""
        classes, (scale, guide_table) = self.class_of.take(targets), self._guide
        thresholds = quantiles * self.noise.take(classes)[:, None]
        thresholds += self._noise_before.take(self.starts.take(classes))[:, None]
        thresholds = thresholds.ravel()
        upper_bounds = self._noise_before[1:]
        indices = guide_table.take((thresholds * scale).astype(np.intp))
        pending = np.flatnonzero(upper_bounds.take(indices) <= thresholds)
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + 1
            pending = pending.compress(
                upper_bounds.take(next_indices) <= thresholds.take(pending)
            )
        last_indices = self.starts.take(classes + 1)[:, None] - 1
        return self.members.take(
            np.minimum(indices.reshape(quantiles.shape), last_indices)
        )
