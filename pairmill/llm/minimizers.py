"""Split texts into runs of windows so that identical windows always get the same key.

A window is a fixed-length byte substring. Its key, the minimizer, is the smallest hash of the
shorter n-grams it contains. Adjacent windows usually share a minimizer, so there are few runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from pairmill.llm.arrays import (
    GOLDEN_GAMMA,
    WORD_BYTES,
    mix64,
    is_run_start,
    read_uint64_windows,
)

# Caps the run length in periodic text, where every window has the same key.
MAX_WINDOWS_PER_RUN = 1024


class MinimizerRuns(NamedTuple):
    """Parallel arrays of each run's text index, start offset in that text, window count and key.

    `recurs` flags every run that contains duplicate windows, with occasional false positives.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    recurs: np.ndarray


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = first >> 29
    combined ^= first
    combined *= GOLDEN_GAMMA
    combined += second
    return combined


def window_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> MinimizerRuns:
    """Return minimizer runs covering every window of the texts stored in `data` at `offsets`."""
    padded = np.concatenate([data, np.zeros(window, np.uint8)])
    hashes = _reduce_sliding_windows(
        read_uint64_windows(padded) * GOLDEN_GAMMA, WORD_BYTES, gram, _combine_hashes
    )
    grams_per_window = window - gram + 1
    keys = _reduce_sliding_windows(hashes, 1, grams_per_window, np.minimum)[
        : len(data) + 1
    ]

    # Windows that extend past the end of their text are split into separate runs and dropped.
    valid_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = is_run_start(keys)
    is_boundary[offsets] = is_boundary[valid_ends] = True
    bounds = np.flatnonzero(is_boundary)
    for long_run in np.flatnonzero(np.diff(bounds) > MAX_WINDOWS_PER_RUN):
        is_boundary[bounds[long_run] : bounds[long_run + 1] : MAX_WINDOWS_PER_RUN] = (
            True
        )
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    is_valid = bounds[:-1] < valid_ends[text_idx]
    text_idx = text_idx[is_valid]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid]

    # Identical windows have their minimizer at the same offset, so a run with duplicates has two
    # n-grams with that hash. Each one either starts a window of the run or lies in its last window.
    leading_matches = np.add.reduceat(
        hashes[: len(keys)] == keys, bounds, dtype=np.int32
    )[:-1][is_valid]
    is_tail_match = (
        np.lib.stride_tricks.sliding_window_view(hashes, grams_per_window - 1)[ends]
        == keys[starts, None]
    )
    may_have_duplicates = leading_matches + np.count_nonzero(is_tail_match, axis=1) > 1
    return MinimizerRuns(
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        mix64(keys[starts]).view(np.int64),
        may_have_duplicates,
    )
