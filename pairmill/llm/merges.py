"""Vectorized byte-level BPE merging for batches of short words."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd

from pairmill.llm.arrays import lengths_to_offsets

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 on.
_PRINTABLE_BYTES = {*range(33, 127), *range(161, 173), *range(174, 256)}

_POSITION_BITS = 32


class MergeTable:
    """BPE merge rules from the `model` section of a tokenizer file."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        code_points = count(256)
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
            for byte in range(256)
        ]
        self._inner, self._final = (
            np.array([vocabulary[char + suffix] for char in byte_chars], np.int32)
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        ids = [
            [vocabulary[token] for token in (*pair, "".join(pair))] for pair in pairs
        ]
        left, right, self._merged = np.array(ids).T
        self._pairs = pd.Index(left << _POSITION_BITS | right)

    def _ranks(
        self, symbols: np.ndarray, is_word_end: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair at each position. Unmergeable pairs rank last."""
        left = symbols[positions].astype(np.int64)
        right = symbols.take(positions + 1, mode="clip")
        ranks = self._pairs.get_indexer(left << _POSITION_BITS | right)
        return np.where((ranks < 0) | is_word_end[positions], len(self._pairs), ranks)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, given as bytes and offsets, into token ids and offsets.

        Each pass merges the leftmost occurrence of the lowest-ranked pair in every word.
        """
        symbols = self._inner[data]
        is_word_end = np.zeros(len(data), dtype=bool)
        is_word_end[offsets[1:] - 1] = True
        symbols[is_word_end] = self._final[data[is_word_end]]
        ranks = self._ranks(symbols, is_word_end, np.arange(len(symbols)))
        while True:
            best = np.minimum.reduceat(
                ranks << _POSITION_BITS | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> _POSITION_BITS < len(self._pairs)
            if not has_merge.any():
                return symbols, offsets
            positions = best[has_merge] & (1 << _POSITION_BITS) - 1
            symbols[positions + 1] = self._merged[ranks[positions]]
            remaining = np.delete(np.arange(len(ranks)), positions)
            symbols = symbols[remaining]
            is_word_end = is_word_end[remaining]
            ranks = ranks[remaining]
            offsets = offsets - lengths_to_offsets(has_merge)
            positions = positions - np.arange(len(positions))
            changed = np.concatenate([positions, positions - 1])
            ranks[changed] = self._ranks(symbols, is_word_end, changed)
