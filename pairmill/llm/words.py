"""Vectorized word splitting and hashing, without allocating a string per word.

Words are delimited by ASCII whitespace and identified by a 64-bit hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pairmill.llm.arrays import (
    GOLDEN_GAMMA,
    WORD_BYTES,
    flatten_bytes,
    sum_lists,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    read_uint64_windows,
)

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(WORD_BYTES + 1)], np.uint64
)


def _is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased.

    Attributes:
        data: The concatenated bytes of all texts, each followed by a space.
        starts: The start offset of each word in `data`.
        lengths: The length of each word in bytes.
        offsets: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a string or binary array, which must not contain nulls."""
        data, text_offsets = flatten_bytes(texts)
        data = np.insert(data, text_offsets[1:], ord(" "))
        data += _is_between(data, "A", "Z") * np.uint8(ord("a") - ord("A"))
        is_space = (data == ord(" ")) | _is_between(data, "\t", "\r")
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        starts = boundaries[::2].copy()
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, in 8-byte blocks."""
        blocks = read_uint64_windows(self.data)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            content = (
                blocks[starts] & _PREFIX_MASKS[np.minimum(remaining_bytes, WORD_BYTES)]
            )
            return mix64(
                mix64(content) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > WORD_BYTES)
        num_extra_blocks = (self.lengths[long_words] - 1) // WORD_BYTES
        word_indices = np.repeat(long_words, num_extra_blocks)
        byte_offsets = concat_ranges(1, num_extra_blocks) * WORD_BYTES
        extra_hashes = hash_blocks(
            self.starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += sum_lists(
            extra_hashes, lengths_to_offsets(num_extra_blocks)
        )
        return hashes


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return `width`-word shingle hashes and offsets. A shorter, non-empty text is one shingle."""
    word_counts = np.diff(offsets)
    padded_starts = offsets[:-1] + (width - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(hashes) + (width - 1) * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = hashes

    combined = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        combined = combined * GOLDEN_GAMMA + padded[i : i + len(combined)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(
        combined[concat_ranges(padded_starts, shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def to_sorted_sets(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each list, returning the values and their new offsets."""
    values = values.copy()
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)
