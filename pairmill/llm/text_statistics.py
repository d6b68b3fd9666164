"""Language-independent surface statistics that distinguish prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairmill.llm.arrays import (
    to_list_array,
    flatten_bytes,
    sum_lists,
    get_parent_indices,
)
from pairmill.llm.corpus import select_text_bytes
from pairmill.llm.tasks import map_chunks
from pairmill.llm.words import TokenizedTexts, to_sorted_sets, hash_shingles

# Byte classes, each measured as a fraction of the text's bytes.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_ends": b"\n",
    "non_ascii": bytes(range(128, 256)),
}

# Word n-gram sizes used to measure repetition.
_NGRAM_SIZES = (1, 2, 5)

_SHORT_WORD_BYTES = 3

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "short_words",
    *_BYTE_CLASSES,
    *(f"repeated_{n}_grams" for n in _NGRAM_SIZES),
)


def _compute_byte_fractions(texts: pa.Array) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    counts = np.bincount(
        get_parent_indices(lengths) * num_classes + byte_to_class[data],
        minlength=len(texts) * num_classes,
    )
    return counts.reshape(-1, num_classes)[:, :-1] / np.maximum(lengths, 1)[:, None]


def compute_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text, in `STATISTIC_NAMES` order (all 0 for an empty text).

    Fractions are square-root transformed to stabilize their variance.
    """
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    word_counts = np.maximum(words.per_text, 1)
    fractions = [
        sum_lists(words.lengths <= _SHORT_WORD_BYTES, words.offsets) / word_counts
    ]
    fractions.extend(_compute_byte_fractions(texts).T)
    for n in _NGRAM_SIZES:
        ngrams, offsets = hash_shingles(hashes, words.offsets, n)
        duplicate_counts = np.diff(offsets) - np.diff(
            to_sorted_sets(ngrams, offsets)[1]
        )
        fractions.append(duplicate_counts / np.maximum(np.diff(offsets), 1))
    mean_word_length = sum_lists(words.lengths, words.offsets) / word_counts
    return np.column_stack(
        [np.log1p(words.per_text), np.log1p(mean_word_length), *np.sqrt(fractions)]
    )


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> pa.RecordBatch:
    statistics = to_list_array(
        compute_statistics(chunk["text"]).ravel(),
        np.arange(len(chunk) + 1) * len(STATISTIC_NAMES),
    )
    return pa.record_batch({"doc_id": chunk["doc_id"], "statistics": statistics})


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and the `statistics` of its full text."""
    schema = "doc_id long, statistics array<double>"
    return map_chunks(
        select_text_bytes(documents), "text", _compute_chunk_statistics, schema
    )
