"""Divide-and-conquer BPE encoding, and decoding.

A long text is split recursively at its midpoint, regardless of word boundaries, and the segments
are encoded independently. Adjacent halves are then merged bottom-up by re-encoding growing windows
around the split until both sides agree, so the token ids match those of the unsplit text. A short
text is a single segment.

A text is normally split and merged in the task that reads it, which avoids a shuffle. Only texts
larger than one encoding chunk have their segments distributed across tasks.

Token ids are stored as one binary value of little-endian uint32s, the format that trainers read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from pairmill.llm.arrays import to_binary_array, to_list_array, flatten_bytes
from pairmill.llm.corpus import select_texts
from pairmill.llm.tasks import (
    iter_chunks,
    map_batches,
    map_chunks,
    repartition_across_cores,
)
from pairmill.llm.tokenizer import ID_BYTES, Tokenizer, tokenizer_for

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_SEGMENT_CHARS = 1 << 14

# Large enough that most words in a chunk are duplicates.
_CHUNK_BYTES = 2 << 20

_ENCODED_SCHEMA = "doc_id long, ids binary"


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a tokenizer file, relative to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary value."""
    return (octet_length(ids) / ID_BYTES).cast("long")


def _split_into_segments(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_into_segments(text[:middle], leaf_chars) + _split_into_segments(
        text[middle:], leaf_chars
    )


class BpeCodec:
    """BPE encoder and decoder for DataFrame columns, bound to one Spark session.

    Args:
        spark: The Spark session.
        path: Path to a `tokenizers` JSON file. It does not need to be accessible from executors.
        leaf_chars: Maximum segment length in characters. Longer texts are split recursively.
    """

    def __init__(
        self, spark: SparkSession, path: str, leaf_chars: int = MAX_SEGMENT_CHARS
    ) -> None:
        if leaf_chars < 1:
            raise ValueError("A leaf must hold at least one character.")
        tokenizer_json = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._tokenizer: Callable[[], Tokenizer] = lambda: tokenizer_for(
            tokenizer_json.value
        )
        self._leaf_chars = leaf_chars

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return each document's `doc_id` and full-text token `ids`, without adding special tokens.

        Null or empty texts produce no tokens, and identical texts produce identical tokens. Invalid
        UTF-8 is replaced with U+FFFD. Null and duplicate `doc_id`s, extra columns and empty inputs
        follow the package-wide conventions.
        """
        texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
        is_single_segment = octet_length("text") <= self._leaf_chars
        encoded_short = self._with_ids(texts.filter(is_single_segment), "doc_id")

        # Read long texts separately; mixing them with short ones would inflate every Arrow batch.
        long_texts = texts.filter(~is_single_segment)
        fits_chunk = octet_length("text") <= _CHUNK_BYTES
        encoded_long = map_batches(
            long_texts.filter(fits_chunk), self._encode_trees, _ENCODED_SCHEMA
        )

        schema = "doc_id long, place int, text string"
        segments = map_batches(long_texts.filter(~fits_chunk), self._halve, schema)
        encoded_segments = self._with_ids(
            repartition_across_cores(segments, "doc_id", "place"),
            "doc_id",
            "place",
            "text",
        )
        segments_by_doc = repartition_across_cores(encoded_segments, "doc_id").groupBy(
            "doc_id"
        )
        encoded_oversized = segments_by_doc.applyInArrow(
            lambda group: self._join(group), _ENCODED_SCHEMA
        )
        return encoded_short.unionByName(encoded_long).unionByName(encoded_oversized)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, its token `ids` as an integer array, and the decoded `text`.

        Special tokens are included, and null `ids` are treated as empty. Whether the original text
        round-trips depends on the tokenizer, which may discard case and whitespace.
        """

        def decode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = flatten_bytes(chunk["ids"].fill_null(b""))
            ids = data.view("<u4")
            offsets = offsets // ID_BYTES
            text = self._tokenizer().decode(ids, offsets)
            id_lists = to_list_array(ids.view(np.int32), offsets)
            return pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": id_lists, "text": text}
            )

        df = encoded.select(col("doc_id").cast("long"), "ids")
        return map_chunks(
            df, "ids", decode_chunk, "doc_id long, ids array<int>, text string"
        )

    def _encode_trees(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": self._tree_ids(chunk["text"])}
            )

    def _tree_ids(self, texts: pa.Array) -> pa.Array:
        """Split texts into segments, encode them in one batch, and merge the token ids per text."""
        tokenizer = self._tokenizer()
        split_texts = [
            _split_into_segments(text, self._leaf_chars) for text in texts.to_pylist()
        ]
        ids, offsets = tokenizer.encode(
            pa.array([segment for segments in split_texts for segment in segments])
        )
        segment_tokens = (ids[start:end] for start, end in pairwise(offsets))
        parts = (
            [(segment, next(segment_tokens)) for segment in segments]
            for segments in split_texts
        )
        return pa.array(
            [merged.tobytes() for _, merged in map(tokenizer.concatenate, parts)]
        )

    def _with_ids(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
                ids = to_binary_array(*self._tokenizer().encode(chunk["text"]))
                yield chunk.select(keep_cols).append_column("ids", ids)

        return map_batches(
            df, encode_chunks, f"{df.select(*keep_cols).schema.toDDL()}, ids binary"
        )

    def _halve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"doc_id": pa.int64(), "place": pa.int32(), "text": pa.string()}
        )
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            segments = [
                {"doc_id": row["doc_id"], "place": position, "text": segment}
                for row in chunk.to_pylist()
                for position, segment in enumerate(
                    _split_into_segments(row["text"], self._leaf_chars)
                )
            ]
            yield pa.RecordBatch.from_pylist(segments, schema)

    def _join(self, group: pa.Table) -> pa.Table:
        segments = group.sort_by("place").to_pylist()
        parts = [
            (segment["text"], np.frombuffer(segment["ids"], np.int32))
            for segment in segments
        ]
        _, ids = self._tokenizer().concatenate(parts)
        return pa.table({"doc_id": group["doc_id"][:1], "ids": [ids.tobytes()]})
