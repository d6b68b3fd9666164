"""Test that tree concatenation gives the same token IDs and text as tokenizing unsplit input."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from pairmill.llm.bpe import (
    MAX_SEGMENT_CHARS,
    DEFAULT_TOKENIZER,
    BpeCodec,
    get_tokenizer_path,
)
from pairmill.llm.tokenizer import Tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import create_df, collect_sorted_rows, count_shuffled_rows

BYTE_LEVEL = "byte_bpe_50k.json"

# Synthetic fragments whose tokenization depends on long-range context or is context-independent.
EDGE_CASE_FRAGMENTS = (
    *(
        "<|endoftext|>",
        "'s",
        "'ll",
        "'",
        "!" * 150,
        "a" * 333,
        "ha" * 200,
        "1234567" * 30,
    ),
    *(" " * 300, "\n", " ", " ", "e" + "̖" * 200 + "́", "각"),
    *(
        "İΣ",
        "😀" * 70,
        "日本語" * 60,
        generate_text(1, 40),
        generate_text(2, 80).replace(" ", ""),
    ),
)


def load_reference_tokenizer(name):
    return tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


def encode_with_reference(reference, text):
    return reference.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, BYTE_LEVEL])
def test_concatenating_random_splits_matches_full_text_encoding(name):
    reference = load_reference_tokenizer(name)
    rng = random.Random(1)
    tokenizer = Tokenizer(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    for _ in range(150):
        text = "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=12))
        split_points = sorted(rng.choices(range(len(text) + 1), k=9))
        segments = [
            text[start:end]
            for start, end in zip([0, *split_points], [*split_points, None])
        ]
        ids, offsets = tokenizer.encode(pa.array(segments))
        _, merged_ids = tokenizer.concatenate(
            list(zip(segments, np.split(ids, offsets[1:-1])))
        )
        assert merged_ids.tolist() == encode_with_reference(reference, text)


def test_cached_and_uncached_words_get_the_same_ids():
    reference = load_reference_tokenizer(DEFAULT_TOKENIZER)
    rng = random.Random(2)
    alphabets = [
        "ab",
        "etaoinSHR",
        "".join(map(chr, range(0xC0, 0x100))),
        "aé.,!?'µ7\x85",
    ]
    lengths = rng.choices(range(1, 30), k=20_000)
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=length)) for length in lengths
    ]
    texts = [word + rng.choice(["", "", ".", '?!"']) for word in words]
    tokenizer = Tokenizer(reference.to_str())
    expected = [encode_with_reference(reference, text) for text in texts]
    for _ in range(2):
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_handles_dirty_input(spark, messy):
    reference = load_reference_tokenizer(DEFAULT_TOKENIZER)
    codec = BpeCodec(spark, get_tokenizer_path(), 300)
    ids_by_doc = {
        doc_id: encode_with_reference(reference, text)
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_sorted_rows(codec.decode(codec.encode(messy))) == expected


def test_multi_leaf_texts_are_not_shuffled(spark):
    documents_df = create_documents_df(
        spark, {n: generate_text(n, 10_000) for n in range(10)}
    )
    assert (
        count_shuffled_rows(BpeCodec(spark, get_tokenizer_path()).encode(documents_df))
        == 0
    )


def test_large_text_in_dirty_input_is_distributed_and_matches_reference(spark):
    reference = load_reference_tokenizer(DEFAULT_TOKENIZER)
    texts = {1: generate_text(1, 400_000), 2: None, 3: ""}
    rows = [*texts.items(), (1, texts[1]), (None, texts[1])]
    documents_df = create_df(spark, rows, "doc_id long, text string")
    encoded_df = BpeCodec(spark, get_tokenizer_path()).encode(documents_df)
    assert count_shuffled_rows(encoded_df) > len(texts[1]) / MAX_SEGMENT_CHARS
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, ids in collect_sorted_rows(encoded_df)
    ]
    assert actual == [
        (doc_id, encode_with_reference(reference, text))
        for doc_id, text in texts.items()
    ]


def test_invalid_utf8_is_replaced_in_every_leaf(spark):
    # Synthetic text containing invalid UTF-8 bytes.
    raw = b"caf\xe9 au lait \xff " * 50
    binary_df = create_df(spark, [(1, raw)], "doc_id long, text binary")
    codec = BpeCodec(spark, get_tokenizer_path(BYTE_LEVEL), leaf_chars=100)
    decoded_df = codec.decode(
        codec.encode(binary_df.selectExpr("doc_id", "string(text) AS text"))
    )
    assert collect_sorted_rows(decoded_df, "text") == [(raw.decode(errors="replace"),)]


def test_byte_level_tokenizer_round_trips_text(spark, messy):
    codec = BpeCodec(spark, get_tokenizer_path(BYTE_LEVEL), leaf_chars=1_000)
    decoded = dict(
        collect_sorted_rows(codec.decode(codec.encode(messy)), "doc_id", "text")
    )
    assert decoded == {doc_id: text or "" for doc_id, text in EDGE_CASE_TEXTS.items()}


def test_decode_ignores_null_and_unknown_ids(spark):
    rows = [(1, None), (2, np.array([320, 999_999, 49_407], "<u4").tobytes())]
    encoded_df = create_df(spark, rows, "doc_id long, ids binary")
    decoded_df = BpeCodec(spark, get_tokenizer_path()).decode(encoded_df)
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (1, ""),
        (2, "a</w> <|endoftext|>"),
    ]


def test_ignores_truncation_and_padding_config():
    reference = load_reference_tokenizer(DEFAULT_TOKENIZER)
    expected = encode_with_reference(reference, "a supercalifragilistic word")
    reference.enable_truncation(1)
    reference.enable_padding(length=9)
    ids, _ = Tokenizer(reference.to_str()).encode(
        pa.array(["a supercalifragilistic word"])
    )
    assert ids.tolist() == expected


def test_handles_empty_input(spark, no_documents):
    codec = BpeCodec(spark, get_tokenizer_path())
    assert collect_sorted_rows(codec.decode(codec.encode(no_documents))) == []
