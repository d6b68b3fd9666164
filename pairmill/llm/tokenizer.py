"""A BPE tokenizer as tasks use it: on many texts at once, and across cuts in a text."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from pairmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from pairmill.llm.merges import MergeTable

ID_BYTES = 4

# A worker remembers the ids of this many words, of at most this many characters.
_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_CHARS = 32

_TEXTS_PER_CALL = 2048

# In characters to each side of a join. It must exceed the length of every special token.
_INITIAL_WINDOW_SIZE = 64

# A side agrees with a window if this many of its tokens, outside what the join changes, are alike.
_MIN_MATCHING_TOKENS = 4

# The settings of a word-level tokenizer. It lowers the case, drops all white space and never looks
# across it, and merges the bytes within each run of letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_NONSTANDARD_BPE_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

# To such a tokenizer, a plain word is one run of Latin-1 letters, and then its punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&()*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]{{1,24}}[{_PUNCTUATION}]*$"


def _is_word_level(settings: dict) -> bool:
    special = [token["content"] for token in settings["added_tokens"]]
    return (
        (settings["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (settings["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and "merges" in settings["model"]
        and not any(map(settings["model"].get, _NONSTANDARD_BPE_OPTIONS))
        and all(re.fullmatch(r"<\S+>", token) for token in special)
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    shared = min(len(first), len(second))
    return int(np.argmin(np.append(first[:shared] == second[:shared], False)))


def _is_combining_mark(character: str) -> bool:
    return unicodedata.category(character).startswith("M")


class Tokenizer:
    """Gives the ids of the `tokenizers` library, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._library = tokenizers.Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        special = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._first_window = max(
            [_INITIAL_WINDOW_SIZE, *(2 * len(token) for token in special)]
        )
        settings = json.loads(definition)
        self._merges = (
            MergeTable(settings["model"]) if _is_word_level(settings) else None
        )
        self._known: dict[str, bytes] = {}

    def _packed_ids(self, texts: Sequence[str]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._library.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
            )
        ]

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        """Plain words are merged all at once, several times as fast as the library does it."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.utf8_lower(pc.ascii_rtrim(words.filter(is_plain), _PUNCTUATION))
        of_stems, offsets = self._merges.apply(*flatten_bytes(stems))
        offsets = offsets[lengths_to_offsets(is_plain.to_numpy(zero_copy_only=False))]
        rests = pc.if_else(
            is_plain, pc.utf8_ltrim(words, _LETTERS), words
        ).dictionary_encode()
        of_rests = pa.array(self._packed_ids(rests.dictionary.to_pylist()), pa.binary())
        parts = to_binary_array(of_stems, offsets), of_rests.take(rests.indices)
        return pc.binary_join_element_wise(*parts, b"")

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Frequent words turn up early, so the first ones seen are those worth remembering."""
        keys = words.to_numpy(zero_copy_only=False)
        found = pa.array(list(map(self._known.get, keys)), pa.binary())
        is_new = found.is_null()
        new_ids = self._new_word_ids(words.filter(is_new))
        if room := _MAX_CACHED_WORDS - len(self._known):
            new = zip(
                keys[is_new.to_numpy(zero_copy_only=False)], new_ids[:room].to_pylist()
            )
            self._known.update(
                (word, ids) for word, ids in new if len(word) <= _MAX_CACHED_WORD_CHARS
            )
        return pc.replace_with_mask(found, is_new, new_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and their offsets.

        With a word-level tokenizer, each different word is encoded only once.
        """
        if self._merges is None:
            data, offsets = flatten_bytes(
                pa.array(self._packed_ids(texts.to_pylist()), pa.binary())
            )
            return data.view(np.int32), offsets // ID_BYTES
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        data, offsets = flatten_bytes(self._remembered_ids(words.dictionary))
        entry = words.indices.to_numpy()
        offsets = offsets // ID_BYTES
        lengths = np.diff(offsets)[entry]
        ids = data.view(np.int32)[concat_ranges(offsets[entry], lengths)]
        return ids, lengths_to_offsets(lengths)[split.offsets.to_numpy()]

    def join(
        self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
    ) -> np.ndarray:
        """The ids of `left + right`, given those of each, for a cut at any character.

        A window around the cut is encoded whole and in two parts, which shows the tokens that the
        join changes. It doubles until each side ends in the same tokens as its part of the window,
        including a few that do not change. At the latest, that is when it covers both sides.
        """
        radius = self._first_window // 2
        while True:
            radius *= 2
            before, after = left[-radius:], right[:radius]
            is_left_covered = radius >= len(left)
            is_right_covered = radius >= len(right)
            whole, head, tail = (
                np.frombuffer(ids, np.int32)
                for ids in self._packed_ids([before + after, before, after])
            )
            same_start = _common_prefix_length(whole, head)
            same_end = _common_prefix_length(whole[same_start:][::-1], tail[::-1])
            lost_left = len(head) - same_start
            lost_right = len(tail) - same_end
            # Normalisation reorders and composes a run of combining marks, however long it is.
            left_agrees = not all(map(_is_combining_mark, before[radius // 2 :])) and (
                _common_prefix_length(left_ids[::-1], head[::-1])
                >= lost_left + _MIN_MATCHING_TOKENS
            )
            right_agrees = not all(map(_is_combining_mark, after[: radius // 2])) and (
                _common_prefix_length(right_ids, tail)
                >= lost_right + _MIN_MATCHING_TOKENS
            )
            if (is_left_covered or left_agrees) and (is_right_covered or right_agrees):
                changed = whole[same_start : len(whole) - same_end]
                kept_left = left_ids[: len(left_ids) - lost_left]
                return np.concatenate([kept_left, changed, right_ids[lost_right:]])

    def concatenate(
        self, parts: Sequence[tuple[str, np.ndarray]]
    ) -> tuple[str, np.ndarray]:
        """The text and the ids of consecutive (text, ids) parts, joined half by half."""
        if len(parts) == 1:
            return parts[0]
        left, left_ids = self.concatenate(parts[: len(parts) // 2])
        right, right_ids = self.concatenate(parts[len(parts) // 2 :])
        return left + right, self.join(left, left_ids, right, right_ids)

    @cached_property
    def _tokens(self) -> pa.Array:
        ids = range(max(self._library.get_vocab().values()) + 1)
        return pa.array([*map(self._library.id_to_token, ids), None], pa.string())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each list of ids, special tokens included. Unknown ids are skipped."""
        if self._library.decoder is not None:
            lists = to_list_array(ids, offsets).to_pylist()
            texts = self._library.decode_batch(lists, skip_special_tokens=False)
            return pa.array(texts, pa.string())
        # Without a decoder, the text is the tokens with spaces between them.
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return pc.binary_join(to_list_array(tokens.drop_null(), offsets), " ")


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> Tokenizer:
    """The worker's tokenizer, which keeps the words that it knows from one task to the next."""
    # A task has one core, and the library would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer(definition)
