"""Text helpers for classifier input, tokenization, stop word removal and term weighting."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, log, lower, regexp_extract_all, when

# The separator between a query and its passage, and its tokenized form.
SEPARATOR = " [SEP] "
SEPARATOR_TERM = "sep"

# Token patterns: a run of letters, digits and underscores, in ASCII or full Unicode.
ASCII_WORD_PATTERN = r"\w+"
UNICODE_WORD_PATTERN = r"(?U)\w+"

# Terms or hash buckets below this document frequency get zero weight.
MIN_DOC_FREQ = 2


def build_pair_text(query: Column | str, passage: Column | str) -> Column:
    """Concatenate query and passage as classifier input, skipping a null and its separator."""
    return concat_ws(SEPARATOR, query, passage)


def tokens(text: Column | str, pattern: str = ASCII_WORD_PATTERN) -> Column:
    """Split `text` into lowercase tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def load_english_stop_words() -> tuple[str, ...]:
    """Load Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def normalize_stop_words(stop_words: Iterable[str]) -> list[str]:
    """Lowercase, deduplicate and sort stop words for comparison with tokens."""
    return sorted({word.lower() for word in stop_words})


def is_term(token: Column, stop_words: Iterable[str]) -> Column:
    """Check whether a token is a term, i.e. not a stop word."""
    return ~token.isin(normalize_stop_words(stop_words))


def without_stop_words(token_array: Column | str, stop_words: Iterable[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(token_array, lambda token: is_term(token, stop_words))


def has_term(text: Column | str, stop_words: Iterable[str]) -> Column:
    """Check whether `text` has an ASCII token that is not a stop word. Stops at the first match."""
    ascii_words = (
        word
        for word in normalize_stop_words(stop_words)
        if re.fullmatch(ASCII_WORD_PATTERN, word, re.A)
    )
    return lower(text).rlike(rf"(?<!\w)(?!(?:{'|'.join(ascii_words)})(?!\w))\w")


def idf(doc_freq: Column, num_docs: Column, min_doc_freq: int = MIN_DOC_FREQ) -> Column:
    """Return the smoothed inverse document frequency, or 0 for terms below `min_doc_freq`."""
    return when(
        doc_freq >= min_doc_freq, log((num_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)
