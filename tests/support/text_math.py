"""Row-by-row reference implementations of TSV parsing, pair construction and TF-IDF."""

import math
import re
from collections import Counter
from functools import cache

from tests.support.tables import STOP_WORDS, NUM_FEATURES


def parse_delivery(lines_by_file):
    """Parse queries, relevance judgements and passages from raw TSV lines."""

    def parse_fields(file_name, num_fields):
        padded_rows = (
            line.split("\t") + [""] * num_fields
            for line in lines_by_file[file_name]
            if line.strip(" \t")
        )
        return [[field or None for field in row[:num_fields]] for row in padded_rows]

    def parse_grade(text):
        is_integer = (
            text and re.fullmatch("[+-]?[0-9]+", text) and abs(int(text)) < 2**31
        )
        return int(text) if is_integer else None

    qrels = [
        (*keys, parse_grade(text)) for *keys, text in parse_fields("qrels.train.tsv", 4)
    ]
    return (
        parse_fields("queries.train.tsv", 2),
        qrels,
        parse_fields("collection.tsv", 2),
    )


def get_min_text_by_key(rows):
    """Return each key's minimum text in byte order, or None if all its texts are null."""
    return {
        key: min(
            (text for row_key, text in rows if row_key == key and text is not None),
            default=None,
        )
        for key, _ in rows
        if key is not None
    }


def get_positives_and_candidate_pool(qrels, qids):
    """Return the relevant (qid, docid) pairs and all judged passage IDs for the given queries."""
    matched_qrels = [row for row in qrels if row[0] in qids and row[2] is not None]
    positives = {
        (qid, docid) for qid, _, docid, grade in matched_qrels if (grade or 0) > 0
    }
    return positives, {docid for _, _, docid, _ in matched_qrels}


def build_pair_text(query, passage):
    """Concatenate a query and passage into the classifier input text, skipping nulls."""
    return " [SEP] ".join(text for text in (query, passage) if text is not None)


@cache
def murmur3(data, seed=42):
    """Compute the 32-bit x86 variant of MurmurHash3."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & mask

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = rotate_left(state, 13) * 5 + 0xE6546B64 & mask
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & mask
    state = (state ^ state >> 13) * 0xC2B2AE35 & mask
    return state ^ state >> 16


def terms(text, stop_words=STOP_WORDS):
    """Split text into lowercase tokens and remove stop words."""
    stop_word_set = {word.lower() for word in stop_words}
    return [
        word
        for word in re.findall("[a-z0-9_]+", text.lower())
        if word not in stop_word_set
    ]


def bucket_counts(text, width=NUM_FEATURES):
    """Count a text's terms per hash bucket."""
    return Counter(murmur3(term.encode()) % width for term in terms(text))


class Tfidf:
    """Reference hashed TF-IDF model fitted on a list of texts."""

    def __init__(self, texts, width=NUM_FEATURES, min_doc_freq=2):
        self.width = width
        self.df = Counter(
            bucket for text in texts for bucket in bucket_counts(text, width)
        )
        self.idf = {
            bucket: (
                math.log((len(texts) + 1) / (doc_freq + 1))
                if doc_freq >= min_doc_freq
                else 0.0
            )
            for bucket, doc_freq in self.df.items()
        }

    def vector(self, text):
        """Return a text's non-zero TF-IDF weights in ascending bucket order."""
        counts = sorted(bucket_counts(text, self.width).items())
        return {
            index: count * self.idf[index]
            for index, count in counts
            if self.idf.get(index)
        }
