"""Brute-force reference implementations of the corpus operators. `texts` maps doc IDs to text."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def nearest_neighbours(vectors, query_ids, count):
    """Return the top `count` (id, score) neighbours of each query, ranked by dot product."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[vector_id] for vector_id in ids], float)
    neighbours = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], float)).cumsum(axis=1)[:, -1]
        ranked_indices = [
            i for i in np.argsort(-scores, kind="stable") if ids[i] != query_id
        ]
        neighbours[query_id] = [(ids[i], scores[i]) for i in ranked_indices[:count]]
    return neighbours


def components(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    component = {node: {node} for node in ids}
    for src, dst in edges:
        if component[src] is not component[dst]:
            component[src] |= component[dst]
            component.update(dict.fromkeys(component[dst], component[src]))
    return {node: min(members) for node, members in component.items()}


def shingles(text):
    tokens = lower_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def near_duplicate_groups(texts):
    """Return rows of (doc ID, shingle count, component ID, whether the document is kept)."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def is_near_duplicate(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    edges = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    roots = components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def unigram_scores(texts, held_out_ids):
    """Map each doc ID to (token count, in-vocabulary count, total training tokens, score).

    The score is the document's log10 probability under a unigram model with add-one smoothing.
    """
    doc_tokens = {doc_id: [*lower_words(text), None] for doc_id, text in texts.items()}
    counts = Counter(
        token
        for doc_id in doc_tokens.keys() - held_out_ids
        for token in doc_tokens[doc_id]
    )
    total = counts.total()
    return {
        doc_id: (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in doc_tokens.items()
    }


def repeated_passages(texts, window):
    """Return rows of (doc ID, byte count, removed duplicate spans, remaining bytes)."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append((doc_id, len(data), spans, remaining_bytes))
    return rows


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def repeated_lines(texts, max_edits, min_chars):
    """Find exact and near-duplicate lines.

    Return rows of (doc ID, line number, source doc ID, source line number, edit distance,
    match count).
    """
    first_seen, rows = {}, []
    for doc_id, text in sorted(texts.items()):
        for line_number, line in enumerate((text or "").split("\n")):
            if line in first_seen:
                rows.append((doc_id, line_number, *first_seen[line], 0, 1))
            elif words(line):
                matches = sorted(
                    (distance, location)
                    for candidate, location in first_seen.items()
                    if min(len(line), len(candidate)) >= min_chars
                    and abs(len(line) - len(candidate)) <= max_edits
                    and (distance := levenshtein(line, candidate)) <= max_edits
                )
                if matches:
                    rows.append(
                        (
                            doc_id,
                            line_number,
                            *matches[0][1],
                            matches[0][0],
                            len(matches),
                        )
                    )
                first_seen[line] = doc_id, line_number
    return rows


def compute_rule_counts(text):
    """Compute the quality rule counts for a document.

    Return the counts of words, word characters, symbols, duplicate lines and words in repeated
    8-grams, followed by whether the document fails the rules.
    """
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_starts = defaultdict(list)
    for start in range(len(tokens) - 7):
        ngram_starts[tuple(tokens[start : start + 8])].append(start)
    repeated_positions = {
        i + j
        for starts in ngram_starts.values()
        if starts[1:]
        for i in starts
        for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def count_tokens_per_sequence(segments):
    """Return the token count of each sequence, asserting that its segments are contiguous."""
    token_counts = []
    sorted_segments = sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    )
    for _, sequence_segments in groupby(
        sorted_segments, lambda segment: segment["sequence_id"]
    ):
        token_counts.append(0)
        for segment in sequence_segments:
            assert segment["offset"] == token_counts[-1]
            token_counts[-1] += segment["length"]
    return token_counts
