"""Exact substring deduplication using a suffix array built in independent shards.

A window is any `min_bytes` consecutive bytes of a text. A byte is removed if it is in a window
that also occurs earlier: in a document with a smaller id, or at a lower offset in the same one.

1. Texts are split into runs of windows that share a minimizer. Identical windows have the same
   minimizer, so a run whose minimizer occurs nowhere else is unique and its bytes are not shuffled.
2. The remaining runs and their bytes are partitioned by minimizer into shards of bounded size.
   Each shard applies deep-shallow suffix sorting, which makes identical windows adjacent.
3. A minimizer too frequent for one shard is salted across several. Its unmatched windows are
   reprocessed with longer minimizers, until the minimizer is the entire window.

Hashes are only used for filtering and partitioning. Window equality is checked on the raw bytes.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairmill.llm.arrays import (
    WORD_BYTES,
    slice_by_weight,
    flatten_bytes,
    sum_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    runs,
)
from pairmill.llm.corpus import (
    bind,
    select_text_bytes,
    apply_text_edits,
    join_annotations,
)
from pairmill.llm.minimizers import MAX_WINDOWS_PER_RUN, window_runs
from pairmill.llm.suffix_sort import mark_duplicates
from pairmill.llm.tasks import (
    map_chunks,
    map_shards,
    assign_shard,
    store,
    stored_result,
    total,
)

MIN_BYTES = 100
WINDOWS_PER_SHARD = 1 << 20

_FRAGMENT_WINDOWS = 1 << 15
_WINDOWS_PER_SORT = 1 << 16

# Minimizers that exceed 1/_PARTS_PER_SHARD of a shard are salted to limit skew.
_PARTS_PER_SHARD = 8

_FRAGMENT_KEY = ["doc_id", "start"]

# A range of windows: confirmed duplicates if `text` is null, otherwise input for another pass.
_MATCHES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "text": pa.binary()}
)


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _split_into_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping, bounded-length fragments so each window is in exactly one."""
    last_start = octet_length("text").cast("long") - window

    def split_text(text: Column) -> Column:
        def make_fragment(start: Column) -> Column:
            fragment_text = _slice_bytes(
                text, start, start + _FRAGMENT_WINDOWS + window - 1
            )
            return struct(start.alias("start"), fragment_text.alias("text"))

        return transform(
            sequence(lit(0), last_start, lit(_FRAGMENT_WINDOWS)), make_fragment
        )

    return texts.filter(last_start >= 0).select(
        "doc_id", inline(bind(col("text"), split_text))
    )


def _extract_minimizer_runs(
    chunk: pa.RecordBatch, window: int, gram: int
) -> pa.RecordBatch:
    minimizer_runs = window_runs(*flatten_bytes(chunk["text"]), window, gram)
    return pa.record_batch(
        {
            "key": minimizer_runs.key,
            "doc_id": chunk["doc_id"].take(minimizer_runs.text),
            "start": chunk["start"].take(minimizer_runs.text),
            "run": (
                minimizer_runs.start * MAX_WINDOWS_PER_RUN + minimizer_runs.windows - 1
            ).astype(np.int32),
            "recurs": minimizer_runs.recurs,
        }
    )


def _unpack_run(run: Column) -> tuple[Column, Column]:
    """Decode a packed run into its start offset within the fragment and its window count."""
    return floor(run / MAX_WINDOWS_PER_RUN), run % MAX_WINDOWS_PER_RUN + 1


@stored_result
def _shared_runs(
    fragments: DataFrame, window: int, gram: int, part_windows: int
) -> DataFrame:
    """Return each fragment's `runs` with a non-unique key and their total number of `windows`."""
    schema = "key long, doc_id long, start long, run int, recurs boolean"
    minimizer_runs = map_chunks(
        fragments,
        "text",
        partial(_extract_minimizer_runs, window=window, gram=gram),
        schema,
    )
    minimizer_runs = store(minimizer_runs, "window-runs")
    _, n_windows = _unpack_run(col("run"))
    shared_keys = (
        minimizer_runs.groupBy("key")
        .agg(
            F.sum(col("recurs").cast("int") + 1).alias("seen"),
            ceil(F.sum(n_windows) / part_windows).alias("parts"),
        )
        .filter(col("seen") > 1)
    )
    # Materialise the keys before the join so that Spark can split partitions skewed by a hot key.
    return (
        minimizer_runs.join(store(shared_keys.drop("seen"), "shared-keys"), "key")
        .groupBy(*_FRAGMENT_KEY)
        .agg(
            collect_list(struct("key", "parts", "run")).alias("runs"),
            F.sum(n_windows).alias("windows"),
        )
    )


def _find_repeated_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
    keys: np.ndarray,
    window: int,
) -> np.ndarray:
    """Split runs into ranges, each a column of (run index, offset, window count, duplicate flag)."""
    first_runs, run_counts = runs(keys)
    bucket_sizes = sum_lists(n_windows, lengths_to_offsets(run_counts))
    ranges = []
    for buckets in slice_by_weight(bucket_sizes, _WINDOWS_PER_SORT):
        batch_runs = concat_ranges(first_runs[buckets], run_counts[buckets])
        suffixes = concat_ranges(starts[batch_runs], n_windows[batch_runs])
        run_idx = batch_runs[get_parent_indices(n_windows[batch_runs])]
        is_duplicate = mark_duplicates(data, suffixes, window, bucket_sizes[buckets])
        first, counts = runs(run_idx, is_duplicate)
        ranges.append(
            [
                run_idx[first],
                suffixes[first] - starts[run_idx[first]],
                counts,
                is_duplicate[first],
            ]
        )
    return np.hstack(ranges)


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Find a shard's duplicate windows: deduplicate whole runs, then suffix-sort the rest."""
    data, offsets = flatten_bytes(shard["text"].combine_chunks())
    data_starts = offsets[:-1]
    lengths = np.diff(offsets)
    n_windows = lengths - window + 1
    key, doc_id, start, is_split = (
        shard[name].to_numpy() for name in ("key", "doc_id", "start", "is_split")
    )

    order = np.lexsort((start, doc_id, lengths, key))
    is_duplicate_run = mark_duplicates(
        data, data_starts[order], lengths[order], runs(key[order], lengths[order])[1]
    )
    duplicate_runs = order[is_duplicate_run]
    distinct_runs = order[~is_duplicate_run]
    distinct_runs = distinct_runs[
        np.lexsort((start[distinct_runs], doc_id[distinct_runs], key[distinct_runs]))
    ]
    ranges = _find_repeated_ranges(
        data,
        data_starts[distinct_runs],
        n_windows[distinct_runs],
        key[distinct_runs],
        window,
    )
    ranges[0] = distinct_runs[ranges[0]]
    full_run_ranges = [
        duplicate_runs,
        np.zeros_like(duplicate_runs),
        n_windows[duplicate_runs],
        np.ones_like(duplicate_runs),
    ]
    ranges = np.hstack([ranges, full_run_ranges])

    run_idx, range_offsets, counts, is_duplicate = ranges[
        :, (ranges[3] == 1) | is_split[ranges[0]]
    ]
    n_bytes = counts + window - 1
    texts = np.full(len(run_idx), None)
    for i in np.flatnonzero(is_duplicate == 0):
        texts[i] = data[data_starts[run_idx[i]] + range_offsets[i] :][
            : n_bytes[i]
        ].tobytes()
    return pa.table(
        [
            doc_id[run_idx],
            start[run_idx] + range_offsets,
            start[run_idx] + range_offsets + n_bytes,
            texts,
        ],
        _MATCHES_SCHEMA,
    )


@stored_result
def _findings(
    fragments: DataFrame, window: int, gram: int, windows_per_shard: int
) -> DataFrame:
    part_windows = max(2, windows_per_shard // _PARTS_PER_SHARD)
    shared_runs = _shared_runs(fragments, window, gram, part_windows)
    run_offset, n_windows = _unpack_run(col("run"))
    salt = pmod(xxhash64("doc_id", col("start") + run_offset), col("parts"))
    sharded_runs = (
        fragments.join(shared_runs.hint("merge"), _FRAGMENT_KEY)
        .select(*_FRAGMENT_KEY, "text", inline("runs"))
        .select(
            assign_shard(
                xxhash64("key", salt), total(shared_runs, "windows"), windows_per_shard
            ),
            "key",
            "doc_id",
            (col("start") + run_offset).alias("start"),
            (col("parts") > 1).alias("is_split"),
            _slice_bytes(
                col("text"), run_offset, run_offset + n_windows + window - 1
            ).alias("text"),
        )
    )
    schema = "doc_id long, start long, end long, text binary"
    return map_shards(sharded_runs, partial(_search_shard, window=window), schema)


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    The spans are sorted and share no window, so their end offsets are also increasing.
    """

    def is_group_start(span: Column, index: Column) -> Column:
        return coalesce(get(spans, index - 1)["end"] < span["start"], lit(True))

    def is_group_end(span: Column, index: Column) -> Column:
        return coalesce(get(spans, index + 1)["start"] > span["end"], lit(True))

    return zip_with(
        F.filter(spans, is_group_start)["start"],
        F.filter(spans, is_group_end)["end"],
        _make_span,
    )


@stored_result
def repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Return the sorted, maximal `spans` to remove for each `doc_id` with repeated passages.

    A span holds `start` and exclusive `end` offsets into the text's UTF-8 bytes. Matches never
    cross document boundaries, may overlap, and are computed on the input before any removal.
    """
    if min_bytes < WORD_BYTES:
        raise ValueError(f"A passage must be at least {WORD_BYTES} bytes long.")
    fragments = _split_into_fragments(select_text_bytes(documents), min_bytes)
    confirmed_matches = []
    for gram in chain((min_bytes * 8 // 25, min_bytes * 17 // 20), repeat(min_bytes)):
        matches = _findings(
            fragments, min_bytes, max(gram, WORD_BYTES), windows_per_shard
        )
        confirmed_matches.append(matches.filter(col("text").isNull()))
        fragments = matches.filter(col("text").isNotNull()).drop("end")
        if not fragments.count():
            break
    spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
    doc_spans = (
        reduce(DataFrame.unionByName, confirmed_matches).groupBy("doc_id").agg(spans)
    )
    return doc_spans.select("doc_id", bind(col("spans"), _merged).alias("spans"))


def _remove_span_bytes(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans as a string, which Spark does not validate as UTF-8."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(data).cast("long"))
    gaps = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return array_join(gaps, "")


def _remove_span_characters(text: Column, spans: Column) -> Column:
    """Remove every character that has at least one byte in a span."""

    def remove_spans(data: Column) -> Column:
        def find_char_boundary(offset: Column, direction: int) -> Column:
            def is_char_start(pos: Column) -> Column:
                return ~_slice_bytes(data, pos, pos + 1).between(
                    lit(b"\x80"), lit(b"\xbf")
                )

            candidates = (offset + direction * distance for distance in range(4))
            return coalesce(
                *(when(is_char_start(pos), pos) for pos in candidates), offset
            )

        def align_span(span: Column) -> Column:
            return _make_span(
                find_char_boundary(span["start"], -1),
                find_char_boundary(span["end"], 1),
            )

        return bind(
            transform(spans, align_span),
            lambda aligned: _remove_span_bytes(data, aligned),
        )

    return bind(text.cast("binary"), remove_spans)


def report(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `spans` (see `repeated_spans`) and `kept` bytes.

    Null or empty text has zero bytes. Among identical texts, the one with the smallest id is kept,
    minus any passages repeated within it. Null and duplicate ids, extra columns and empty tables
    follow the package-wide conventions.
    """
    annotated = join_annotations(
        select_text_bytes(documents),
        repeated_spans(documents, min_bytes, windows_per_shard),
    )
    spans = coalesce("spans", array())
    return annotated.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        bind(col("text"), lambda data: _remove_span_bytes(data, spans))
        .cast("binary")
        .alias("kept"),
    )


def drop_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    windows_per_shard: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Remove `repeated_spans` and drop documents that become empty, preserving all columns.

    Characters partially covered by a span are removed entirely, so the text remains valid UTF-8.
    """
    edits = repeated_spans(documents, min_bytes, windows_per_shard)
    return apply_text_edits(
        documents, edits.withColumnRenamed("spans", "edit"), _remove_span_characters
    )
