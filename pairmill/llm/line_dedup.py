"""Deduplicate lines that match an earlier line exactly or within a small edit distance.

This is a segment-partition join (Pass-Join; Li, Deng, Wang and Feng, 2011). If a line is split into
`max_edits + 1` segments, any line within that distance contains one of them unchanged, at nearly
the same position. Segments are therefore indexed by line length, each line probes the index with a
few of its substrings, and candidate pairs are verified with a banded bit-parallel edit distance.
The join finds every pair within the limit and uses only built-in Spark functions.

Exact duplicates are reduced to their first occurrence before the join, which shuffles hashes. Text
is fetched only for candidate lines. When many lines share a segment (a hot key), the remainder of
each line is segmented again, and keys that are still hot are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from pairmill.llm.corpus import evaluate_once, select_texts, join_annotations
from pairmill.llm.edit_distance import (
    MAX_DISTANCE_LIMIT,
    bigram_parity,
    edit_distance,
    may_be_within_distance,
)
from pairmill.llm.lines import explode_lines, remove_lines, split_lines, without_lines
from pairmill.llm.tasks import repartition_across_cores, store, stored_result
from pairmill.operators.key_filter import prefilter

# Lines are identified by a 128-bit digest.
_DIGEST_COLUMNS = ["high", "low"]

# Maximum number of times that lines sharing a hot key are re-segmented.
_REFINEMENT_ROUNDS = 2


@dataclass(frozen=True)
class EditSettings:
    """Settings for near-duplicate line matching.

    Attributes:
        max_edits: Maximum number of character insertions, deletions and substitutions.
        min_chars: Shorter lines match only exact duplicates, as a few edits change their meaning.
        crowd_size: A segment shared by more lines than this is a hot key. Does not affect results.
    """

    max_edits: int = 2
    min_chars: int = 20
    crowd_size: int = 1_000

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= MAX_DISTANCE_LIMIT
            or self.min_chars <= self.max_edits
        ):
            raise ValueError(
                f"max_edits must be from 0 to {MAX_DISTANCE_LIMIT}, and below min_chars."
            )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width, truncated to four leading bits so close lengths share an index."""
    width = greatest(floor(length / (max_edits + 1)), lit(1)).cast("int")
    low_bits = greatest(F.length(F.bin(width)) - 4, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", width, low_bits), low_bits
    )


def _starts(
    width: Column, max_edits: int, shifted: bool
) -> Iterator[tuple[int, Column]]:
    """Yield the index and start of each segment or, if `shifted`, of its shifted substrings.

    The first half of the segments is aligned to the start of the line and the rest to its end. Some
    unchanged segment has no more edits than segments on either side, which bounds its shift.
    """
    for before in range(max_edits + 1):
        after = max_edits - before
        start = (
            before * width if before <= after else col("length") - (after + 1) * width
        )
        max_shift = min(before, after)
        yield from (
            (before, start + shift)
            for shift in range(-max_shift, max_shift + 1)
            if bool(shift) == shifted
        )


def _with_substrings(
    lines: DataFrame,
    max_edits: int,
    build_element: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Add the `length`, `segments` and additional `probes` of each `line`.

    Both arrays contain `build_element(key, start, width)` for each substring. A line probes for
    lines of equal or shorter length, which may be indexed under the next smaller width.
    """

    def build_substrings(width: Column, shifted: bool) -> list[Column]:
        return [
            build_element(
                xxhash64(width, lit(n), substring("line", start + 1, width)),
                start,
                width,
            )
            for n, start in _starts(width, max_edits, shifted)
        ]

    length = col("length")
    own_width = col("own")
    min_width = col("narrower")
    shifted_probes = build_substrings(own_width, shifted=True)
    all_probes = array(
        *shifted_probes,
        *build_substrings(min_width, False),
        *build_substrings(min_width, True),
    )
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("own", _segment_width(length, max_edits))
        .withColumn("narrower", _segment_width(length - max_edits, max_edits))
        .withColumn("segments", array(*build_substrings(own_width, shifted=False)))
        .withColumn(
            "probes",
            when(min_width < own_width, all_probes).otherwise(array(*shifted_probes)),
        )
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    return explode_lines(texts).select(
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        struct("doc_id", "number").alias("place"),
        "line",
    )


def _aggregate_distinct_lines(lines: DataFrame, settings: EditSettings) -> DataFrame:
    """Return each distinct line's first `place`, number of `copies`, `segments` and `probes`."""
    meets_min_length = col("length") >= settings.min_chars
    keys = (
        when(meets_min_length, col(name)).alias(name) for name in ("segments", "probes")
    )
    entry = struct("place", *keys)
    return (
        _with_substrings(lines, settings.max_edits, lambda key, _start, _width: key)
        .select(*_DIGEST_COLUMNS, evaluate_once(entry).alias("entry"))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("entry").alias("entry"), count("*").alias("copies"))
        .select(*_DIGEST_COLUMNS, "entry.*", "copies")
    )


def _find_shared_keys(distinct: DataFrame) -> DataFrame:
    """Return the `segments` and `probes` that each line shares with another, keyed by `high`."""
    index = (
        distinct.select("high", explode("segments").alias("key"))
        .groupBy("key")
        .agg(F.min("high").alias("holder"), count("*").alias("holders"))
    )
    probes = distinct.select(
        "high",
        size("segments").alias("own"),
        posexplode(concat("segments", "probes")).alias("probe", "key"),
    )
    # Materialize the index before the join so that Spark can split the probes of a hot key.
    matches = probes.join(store(index, "segment-index").hint("merge"), "key").filter(
        (col("holders") > 1) | (col("holder") != col("high"))
    )
    # Lines sharing a segment each get a match. Emit both sides so a sole holder gets one too.
    match_sides = array(
        struct("high", (col("probe") < col("own")).alias("holds")),
        struct(col("holder").alias("high"), lit(True).alias("holds")),
    )
    return (
        matches.select("key", inline(match_sides))
        .groupBy("high")
        .agg(
            collect_set(when(col("holds"), col("key"))).alias("segments"),
            collect_set("key").alias("probes"),
        )
    )


@stored_result
def _suspects(lines: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return the lines that share a key with another, with their text, shared keys and sketch."""
    shared_keys = store(_find_shared_keys(distinct), "shared-segments")
    candidate_keys = distinct.select(*_DIGEST_COLUMNS, "place").join(
        shared_keys, "high"
    )
    texts = prefilter(lines, shared_keys, "high").select("place", "line")
    candidates = repartition_across_cores(candidate_keys, "place").join(
        texts.hint("merge"), "place"
    )
    return candidates.withColumn("parity", bigram_parity(col("line")))


def _refine_blocking_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Remove the matched substring from each entry's `line` and re-key it on the remainder.

    When two lines match on an unchanged segment, all their edits are in the remainder.
    """

    def build_span(key: Column, start: Column, width: Column) -> Column:
        return struct(
            key.alias("key"), start.alias("start"), (start + width).alias("end")
        )

    substrings = concat("segments", "probes")
    matched = explode(F.filter(substrings, lambda span: span["key"] == col("key")))
    prefix = left("line", "part.start")
    suffix = substr("line", col("part.end") + 1)
    remainders = (
        _with_substrings(entries, max_edits, build_span)
        .select(*entries.columns, matched.alias("part"))
        .withColumns({"line": concat(prefix, suffix), "path": xxhash64("path", "key")})
    )
    return (
        _with_substrings(remainders, max_edits, lambda key, _start, _width: key)
        .select(
            *entries.drop("key").columns, posexplode(substrings).alias("probe", "key")
        )
        .withColumn("holds", col("holds") & (col("probe") <= max_edits))
        .drop("probe")
    )


def _build_index_entries(candidates: DataFrame, settings: EditSettings) -> DataFrame:
    """Return one row per line and shared `key`, with the `path` of hot keys it was refined from.

    `holds` is true if the key is one of the line's segments, and `blocks` is the number of salt
    buckets that the key's indexed lines are spread over. `whole` is the full line text.
    """
    join_keys = ["path", "key"]
    max_edits = settings.max_edits
    entries = candidates.select("*", explode("probes").alias("key")).select(
        lit(0).cast("long").alias("path"),
        *("key", "line", *_DIGEST_COLUMNS, "place", "parity"),
        col("line").alias("whole"),
        F.length("line").alias("whole_length"),
        array_contains("segments", col("key")).alias("holds"),
    )
    num_blocks = ceil(count_if("holds") / settings.crowd_size).alias("blocks")
    # The remainder of a shorter line could have fewer characters than segments.
    can_refine = F.min(F.length("line")) >= 3 * (max_edits + 1)
    final_entries = []
    for rounds_left in reversed(range(_REFINEMENT_ROUNDS + 1)):
        should_refine = (can_refine & lit(rounds_left > 0 and max_edits > 0)).alias(
            "goes_on"
        )
        hot_keys = (
            entries.groupBy(*join_keys)
            .agg(num_blocks, should_refine)
            .filter(col("blocks") > 1)
        )
        hot_keys = store(hot_keys, "crowded-segments")
        annotated = entries.join(hot_keys, join_keys, "left").fillna(
            {"blocks": 1, "goes_on": False}
        )
        final_entries.append(annotated.filter(~col("goes_on")).drop("line"))
        if not hot_keys.filter("goes_on").count():
            break
        hot_entries = annotated.filter("goes_on").select(*entries.columns)
        entries = store(_refine_blocking_keys(hot_entries, max_edits), "finer-segments")
    return reduce(DataFrame.unionByName, final_entries)


def _find_near_duplicate_pairs(
    candidates: DataFrame, settings: EditSettings
) -> DataFrame:
    """Return near-duplicate pairs as the later line's digest, earlier `source` and `distance`."""
    entries = _build_index_entries(candidates, settings)
    max_edits = settings.max_edits
    index = entries.filter("holds").withColumn(
        "block", pmod(xxhash64("place"), "blocks")
    )
    probes = entries.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    distance = edit_distance(col("probe.whole"), col("index.whole"), max_edits)
    # The join evaluates these in order, so it verifies few pairs and emits only true matches.
    join_conditions = [
        *(
            col(f"probe.{name}") == col(f"index.{name}")
            for name in ("path", "key", "block")
        ),
        may_be_within_distance(col("probe.parity"), col("index.parity"), max_edits),
        (col("probe.whole_length") - col("index.whole_length")).between(0, max_edits),
        col("probe.place") != col("index.place"),
        distance <= max_edits,
    ]
    probe_is_later = col("probe.place") > col("index.place")
    digest = (
        when(probe_is_later, col(f"probe.{name}"))
        .otherwise(col(f"index.{name}"))
        .alias(name)
        for name in _DIGEST_COLUMNS
    )
    source = least("probe.place", "index.place")
    return (
        probes.alias("probe")
        .join(index.alias("index").hint("merge"), join_conditions)
        .select(*digest, source.alias("source"), distance.alias("distance"))
        .distinct()
    )


@stored_result
def repeated_lines(
    documents: DataFrame, settings: EditSettings = EditSettings()
) -> DataFrame:
    """Return one row per line that duplicates an earlier one (by `doc_id`, then line `number`).

    Returns:
        `doc_id` and `number`; `source_doc_id`, `source_number` and `distance` of the line that it
        duplicates; and `n_links`. An exact duplicate has one link, to its first occurrence, which
        is its source. A first occurrence links to every distinct earlier line within the limit,
        and its source is the closest one, with ties going to the earliest.

    Lines are compared against the original input, so a source may itself be a duplicate. Blank
    lines are never duplicates.
    """
    lines = _hash_lines(select_texts(documents))
    distinct = store(_aggregate_distinct_lines(lines, settings), "distinct-lines")
    nearest_matches = (
        _find_near_duplicate_pairs(_suspects(lines, distinct), settings)
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min(struct("distance", "source")).alias("near"), count("*").alias("links")
        )
    )
    duplicates = (
        distinct.join(nearest_matches, _DIGEST_COLUMNS, "left")
        .filter((col("copies") > 1) | col("near").isNotNull())
        .select(*_DIGEST_COLUMNS, col("place").alias("first"), "near", "links")
    )
    is_exact_duplicate = col("place") != col("first")
    source = when(is_exact_duplicate, col("first")).otherwise(col("near.source"))
    return (
        lines.join(store(duplicates, "repeated-lines"), _DIGEST_COLUMNS)
        .filter(is_exact_duplicate | col("near").isNotNull())
        .select(
            "place.*",
            source["doc_id"].alias("source_doc_id"),
            source["number"].alias("source_number"),
            when(is_exact_duplicate, 0)
            .otherwise(col("near.distance"))
            .alias("distance"),
            when(is_exact_duplicate, 1).otherwise(col("links")).alias("n_links"),
        )
    )


def _aggregate_by_document(duplicates: DataFrame) -> DataFrame:
    duplicate = struct("number", "source_doc_id", "source_number", "distance")
    return (
        duplicates.groupBy("doc_id")
        .agg(
            sort_array(collect_list(duplicate)).alias("repeats"),
            F.sum("n_links").alias("links"),
        )
        .withColumn("removed_lines", col("repeats.number"))
    )


def build_report(
    documents: DataFrame, settings: EditSettings = EditSettings()
) -> DataFrame:
    """Summarize the effect of removing `repeated_lines` from each document.

    Returns:
        `doc_id`; `n_lines`; `n_removed`, of which `n_near` are near-duplicates; `n_links`; the
        `repeats` with their sources; and the remaining `text`.

    A null or empty text counts as one blank line and is left unchanged. Null and duplicate ids,
    extra columns and empty tables are handled as in the rest of this package.
    """
    annotated = join_annotations(
        select_texts(documents),
        _aggregate_by_document(repeated_lines(documents, settings)),
    )
    duplicates = coalesce("repeats", array())
    text = col("text")
    deduplicated_text = without_lines(text, col("removed_lines"))
    return annotated.select(
        "doc_id",
        size(split_lines(text)).cast("long").alias("n_lines"),
        size(duplicates).cast("long").alias("n_removed"),
        size(array_remove(duplicates["distance"], 0)).cast("long").alias("n_near"),
        coalesce("links", lit(0)).alias("n_links"),
        duplicates.alias("repeats"),
        when(col("repeats").isNull(), text).otherwise(deduplicated_text).alias("text"),
    )


def drop_repeated_lines(
    documents: DataFrame, settings: EditSettings = EditSettings()
) -> DataFrame:
    """Remove `repeated_lines`, keeping all columns and dropping documents that become empty."""
    return remove_lines(
        documents, _aggregate_by_document(repeated_lines(documents, settings))
    )
