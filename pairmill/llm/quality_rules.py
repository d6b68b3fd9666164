"""Rule-based quality filtering: per-document checks, then per-host boilerplate removal.

Lines shared by many documents from one host are treated as boilerplate (menus, footers, notices).
Lines are normalised and hashed, and those whose per-host document frequency exceeds the thresholds
are removed. Documents with too little text remaining are rejected. Only hashes and counts are
shuffled for this, and only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pairmill.llm.corpus import (
    WORD_CHAR_PATTERN,
    bind,
    apply_text_edits,
    one_based_range,
    evaluate_once,
    deduplicate_by_key,
)
from pairmill.llm.lines import explode_lines, split_lines, without_lines
from pairmill.llm.tasks import store, stored_result

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds for the quality rules.

    Attributes:
        min_words: Minimum word count for a text to pass.
        window_words: Size, in words, of the sliding window used to detect repetition in a text.
        max_repeat_percent: Maximum percentage of a text's words that may be in repeated windows.
        max_documents: A line in more than this many of a host's documents is boilerplate.
        max_host_percent: A line in more than this percentage of a host's documents is boilerplate.
        free_documents: A line in at most this many of a host's documents is never boilerplate.
        min_words_left: Minimum remaining word count for a document that has lines removed.
        min_percent_left: Minimum percentage of words that must remain after line removal.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_documents: int = 100
    max_host_percent: int = 1
    free_documents: int = 5
    min_words_left: int = 10
    min_percent_left: int = 25


def _split_words(text: Column | str) -> Column:
    return array_remove(split(text, _WHITESPACE_PATTERN), "")


def _count_duplicates(values: Column) -> Column:
    return bind(values, lambda items: size(items) - size(array_distinct(items)))


def _count_words_in_repeated_windows(words: Column, width: int) -> Column:
    """Count words covered by repeated windows, skipping the sort if all window hashes are unique."""
    starts = one_based_range(size(words) - width + 1)

    def slice_window(items: Column, start: Column) -> list[Column]:
        """Index elements individually, because Spark's `slice` copies the whole array each time."""
        return [items[start + offset] for offset in range(-1, width - 1)]

    def make_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", *slice_window(words, start)).alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_repeated(window: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_windows, index + offset)["text"] for offset in (-1, 1)
            )
            return window["text"].eqNullSafe(prev_text) | window["text"].eqNullSafe(
                next_text
            )

        return sort_array(F.filter(sorted_windows, is_repeated)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = transform(
            repeated_starts, lambda start, i: get(repeated_starts, i + 1) - start
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(width)))

    def hash_windows(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(*slice_window(word_hashes, start))
        )

    window_hashes = bind(transform(words, lambda word: xxhash64(word)), hash_windows)
    repeated_starts = bind(
        sort_array(transform(starts, make_window)), find_repeated_starts
    )
    return when(
        _count_duplicates(window_hashes) > 0, bind(repeated_starts, count_covered_words)
    ).otherwise(0)


def _apply_base_rules(texts: DataFrame, rules: RuleSettings) -> DataFrame:
    words = col("words")
    lines_with_words = F.filter(
        split_lines("text"), lambda line: line.rlike(WORD_CHAR_PATTERN)
    )
    metric_exprs = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicates(lines_with_words),
        "n_repeat_words": _count_words_in_repeated_windows(words, rules.window_words),
    }
    metrics = texts.select(
        "doc_id", "text", evaluate_once(_split_words("text")).alias("words")
    ).select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def normalize_line(line: Column) -> Column:
    """Lowercase a line, replace each digit sequence with 0, and trim and collapse whitespace."""
    return array_join(_split_words(regexp_replace(lower(line), "[0-9]+", "0")), " ")


def _find_boilerplate(texts: DataFrame, rules: RuleSettings) -> DataFrame:
    """Return `removed_lines` and the `removed_words` count for each document with boilerplate.

    Counts are materialised before the join so that Spark can handle skew from a hot host or line.
    """
    lines = explode_lines(texts, "host").select(
        "*", evaluate_once(normalize_line(col("line"))).alias("plain")
    )
    n_spaces = octet_length("plain") - octet_length(replace("plain", lit(" ")))
    line_key = xxhash64("host", "plain").alias("key")
    n_words = (n_spaces + 1).alias("words")
    lines = store(
        lines.select("doc_id", "host", "number", line_key, n_words), "hashed-lines"
    )

    doc_count = col("documents")
    line_counts = lines.groupBy("host", "key").agg(
        count_distinct("doc_id").alias("documents")
    )
    shared_lines = store(
        line_counts.filter(doc_count > rules.free_documents), "shared-lines"
    )
    host_counts = store(texts.groupBy("host").agg(count("*").alias("of_host")), "hosts")
    boilerplate = shared_lines.join(host_counts, "host").filter(
        (doc_count > rules.max_documents)
        | (100 * doc_count > rules.max_host_percent * col("of_host"))
    )
    return (
        lines.join(boilerplate, ["host", "key"], "left_semi")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("removed_words"),
        )
    )


@stored_result
def assess(
    documents: DataFrame, host: str = "source", rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Evaluate the quality rules for each document. `host` names the column that holds its host.

    Returns:
        `doc_id`; `n_words`; `word_chars` (total characters in words); `n_symbols`; `n_dup_lines`
        (lines that contain a word and duplicate an earlier line); `n_repeat_words`; `base_failed`
        (whether the text is too short or too repetitive); `kept`; `removed_lines` (boilerplate
        line numbers); and `n_words_left` (word count after boilerplate removal).

    Null or empty text has no words and fails. Documents with a null host are grouped as one host,
    and a line counts once per document however often it occurs. Null and duplicate ids, extra
    columns and empty tables follow the package-wide conventions.
    """
    texts = deduplicate_by_key(documents).select(
        col("doc_id").cast("long"),
        xxhash64(host).alias("host"),
        coalesce("text", lit("")).alias("text"),
    )
    n_words_left = col("n_words") - coalesce("removed_words", lit(0))
    too_few_words_left = (n_words_left < col("n_words")) & (
        (n_words_left < rules.min_words_left)
        | (100 * n_words_left < rules.min_percent_left * col("n_words"))
    )
    base_results = _apply_base_rules(texts, rules)
    return base_results.join(_find_boilerplate(texts, rules), "doc_id", "left").select(
        *base_results.columns,
        (~col("base_failed") & ~too_few_words_left).alias("kept"),
        coalesce("removed_lines", array()).alias("removed_lines"),
        n_words_left.alias("n_words_left"),
    )


def clean_documents(
    documents: DataFrame, host: str = "source", rules: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the documents that pass `assess` with boilerplate removed, preserving all columns."""
    changed = assess(documents, host, rules).filter(
        ~col("kept") | (size("removed_lines") > 0)
    )
    edits = changed.select("doc_id", struct("kept", "removed_lines").alias("edit"))

    def apply_edit(text: Column, edit: Column) -> Column:
        return when(edit["kept"], without_lines(text, edit["removed_lines"])).otherwise(
            ""
        )

    return apply_text_edits(documents, edits, apply_edit)
