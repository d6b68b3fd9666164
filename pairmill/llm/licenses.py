"""Detect licenses in documents by comparing word bigrams to templates with the Dice coefficient.

A license may be one sentence, a block of wrapped lines within other legal text, or the whole
document, so every run of consecutive sentences is a candidate passage. A passage with `a` bigrams
and a template with `b` can reach a coefficient `t` only if they share at least bt/(2-t) bigrams and
`a` is at most b(2-t)/t. Each text is therefore searched only for templates with enough overlap, and
each passage is compared only to templates whose size bounds it meets. The implementation uses only
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    element_at,
    exists,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    lower,
    min_by,
    regexp_extract_all,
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
    bind,
    one_based_range,
    evaluate_once,
    select_texts,
    join_annotations,
)
from pairmill.llm.license_templates import build_standard_templates
from pairmill.llm.tasks import store, stored_result
from pairmill.operators.key_filter import prefilter
from pairmill.sources.tables import create_small_dataframe

MIN_DICE_PERCENT = 85

# Limited because the templates are broadcast and their bigrams are embedded in the query plan.
MAX_TEMPLATE_CHARS = 2_000_000

# Words consist of letters and digits. Dotted version numbers stay a single token.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"

# Split at a newline or terminal punctuation, consuming any comment markers and blank lines after it.
_SENTENCE_END_PATTERN = r"(?:\n|[.!?]\s)[^\p{L}\p{N}]*+"

# Spelling variants that are normalized before matching.
_CANONICAL_SPELLINGS = {"licence": "license", "https": "http"}

_RUNS_SCHEMA = "array<struct<first: int, bigrams: array<long>, grew: boolean>>"
_MATCHES_SCHEMA = """array<struct<first: int, last: int, agreement: int,
    dice: double, shared_bigrams: int, license: string>>"""


def _normalize_text(text: Column | str) -> Column:
    text = lower(text)
    for variant, canonical in _CANONICAL_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _extract_words(normalized_text: Column | str) -> Column:
    return regexp_extract_all(normalized_text, lit(_WORD_PATTERN), 0)


def _pairs(words: Column) -> Column:
    """Return the hash of every word bigram, including duplicates."""

    def hash_pairs(tokens: Column) -> Column:
        return transform(
            one_based_range(size(tokens) - 1),
            lambda i: xxhash64(tokens[i - 1], tokens[i]),
        )

    return bind(words, hash_pairs)


def _hash_bigrams(words: Column) -> Column:
    """Return the hashes of the distinct word bigrams."""
    return array_distinct(_pairs(words))


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], percent: int
) -> DataFrame:
    """Return each `template` with its `license`, bigrams (`wording`) and passage size bounds."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold at most {MAX_TEMPLATE_CHARS} characters."
        )
    rows = [
        {"template": i, "license": name, "text": text}
        for i, (name, text) in enumerate(templates)
    ]
    n_bigrams = size("wording")
    return (
        create_small_dataframe(
            spark, rows, "template long, license string, text string"
        )
        .select(
            "template",
            "license",
            _hash_bigrams(_extract_words(_normalize_text("text"))).alias("wording"),
        )
        .filter(n_bigrams > 0)
        .withColumn("smallest", ceil(n_bigrams * percent / (200 - percent)).cast("int"))
        .withColumn("largest", floor(n_bigrams * (200 - percent) / percent).cast("int"))
    )


def _find_candidate_templates(texts: DataFrame, template_table: DataFrame) -> DataFrame:
    """For each `doc_id`, return the `templates` that share enough bigrams with its text to match."""
    template_bigrams = template_table.agg(
        array_distinct(flatten(collect_list("wording")))
    ).first()[0]
    matched_bigrams = F.filter(
        _pairs(_extract_words(_normalize_text("text"))),
        lambda bigram: bigram.isin(template_bigrams),
    )
    # A text that contains `smallest` of a template's bigrams has one at or after that position.
    join_keys = F.slice("wording", col("smallest"), size("wording"))
    template = struct("license", "wording", "smallest", "largest")
    return (
        texts.select(
            "doc_id", evaluate_once(array_distinct(matched_bigrams)).alias("held")
        )
        .select("*", explode("held").alias("key"))
        .join(
            broadcast(template_table.select("*", explode(join_keys).alias("key"))),
            "key",
        )
        .filter(size("held") >= col("smallest"))
        .filter(size(array_intersect("held", "wording")) >= col("smallest"))
        .groupBy("doc_id")
        .agg(collect_set(template).alias("templates"))
    )


def _extend_runs(runs: Column, sentence: Column, previous_word: Column) -> Column:
    """Extend `runs` with `sentence` and start a new run at it, returning the runs longest first.

    A run is pruned when it exceeds the `largest` size or when a shorter run has the same bigrams.
    This bounds the number of runs even for highly repetitive text.
    """

    def add_bigrams(new_bigrams: Column) -> Column:
        def extend_run(run: Column) -> Column:
            def build_run(bigrams: Column) -> Column:
                return struct(
                    run["first"], bigrams, size(bigrams) > size(run["bigrams"])
                )

            return bind(array_union(run["bigrams"], new_bigrams), build_run)

        return transform(runs, extend_run).cast(_RUNS_SCHEMA)

    def prune_runs(all_runs: Column) -> Column:
        def should_keep(run: Column, i: Column) -> Column:
            next_run_size = coalesce(size(get(all_runs, i + 1)["bigrams"]), lit(-1))
            return size(run["bigrams"]).between(next_run_size + 1, col("largest"))

        return F.filter(all_runs, should_keep)

    extended_runs = bind(
        _pairs(concat(array(previous_word), sentence["words"])), add_bigrams
    )
    new_run = struct(sentence["number"], _hash_bigrams(sentence["words"]), lit(True))
    return bind(concat(extended_runs, array(new_run).cast(_RUNS_SCHEMA)), prune_runs)


def _match_best_template(run: Column, last_sentence: Column, percent: int) -> Column:
    """Return the run's best match among `templates` as a `_MATCHES_SCHEMA` element, or null."""
    run_size = size(run["bigrams"])

    def is_within_size_bounds(template: Column) -> Column:
        return run_size.between(template["smallest"], template["largest"])

    def compute_overlap(template: Column) -> Column:
        return struct(
            size(array_intersect(run["bigrams"], template["wording"])).alias("shared"),
            (run_size + size(template["wording"])).alias("both"),
            template["license"].alias("license"),
        )

    def add_sort_key(overlap: Column) -> Column:
        return struct(
            -overlap.shared / overlap.both,
            -overlap.shared,
            overlap.license,
            overlap.alias("fit"),
        )

    def select_best_match(overlaps: Column) -> Column:
        agreement = array_max(
            transform(overlaps, lambda overlap: 3 * overlap.shared - overlap.both)
        )

        def build_match(overlap: Column) -> Column:
            dice = 2 * overlap.shared / overlap.both
            return struct(
                run["first"],
                last_sentence,
                agreement,
                dice,
                overlap.shared,
                overlap.license,
            )

        return when(
            size(overlaps) > 0,
            bind(array_min(transform(overlaps, add_sort_key)).fit, build_match),
        )

    overlaps = transform(F.filter("templates", is_within_size_bounds), compute_overlap)
    overlaps = F.filter(
        overlaps, lambda overlap: 200 * overlap.shared >= percent * overlap.both
    )
    n_known = size(array_intersect(run["bigrams"], "known"))
    return when(
        run["grew"] & ((200 - percent) * n_known >= percent * run_size),
        bind(overlaps, select_best_match),
    )


def _find_matches(candidate_texts: DataFrame, percent: int) -> DataFrame:
    """Return the sentence runs in each `text` that match one of its candidate `templates`."""

    def tokenize_sentence(sentence_text: Column, index: Column) -> Column:
        return struct(
            index.alias("number"), _extract_words(sentence_text).alias("words")
        )

    def build_state(runs: Column, last_word: Column, matches: Column) -> Column:
        return struct(
            runs.alias("runs"), last_word.alias("word"), matches.alias("found")
        )

    def process_sentence(acc: Column, sentence: Column) -> Column:
        def append_matches(new_matches: Column) -> Column:
            return when(
                size(new_matches) > 0, concat(acc.found, new_matches)
            ).otherwise(acc.found)

        def update_state(runs: Column) -> Column:
            run_matches = transform(
                runs, lambda run: _match_best_template(run, sentence["number"], percent)
            )
            new_matches = F.filter(run_matches, lambda match: match.isNotNull()).cast(
                _MATCHES_SCHEMA
            )
            return build_state(
                runs,
                element_at(sentence["words"], -1),
                bind(new_matches, append_matches),
            )

        return bind(_extend_runs(acc.runs, sentence, acc.word), update_state)

    sentences = transform(
        split(_normalize_text("text"), _SENTENCE_END_PATTERN), tokenize_sentence
    )
    sentences = F.filter(sentences, lambda sentence: size(sentence["words"]) > 0)
    initial_state = build_state(
        array().cast(_RUNS_SCHEMA), lit(""), array().cast(_MATCHES_SCHEMA)
    )
    return (
        candidate_texts.withColumn(
            "largest", evaluate_once(array_max("templates.largest"))
        )
        .withColumn(
            "known", evaluate_once(array_distinct(flatten("templates.wording")))
        )
        .select(
            "doc_id",
            inline(
                aggregate(
                    sentences, initial_state, process_sentence, lambda acc: acc.found
                )
            ),
        )
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Greedily select non-overlapping matches in descending order of `agreement`."""
    first = col("first")
    last = col("last")
    agreement = col("agreement")

    def exceeds_preceding_max(
        value: Column, column: Column, keys: list[Column], *order_by: Column
    ) -> Column:
        window = Window.partitionBy("doc_id", *keys).orderBy(*order_by)
        preceding_max = F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(value > preceding_max, lit(True))

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        has_overlap = exists(
            acc, lambda other: (other.first <= match.last) & (match.first <= other.last)
        )
        return when(has_overlap, acc).otherwise(concat(acc, array(match)))

    match = struct(*matches.drop("doc_id").columns).alias("match")
    ranked = sort_array(collect_list(struct(-agreement, last - first, first, match)))
    position_window = Window.partitionBy("doc_id").orderBy(first, last)
    # A match enclosing one at least as good is never selected. Pruning these keeps clusters small.
    return (
        matches.repartition("doc_id")
        .withColumn(
            "needs_end", exceeds_preceding_max(agreement, agreement, [first], last)
        )
        .withColumn(
            "needs_start",
            exceeds_preceding_max(agreement, agreement, [last], first.desc()),
        )
        .filter(col("needs_end") & col("needs_start"))
        .withColumn("opens", exceeds_preceding_max(first, last, [], first, last))
        .withColumn("cluster", count_if("opens").over(position_window))
        .groupBy("doc_id", "cluster")
        .agg(ranked["match"].alias("ranked"))
        .select(
            "doc_id",
            inline(
                aggregate("ranked", array().cast(_MATCHES_SCHEMA), append_if_disjoint)
            ),
        )
        .drop("agreement")
    )


@stored_result
def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Return one row per passage that matches one of the (license, text) `templates`.

    When passages overlap, keep the one with the highest agreement with a template: the number of
    shared bigrams minus the number of unshared ones. Ties go to the shorter passage, then to the
    earlier one.

    Returns:
        `doc_id`; `first` and `last`, the passage's zero-based sentence indices; and the `dice`
        coefficient, `shared_bigrams` and `license` of its best template. Ties between templates go
        to the one with more shared bigrams, then to the license that sorts first.
    """
    if not 0 < min_dice_percent <= 100:
        raise ValueError("min_dice_percent must be from 1 to 100.")
    templates = build_standard_templates() if templates is None else templates
    template_table = store(
        _build_template_table(documents.sparkSession, templates, min_dice_percent),
        "templates",
    )
    texts = select_texts(documents)
    candidates = store(
        _find_candidate_templates(texts, template_table), "candidate-templates"
    )
    candidate_texts = join_annotations(
        prefilter(texts, candidates, "doc_id"), candidates, "inner"
    )
    return _drop_overlapping_matches(_find_matches(candidate_texts, min_dice_percent))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_dice_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Summarize the `find_licenses` matches for each document.

    Returns:
        `doc_id`; `license` and `dice` of the match with the most shared bigrams, with ties going to
        the higher coefficient and then to the license that sorts first; the document's distinct
        `licenses`, sorted; and `n_matches`.

    A text with no match, such as a null or empty one, gets a null license and an empty list. Null
    and duplicate ids, extra columns and empty tables are handled as in the rest of this package.
    """
    sort_key = struct(-col("shared_bigrams"), -col("dice"), "license")
    match_summary = (
        find_licenses(documents, templates, min_dice_percent)
        .groupBy("doc_id")
        .agg(
            min_by(struct("license", "dice"), sort_key).alias("main"),
            sort_array(collect_set("license")).alias("licenses"),
            count("*").alias("n_matches"),
        )
    )
    return (
        select_texts(documents)
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            "main.*",
            coalesce("licenses", array()).alias("licenses"),
            coalesce("n_matches", lit(0)).alias("n_matches"),
        )
    )
