"""Statistics and weights of unhashed terms, for interpreting the hashed feature vectors.

The inputs are documents: any rows with a non-null `text`. Per-document values are computed within
the row, so only partial aggregates for each term are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from pairmill.functions.numbers import BINARY_LABELS
from pairmill.functions.text import (
    MIN_DOC_FREQ,
    idf,
    is_term,
    tokens,
    without_stop_words,
)
from pairmill.functions.vectors import unpack_vector
from pairmill.operators.joins import lookup_join, sample_for_skew
from pairmill.operators.ranking import top_per_group
from pairmill.workspace import stage

# Sentinel term that tokenization never produces. Adding it once to every document gives the
# document count in the same pass as all other frequencies.
DOCUMENT_COUNT_TERM = ""

# 2**14 registers estimate a distinct count with a relative error of about 0.8%.
_SKETCH_BITS = 14


def _extract_terms(stop_words: Sequence[str]) -> Column:
    return without_stop_words(tokens("text"), stop_words)


def explode_terms(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return one row per occurrence of a `term`."""
    words = documents.select(explode(tokens("text")).alias("term"))
    return words.filter(is_term(col("term"), stop_words))


def term_frequencies(
    documents: DataFrame, stop_words: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the frequency `tf` of each distinct `term` in each document, without a shuffle."""
    terms, starts = col("terms"), col("starts")
    run_starts = transform(
        terms, lambda term, index: when(~term.eqNullSafe(get(terms, index - 1)), index)
    )
    run_end = coalesce(get(starts, col("run") + 1), F.size(terms))
    return (
        documents.select(*keys, sort_array(_extract_terms(stop_words)).alias("terms"))
        .withColumn("starts", array_compact(run_starts))
        # A plain explode would add an empty-array filter that tokenizes every text a second time.
        .select("*", posexplode_outer(starts).alias("run", "start"))
        .filter(col("start").isNotNull())
        .select(
            *keys,
            terms[col("start")].alias("term"),
            (run_end - col("start")).alias("tf"),
        )
    )


def count_terms(
    documents: DataFrame, stop_words: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the document frequency `df` and total `occurrences` per group and `term`.

    The `DOCUMENT_COUNT_TERM` row holds the group's document count. All counts are additive, so
    they can be summed across batches.
    """
    terms = sort_array(array_append(_extract_terms(stop_words), DOCUMENT_COUNT_TERM))
    is_first_occurrence = ~col("term").eqNullSafe(get("terms", col("index") - 1))
    return (
        documents.select(*by, terms.alias("terms"))
        .select("*", posexplode_outer("terms").alias("index", "term"))
        .select(*by, "term", is_first_occurrence.alias("is_first_use"))
        .groupBy(*by, "term")
        .agg(count_if("is_first_use").alias("df"), F.count("*").alias("occurrences"))
    )


def with_idf(counts: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Add `idf` and `document_count` to materialized, ungrouped results of `count_terms`."""
    is_total = col("term") == DOCUMENT_COUNT_TERM
    num_docs = counts.filter(is_total).select("df").scalar()
    weight = idf(col("df"), num_docs, min_doc_freq)
    return counts.filter(~is_total).withColumns(
        {"idf": weight, "document_count": num_docs}
    )


def vocabulary(
    documents: DataFrame, stop_words: Sequence[str], min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return every `term` with its `df`, `occurrences`, `idf` and the `document_count`."""
    return with_idf(
        stage(count_terms(documents, stop_words), "vocabulary"), min_doc_freq
    )


def term_weights(
    documents: DataFrame,
    stop_words: Sequence[str],
    keys: Sequence[str],
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """Return `tf` and `tfidf` for each distinct term in each document.

    Rare terms make up most of a vocabulary and have weight 0, so they are excluded from the join.
    """
    counts = count_terms(documents, stop_words).select("term", "df")
    frequent_terms = stage(counts.filter(col("df") >= min_doc_freq), "frequent-terms")
    weighted = lookup_join(
        term_frequencies(documents, stop_words, keys),
        with_idf(frequent_terms, min_doc_freq).select("term", "idf"),
        "term",
        "left",
        key_sample=term_frequencies(sample_for_skew(documents), stop_words, ()),
    )
    tfidf = col("tf") * coalesce("idf", lit(0.0))
    return weighted.select(*keys, "term", "tf", tfidf.alias("tfidf"))


def top_terms_by_doc_freq(
    documents: DataFrame, stop_words: Sequence[str], by: Sequence[str], count: int
) -> DataFrame:
    """Return each group's top `count` terms by document frequency, ranked from 1 in `place`."""
    counts = count_terms(documents, stop_words, by).filter(
        col("term") != DOCUMENT_COUNT_TERM
    )
    return top_per_group(counts, by, [desc("df"), "term"], count)


def term_likelihoods(
    documents: DataFrame,
    stop_words: Sequence[str],
    min_doc_freq: int = MIN_DOC_FREQ,
    smoothing: float = 1.0,
) -> DataFrame:
    """Compute multinomial naive Bayes `log_theta_0` and `log_theta_1` per term from TF-IDF.

    The documents must have a `label` of 0 or 1. Terms below `min_doc_freq` are excluded.
    """
    occurrences = {
        c: when(col("label") == c, col("occurrences")).otherwise(0)
        for c in BINARY_LABELS
    }
    counts = (
        count_terms(documents, stop_words, by=["label"])
        .groupBy("term")
        .agg(
            F.sum("df").alias("df"),
            *(F.sum(occurrences[c]).alias(f"uses_{c}") for c in BINARY_LABELS),
        )
        .filter(col("df") >= min_doc_freq)
    )
    weighted = with_idf(stage(counts, "label-terms"), min_doc_freq)

    def log_theta(label: int) -> Column:
        weight = col(f"uses_{label}") * col("idf") + smoothing
        return log(weight / weighted.agg(F.sum(weight)).scalar()).alias(
            f"log_theta_{label}"
        )

    return weighted.select("term", "df", *(log_theta(label) for label in BINARY_LABELS))


def hash_collisions(
    documents: DataFrame, stop_words: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return hash collision statistics of the distinct terms per vector size `num_features`."""
    hashed = (
        explode_terms(documents, stop_words)
        .distinct()
        .select(array("term").alias("term"))
    )
    bucket_exprs = []
    for size in sizes:
        hasher = HashingTF(
            inputCol="term", outputCol=f"vector_{size}", numFeatures=size
        )
        hashed = hasher.transform(hashed)
        _, indices, _ = unpack_vector(hashed, hasher.getOutputCol())
        bucket_exprs.append(
            struct(lit(size).alias("num_features"), indices[0].alias("bucket"))
        )

    buckets = hashed.select(inline(array(*bucket_exprs))).groupBy(
        "num_features", "bucket"
    )
    term_count = col("count")
    # Add an empty bucket per size so that every size has a row even when there are no terms.
    empty_buckets = documents.sparkSession.range(1).select(
        explode(lit(list(sizes))), lit(0)
    )
    return (
        buckets.count()
        .drop("bucket")
        .union(empty_buckets)
        .groupBy("num_features")
        .agg(
            F.sum(term_count).alias("term_count"),
            count_if(term_count > 0).alias("used_buckets"),
            F.sum(when(term_count > 1, term_count).otherwise(0)).alias(
                "colliding_terms"
            ),
            F.max(term_count).alias("max_terms_per_bucket"),
        )
    )


def vocabulary_sizes(
    sources: Mapping[str, DataFrame], stop_words: Sequence[str], all_sources: str
) -> DataFrame:
    """Return exact `occurrences` and approximate `distinct_terms` per source and in total.

    The total row is labeled `all_sources`. No terms are shuffled: each source is reduced to a
    HyperLogLog sketch, and the sketches are merged.
    """
    sketches = (
        explode_terms(documents, stop_words)
        .agg(
            F.count("*").alias("uses"),
            hll_sketch_agg("term", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("source", lit(name))
        for name, documents in sources.items()
    )
    return (
        reduce(DataFrame.unionByName, sketches)
        .withColumn("source", explode(array("source", lit(all_sources))))
        .groupBy("source")
        .agg(
            F.sum("uses").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )
