"""Queries for tokenization and term weights, without feature hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pairmill.functions.text import (
    ASCII_WORD_PATTERN,
    UNICODE_WORD_PATTERN,
    tokens,
    without_stop_words,
)
from pairmill.operators import terms
from pairmill.operators.pairs import (
    PAIR_KEY,
    is_labelled_text,
    all_not_null,
    is_trainable,
)
from pairmill.queries import sql
from pairmill.sources.tables import read_raw_tables, read_stop_words, read_table

TOP_TERMS = 100


def _tokenize_pairs(spark: SparkSession, data_dir: str, word_pattern: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "labelled_pairs").filter(all_not_null("text"))
    tokenized = pairs.select(*PAIR_KEY, tokens("text", word_pattern).alias("tokens"))
    return tokenized.withColumn("token_count", size("tokens"))


def _read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_pairs").filter(is_labelled_text())


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each pair's text into lowercase ASCII words, splitting on any other character."""
    return _tokenize_pairs(spark, data_dir, ASCII_WORD_PATTERN)


TOKENIZE_TEXT_SQL = f"""
SELECT qid, docid, tokens, len(tokens)::INTEGER AS token_count
FROM {sql.TOKENIZED_PAIRS} WHERE text IS NOT NULL
"""


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each pair's text into lowercase words, preserving accents and non-Latin scripts."""
    return _tokenize_pairs(spark, data_dir, UNICODE_WORD_PATTERN)


TOKENIZE_UNICODE_SQL = r"""
SELECT qid, docid,
       regexp_extract_all(lower(text), '[\pL\p{Nl}\pM\p{Nd}\p{Pc}\x{200C}\x{200D}]+') AS tokens,
       len(tokens)::INTEGER AS token_count
FROM labelled_pairs WHERE text IS NOT NULL
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words and return each pair's remaining `terms` and `removed` token count."""
    filtered_tokens = without_stop_words("tokens", read_stop_words(spark, data_dir))
    removed_count = col("token_count") - size("terms")
    with_terms = tokenize_text(spark, data_dir).withColumn("terms", filtered_tokens)
    return with_terms.select(*PAIR_KEY, "terms", removed_count.alias("removed"))


REMOVE_STOP_WORDS_SQL = f"""
SELECT qid, docid, terms, (len(tokens) - len(terms))::INTEGER AS removed
FROM {sql.TOKENIZED_PAIRS} WHERE text IS NOT NULL
"""


def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency, occurrence count and IDF of each term in the labelled pairs."""
    vocab = terms.vocabulary(
        _read_labelled_texts(spark, data_dir), read_stop_words(spark, data_dir)
    )
    return vocab.select("term", "df", "occurrences", "idf")


TERM_IDF_SQL = f"SELECT term, df, occurrences, idf FROM {sql.VOCABULARY}"


def tfidf_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each labelled pair, without hashing."""
    stop_words = read_stop_words(spark, data_dir)
    return terms.term_weights(
        _read_labelled_texts(spark, data_dir), stop_words, PAIR_KEY
    )


TFIDF_TERM_WEIGHTS_SQL = f"""
SELECT qid, docid, term, count(*)::INTEGER AS tf, count(*) * idf AS tfidf
FROM {sql.explode_terms(sql.LABELLED_TEXTS)} JOIN {sql.VOCABULARY} USING (term)
GROUP BY qid, docid, term, idf
"""


def top_terms_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms by document frequency for each label."""
    documents = _read_labelled_texts(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    top_terms = terms.top_terms_by_doc_freq(documents, stop_words, ["label"], TOP_TERMS)
    return top_terms.select("label", "place", "term", "df", "occurrences")


TOP_TERMS_BY_LABEL_SQL = f"""
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY df DESC, term))::INTEGER AS place,
       term, df, occurrences
FROM (
    SELECT label, term, count(DISTINCT (qid, docid)) AS df, count(*) AS occurrences
    FROM {sql.explode_terms(sql.LABELLED_TEXTS)} GROUP BY label, term
)
QUALIFY place <= {TOP_TERMS}
"""


def naive_bayes_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's naive Bayes log-likelihood per label, without hashing."""
    pairs = read_table(spark, data_dir, "labelled_pairs").filter(is_trainable())
    return terms.term_likelihoods(pairs, read_stop_words(spark, data_dir))


_TRAINABLE = f"(SELECT * FROM {sql.LABELLED_TEXTS} WHERE label IN (0, 1))"

NAIVE_BAYES_TERM_WEIGHTS_SQL = f"""
WITH counts AS (
    SELECT term, count(DISTINCT (qid, docid)) AS df,
           count(*) FILTER (label = 0) AS uses_0, count(*) FILTER (label = 1) AS uses_1
    FROM {sql.explode_terms(_TRAINABLE)} GROUP BY term HAVING df >= 2
), weighted AS (SELECT *, {sql.idf(_TRAINABLE)} AS idf FROM counts)
SELECT term, df,
       ln((uses_0 * idf + 1) / (sum(uses_0 * idf) OVER () + count(*) OVER ())) AS log_theta_0,
       ln((uses_1 * idf + 1) / (sum(uses_1 * idf) OVER () + count(*) OVER ())) AS log_theta_1
FROM weighted
"""


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms in the raw texts to help choose a vector size."""
    queries, _, passages = read_raw_tables(spark, data_dir)
    sources = {
        "queries": queries.select(col("query").alias("text")),
        "passages": passages.select(col("passage").alias("text")),
    }
    return terms.vocabulary_sizes(
        sources, read_stop_words(spark, data_dir), all_sources="both"
    )
