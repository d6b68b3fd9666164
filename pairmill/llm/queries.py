"""Predefined queries that run the corpus operators with default settings on a data directory.

Each query takes `(spark, data_dir)` and processes its entire input table. Where the result can be
expressed in plain SQL, the equivalent DuckDB SQL is defined next to the query.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, octet_length, sha2, size

from pairmill.llm import (
    bpe,
    language_model,
    licenses,
    line_dedup,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
)
from pairmill.llm.corpus import WORD_CHAR_PATTERN, is_in_fold
from pairmill.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out to test the quality classifier."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_in_fold(0, 5))


def build_token_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence, with token ids and their CRC-32."""
    encoded = bpe.BpeCodec(documents.sparkSession, bpe.get_tokenizer_path()).encode(
        documents
    )
    return packing.split_into_pieces(encoded).withColumn("ids_crc32", crc32("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours.search(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return near_duplicates.find_groups(read_corpus_table(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '{WORD_CHAR_PATTERN}+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1 : n + 5], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), is_in_fold(2, 7)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; report counts and a hash of each remaining text."""
    return repeated_passages.report(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    return line_dedup.build_report(read_corpus_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    codec = bpe.BpeCodec(spark, bpe.get_tokenizer_path())
    return codec.decode(codec.encode(read_corpus_table(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, heuristically minimising the sequence count."""
    return packing.pack_pieces(
        build_token_pieces(read_corpus_table(spark, data_dir)).drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    documents = read_corpus_table(spark, data_dir)
    scores = quality_classifier.classify(
        documents, read_training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id", is_in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, boilerplate lines and `kept` flag."""
    return quality_rules.assess(read_corpus_table(spark, data_dir))


ALL_QUERIES = (
    nearest_embeddings,
    near_duplicate_groups,
    language_model_scores,
    repeated_passage_removal,
    repeated_line_removal,
    token_round_trip,
    document_licenses,
    packed_sequences,
    quality_scores,
    quality_rule_verdicts,
)
