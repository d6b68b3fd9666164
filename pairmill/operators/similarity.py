"""Cosine similarity between the TF-IDF vectors of a query and a passage."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    col,
    get,
    least,
    lit,
    size,
    struct,
    zip_with,
)

from pairmill.functions.vectors import with_nonzero_weights
from pairmill.operators import tfidf
from pairmill.operators.joins import prefilter_if_large, lookup_join, sample_for_skew
from pairmill.operators.pairs import all_not_null, deduplicate_texts, get_texts_for_keys
from pairmill.operators.tfidf import FeatureSettings
from pairmill.workspace import stage


def _normalize_vectors(vectors: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return each `key` with its L2-normalized vector's `indices` and `weights` in `output_col`."""
    normalized = Normalizer(inputCol="features", outputCol="unit").transform(vectors)
    unpacked = with_nonzero_weights(normalized, "unit")
    return stage(
        unpacked.select(key, struct("indices", "weights").alias(output_col)),
        "unit-vectors",
    )


def _shared_bucket_products(query: Column, passage: Column) -> Column:
    """Return the product of the weights for each bucket present in both vectors."""

    def multiply_weights(bucket: Column, weight: Column) -> Column:
        position = array_position(passage["indices"], bucket).cast("int")
        return weight * get(passage["weights"], position - 1)

    return array_compact(zip_with(query["indices"], query["weights"], multiply_weights))


def with_similarity(
    pairs: DataFrame, queries: DataFrame, passages: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add `shared_buckets` and `similarity` to the pairs with non-null query and passage text.

    IDF weights are fitted on the whole collection. Each text is vectorized once, however many
    pairs reference it, and the joins carry no raw text.
    """
    queries = queries.filter(all_not_null("query"))
    passages = passages.filter(all_not_null("passage"))
    collection = deduplicate_texts(passages, "docid", "passage").withColumnRenamed(
        "passage", "text"
    )
    term_counter = tfidf.build_term_counter(settings)
    counts = stage(tfidf.count_buckets(term_counter, collection), "passage-counts")
    idf_model = tfidf.fit_idf(counts, settings)

    query_texts = get_texts_for_keys(pairs, queries, "qid", "query").withColumnRenamed(
        "query", "text"
    )
    vector_lookups = {
        ("qid", "query"): tfidf.vectorize(
            PipelineModel([*term_counter.stages, idf_model]), query_texts
        ),
        ("docid", "passage"): idf_model.transform(
            prefilter_if_large(counts, pairs, "docid")
        ),
    }
    joined = pairs
    for (key, output_col), vectors in vector_lookups.items():
        joined = lookup_join(
            joined,
            _normalize_vectors(vectors, key, output_col),
            key,
            key_sample=sample_for_skew(pairs),
        )
    cosine = aggregate("products", lit(0.0), lambda total, product: total + product)
    return joined.withColumn(
        "products", _shared_bucket_products(col("query"), col("passage"))
    ).select(
        *pairs.columns,
        size("products").alias("shared_buckets"),
        least(cosine, lit(1.0)).alias("similarity"),
    )
