"""Hashed TF-IDF vectors. The feature model is a plain MLlib pipeline from `text` to `features`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    RegexTokenizer,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit

from pairmill.execution import coalesce_for_aggregation
from pairmill.functions import text
from pairmill.functions.vectors import NUM_FEATURES, unpack_vector
from pairmill.operators.feature_profile import FeatureUsage
from pairmill.workspace import cached


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for text vectorization.

    Attributes:
        stop_words: Case-insensitive words to ignore. None uses Spark's English list.
        num_features: The number of hash buckets, preferably a power of two.
        min_doc_freq: Buckets with a lower document frequency get weight 0.
        unicode_words: Keep accented letters and other scripts in tokens, instead of only ASCII.
    """

    stop_words: tuple[str, ...] | None = None
    num_features: int = NUM_FEATURES
    min_doc_freq: int = text.MIN_DOC_FREQ
    unicode_words: bool = False


def build_term_counter(settings: FeatureSettings) -> PipelineModel:
    """Build the pipeline stages from `text` to bucket `counts`, which need no fitting."""
    stop_words = (
        text.load_english_stop_words()
        if settings.stop_words is None
        else settings.stop_words
    )
    token_pattern = (
        text.UNICODE_WORD_PATTERN if settings.unicode_words else text.ASCII_WORD_PATTERN
    )
    return PipelineModel(
        [
            RegexTokenizer(
                inputCol="text", outputCol="tokens", pattern=token_pattern, gaps=False
            ),
            # Tokens and stop words are already lowercase, so skip converting every token again.
            StopWordsRemover(
                inputCol="tokens",
                outputCol="terms",
                stopWords=text.normalize_stop_words(stop_words),
                caseSensitive=True,
                locale="en_US",
            ),
            HashingTF(
                inputCol="terms", outputCol="counts", numFeatures=settings.num_features
            ),
        ]
    )


def count_buckets(term_counter: PipelineModel, documents: DataFrame) -> DataFrame:
    """Replace `text` with a vector of bucket `counts`. Rows with null text are dropped."""
    return vectorize(term_counter, documents, "counts")


def vectorize(
    model: PipelineModel, documents: DataFrame, output_col: str = "features"
) -> DataFrame:
    """Replace `text` with the model's vector `output_col`. Rows with null text are dropped."""
    passthrough_cols = [name for name in documents.columns if name != "text"]
    return model.transform(documents.filter(col("text").isNotNull())).select(
        *passthrough_cols, output_col
    )


def fit_idf(counts: DataFrame, settings: FeatureSettings) -> IDFModel:
    """Fit the IDF model that transforms bucket `counts` into `features`."""
    estimator = IDF(
        inputCol="counts", outputCol="features", minDocFreq=settings.min_doc_freq
    )
    try:
        return estimator.fit(coalesce_for_aggregation(counts))
    except Py4JJavaError:
        if not counts.isEmpty():
            raise
    # MLlib cannot fit on an empty dataset. A single empty document also gives all-zero weights.
    empty_document = counts.sparkSession.range(1).select(lit("").alias("text"))
    return estimator.fit(count_buckets(build_term_counter(settings), empty_document))


def fit_feature_model(documents: DataFrame, settings: FeatureSettings) -> PipelineModel:
    """Fit the TF-IDF pipeline in one pass over the documents."""
    term_counter = build_term_counter(settings)
    idf_model = fit_idf(count_buckets(term_counter, documents), settings)
    return PipelineModel([*term_counter.stages, idf_model])


@contextmanager
def fit_and_vectorize(
    documents: DataFrame, settings: FeatureSettings, fit_on: Column | None = None
) -> Iterator[tuple[PipelineModel, DataFrame]]:
    """Fit a feature model on the documents, or on those matching `fit_on`, and transform them all.

    Yields the model and the vectors. Counts are cached within the block to avoid tokenizing twice.
    """
    term_counter = build_term_counter(settings)
    with cached(count_buckets(term_counter, documents)) as counts:
        idf_model = fit_idf(
            counts if fit_on is None else counts.filter(fit_on), settings
        )
        yield PipelineModel([*term_counter.stages, idf_model]), idf_model.transform(
            counts
        ).drop("counts")


def _get_idf_model(model: PipelineModel) -> IDFModel:
    return next(stage for stage in model.stages if isinstance(stage, IDFModel))


def feature_usage(model: PipelineModel) -> FeatureUsage:
    """Derive the training documents' feature usage from the model, without rescanning them."""
    idf_model = _get_idf_model(model)
    num_docs = idf_model.numDocs
    idf = idf_model.idf.toArray()
    nonzero_indices = np.flatnonzero(idf).astype(np.int32)
    doc_freq = (num_docs + 1) / np.exp(idf[nonzero_indices]) - 1
    return FeatureUsage(
        rows=num_docs,
        width=len(idf),
        varying=nonzero_indices,
        entries=round(doc_freq.sum()),
    )


def bucket_weights(model: PipelineModel, vectors: DataFrame) -> DataFrame:
    """Return `df` and `idf` for each `bucket` in the `vectors` that a feature model was fitted on.

    The model does not store the frequencies of rare buckets, but the vectors keep those buckets as
    explicit zeros.
    """
    idf_model = _get_idf_model(model)
    num_docs = lit(idf_model.numDocs).cast("bigint")
    _, indices, _ = unpack_vector(vectors, "features")
    return (
        vectors.select(explode(indices).alias("bucket"))
        .groupBy("bucket")
        .agg(count("*").alias("df"))
        .withColumn("idf", text.idf(col("df"), num_docs, idf_model.getMinDocFreq()))
        .withColumn("document_count", num_docs)
    )
