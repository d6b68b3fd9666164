"""Batch scoring: apply a saved text classifier, feature model or cosine similarity to new data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairmill.operators.pairs import (
    PAIR_KEY,
    distinct_keys,
    is_trainable,
    judged_pairs,
    deduplicate_texts,
)
from pairmill.operators.roc import roc_auc
from pairmill.operators.similarity import with_similarity
from pairmill.operators.text_classifier import fit_text_classifier, score_pairs
from pairmill.operators.tfidf import FeatureSettings, vectorize
from pairmill.sources.models import save_model
from pairmill.sources.pair_dataset import read_pairs
from pairmill.sources.tables import write_table
from pairmill.workspace import stage, temporary_stages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SimilarityResult:
    """The stored scores and their ROC AUC on labelled pairs (None unless both classes occur)."""

    scores: DataFrame
    roc_auc: float | None


def save_text_classifier(
    spark: SparkSession,
    dataset_dir: str,
    model_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> None:
    """Fit a TF-IDF and logistic regression pipeline on all labelled pairs and save it."""
    pairs = read_pairs(spark, dataset_dir).filter(is_trainable())
    save_model(fit_text_classifier(pairs, settings), model_dir)


@temporary_stages()
def score_batch(
    model_dir: str,
    candidates: DataFrame,
    queries: DataFrame,
    passages: DataFrame,
    scores_dir: str,
) -> DataFrame:
    """Score each distinct pair in `candidates` with a saved text classifier, without refitting.

    Overwrites existing output and returns the stored scores.
    """
    pairs = stage(distinct_keys(candidates, *PAIR_KEY), "candidates")
    scores = score_pairs(PipelineModel.load(model_dir), pairs, queries, passages)
    return write_table(scores, scores_dir)


@temporary_stages()
def score_by_similarity(
    queries: DataFrame,
    qrels: DataFrame,
    passages: DataFrame,
    scores_dir: str,
    settings: FeatureSettings = FeatureSettings(),
) -> SimilarityResult:
    """Score judged pairs that have both texts by cosine similarity, overwriting existing output.

    A pair's `label` is 1 if any judgement marks it relevant, and null if all its grades are null.
    """
    label = (col("relevance") > 0).cast("int").alias("label")
    pairs = stage(judged_pairs(qrels).select(*PAIR_KEY, label), "judged-pairs")
    scores = write_table(
        with_similarity(pairs, queries, passages, settings), scores_dir
    )
    rows = roc_auc(
        scores.withColumn("model", lit("cosine")), ["model"], "similarity"
    ).collect()
    auc = rows[0].roc_auc if rows else None
    log.info("Stored the similarities in %s; their ROC area is %s", scores_dir, auc)
    return SimilarityResult(scores, auc)


def vectorize_collection(
    model_dir: str, passages: DataFrame, vectors_dir: str
) -> DataFrame:
    """Deduplicate passages by `docid` and compute `features` with a saved feature model.

    The model is not refitted. Overwrites existing output and returns the stored vectors.
    """
    documents = deduplicate_texts(passages, "docid", "passage").withColumnRenamed(
        "passage", "text"
    )
    return write_table(vectorize(PipelineModel.load(model_dir), documents), vectors_dir)
