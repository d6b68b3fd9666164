"""Feature tuning: select the vector size and minimum document frequency by cross-validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from pairmill.execution import run_concurrently
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.functions.vectors import unpack_vector
from pairmill.operators import text_classifier, tfidf
from pairmill.operators.classifiers import score
from pairmill.operators.linear_models import TrainingSet, logistic_regression
from pairmill.operators.pairs import is_trainable, with_example_id
from pairmill.operators.sampling import FOLDS, with_fold
from pairmill.operators.tfidf import FeatureSettings
from pairmill.operators.tuning import compute_auc_per_fold
from pairmill.sources.models import save_model
from pairmill.sources.pair_dataset import read_pairs
from pairmill.sources.reports import write_report
from pairmill.sources.tables import create_small_dataframe
from pairmill.workspace import stage, temporary_stages

# Concurrent fits use the idle time between iterations, but each holds its own copy of the data.
_CONCURRENT_FITS = 3

_SCHEMA = "num_features int, min_doc_freq int, kept_buckets bigint, mean_auc double, is_best boolean"


@dataclass(frozen=True)
class FeatureGrid:
    """Parameter grid for feature tuning. Every combination is evaluated.

    Attributes:
        num_features: Candidate numbers of hash buckets.
        min_doc_freq: Candidate minimum document frequencies for a bucket to get an IDF weight.
        seed: Seed for fold assignment. All pairs of a query share a fold.
    """

    num_features: tuple[int, ...] = (1 << 14, 1 << 18)
    min_doc_freq: tuple[int, ...] = (2, 5, 20)
    seed: int = DEFAULT_SEED


@temporary_stages()
def tune_features(
    spark: SparkSession,
    dataset_dir: str,
    model_dir: str,
    report_path: str,
    grid: FeatureGrid = FeatureGrid(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Export each candidate's mean validation ROC AUC and save a text classifier for the best.

    Ties are broken by smaller vector size, then lower minimum document frequency. Texts are hashed
    once per vector size; the IDF model and classifier are refitted on each set of training folds.
    Overwrites existing output and returns the exported table.
    """
    pairs = read_pairs(spark, dataset_dir).filter(is_trainable())
    documents = with_fold(with_example_id(pairs), ["qid"], FOLDS, grid.seed)
    documents = documents.select("example_id", "label", "text", "fold")
    sizes = sorted(set(grid.num_features))
    min_doc_freqs = sorted(set(grid.min_doc_freq))
    param_grid = [
        {"num_features": n, "min_doc_freq": f} for n, f in product(sizes, min_doc_freqs)
    ]

    counts_by_size, retained_buckets = {}, []
    for size in sizes:
        term_counter = tfidf.build_term_counter(replace(settings, num_features=size))
        bucket_counts = tfidf.count_buckets(term_counter, documents)
        counts_by_size[size] = stage(
            bucket_counts, "bucket-counts", partition_by=["fold"]
        )
        retained_buckets += _count_retained_buckets(counts_by_size[size], min_doc_freqs)

    def score_candidate(candidate_index: int, fold: int) -> DataFrame:
        candidate = replace(settings, **param_grid[candidate_index])
        scores = _score_held_out_fold(
            counts_by_size[candidate.num_features], candidate, fold
        )
        return stage(
            scores.withColumn("candidate", lit(candidate_index)), "held-out-scores"
        )

    fits = (
        partial(score_candidate, *args)
        for args in product(range(len(param_grid)), range(FOLDS))
    )
    scores = reduce(
        DataFrame.unionByName, run_concurrently(spark, *fits, at_once=_CONCURRENT_FITS)
    )
    mean_aucs = list(map(fmean, compute_auc_per_fold(scores, len(param_grid))))
    best = param_grid[mean_aucs.index(max(mean_aucs))]

    save_model(
        text_classifier.fit_text_classifier(pairs, replace(settings, **best)), model_dir
    )
    rows = [
        {
            **params,
            "kept_buckets": num_buckets,
            "mean_auc": mean_auc,
            "is_best": params == best,
        }
        for params, num_buckets, mean_auc in zip(
            param_grid, retained_buckets, mean_aucs
        )
    ]
    return write_report(create_small_dataframe(spark, rows, _SCHEMA), report_path)


def _count_retained_buckets(
    counts: DataFrame, min_doc_freqs: Sequence[int]
) -> Sequence[int]:
    """Count the hash buckets that meet each minimum document frequency."""
    _, indices, _ = unpack_vector(counts, "counts")
    doc_freqs = (
        counts.select(explode(indices).alias("bucket")).groupBy("bucket").count()
    )
    return doc_freqs.agg(
        *(count_if(col("count") >= freq) for freq in min_doc_freqs)
    ).first()


@temporary_stages()
def _score_held_out_fold(
    counts: DataFrame, settings: FeatureSettings, fold: int
) -> DataFrame:
    """Fit IDF and a classifier on the other folds; return this fold's `fold`, `label`, `raw_1`."""
    held_out = counts.filter(col("fold") == fold)
    train = counts.filter(col("fold") != fold)
    if train.isEmpty():
        return held_out.select("fold", "label", lit(0.0).alias("raw_1"))
    idf_model = tfidf.fit_idf(train, settings)
    usage = tfidf.feature_usage(PipelineModel([idf_model]))
    training_set = TrainingSet.prepare(idf_model.transform(train), usage)
    classifier = training_set.fit(
        logistic_regression(max_iter=text_classifier.MAX_ITER)
    )
    return score(classifier, idf_model.transform(held_out)).select(
        "fold", "label", "raw_1"
    )
