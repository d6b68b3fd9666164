"""CLI commands for the streaming jobs. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from pairmill.cli import options
from pairmill.cli.options import option, resolve_stop_words
from pairmill.sources import delivery
from pairmill.sources.delivery import COLLECTION, QRELS, QUERIES
from pairmill.sources.models import (
    CLASSIFIERS,
    NAIVE_BAYES,
    TUNED_MODEL_NAMES,
    load_classifier,
)
from pairmill.streaming import collection, positives, quality, scoring, vocabulary
from pairmill.streaming.arrivals import (
    StreamTarget,
    read_text_stream,
    read_parquet_stream,
)


def _build_target(args: Namespace) -> StreamTarget:
    return StreamTarget(args.target_dir, args.interval)


def _rows(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    return read_parquet_stream(spark, args.inbox, table_name, args.files_per_batch)


def _run_collection_stream(spark: SparkSession, args: Namespace) -> None:
    """Merge incoming collection files into one passage table."""
    lines = read_text_stream(spark, args.inbox, args.files_per_batch)
    collection.merge_collection(lines, _build_target(args)).awaitTermination()


def _run_positives_stream(spark: SparkSession, args: Namespace) -> None:
    """Append positive pairs from incoming qrels files to a dataset, joined with their texts."""
    qrels = delivery.parse_lines(
        read_text_stream(spark, args.inbox, args.files_per_batch), QRELS
    )
    queries = delivery.read_file(spark, args.raw_dir, QUERIES)
    passages = delivery.read_file(spark, args.raw_dir, COLLECTION)
    positives.append_positive_pairs(
        qrels, queries, passages, _build_target(args)
    ).awaitTermination()


def _run_quality_stream(spark: SparkSession, args: Namespace) -> None:
    """Track data quality metrics for incoming Parquet files of pairs."""
    quality.track_quality(
        _rows(spark, args, "labelled_pairs"), _build_target(args)
    ).awaitTermination()


def _run_vocabulary_stream(spark: SparkSession, args: Namespace) -> None:
    """Track the document frequency of each term in incoming Parquet files of pairs."""
    pairs = _rows(spark, args, "labelled_pairs")
    stop_words = resolve_stop_words(spark, args)
    vocabulary.track_vocabulary(
        pairs, stop_words, _build_target(args)
    ).awaitTermination()


def _run_scores_stream(spark: SparkSession, args: Namespace) -> None:
    """Score incoming Parquet files of examples with a saved classifier."""
    model = load_classifier(args.models_dir, args.classifier)
    examples = _rows(spark, args, "test_features")
    scoring.score_stream(examples, model, _build_target(args)).awaitTermination()


def _run_confusion_stream(spark: SparkSession, args: Namespace) -> None:
    """Track daily confusion matrix counts for incoming Parquet files of scored pairs."""
    scored_pairs = _rows(spark, args, "scored_pairs")
    scoring.track_daily_confusion(scored_pairs, _build_target(args)).awaitTermination()


_STREAM_OPTIONS = (
    option("inbox", "folder in which the files arrive"),
    option("target_dir", "folder of the stored table and its checkpoint"),
    option(
        "--interval", 'keep running and look for files this often, such as "5 minutes"'
    ),
    option("--files-per-batch", "the most files to take in one batch", type=int),
)
_MODEL_NAMES = (*CLASSIFIERS, *TUNED_MODEL_NAMES.values())
_CLASSIFIER_OPTION = option(
    "--classifier", "the model to use", choices=_MODEL_NAMES, default=NAIVE_BAYES
)

# Maps each command name to its handler, followed by its arguments.
COMMANDS = {
    "stream-collection": (_run_collection_stream, *_STREAM_OPTIONS),
    "stream-positives": (_run_positives_stream, options.RAW_DIR, *_STREAM_OPTIONS),
    "stream-quality": (_run_quality_stream, *_STREAM_OPTIONS),
    "stream-vocabulary": (_run_vocabulary_stream, *_STREAM_OPTIONS, options.STOP_WORDS),
    "stream-scores": (
        _run_scores_stream,
        options.MODELS_DIR,
        *_STREAM_OPTIONS,
        _CLASSIFIER_OPTION,
    ),
    "stream-confusion": (_run_confusion_stream, *_STREAM_OPTIONS),
}
