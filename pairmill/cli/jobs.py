"""CLI commands for the batch jobs. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import DataFrame, SparkSession

from pairmill import queries
from pairmill.cli import options
from pairmill.cli.options import (
    build_feature_settings,
    integers,
    number,
    option,
    build_settings,
)
from pairmill.operators.dataset import PairSettings
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans import baseline, scoring, tuning
from pairmill.plans.comparison import compare_with_tuned
from pairmill.plans.end_to_end import run_all
from pairmill.plans.feature_tuning import FeatureGrid, tune_features
from pairmill.plans.features import SplitSettings, build_features
from pairmill.plans.ingest import ingest
from pairmill.plans.quality import export_quality
from pairmill.plans.scaling import ScalingSettings, measure_scaling
from pairmill.plans.training import train_and_compare
from pairmill.plans.validation import validate
from pairmill.sources import delivery
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.tables import write_table

_QUERIES = queries.get_queries_by_name()


def _run_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine the raw input lines that ingest would drop, pad or truncate."""
    return validate(delivery.read_lines(spark, args.raw_dir), args.out_dir).fault_counts


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Build the dataset of positive and sampled negative pairs from the raw input."""
    settings = build_settings(PairSettings, args)
    ingest(
        spark, args.raw_dir, args.dataset_dir, args.sample_dir, settings, args.quoted
    )


def _features(spark: SparkSession, args: Namespace) -> None:
    """Vectorize the pairs with TF-IDF and write the train and test sets."""
    settings = build_feature_settings(spark, args)
    split = build_settings(SplitSettings, args)
    build_features(
        spark, args.dataset_dir, FeatureFolder(args.features_dir), settings, split
    )


def _run_train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and save the three classifiers and export their test metrics."""
    feature_folder = FeatureFolder(args.features_dir)
    return train_and_compare(spark, feature_folder, args.models_dir, args.metrics_dir)


def _run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run ingest, features and train, resuming after the last saved stage."""
    pairs = build_settings(PairSettings, args)
    split = build_settings(SplitSettings, args)
    feature_settings = build_feature_settings(spark, args)
    return run_all(
        spark, args.raw_dir, args.out_dir, pairs, feature_settings, split, args.quoted
    )


def _run_baseline(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate a baseline logistic regression trained on a sample."""
    feature_folder = FeatureFolder(args.features_dir)
    return baseline.sample_baseline(spark, feature_folder, args.sample_rows, args.seed)


def _run_tune(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune regularization for the linear classifiers and save the best models."""
    search_args = (args.fraction, args.concurrent_fits, args.seed)
    result = tuning.tune(
        spark, FeatureFolder(args.features_dir), args.models_dir, *search_args
    )
    return result.grid(spark)


def _run_compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and tune into one directory, and export cost and test metrics for all five models."""
    feature_folder = FeatureFolder(args.features_dir)
    return compare_with_tuned(
        spark, feature_folder, args.models_dir, args.metrics_dir, args.seed
    )


def _run_tune_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the vector size and minimum document frequency, and save the best text classifier."""
    settings = FeatureSettings(
        options.resolve_stop_words(spark, args), unicode_words=args.unicode_words
    )
    grid = build_settings(FeatureGrid, args)
    return tune_features(
        spark, args.dataset_dir, args.model_dir, args.report_dir, grid, settings
    )


def _run_scaling_benchmark(spark: SparkSession, args: Namespace) -> DataFrame:
    """Benchmark training time and model quality across data sizes and shuffle settings."""
    settings = build_settings(ScalingSettings, args)
    features = build_feature_settings(spark, args)
    return measure_scaling(spark, args.dataset_dir, args.report_dir, settings, features)


def _run_quality_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export data quality reports on missing values, labels and text lengths."""
    return export_quality(spark, args.dataset_dir, args.out_dir).overview()


def _run_fit_text_classifier(spark: SparkSession, args: Namespace) -> None:
    """Fit features and a logistic regression on all pairs and save them as one model."""
    settings = build_feature_settings(spark, args)
    scoring.save_text_classifier(spark, args.dataset_dir, args.model_dir, settings)


def _run_score(spark: SparkSession, args: Namespace) -> None:
    """Score the judged pairs in the raw input with a saved text classifier."""
    queries, qrels, passages = delivery.read_files(spark, args.raw_dir, args.quoted)
    scoring.score_batch(args.model_dir, qrels, queries, passages, args.scores_dir)


def _run_similarity(spark: SparkSession, args: Namespace) -> None:
    """Score the judged pairs in the raw input by query-passage TF-IDF cosine similarity."""
    tables = delivery.read_files(spark, args.raw_dir, args.quoted)
    scoring.score_by_similarity(
        *tables, args.scores_dir, build_feature_settings(spark, args)
    )


def _run_vectorize(spark: SparkSession, args: Namespace) -> None:
    """Vectorize the passages in the raw input with a saved feature model."""
    passages = delivery.read_file(spark, args.raw_dir, delivery.COLLECTION, args.quoted)
    model_dir = FeatureFolder(args.features_dir).model_path
    scoring.vectorize_collection(model_dir, passages, args.vectors_dir)


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query against a directory of tables."""
    result_df = _QUERIES[args.name](spark, args.data_dir)
    return write_table(result_df, args.out_dir) if args.out_dir else result_df


def _describe_queries(parser: ArgumentParser) -> None:
    entries = (
        f"  {name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in _QUERIES.items()
    )
    parser.epilog = "\n".join(["queries:", *entries])
    parser.formatter_class = RawDescriptionHelpFormatter


# Maps each command name to its handler, followed by its arguments.
COMMANDS = {
    "validate": (
        _run_validate,
        options.RAW_DIR,
        option("out_dir", "folder for the faulty lines and their counts"),
    ),
    "ingest": (
        _run_ingest,
        options.RAW_DIR,
        options.DATASET_DIR,
        option("--sample-dir", "folder for an extract of the dataset"),
        *options.PAIR_OPTIONS,
        options.QUOTED,
        options.SEED,
    ),
    "features": (
        _features,
        options.DATASET_DIR,
        options.FEATURES_DIR,
        *options.FEATURE_OPTIONS,
        *options.SPLIT_OPTIONS,
        options.SEED,
    ),
    "train": (
        _run_train,
        options.FEATURES_DIR,
        options.MODELS_DIR,
        options.METRICS_DIR,
    ),
    "run-all": (
        _run_all,
        options.RAW_DIR,
        option("out_dir", "folder for the pairs, features, models and metrics"),
        *options.PAIR_OPTIONS,
        *options.FEATURE_OPTIONS,
        *options.SPLIT_OPTIONS,
        options.QUOTED,
        options.SEED,
    ),
    "baseline": (
        _run_baseline,
        options.FEATURES_DIR,
        number("--sample-rows", baseline.SAMPLE_ROWS, "examples to learn from"),
        options.SEED,
    ),
    "tune": (
        _run_tune,
        options.FEATURES_DIR,
        options.MODELS_DIR,
        number("--fraction", tuning.TUNE_FRACTION, "share of the train set to tune on"),
        option(
            "--concurrent-fits", "fits at a time (default: as suits the data)", type=int
        ),
        options.SEED,
    ),
    "compare": (
        _run_compare,
        options.FEATURES_DIR,
        options.MODELS_DIR,
        options.METRICS_DIR,
        options.SEED,
    ),
    "tune-features": (
        _run_tune_features,
        options.DATASET_DIR,
        option("model_dir", "folder for the best text classifier"),
        option("report_dir", "folder for the CSV file of results"),
        integers(
            "--num-features", FeatureGrid.num_features, "numbers of hash buckets to try"
        ),
        integers(
            "--min-doc-freq",
            FeatureGrid.min_doc_freq,
            "least document frequencies to try",
        ),
        options.STOP_WORDS,
        options.UNICODE_WORDS,
        options.SEED,
    ),
    "scaling": (
        _run_scaling_benchmark,
        options.DATASET_DIR,
        option("report_dir", "folder for the CSV file of results"),
        integers(
            "--shuffle-partitions",
            ScalingSettings.shuffle_partitions,
            "settings to try",
        ),
        integers(
            "--query-limits", ScalingSettings.query_limits, "numbers of queries to try"
        ),
        number("--reg-param", ScalingSettings.reg_param, "strength of the L2 penalty"),
        number("--max-iter", ScalingSettings.max_iter, "greatest number of iterations"),
        *options.FEATURE_OPTIONS,
        options.SEED,
    ),
    "quality": (
        _run_quality_report,
        options.DATASET_DIR,
        option("out_dir", "folder for the three reports"),
    ),
    "fit-text-classifier": (
        _run_fit_text_classifier,
        options.DATASET_DIR,
        option("model_dir", "folder for the model"),
        *options.FEATURE_OPTIONS,
    ),
    "score": (
        _run_score,
        option("model_dir", "folder of the text classifier"),
        options.RAW_DIR,
        options.SCORES_DIR,
        options.QUOTED,
    ),
    "similarity": (
        _run_similarity,
        options.RAW_DIR,
        options.SCORES_DIR,
        *options.FEATURE_OPTIONS,
        options.QUOTED,
    ),
    "vectorize": (
        _run_vectorize,
        options.FEATURES_DIR,
        options.RAW_DIR,
        option("vectors_dir", "folder for the vectors"),
        options.QUOTED,
    ),
    "query": (
        _run_query,
        option("name", "one of the queries below", choices=_QUERIES, metavar="name"),
        option("data_dir", "folder of the Parquet tables"),
        option(
            "--out-dir",
            "folder for the whole result, of which only the first rows are shown",
        ),
        _describe_queries,
    ),
}
