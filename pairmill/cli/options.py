"""Shared CLI arguments and helpers that build settings objects from them."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from pairmill.functions.draws import DEFAULT_SEED
from pairmill.functions.text import load_english_stop_words
from pairmill.operators.dataset import PairSettings
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans.features import SplitSettings
from pairmill.sources.tables import collect_stop_words

Option = Callable[[ArgumentParser], object]
Settings = TypeVar("Settings")


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Return a callable that adds the argument to a parser."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def number(name: str, default: float, help_text: str) -> Option:
    """Define a numeric option whose type is inferred from its default."""
    return option(
        name, f"{help_text} (default: {default})", type=type(default), default=default
    )


def integers(name: str, default: tuple[int, ...], help_text: str) -> Option:
    """Define an option that accepts one or more integers."""
    return option(
        name, f"{help_text} (default: {default})", type=int, nargs="+", default=default
    )


def flag_option(name: str, help_text: str) -> Option:
    """Define a boolean flag that defaults to False."""
    return option(name, help_text, action="store_true")


RAW_DIR = option(
    "raw_dir", "folder with the delivered query, judgement and passage files"
)
DATASET_DIR = option("dataset_dir", "folder of the pair dataset")
FEATURES_DIR = option(
    "features_dir", "folder of the train set, test set and feature model"
)
MODELS_DIR = option("models_dir", "folder with one saved model per classifier")
METRICS_DIR = option("metrics_dir", "folder for the CSV file of metrics")
SCORES_DIR = option("scores_dir", "folder for the scores")

SEED = number("--seed", DEFAULT_SEED, "decides every random choice")
QUOTED = flag_option("--quoted", "read double quotes in the files as field quoting")
STOP_WORDS = option(
    "--stop-words", "text file with one word per line (default: Spark's English)"
)
UNICODE_WORDS = flag_option(
    "--unicode-words", "keep accented letters and other scripts in words"
)

PAIR_OPTIONS = (
    option("--max-queries", "use only this many queries, the first by key", type=int),
    number(
        "--negatives-per-query", PairSettings.negatives_per_query, "negatives to draw"
    ),
    number(
        "--pool-fraction",
        PairSettings.pool_fraction,
        "share of judged passages to draw from",
    ),
    flag_option(
        "--avoid-positives",
        "draw only among passages that are not relevant to the query",
    ),
    flag_option("--require-texts", "ignore queries and passages without a text"),
    flag_option(
        "--number-queries",
        "store the place at which --max-queries would take each query",
    ),
)
FEATURE_OPTIONS = (
    STOP_WORDS,
    number("--num-features", FeatureSettings.num_features, "number of hash buckets"),
    number(
        "--min-doc-freq", FeatureSettings.min_doc_freq, "documents that a bucket needs"
    ),
    UNICODE_WORDS,
)
SPLIT_OPTIONS = (
    number(
        "--train-ratio", SplitSettings.train_ratio, "chance of going to the train set"
    ),
    flag_option("--by-query", "keep all pairs of a query on one side of the split"),
    flag_option("--fit-on-train", "learn the bucket weights from the train set only"),
)


def build_settings(cls: type[Settings], args: Namespace, **overrides: Any) -> Settings:
    """Build a settings dataclass from the arguments matching its fields, applying `overrides`."""
    return cls(
        **{field.name: getattr(args, field.name) for field in fields(cls)} | overrides
    )


def resolve_stop_words(spark: SparkSession, args: Namespace) -> tuple[str, ...]:
    """Load stop words from the `--stop-words` file, defaulting to Spark's English list."""
    if args.stop_words is None:
        return load_english_stop_words()
    return collect_stop_words(spark.read.text(args.stop_words))


def build_feature_settings(spark: SparkSession, args: Namespace) -> FeatureSettings:
    """Build `FeatureSettings` from the parsed arguments."""
    return build_settings(
        FeatureSettings, args, stop_words=resolve_stop_words(spark, args)
    )
