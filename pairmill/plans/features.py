"""Feature engineering: build and write train and test vectors from the pair dataset."""

from __future__ import annotations

import logging
from dataclasses import astuple, dataclass

from pyspark.sql import SparkSession

from pairmill.execution import run_concurrently
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators import tfidf
from pairmill.operators.pairs import PAIR_KEY, is_labelled_text, with_example_id
from pairmill.operators.sampling import TRAIN_RATIO, in_train
from pairmill.operators.tfidf import FeatureSettings
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import save_model
from pairmill.sources.pair_dataset import read_pairs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitSettings:
    """Settings for the train/test split.

    Attributes:
        train_ratio: Probability of assignment to the train set.
        by_query: Keep all pairs of a query in the same split instead of assigning each separately.
        fit_on_train: Fit the IDF weights on the train set only instead of on all pairs.
        seed: Seed for split assignment.
    """

    train_ratio: float = TRAIN_RATIO
    by_query: bool = False
    fit_on_train: bool = False
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class FeatureCounts:
    """Row counts of the stored train and test sets."""

    train_rows: int
    test_rows: int


def build_features(
    spark: SparkSession,
    dataset_dir: str,
    features: FeatureFolder,
    settings: FeatureSettings = FeatureSettings(),
    split: SplitSettings = SplitSettings(),
) -> FeatureCounts:
    """Write the labelled pairs' TF-IDF vectors and fitted model, overwriting existing output."""
    pairs = with_example_id(read_pairs(spark, dataset_dir).filter(is_labelled_text()))
    documents = pairs.select("example_id", *PAIR_KEY, "label", "text")
    is_train = in_train(
        ["qid"] if split.by_query else PAIR_KEY, split.train_ratio, split.seed
    )
    fit_filter = is_train if split.fit_on_train else None
    with tfidf.fit_and_vectorize(documents, settings, fit_filter) as (model, examples):
        run_concurrently(
            spark,
            lambda: features.write(
                examples.filter(is_train), examples.filter(~is_train)
            ),
            lambda: save_model(model, features.model_path),
        )
    split_sizes = dict(features.read_both(spark).groupBy("split").count().collect())
    counts = FeatureCounts(split_sizes.get("train", 0), split_sizes.get("test", 0))
    log.info("Stored %d train and %d test rows in %s", *astuple(counts), features.path)
    return counts
