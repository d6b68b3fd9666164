"""Multinomial naive Bayes with parameters computed directly from a feature profile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession

from pairmill.functions.numbers import BINARY_LABELS
from pairmill.operators.feature_profile import FeatureProfile, profile_features
from pairmill.operators.mllib_models import build_naive_bayes_model

SMOOTHING = 1.0


def fit(examples: DataFrame, smoothing: float = SMOOTHING) -> NaiveBayesModel:
    """Fit the model in one pass over the examples."""
    return from_profile(profile_features(examples), smoothing)


def from_profile(
    profile: FeatureProfile, smoothing: float = SMOOTHING
) -> NaiveBayesModel:
    """Build a model from a feature profile. It includes both classes even if only one occurs."""
    if profile.has_negative_values:
        raise ValueError(
            "Multinomial naive Bayes needs feature values that are not negative."
        )
    class_counts = profile.class_rows + smoothing
    feature_sums = profile.class_sums + smoothing
    log_theta = np.log(feature_sums / feature_sums.sum(axis=1, keepdims=True))
    return build_naive_bayes_model(
        np.log(class_counts / class_counts.sum()), log_theta, smoothing
    )


def parameter_table(
    spark: SparkSession, profile: FeatureProfile, model: NaiveBayesModel
) -> DataFrame:
    """Return `feature_sum`, `log_theta` and `log_prior` per `label` and `feature`.

    Only features observed in training are included.
    """
    observed_features = np.flatnonzero(profile.class_sums.any(axis=0)).astype(np.int32)
    labels = np.repeat(np.array(BINARY_LABELS, dtype=np.int32), len(observed_features))
    feature_indices = np.tile(observed_features, len(BINARY_LABELS))
    parameters = {
        "label": labels,
        "feature": feature_indices,
        "feature_sum": profile.class_sums[labels, feature_indices],
        "log_theta": model.theta.toArray()[labels, feature_indices],
        "log_prior": model.pi.toArray()[labels],
    }
    return spark.createDataFrame(pa.table(parameters))
