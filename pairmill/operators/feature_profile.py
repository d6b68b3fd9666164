"""Per-feature summary statistics, computed in a single pass over the training examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode_outer,
    when,
)

from pairmill.execution import coalesce_for_aggregation
from pairmill.functions.numbers import BINARY_LABELS
from pairmill.functions.vectors import NUM_FEATURES, unpack_vector

# Sentinel feature index for a vector with no stored entries, so that its row is still counted.
_NO_FEATURE = -1


@dataclass(frozen=True)
class FeatureUsage:
    """Feature space usage of a set of examples.

    Attributes:
        rows: The number of examples.
        width: The feature vector size, or the default size if there are no examples.
        varying: The sorted indices of features whose value may differ between rows.
        entries: The total number of stored values across all vectors.
    """

    rows: int
    width: int
    varying: np.ndarray
    entries: int


@dataclass(frozen=True)
class FeatureProfile(FeatureUsage):
    """Aggregates of a set of examples. Their size scales with vector length, not row count.

    Attributes:
        class_rows: The number of examples in each class.
        class_sums: The sum of values per class and feature.
        has_negative_values: Whether any value is below 0.
    """

    class_rows: np.ndarray
    class_sums: np.ndarray
    has_negative_values: bool


def _aggregate_feature_stats(examples: DataFrame) -> DataFrame:
    size, indices, values = unpack_vector(examples, "features")
    entries = examples.select(
        "label",
        size.alias("size"),
        values.alias("values"),
        posexplode_outer(indices).alias("entry", "feature"),
    ).select(
        "label",
        "size",
        coalesce("feature", lit(_NO_FEATURE)).alias("feature"),
        coalesce(get("values", "entry"), lit(0.0)).alias("value"),
        (coalesce("entry", lit(0)) == 0).alias("opens_row"),
    )
    class_aggs = []
    for label in BINARY_LABELS:
        in_class = col("label") == label
        class_aggs += [
            count_if(in_class & col("opens_row")).alias(f"rows_{label}"),
            F.sum(when(in_class, col("value")).otherwise(0.0)).alias(f"sum_{label}"),
        ]
    return entries.groupBy("feature").agg(
        count_if("opens_row").alias("rows"),
        count("*").alias("listed"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        F.min("size").alias("shortest"),
        F.max("size").alias("longest"),
        *class_aggs,
    )


def profile_features(examples: DataFrame) -> FeatureProfile:
    """Profile the examples, which must have equally sized `features` and a `label` of 0 or 1.

    Statistics are aggregated by feature. Grouping whole vectors by label would leave just two tasks
    to merge the dense sums from every partition.
    """
    stats = (
        _aggregate_feature_stats(coalesce_for_aggregation(examples))
        .toArrow()
        .to_pandas()
    )
    num_rows = int(stats["rows"].sum())
    class_counts = np.array([stats[f"rows_{label}"].sum() for label in BINARY_LABELS])
    if class_counts.sum() != num_rows:
        raise ValueError("Every training example needs a label of 0 or 1.")
    num_features = int(stats["longest"].max()) if num_rows else NUM_FEATURES
    if (stats["shortest"] != num_features).any():
        raise ValueError("All feature vectors must have the same size.")

    features = stats[stats["feature"] != _NO_FEATURE].sort_values("feature")
    class_sums = np.zeros((len(BINARY_LABELS), num_features))
    for label in BINARY_LABELS:
        class_sums[label, features["feature"]] = features[f"sum_{label}"]
    differs_from_implicit_zero = (features["listed"] < num_rows) & (
        features["highest"] != 0
    )
    is_varying = (
        features["lowest"] != features["highest"]
    ) | differs_from_implicit_zero
    return FeatureProfile(
        rows=num_rows,
        width=num_features,
        varying=features["feature"][is_varying].to_numpy(),
        entries=int(features["listed"].sum()),
        class_rows=class_counts,
        class_sums=class_sums,
        has_negative_values=bool((features["lowest"] < 0).any()),
    )
