"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel, which makes the regression linear. Each
partition computes partial sums of the normal equations, so all labelled rows are used and only a
fixed-size matrix leaves the executors. Isotonic regression then maps ridge scores to probabilities.
It is fitted on leave-one-out scores so that overfitting does not bias the calibration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_pop

from pairmill.functions.numbers import is_binary_label
from pairmill.llm.arrays import to_list_array
from pairmill.llm.corpus import exclude_documents
from pairmill.llm.tasks import map_batches, store, stored_result
from pairmill.llm.text_statistics import STATISTIC_NAMES, text_statistics

DEFAULT_THRESHOLD = 0.3

_BLOCK_ROWS = 2048

# For calibration, ridge scores are clipped and binned in steps of 1/200; labels are 0 and 1.
_CALIBRATION_BINS = 200
_SCORE_BOUNDS = (-0.5, 1.5)

# Prevents a statistic with near-zero variance in the labelled rows from dominating the others.
_MIN_STD = 0.05


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters for the classifier.

    Attributes:
        features: Number of random Fourier features.
        bandwidth: Kernel bandwidth, in standard deviations of the statistics.
        ridge: L2 regularisation strength, relative to the sum of squared errors.
        seed: Seed for sampling the random features.
    """

    features: int = 384
    bandwidth: float = 4.0
    ridge: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stds: np.ndarray, settings: KernelSettings) -> FourierFeatures:
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.standard_normal((len(stds), settings.features))
        phases = rng.uniform(0, 2 * math.pi, settings.features)
        return cls(frequencies / (settings.bandwidth * stds[:, None]), phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: ridge weights, `prior` as the intercept, and calibration knots."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability of label 1, per `text_statistics` row."""

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, values in _iter_blocks(batches):
                # Round off floating-point noise that depends on the row's position in the block.
                ridge_scores = (
                    self.prior + self.features(values) @ self.weights
                ).round(9)
                scores = np.interp(ridge_scores, self.ridge_scores, self.probabilities)
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        return map_batches(statistics, score_blocks, "doc_id long, score double")


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            block = batch.slice(start, _BLOCK_ROWS)
            yield block, block["statistics"].flatten().to_numpy().reshape(
                len(block), -1
            )


def fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on ascending `x` and return each pool's weighted mean x and y."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([x * weights, y * weights, weights]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    sum_x, sum_y, sum_weights = np.transpose(pools)
    return sum_x / sum_weights, sum_y / sum_weights


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - prior) over all examples, with feature matrix Z and labels y."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for block, values in _iter_blocks(batches):
            z = features(values)
            sums += z.T @ np.column_stack([z, block["label"].to_numpy() - prior])
        if sums.any():
            rows = to_list_array(
                sums.ravel(), np.arange(n_features + 1) * (n_features + 1)
            )
            yield pa.record_batch({"row": np.arange(n_features), "sums": rows})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            partial_rows = (
                batch["sums"].flatten().to_numpy().reshape(-1, n_features + 1)
            )
            np.add.at(sums, batch["row"].to_numpy(), partial_rows)
        row_idx = np.flatnonzero(sums.any(axis=1))
        rows = to_list_array(
            sums[row_idx].ravel(), np.arange(len(row_idx) + 1) * (n_features + 1)
        )
        yield pa.record_batch({"row": row_idx, "sums": rows})

    schema = "row long, sums array<double>"
    partial_sums = map_batches(examples, sum_partition, schema).repartition("row")
    sums = np.zeros((n_features, n_features + 1))
    for row, values in map_batches(partial_sums, merge_partial_sums, schema).collect():
        sums[row] = values
    return sums[:, :-1], sums[:, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, values in _iter_blocks(batches):
            z = features(values)
            labels = block["label"].to_numpy()
            leverage = np.einsum("ij,ij->i", z @ gram_inverse, z)
            scores = (prior + z @ weights - leverage * labels) / (1 - leverage)
            yield pa.record_batch(
                {"score": scores.clip(*_SCORE_BOUNDS), "label": labels}
            )

    bins = (
        map_batches(examples, score_leave_one_out, "score double, label double")
        .groupBy(F.round(col("score") * _CALIBRATION_BINS))
        .agg(avg("score"), avg("label"), count("*"))
    )
    return fit_isotonic(*np.array(sorted(bins.collect()))[:, 1:].T)


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    settings: KernelSettings = KernelSettings(),
) -> QualityModel:
    """Train on all `text_statistics` rows whose `doc_id` has a `quality` of 0 or 1 in `labels`."""
    doc_labels = (
        labels.filter(is_binary_label("quality"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    examples = store(
        statistics.join(doc_labels, "doc_id").drop("doc_id"), "labelled-statistics"
    )
    std_exprs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    prior, *stds = examples.agg(avg("label"), *std_exprs).first()
    features = FourierFeatures.draw(np.fmax(np.array(stds, float), _MIN_STD), settings)
    if prior is None:
        default_knots = np.array([0.5])
        return QualityModel(
            features, 0.5, np.zeros(settings.features), default_knots, default_knots
        )

    gram, moments = _compute_normal_equations(examples, features, prior)
    gram_inverse = np.linalg.inv(gram + settings.ridge * np.eye(settings.features))
    weights = gram_inverse @ moments
    knots = _calibrate(examples, features, prior, weights, gram_inverse)
    return QualityModel(features, prior, weights, *knots)


@stored_result
def classify(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    settings: KernelSettings = KernelSettings(),
) -> DataFrame:
    """Return each document's `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= `threshold`).

    Scores depend only on the text, so identical texts get the same score. Null text is treated as
    empty. Non-binary labels and labels for unknown documents are ignored, and multiple labels for a
    document are averaged. With no labels, every score is 0.5. Null and duplicate ids, extra columns
    and empty tables follow the package-wide conventions.
    """
    statistics = store(text_statistics(documents), "text-statistics")
    scores = fit(statistics, labels, settings).score(statistics)
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_rejected(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    settings: KernelSettings = KernelSettings(),
) -> DataFrame:
    """Drop the documents that `classify` rejects, preserving all columns."""
    predictions = classify(documents, labels, threshold, settings)
    return exclude_documents(documents, predictions.filter(col("predicted") == 0))
