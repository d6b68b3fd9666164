"""Test the kernel classifier's components and its accuracy on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from pairmill.llm import quality_classifier
from pairmill.llm.quality_classifier import (
    FourierFeatures,
    KernelSettings,
    classify,
    fit_isotonic,
)
from pairmill.llm.text_statistics import (
    STATISTIC_NAMES,
    compute_statistics,
    text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_documents,
    create_documents_df,
    generate_text,
)
from tests.support.results import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic low-quality text: all caps, excess symbols, and a repeated phrase.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " ## "),
    lambda text: text[:20] * 30,
)
QUALITY_LABELS = {n: int(n % 4 > 0) for n in range(600)}
TEXTS = {n: generate_text(n, 30 + n % 170) for n in QUALITY_LABELS}
TEXTS |= {
    n: TEXT_CORRUPTIONS[n % 3](TEXTS[n])
    for n, label in QUALITY_LABELS.items()
    if not label
}


def test_computes_statistics_for_short_text():
    stats, empty_stats = compute_statistics(pa.array(["Go go, GO go!\n#1 é", ""]))
    ratios = dict(zip(STATISTIC_NAMES, stats**2))
    assert np.expm1(stats[:2]) == pytest.approx([6, 14 / 6])
    assert ratios["upper_case"] == pytest.approx(3 / 19)
    assert ratios["non_ascii"] == pytest.approx(2 / 19)
    assert ratios["repeated_1_grams"] == pytest.approx(1 / 6)
    assert not empty_stats.any()


def test_random_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    scales = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(
        scales, KernelSettings(features=20_000, bandwidth=2)
    )(points)
    squared_distances = (((points[:, None] - points) / (2 * scales)) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 2), atol=0.03
    )


def test_isotonic_calibration_pools_adjacent_violators():
    x, y = fit_isotonic(
        np.arange(4.0), np.array([0.1, 0.8, 0.4, 0.9]), np.array([1.0, 1, 3, 1])
    )
    assert [*x, *y] == pytest.approx([0, 1.75, 3, 0.1, 0.5, 0.9])


def test_fit_solves_ridge_normal_equations(spark):
    statistics_df = text_statistics(create_documents_df(spark, TEXTS))
    model = quality_classifier.fit(
        statistics_df, create_df(spark, QUALITY_LABELS.items(), LABELS_SCHEMA)
    )
    features = model.features(compute_statistics(pa.array(TEXTS.values())))
    residuals = (
        np.array(list(QUALITY_LABELS.values())) - model.prior - features @ model.weights
    )
    assert features.T @ residuals == pytest.approx(
        KernelSettings.ridge * model.weights, abs=1e-8
    )


def test_classifies_held_out_texts_despite_label_noise(spark):
    noisy_labels = [
        (n, label ^ (n % 23 == 0)) for n, label in QUALITY_LABELS.items() if n >= 200
    ]
    documents_df = create_documents_df(spark, TEXTS)
    labels_df = create_df(spark, noisy_labels, LABELS_SCHEMA)
    rows = classify(documents_df, labels_df).collect()
    held_out = [row for row in rows if row.doc_id < 200]
    assert (
        np.mean([row.predicted == QUALITY_LABELS[row.doc_id] for row in held_out])
        > 0.97
    )
    assert (
        np.mean([(row.score - QUALITY_LABELS[row.doc_id]) ** 2 for row in held_out])
        < 0.02
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    expected = {row.doc_id: TEXTS[row.doc_id] for row in rows if row.predicted}
    assert_documents(
        quality_classifier.drop_rejected(documents_df, labels_df),
        documents_df,
        expected,
    )


def test_handles_edge_case_documents_and_labels(spark, messy):
    labels = [(6, 1), (6, 1), (10, 1), (8, 0), (9, 0), (9, 1)]
    labels += [(2, None), (3, 7), (None, 1), (99, 0)]
    scores = dict(
        collect_sorted_rows(
            classify(messy, create_df(spark, labels, LABELS_SCHEMA)), "doc_id", "score"
        )
    )
    assert scores.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert (scores[-1], scores[6]) == (scores[0], scores[7])


def test_keeps_all_documents_when_labels_are_empty(spark, messy, no_documents):
    empty_labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert_documents(
        quality_classifier.drop_rejected(messy, empty_labels_df), messy, EDGE_CASE_TEXTS
    )
    assert collect_sorted_rows(classify(no_documents, empty_labels_df)) == []


def test_single_class_labels_produce_constant_scores(spark, messy):
    scores_df = classify(messy, create_df(spark, [(6, 1)], LABELS_SCHEMA))
    assert set(collect_sorted_rows(scores_df, "score", "predicted")) == {(1.0, 1)}
