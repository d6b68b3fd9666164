"""Tests for ROC AUC against a brute-force reference over all (positive, negative) pairs."""

import numpy as np
import pytest

from pairmill.operators import roc
from pairmill.queries.evaluation import roc_auc_binned
from tests.support import tables
from tests.support.model_math import pairwise_auc
from tests.support.results import create_df, collect_sorted_rows


def _generate_labels_and_scores():
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=6_000)
    scores = rng.normal(labels)
    return {
        "normal": (labels, scores),
        "constant": (labels, np.zeros(len(labels))),
        "a third tied": (
            labels,
            np.where(rng.random(len(labels)) < 1 / 3, 0.25, scores),
        ),
        "few values": (labels, scores.round()),
        "all magnitudes": (labels, -np.exp(-60 * scores)),
        "rare positives": ((abs(scores - 1) < 0.004).astype(int), scores),
    }


GROUPS = _generate_labels_and_scores()
EXACT_AUC = {name: pairwise_auc(*group) for name, group in GROUPS.items()}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(name, *row) for name, group in GROUPS.items() for row in zip(*group)]
    return create_df(spark, rows, "model string, label bigint, raw_1 double")


def test_exact_auc_matches_pairwise_reference(scored):
    aucs = dict(collect_sorted_rows(roc.roc_auc(scored, ["model"]), "model", "roc_auc"))
    assert aucs == pytest.approx(EXACT_AUC, abs=1e-12)


@pytest.mark.parametrize("bins", [50, roc.BINS])
def test_binned_auc_error_is_within_one_bin(scored, bins):
    aucs = dict(
        collect_sorted_rows(
            roc.binned_roc_auc(scored, ["model"], bins=bins), "model", "roc_auc"
        )
    )
    assert aucs == pytest.approx(EXACT_AUC, abs=1 / bins)


def test_binned_auc_uses_only_binary_labels_and_finite_scores(
    spark, odd_dir, empty_dir
):
    valid_rows_by_model = {}
    for _, _, model, label, _, score, _, _ in tables.ROWS["scored_pairs"]:
        if label in (0, 1) and score is not None and np.isfinite(score):
            valid_rows_by_model.setdefault(model, []).append((label, score))
    expected = []
    for model in sorted(valid_rows_by_model):
        labels, scores = zip(*valid_rows_by_model[model])
        auc = pairwise_auc(labels, scores)
        expected_auc = None if auc is None else pytest.approx(auc, abs=0.001)
        expected.append((model, labels.count(1), labels.count(0), expected_auc))
    assert collect_sorted_rows(roc_auc_binned(spark, odd_dir)) == expected
    assert collect_sorted_rows(roc_auc_binned(spark, empty_dir)) == []
