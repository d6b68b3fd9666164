"""Slow but accurate reference implementations of linear models and ROC AUC."""

import numpy as np


def sigmoid(log_odds):
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(np.asarray(log_odds) / 2)) / 2


def pairwise_auc(labels, scores):
    """Return the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2 if differences.size else None


def split_features_and_labels(examples):
    """Split feature table rows into sparse {index: value} vectors and labels."""
    vectors = [
        dict(zip(vector["indices"], vector["values"])) for _, vector, _ in examples
    ]
    return vectors, [label for _, _, label in examples]


def compute_margins(coefficients, vectors):
    """Compute the linear margin of each vector. Feature -1 is the intercept."""
    dot_products = (
        sum(coefficients.get(index, 0) * x for index, x in v.items()) for v in vectors
    )
    return coefficients[-1] + np.fromiter(dot_products, float)


class Objective:
    """Mean log loss or hinge loss, plus an elastic-net penalty on scaled coefficients."""

    def __init__(
        self, vectors, labels, reg_param=0.1, l1_share=0.0, hinge=False, scaled=True
    ):
        entries = [
            (row, *entry)
            for row, vector in enumerate(vectors)
            for entry in vector.items()
        ]
        self._rows, features, self._values = map(np.array, zip(*entries))
        self._features, self._columns = np.unique(features, return_inverse=True)
        self._signs = 2.0 * np.array(labels) - 1
        self._l1 = reg_param * l1_share
        self._l2 = reg_param * (1 - l1_share)
        self._hinge = hinge
        num_rows = len(vectors)
        sums, sums_of_squares = (
            np.bincount(self._columns, self._values**power) for power in (1, 2)
        )
        stddevs = np.sqrt(
            np.maximum(sums_of_squares - sums**2 / num_rows, 0) / (num_rows - 1)
        )
        self._varies = stddevs > 1e-7
        self._scales = np.where(self._varies & scaled, stddevs, 1)

    def value(self, coefficients):
        """Evaluate the objective for coefficients keyed by feature index."""
        scaled = self._scales * [
            coefficients.get(feature, 0) for feature in self._features
        ]
        signed_margins = self._signs * self._apply(np.append(scaled, coefficients[-1]))
        losses = (
            np.maximum(1 - signed_margins, 0)
            if self._hinge
            else np.logaddexp(0, -signed_margins)
        )
        return (
            losses.mean()
            + self._l1 * abs(scaled).sum()
            + self._l2 * (scaled**2).sum() / 2
        )

    def minimiser(self, num_steps=1_500):
        """Fit coefficients for non-constant features by accelerated proximal gradient descent."""
        # Smooth the hinge loss over this width to bound its curvature.
        smoothing = 0.05
        step_size = 1 / (
            self._largest_eigenvalue() * (1 / smoothing if self._hinge else 0.25)
            + self._l2
        )
        penalty_mask = np.append(np.ones(len(self._features)), 0)
        params = lookahead = np.zeros(len(penalty_mask))
        for step in range(num_steps):
            signed_margins = self._signs * self._apply(lookahead)
            neg_gradient = (
                np.clip((1 - signed_margins) / smoothing, 0, 1)
                if self._hinge
                else sigmoid(-signed_margins)
            )
            updated = lookahead + step_size * (
                self._mean(self._signs * neg_gradient)
                - self._l2 * penalty_mask * lookahead
            )
            thresholded = np.sign(updated) * np.maximum(
                abs(updated) - step_size * self._l1 * penalty_mask, 0
            )
            params, lookahead = thresholded, thresholded + step / (step + 3) * (
                thresholded - params
            )
        unscaled = (params[:-1] / self._scales)[self._varies]
        return {
            -1: params[-1],
            **dict(zip(self._features[self._varies].tolist(), unscaled)),
        }

    def _apply(self, params):
        weights = params[:-1] * self._varies / self._scales
        dot_products = np.bincount(
            self._rows, self._values * weights[self._columns], len(self._signs)
        )
        return dot_products + params[-1]

    def _mean(self, row_weights):
        sums = np.bincount(self._columns, self._values * row_weights[self._rows])
        return np.append(sums * self._varies / self._scales, row_weights.sum()) / len(
            row_weights
        )

    def _largest_eigenvalue(self):
        eigenvector = np.ones(len(self._features) + 1)
        for _ in range(50):
            eigenvector = self._mean(
                self._apply(eigenvector / np.linalg.norm(eigenvector))
            )
        return 1.05 * np.linalg.norm(eigenvector)
