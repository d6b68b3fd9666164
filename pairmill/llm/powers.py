"""Batched exponentials of float32 scores, using the fastest method available on the CPU.

NumPy vectorizes `exp2` only with AVX-512. Otherwise it falls back to a scalar loop, and other ways
of computing the same values are faster.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
from numpy.lib.introspect import opt_func_info

from pairmill.llm.arrays import allocate_aligned, is_run_start

HAS_FAST_EXP2 = any(
    not loop["current"].startswith("baseline")
    for loop in opt_func_info("^exp2$", "float32").get("exp2", {}).values()
)

_power, ODDS_SCALE = (np.exp2, -math.log2(math.e)) if HAS_FAST_EXP2 else (np.exp, -1.0)

# Scores per batch. The bitwise path makes more calls, so it needs larger batches to amortize them.
_EXP2_BATCH_SIZE = 48 * 1024
_BITWISE_BATCH_SIZE = 192 * 1024
_COLUMNS_PER_BATCH = 512

# A float32 is 2^(e - 127) * m, with the mantissa 1 <= m < 2 in the 23 bits below the exponent e.
_EXPONENT_STEP = 1 << 23
_EXPONENT_OF_ONE = 127 * _EXPONENT_STEP

# Bias added to a score to form the exponent e. For magnitudes up to three times this value, an
# out-of-range score can be detected from the total.
_EXPONENT_OFFSET = 64
_SAFE_TOTAL = 2.0**24

# 2^(m - 1) = A * ((m^2 + B)^2 + C) + D * m to within 4e-6, for 1 <= m <= 2.
_A = 0.01318586
_B = 6.1365383
_C = 0.8890834
_D = 0.31671497

# With fewer columns, the approximation errors do not cancel out.
_MIN_COLUMNS = 64

# Score for padding columns in a weight set. Its exponential underflows to 0 in float32.
MASKED_SCORE = -1000


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits pre-multiplied by `ODDS_SCALE` to probabilities, in place."""
    with np.errstate(over="ignore"):
        _power(logits, out=logits)
    logits += 1
    return np.divide(1, logits, out=logits)


class PowerSums:
    """Computes each vector's sum of 2^score over all columns of one of several weight sets.

    Every vector must end in 1, so the last row of each set acts as a bias. `weights` has shape
    (set, row, column). It is not copied and may be modified in place.
    """

    def __init__(
        self, weights: np.ndarray, use_bitwise: bool = not HAS_FAST_EXP2
    ) -> None:
        self._weights = weights
        self._by_bits = use_bitwise and weights.shape[2] >= _MIN_COLUMNS
        if self._by_bits:
            coefficients = weights[:, :-1]
            biases = weights[:, -1]
            self._longest = math.sqrt(
                np.einsum("srw,srw->sw", coefficients, coefficients).max()
            )
            self._leeway = (
                3 * _EXPONENT_OFFSET - np.abs(biases[biases != MASKED_SCORE]).max()
            )
            biases += _EXPONENT_OFFSET
            weights *= _EXPONENT_STEP
        self._rooms = allocate_aligned(
            2, _BITWISE_BATCH_SIZE if self._by_bits else _EXP2_BATCH_SIZE
        )
        self._ones = np.ones(_COLUMNS_PER_BATCH, np.float32)

    def of(self, vectors: np.ndarray, set_ids: np.ndarray | int = 0) -> np.ndarray:
        """Return each vector's sum for its weight set. Vectors should be grouped by `set_ids`."""
        set_ids = np.broadcast_to(set_ids, len(vectors))
        if not self._by_bits:
            return self._sums(vectors, set_ids, self._from_exp2)
        with np.errstate(over="ignore", invalid="ignore"):
            totals = self._sums(vectors, set_ids, self._from_bits)
        in_range = (
            np.sqrt(np.einsum("vd,vd->v", vectors, vectors)) * self._longest
            < self._leeway
        )
        fallback_rows = np.flatnonzero(
            ~(in_range & (1 / _SAFE_TOTAL < totals) & (totals < _SAFE_TOTAL))
        )
        totals[fallback_rows] = self._sums(
            vectors[fallback_rows],
            set_ids[fallback_rows],
            lambda scaled: self._from_exp2(scaled / _EXPONENT_STEP - _EXPONENT_OFFSET),
        )
        return totals

    def _sums(
        self,
        vectors: np.ndarray,
        set_ids: np.ndarray,
        sum_exp2: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Buffer scores one weight set at a time and reduce each batch with `sum_exp2`."""
        column_starts = range(0, self._weights.shape[2], _COLUMNS_PER_BATCH)
        totals = np.empty((len(column_starts), len(vectors)), np.float32)
        for column_start, partial_sums in zip(column_starts, totals):
            weights = self._weights[
                :, :, column_start : column_start + _COLUMNS_PER_BATCH
            ]
            batch_rows = self._rooms.shape[1] // (num_columns := weights.shape[2])
            buffer = self._rooms[0, : batch_rows * num_columns].reshape(
                batch_rows, num_columns
            )
            is_boundary = is_run_start(set_ids)
            is_boundary[::batch_rows] = True
            segments = pairwise([*np.flatnonzero(is_boundary).tolist(), len(vectors)])
            for set_id, (start, end) in zip(set_ids[is_boundary].tolist(), segments):
                batch_start = start - start % batch_rows
                np.matmul(
                    vectors[start:end],
                    weights[set_id],
                    out=buffer[start - batch_start : end - batch_start],
                )
                if end in (batch_start + batch_rows, len(vectors)):
                    partial_sums[batch_start:end] = sum_exp2(
                        buffer[: end - batch_start]
                    )
        return totals.sum(axis=0)

    def _from_exp2(self, scores: np.ndarray) -> np.ndarray:
        return np.exp2(scores, out=scores).dot(self._ones[: scores.shape[1]])

    def _from_bits(self, scores: np.ndarray) -> np.ndarray:
        """Approximate each row's sum of 2^score by reinterpreting fixed-point scores as float32.

        The integer part of a score becomes the exponent, and the fractional part the mantissa.
        """
        floats = scores
        mantissa = self._rooms[1, : scores.size].reshape(scores.shape)
        bits = floats.view(np.int32)
        bits.ravel()[:] = scores.ravel()
        linear_term = floats.dot(self._ones[: scores.shape[1]])
        np.bitwise_or(bits, _EXPONENT_OF_ONE, out=mantissa.view(np.int32))
        bits &= -_EXPONENT_STEP
        mantissa *= mantissa
        mantissa += _B
        mantissa *= mantissa
        mantissa += _C
        return (_A * np.vecdot(floats, mantissa) + _D * linear_term) * 2.0 ** (
            127 - _EXPONENT_OFFSET
        )
