"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the position-weighted sum of the embeddings of the preceding units. A unit's
score is the dot product of that vector with its target embedding, plus its bias. Training contrasts
true units with samples from the unigram distribution, so only scoring has to sum over all units.

The output layer is class-factored. The first units are class heads, and every other unit belongs to
one head's class. The model predicts a head and then, from the same predicted vector, a unit in its
class. Within the class, the head represents anything out of vocabulary and has a score of 0. If the
predicted unit is a group, one of its members is predicted in the same way; see `word_classes`.

Texts are passed as a single array of units, with each text terminated by `END_UNIT`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np

from pairmill.llm.arrays import GOLDEN_GAMMA, allocate_aligned, runs
from pairmill.llm.powers import MASKED_SCORE, ODDS_SCALE, PowerSums, sigmoid
from pairmill.llm.word_classes import WordClasses

END_UNIT = 0

_INIT_SCALE = 0.1

# Number of tokens whose vectors are held in memory at once.
_TOKENS_PER_BATCH = 4096

# Unique row indices into a parameter table, and the gradients or updates for those rows.
Gradients = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Model and training hyperparameters.

    Attributes:
        context: Number of preceding units used for each prediction.
        dimensions: Embedding size.
        noise_draws: Number of negative heads, shared by all tokens in a batch.
        batch_tokens: Number of tokens per AdaGrad step.
        learning_rate: Initial AdaGrad step size.
        seed: Random seed for initialization, token shuffling and noise sampling.
        class_draws: Number of negative units sampled for each token from its own class.
    """

    context: int = 4
    dimensions: int = 16
    noise_draws: int = 64
    batch_tokens: int = 1024
    learning_rate: float = 0.2
    seed: int = 42
    class_draws: int = 4


def build_contexts(units: np.ndarray, length: int) -> np.ndarray:
    """Build the context matrix, with one column per token.

    Row n holds the unit n + 1 positions back, padded with `END_UNIT` before the start of a text.
    """
    contexts = np.full((length, len(units)), END_UNIT, units.dtype)
    contexts[0, 1:] = units[:-1]
    for lag in range(1, length):
        contexts[lag, 1:] = np.where(
            units[:-1] == END_UNIT, END_UNIT, contexts[lag - 1, :-1]
        )
    return contexts


def _find_context_representatives(contexts: np.ndarray) -> np.ndarray:
    """Map each token to a representative token with the same context.

    Representatives map to themselves. Equal contexts share one, except on hash collisions.
    """
    indices = np.arange(contexts.shape[1], dtype=np.int32)
    hashes = np.uint64(0)
    for units in contexts:
        hashes = (hashes + units.astype(np.uint64)) * GOLDEN_GAMMA
    bits = len(indices).bit_length() + 2
    slots = (hashes >> 64 - bits).astype(np.intp)
    index_by_slot = np.empty(1 << bits, np.int32)
    index_by_slot[slots] = indices
    candidates = index_by_slot.take(slots)
    return np.where(
        (contexts.take(candidates, axis=1) == contexts).all(axis=0), candidates, indices
    )


def _gather_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather rows of a large table, reading one value of each first to prefetch in parallel."""
    table.take(rows * table.shape[1])
    return table.take(rows, axis=0)


def _sum_rows(table: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix product, which is fastest for short rows."""
    width = table.shape[1]
    return table[:, 0] if width == 1 else table @ _ones(width)


def _expand_to_rows(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value across a row, which is faster than broadcasting for short rows."""
    return values[:, None] if width == 1 else values.repeat(width).reshape(-1, width)


def _append_ones_column(table: np.ndarray) -> np.ndarray:
    """Append a column of ones so that a matrix product can add a bias term."""
    return np.concatenate([table, _ones(len(table))[:, None]], axis=1)


@lru_cache
def _ones(width: int) -> np.ndarray:
    return np.ones(width, np.float32)


@cache
def _build_flat_indices(rows: int, width: int) -> np.ndarray:
    return np.arange(rows * width).reshape(rows, width)


def _scatter_add_rows(array: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply `np.add.at` to rows. It is fastest on flat arrays with pairs viewed as complex."""
    if array.shape[1] == 1:
        np.add.at(array[:, 0], rows, values[:, 0])
        return
    if array.shape[1] % 2 == 0:
        complex_dtype = np.promote_types(array.dtype, np.complex64)
        array = array.view(complex_dtype)
        values = values.view(complex_dtype)
    indices = _build_flat_indices(1 << len(array).bit_length(), array.shape[1]).take(
        rows, axis=0
    )
    np.add.at(array.ravel(), indices.ravel(), values.ravel())


def add_to_rows(array: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Compute `array[rows] += values`, copying each row as a single item for speed."""
    if array.shape[1] == 1:
        array[:, 0][rows] += values[:, 0]
        return
    row_dtype = np.dtype((np.void, array.strides[0]))
    sums = array.take(rows, axis=0)
    sums += values
    array.view(row_dtype).put(rows, sums.view(row_dtype))


class _ParameterTables:
    """The `tables` of biases, inputs, targets and positions.

    The first `num_heads` targets are class heads.
    """

    def __init__(self, tables: list[np.ndarray], num_heads: int) -> None:
        biases, self.inputs, self.targets, self.positions = tables
        self.biases, self._top = biases[:, 0], num_heads
        self._seen_at = np.empty(len(self.targets), np.int32)

    def _predict(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context embeddings, position weights and each token's predicted vector."""
        vectors = _gather_rows(self.inputs, contexts)
        weights = self.positions.repeat(contexts.shape[1], axis=0).reshape(
            vectors.shape
        )
        return vectors, weights, np.einsum("cbd,cbd->bd", vectors, weights)

    def _sum_by_unit(self, units: np.ndarray, *tables: np.ndarray) -> list[Gradients]:
        """Sum each table's rows by unit, adding only duplicates onto one representative row."""
        self._seen_at[units] = indices = np.arange(len(units), dtype=np.int32)
        dest_rows = self._seen_at.take(units)
        (unique_rows,), (duplicate_rows,) = (dest_rows == indices).nonzero(), (
            dest_rows != indices
        ).nonzero()
        units, dest_rows = units.take(unique_rows), dest_rows.take(duplicate_rows)
        for table in tables:
            _scatter_add_rows(table, dest_rows, table.take(duplicate_rows, axis=0))
        return [(units, table.take(unique_rows, axis=0)) for table in tables]

    def _noise_slopes(
        self, predicted: np.ndarray, noise_heads: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the `noise_heads` gradients for the predicted vectors, targets and biases."""
        noise_targets = self.targets.take(noise_heads, axis=0)
        offsets = self.biases[noise_heads] - math.log(len(noise_heads))
        weights = np.multiply(
            np.concatenate([noise_targets.T, offsets[None]]), ODDS_SCALE, order="C"
        )
        probs = sigmoid(_append_ones_column(predicted) @ weights)
        return (
            probs @ -noise_targets,
            -(probs.T @ predicted),
            -(_ones(len(predicted)) @ probs),
        )

    def _slopes(
        self,
        contexts: np.ndarray,
        heads: np.ndarray,
        noise_heads: np.ndarray,
        token_indices: np.ndarray,
        members: np.ndarray,
    ) -> list[Gradients]:
        """Compute sparse gradients for the table rows used by a batch of tokens.

        Each token has a column in `contexts` and an entry in `heads`. Each within-class prediction
        has an entry in `token_indices` and a column in `members`: the true unit, then negatives.
        """
        if len(members) == 1:
            token_indices = token_indices[:0]
            members = members[:, :0]
        contexts, (num_tokens, width) = contexts.astype(np.intp), (
            len(heads),
            self.targets.shape[1],
        )
        scored_units = np.concatenate([heads, *members, noise_heads], dtype=np.intp)
        member_slice = slice(num_tokens, -len(noise_heads))
        paired_slice = slice(-len(noise_heads))
        vectors, weights, predicted = self._predict(contexts)
        predicted_grads, noise_target_grads, noise_bias_grads = self._noise_slopes(
            predicted, noise_heads
        )

        member_predictions = len(members) * [predicted.take(token_indices, axis=0)]
        target_grads = np.concatenate(
            [predicted, *member_predictions, noise_target_grads]
        )
        targets = _gather_rows(self.targets, scored_units[paired_slice])
        logits = (
            _sum_rows(targets * target_grads[paired_slice])
            + self.biases[scored_units[paired_slice]]
        )
        logits[:num_tokens] -= math.log(len(noise_heads))
        logits[num_tokens:] -= math.log(max(1, len(members) - 1))
        error = -sigmoid(logits * ODDS_SCALE)
        error[: num_tokens + len(token_indices)] += 1
        error[num_tokens:] *= scored_units[member_slice] >= self._top
        target_grads[paired_slice] *= (expanded_error := _expand_to_rows(error, width))
        targets *= expanded_error
        predicted_grads += targets[:num_tokens]
        _scatter_add_rows(
            predicted_grads,
            token_indices,
            targets[num_tokens:].reshape(*members.shape, width).sum(axis=0),
        )

        bias_grads = np.concatenate([error, noise_bias_grads])[:, None]
        bias_grads, target_grads = self._sum_by_unit(
            scored_units, bias_grads, target_grads
        )
        vectors *= predicted_grads
        weights *= predicted_grads
        return [
            bias_grads,
            *self._sum_by_unit(contexts.ravel(), weights.reshape(-1, width)),
            target_grads,
            (np.arange(len(self.positions)), _ones(num_tokens) @ vectors),
        ]


class LogBilinearModel(_ParameterTables):
    """Model parameters, as named views into one flat array, and the unigram `noise` distribution.

    `heads` maps each unit to its class head. If omitted, every unit is a head. A group's noise
    probability is that of its members combined.
    """

    def __init__(
        self,
        parameters: np.ndarray,
        noise: np.ndarray,
        training: TrainingSettings,
        heads: np.ndarray | None = None,
    ) -> None:
        self.noise = noise
        self.heads = np.arange(len(noise)) if heads is None else heads
        self._classes = WordClasses(self.heads, noise)
        self.parameters = parameters
        self.training = training
        self._count = len(noise)
        super().__init__(self._tables(parameters), self._classes.top)

    def __reduce__(self) -> tuple:
        return LogBilinearModel, (
            self.parameters,
            self.noise,
            self.training,
            self.heads,
        )

    @classmethod
    def untrained(
        cls,
        noise: np.ndarray,
        training: TrainingSettings,
        heads: np.ndarray | None = None,
    ) -> LogBilinearModel:
        """Initialize a model that closely approximates the unigram distribution `noise`."""
        size = len(noise) + (2 * len(noise) + training.context) * training.dimensions
        parameters = np.random.default_rng(training.seed).standard_normal(
            size, np.float32
        )
        parameters *= _INIT_SCALE
        model = cls(parameters, noise, training, heads)
        model.biases[:] = 0
        model.positions[:] = 1 / np.sqrt(training.context)
        return model

    def like(self, parameters: np.ndarray) -> LogBilinearModel:
        """Return a model of the same shape with the given parameters."""
        return LogBilinearModel(
            parameters.astype(np.float32), self.noise, self.training, self.heads
        )

    def _tables(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split an array in the parameter layout into bias, input, target and position tables."""
        biases, vectors = np.split(flat, [self._count])
        vectors = vectors.reshape(-1, self.training.dimensions)
        return [
            biases.reshape(-1, 1),
            *np.split(vectors, [self._count, 2 * self._count]),
        ]

    def first_squares(self) -> np.ndarray:
        """Return initial AdaGrad accumulators: one per bias and one per vector, to save memory."""
        return np.ones(sum(map(len, self._tables(self.parameters))), np.float32)

    def state(self, accumulators: np.ndarray) -> list[np.ndarray]:
        """Return views of the training state: parameter tables, then AdaGrad accumulators."""
        accumulator_tables = np.split(
            accumulators.reshape(-1, 1), self._count * np.arange(1, 4)
        )
        return [*self._tables(self.parameters), *accumulator_tables]

    def gradient(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        noise_heads: np.ndarray,
        noise_members: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the gradient of the log-likelihood that `units` are true and the rest are noise.

        Their heads are contrasted with `noise_heads`, and each within-class prediction with its
        row of `noise_members`. Scores are relative to the noise distribution, so the log-odds of
        being true are a unit's score minus the log of the number of noise samples.
        """
        gradient = np.zeros_like(self.parameters)
        heads, token_indices, labels = self._classes.paths(units)
        members = np.vstack(
            [labels] if noise_members is None else [labels, noise_members.T]
        )
        sparse_grads = self._slopes(
            contexts, heads, noise_heads, token_indices, members
        )
        for table, (rows, values) in zip(self._tables(gradient), sparse_grads):
            table[rows] = values
        return gradient

    def _draw(
        self, labels: np.ndarray, batch_offsets: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample noise heads for each batch and negative class members for each label.

        `batch_offsets` splits `labels` into batches. Each column of members starts with its label.
        """
        strata = np.arange(self.training.noise_draws)
        num_samples = self.training.class_draws
        head_uniforms = np.empty((len(batch_offsets) - 1, len(strata)))
        members = np.empty((1 + num_samples, len(labels)), np.int32)
        members[0], step = labels, math.ceil(
            4 * _TOKENS_PER_BATCH / self.training.batch_tokens
        )
        for start in range(0, len(head_uniforms), step):
            offsets = batch_offsets[start : start + step + 1]
            chunk = slice(offsets[0], offsets[-1])
            member_uniforms = np.empty((offsets[-1] - offsets[0], num_samples))
            for row, label_bounds in zip(
                head_uniforms[start:], pairwise(offsets - offsets[0])
            ):
                rng.random(out=row)
                rng.random(out=member_uniforms[slice(*label_bounds)])
            members[1:, chunk] = self._classes.rivals(labels[chunk], member_uniforms).T
        # Stratified sampling: one sample per equal-probability stratum reduces gradient variance.
        cdf = np.cumsum(self._classes.noise[: self._top - 1])
        return np.searchsorted(cdf, (strata + head_uniforms) / len(strata)), members

    def _renumber(self, *unit_arrays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct units and a lookup from each unit to its index among them."""
        is_used = np.zeros(self._count, bool)
        for units in unit_arrays:
            is_used[units] = True
        return np.flatnonzero(is_used), np.cumsum(is_used, dtype=np.int32) - 1

    def steps(
        self, units: np.ndarray, accumulators: np.ndarray, rng: np.random.Generator
    ) -> Iterator[Gradients]:
        """Train for one pass over the shuffled tokens and yield the deltas for each `state` table.

        Training runs on a copy of only the rows that it uses, so this model is not modified.
        """
        settings = self.training
        order = rng.permutation(len(units))
        heads, token_indices, labels = self._classes.paths(units.take(order))
        starts = range(0, len(units), settings.batch_tokens)
        batch_offsets = np.searchsorted(token_indices, [*starts, len(units)])
        noise_heads, members = self._draw(labels, batch_offsets, rng)

        input_units, input_lookup = self._renumber([END_UNIT], units)
        target_units, target_lookup = self._renumber(
            np.arange(self._top), input_units, *members
        )
        contexts = build_contexts(input_lookup[units], settings.context)
        for row in contexts:
            row[:] = row.take(order)
        for row in members:
            row[:] = target_lookup.take(row)

        initial_state = list(
            zip(
                self.state(accumulators),
                2
                * [
                    target_units,
                    input_units,
                    target_units,
                    np.arange(settings.context),
                ],
            )
        )
        local_state = [
            allocate_aligned(len(rows), table.shape[1]) for table, rows in initial_state
        ]
        # Store each target's bias next to its two accumulators for cache locality.
        local_state[0], local_state[4], local_state[6], _ = np.hsplit(
            allocate_aligned(len(target_units), 4), 4
        )
        for local_table, (table, rows) in zip(local_state, initial_state):
            table.take(rows, axis=0, out=local_table, mode="clip")
        local_params = _ParameterTables(local_state[:4], self._top)
        for start, batch_noise, label_bounds in zip(
            starts, noise_heads, pairwise(batch_offsets)
        ):
            batch = slice(start, start + settings.batch_tokens)
            member_slice = slice(*label_bounds)
            sparse_grads = local_params._slopes(
                contexts[:, batch],
                heads[batch],
                batch_noise,
                token_indices[member_slice] - start,
                members[:, member_slice],
            )
            for table, accumulator, (rows, gradient) in zip(
                local_state[:4], local_state[4:], sparse_grads
            ):
                mean_square = _sum_rows(gradient * gradient) / table.shape[1]
                accumulator[:, 0][rows] = sum_squares = (
                    accumulator[:, 0][rows] + mean_square
                )
                gradient *= _expand_to_rows(
                    settings.learning_rate / np.sqrt(sum_squares), table.shape[1]
                )
                add_to_rows(table, rows, gradient)

        for deltas, (table, rows) in zip(local_state, initial_state):
            for offset in range(0, len(rows), _TOKENS_PER_BATCH):
                chunk = slice(offset, offset + _TOKENS_PER_BATCH)
                deltas[chunk] -= table.take(rows[chunk], axis=0)
            yield rows, deltas

    @cached_property
    def _weights(self) -> tuple[np.ndarray, np.ndarray, PowerSums, PowerSums]:
        """Head scoring weights, within-class unit offsets, and the head and class normalizers."""
        classes = self._classes
        num_heads = self._top
        sizes = np.diff(self._classes.starts)

        def build_scoring_weights(
            targets: np.ndarray, offsets: np.ndarray
        ) -> np.ndarray:
            # Convert scores to base 2, since powers of 2 are the fastest to compute.
            return (np.column_stack([targets, offsets]) / np.log(2)).astype(np.float32)

        offsets = np.log(self.noise / classes.noise[classes.class_of])
        offsets[num_heads:] += self.biases[num_heads:]
        head_offsets = self.biases[:num_heads] + np.log(
            classes.noise[:num_heads] / classes.noise[:num_heads].sum()
        )
        head_weights = build_scoring_weights(self.targets[:num_heads], head_offsets)
        width = self.training.dimensions + 1
        heads = allocate_aligned(1, *head_weights.T.shape)
        class_weights = allocate_aligned(len(sizes), width, sizes.max())
        heads[0], class_weights[:, :-1], class_weights[:, -1] = (
            head_weights.T,
            0,
            MASKED_SCORE,
        )
        for weights, units in zip(
            class_weights, np.split(classes.members, classes.starts[1:-1])
        ):
            targets = self.targets[units] * (units >= num_heads)[:, None]
            weights[:, : len(units)] = build_scoring_weights(targets, offsets[units]).T
        return (
            head_weights,
            offsets.astype(np.float32),
            PowerSums(heads),
            PowerSums(class_weights),
        )

    def log10_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its context, normalized over all units."""
        contexts = build_contexts(units, self.training.context)
        heads, token_indices, labels = self._classes.paths(units)
        head_weights, offsets, head_sums, class_sums = self._weights
        predicted = np.ones((len(units), self.training.dimensions + 1), np.float32)
        scores, normalizers = np.empty((2, len(units)), np.float32)
        for start in range(0, len(units), _TOKENS_PER_BATCH):
            batch = slice(start, start + _TOKENS_PER_BATCH)
            predicted[batch, :-1] = self._predict(contexts[:, batch].astype(np.intp))[
                -1
            ]
            scores[batch] = _sum_rows(
                predicted[batch] * head_weights.take(heads[batch], axis=0)
            )
        unique_indices = np.flatnonzero(
            (representatives := _find_context_representatives(contexts))
            == np.arange(len(units))
        )
        for start in range(0, len(unique_indices), 6 * _TOKENS_PER_BATCH):
            batch = unique_indices[start : start + 6 * _TOKENS_PER_BATCH]
            normalizers[batch] = head_sums.of(predicted.take(batch, axis=0))
        head_log_probs = (scores - np.log2(normalizers.take(representatives))) * np.log(
            2
        )

        order = self._classes.order(classes := self._classes.class_of.take(labels))
        classes = classes.take(order)
        token_indices = token_indices.take(order)
        labels = labels.take(order)
        predicted = predicted.take(token_indices, axis=0)
        normalizers = class_sums.of(predicted, classes)
        scores = np.einsum(
            "bd,bd->b", predicted[:, :-1], self.targets.take(labels, axis=0)
        )
        member_log_probs = (
            scores * (labels >= self._top) + offsets.take(labels) - np.log(normalizers)
        )
        return (
            head_log_probs + np.bincount(token_indices, member_log_probs, len(units))
        ) / np.log(10)
