"""Test the log-bilinear model's exact counts, normalisation and improvement on held-out texts."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pairmill.execution import SHUFFLE_PARTITIONS, session_setting
from pairmill.llm import language_model
from pairmill.llm.language_model import (
    ModelSettings,
    _decode_updates,
    _train_shard,
    score_documents,
)
from pairmill.llm.log_bilinear import (
    END_UNIT,
    LogBilinearModel,
    TrainingSettings,
    build_contexts,
)
from pairmill.llm.powers import PowerSums
from pairmill.llm.word_classes import WordClasses, split_large_classes
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.support.results import collect_sorted_rows

EXACT_COLUMNS = "n_tokens", "n_known", "train_tokens", "base_score"


@pytest.fixture
def model():
    untrained = LogBilinearModel.untrained(
        np.arange(1, 7) / 21, TrainingSettings(context=2, dimensions=3)
    )
    return untrained.like(
        np.random.default_rng(0).normal(size=len(untrained.parameters))
    )


@pytest.fixture
def factored(model):
    """Return a class-factored `model` with units 3 and 5 in class 1 and unit 4 in class 2."""
    return LogBilinearModel(
        model.parameters, model.noise, model.training, np.array([0, 1, 2, 1, 2, 1])
    )


def assert_exact_columns(scores_df, texts, held_out_ids):
    expected = brute_force.unigram_scores(texts, held_out_ids)
    assert collect_sorted_rows(scores_df, "doc_id", "held_out") == [
        (n, n in held_out_ids) for n in sorted(texts)
    ]
    for doc_id, *values in collect_sorted_rows(scores_df, "doc_id", *EXACT_COLUMNS):
        assert values == pytest.approx(expected[doc_id], rel=1e-12)


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(np.array([4, 5, END_UNIT, END_UNIT, 3, 2, END_UNIT]), 2)
    assert contexts.tolist() == [
        [END_UNIT, 4, 5, END_UNIT, END_UNIT, 3, 2],
        [END_UNIT, END_UNIT, 4, END_UNIT, END_UNIT, END_UNIT, 3],
    ]


def test_probabilities_sum_to_one(model):
    log_probs = [
        model.log10_probabilities(np.array([3, 5, unit]))[-1] for unit in range(6)
    ]
    assert np.power(10, log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_contrastive_gradient_matches_finite_differences(model):
    units = np.array([1, 2, 2, 5, END_UNIT])
    noise_samples = np.array([2, 4, 4])
    contexts = build_contexts(units, 2)

    def log_likelihood(parameters):
        perturbed = LogBilinearModel(parameters, model.noise, model.training)
        predicted = (perturbed.inputs[contexts] * perturbed.positions[:, None]).sum(
            axis=0
        )
        logits = (
            predicted @ perturbed.targets.T
            + perturbed.biases
            - math.log(len(noise_samples))
        )
        positive = logits[np.arange(len(units)), units]
        negative = logits[:, noise_samples]
        return -np.logaddexp(0, -positive).sum() - np.logaddexp(0, negative).sum()

    params = model.parameters.astype(float)
    steps = 1e-6 * np.eye(len(model.parameters))
    numerical_grad = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        model.gradient(contexts, units, noise_samples), numerical_grad, atol=1e-4
    )


def test_probabilities_sum_to_one_across_classes(factored):
    log_probs = [
        factored.log10_probabilities(np.array([3, 5, unit]))[-1] for unit in range(6)
    ]
    assert np.power(10, log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_negative_samples_add_within_class_gradient(factored):
    units = np.array([3, 1, 4, END_UNIT])
    noise_samples = np.array([2])
    contexts = build_contexts(units, 2)
    class_negatives = np.array([[5, 1], [3, 3], [2, 4]])

    def log_likelihood(parameters):
        perturbed = LogBilinearModel(parameters, factored.noise, factored.training)
        predicted = (perturbed.inputs[contexts] * perturbed.positions[:, None]).sum(
            axis=0
        )[:3]
        logits = (predicted @ perturbed.targets.T + perturbed.biases) * (
            np.arange(6) > 2
        ) - math.log(2)
        positive = logits[np.arange(3), units[:3]]
        negative = np.take_along_axis(logits, class_negatives, 1)
        return -np.logaddexp(0, -positive).sum() - np.logaddexp(0, negative).sum()

    params = factored.parameters.astype(float)
    steps = 1e-6 * np.eye(len(factored.parameters))
    numerical_grad = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    total_grad = factored.gradient(contexts, units, noise_samples, class_negatives)
    np.testing.assert_allclose(
        total_grad - factored.gradient(contexts, units, noise_samples),
        numerical_grad,
        atol=1e-4,
    )


def test_context_distinguishes_words_in_the_same_class(spark):
    words = [f"n{n}" for n in range(30)]
    texts = dict.fromkeys(range(400), " ".join(words * 7))
    texts[-1] = " ".join(words)
    words[10], words[20] = words[20], words[10]
    texts[-2] = " ".join(words)
    settings = ModelSettings(own_words=0, classes=1, broadcast_words=3, merges=1)
    scores_df = score_documents(
        create_documents_df(spark, texts), col("doc_id") < 0, settings
    )
    swapped, ordered = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert ordered.score > swapped.score + 2


def build_grouped_model(num_words, class_size):
    """Build an untrained model with the end unit and one class of decreasingly frequent words."""
    counts = np.append([5, 3], np.arange(num_words, 0, -1))
    heads, noise = split_large_classes(
        np.minimum(np.arange(len(counts)), 1), counts, class_size
    )
    return LogBilinearModel.untrained(
        noise / counts.sum(), TrainingSettings(context=2, dimensions=4), heads
    )


@pytest.mark.parametrize(
    "words, size", [(3, 4), (4, 4), (15, 4), (16, 4), (90, 4), (9, 2)]
)
def test_grouping_caps_class_size_and_preserves_probability_mass(words, size):
    model = build_grouped_model(words, size)
    model = model.like(np.random.default_rng(0).normal(size=len(model.parameters)))
    assert np.bincount(model.heads).max() == size
    log_probs = [
        model.log10_probabilities(np.array([3, 2, unit]))[-1]
        for unit in range(words + 2)
    ]
    assert np.power(10, log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_negative_samples_follow_within_class_noise_distribution():
    model = build_grouped_model(40, 4)
    units = np.arange(len(model.noise))
    quantiles = (np.arange(2_000) + 0.5) / 2_000
    class_negatives = WordClasses(model.heads, model.noise).rivals(
        units, np.tile(quantiles, (len(units), 1))
    )
    for unit, samples in zip(units, class_negatives):
        noise = model.noise * (model.heads == model.heads[unit])
        frequencies = np.bincount(samples, minlength=len(units)) / len(samples)
        np.testing.assert_allclose(frequencies, noise / noise.sum(), atol=1e-3)


def test_shard_update_size_is_independent_of_vocabulary_size():
    units = np.array([2, 3, 4, END_UNIT] * 50, "<u4").tobytes()
    shard = pa.table({"shard": [0], "doc_id": [0], "start": [1], "units": [units]})

    def measure_update_bytes(num_unused_words):
        heads = np.append(np.arange(5), np.ones(num_unused_words, int))
        noise = np.append(
            [0.25, 1e-15, 0.25, 0.25, 0.25], np.full(num_unused_words, 1e-15)
        )
        model = LogBilinearModel.untrained(noise, TrainingSettings(), heads)
        return _train_shard(
            shard, SimpleNamespace(value=(model, model.first_squares()))
        ).nbytes

    assert measure_update_bytes(100_000) == measure_update_bytes(10)


def test_bundled_shards_emit_weighted_mean_with_single_update_size():
    model = build_grouped_model(3, 4)
    fake_broadcast = SimpleNamespace(value=(model, model.first_squares()))
    texts = [
        [2, 3, 4, END_UNIT] * 50,
        [4, 3, 2, END_UNIT] * 20,
        [3, 3, 2, 4, END_UNIT] * 30,
    ]
    units = [np.array(text, "<u4").tobytes() for text in texts]
    bundle = pa.table(
        {"shard": [0, 1, 2], "doc_id": [0, 1, 2], "start": [1] * 3, "units": units}
    )

    def decode_steps(blocks):
        updates = zip(*blocks.select(["rows", "steps", "dtype"]).to_pydict().values())
        return np.concatenate(
            [_decode_updates(*update)[1].ravel() for update in updates]
        )

    shard_updates = [
        _train_shard(bundle.slice(shard, 1), fake_broadcast) for shard in range(3)
    ]
    bundle_update = _train_shard(bundle, fake_broadcast)
    mean = np.average(
        list(map(decode_steps, shard_updates)), axis=0, weights=list(map(len, texts))
    )
    np.testing.assert_allclose(decode_steps(bundle_update), mean, rtol=1e-3, atol=2e-4)
    assert bundle_update.nbytes == shard_updates[0].nbytes


def test_scores_are_independent_of_bundling_and_partitioning(spark, monkeypatch):
    rng = random.Random(5)
    texts = {
        n: " ".join(f"w{rng.randrange(n + 1)}" for _ in range(50)) for n in range(120)
    }
    settings = ModelSettings(own_words=5, classes=2, merges=1, tokens_per_shard=600)

    def compute_scores():
        scores_df = score_documents(
            create_documents_df(spark, texts), settings=settings
        )
        assert_exact_columns(scores_df, texts, set())
        return dict(collect_sorted_rows(scores_df, "doc_id", "score"))

    bundled_scores = compute_scores()
    monkeypatch.setattr(language_model, "_SHARDS_PER_BUNDLE", 1)
    with session_setting(
        spark, SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism + 3
    ):
        assert compute_scores() == pytest.approx(bundled_scores, rel=1e-4)


def test_repeated_context_is_normalised_once(model, monkeypatch):
    baseline = model.log10_probabilities(np.array([3, 5, 2, END_UNIT]))
    batch_sizes = []
    original_of = PowerSums.of

    def spy_of(power_sums, vectors, *args):
        batch_sizes.append(len(vectors))
        return original_of(power_sums, vectors, *args)

    monkeypatch.setattr(PowerSums, "of", spy_of)
    repeated = model.log10_probabilities(np.array([3, 5, 2, END_UNIT] * 100))
    np.testing.assert_allclose(repeated, np.tile(baseline, 100), rtol=1e-5)
    assert sum(batch_sizes) == 4


def test_probabilities_sum_to_one_with_large_classes():
    model = build_grouped_model(300, 128)
    model = model.like(np.random.default_rng(0).normal(size=len(model.parameters)))
    texts = np.array([[3, 2, unit, END_UNIT] for unit in range(302)])
    log_probs = model.log10_probabilities(texts.ravel())[2::4]
    assert np.power(10, log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_context_distinguishes_words_in_nested_groups(spark):
    words = [f"n{n}" for n in range(30)]
    texts = dict.fromkeys(range(400), " ".join(words * 7))
    texts |= {-1: " ".join(words), -2: " ".join(reversed(words))}
    settings = ModelSettings(own_words=0, classes=1, merges=1, class_size=4)
    scores_df = score_documents(
        create_documents_df(spark, texts), col("doc_id") < 0, settings
    )
    assert_exact_columns(scores_df, texts, {-1, -2})
    backwards, ordered = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert backwards.score < ordered.base_score < 3 * ordered.score


def test_handles_dirty_input_when_vocabulary_exceeds_broadcast_limit(messy):
    settings = ModelSettings(own_words=5, classes=8, broadcast_words=40, merges=1)
    scores_df = score_documents(messy, col("doc_id").isin(0, 4, 7), settings)
    assert_exact_columns(scores_df, EDGE_CASE_TEXTS, {0, 4, 7})
    scores = dict(collect_sorted_rows(scores_df, "doc_id", "score"))
    assert all(-math.inf < score < 0 for score in scores.values())
    assert [scores[-1], scores[2], scores[6]] == pytest.approx(
        [scores[0], scores[3], scores[7]]
    )


def test_handles_empty_input_and_empty_training_set(spark, no_documents):
    settings = ModelSettings(merges=1)
    texts = {1: "never seen", 2: None}
    assert collect_sorted_rows(score_documents(no_documents, settings=settings)) == []
    scores_df = score_documents(create_documents_df(spark, texts), lit(True), settings)
    assert_exact_columns(scores_df, texts, {1, 2})
    assert scores_df.first().perplexity == pytest.approx(settings.classes + 1, rel=0.2)


def test_learns_word_order_from_training_texts_only(spark):
    rng = random.Random(3)

    def generate_cyclic_words():
        start = rng.randrange(30)
        return [f"n{(start + step) % 30}" for step in range(200)]

    texts = {doc_id: " ".join(generate_cyclic_words()) for doc_id in range(-1, 400)}
    texts[-2] = " ".join(rng.sample(texts[-1].split(), 200))
    settings = ModelSettings(merges=2, tokens_per_shard=20_000)
    is_held_out = col("doc_id") < 0
    scores_df = score_documents(
        create_documents_df(spark, texts), is_held_out, settings
    )
    shuffled, ordered = scores_df.filter(is_held_out).orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 3 * ordered.score

    modified_df = create_documents_df(spark, {**texts, -2: "another text"}).repartition(
        5
    )
    rescored = (
        score_documents(modified_df, is_held_out, settings)
        .filter("doc_id = -1")
        .first()
    )
    assert rescored.score == pytest.approx(ordered.score, rel=1e-5)
