"""Test that classifiers converge to the optimum and score identically after save and reload."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector

from pairmill.execution import SHUFFLE_PARTITIONS, session_setting
from pairmill.functions.vectors import with_ml_vectors
from pairmill.operators import naive_bayes
from pairmill.operators.classifiers import fit_classifiers, score
from pairmill.operators.feature_profile import FeatureUsage, profile_features
from pairmill.operators.linear_models import (
    TrainingSet,
    coefficient_table,
    logistic_regression,
    task_count,
)
from pairmill.operators.text_classifier import fit_text_classifier, score_pairs
from pairmill.operators.tfidf import FeatureSettings
from pairmill.queries import models as queries
from pairmill.sources.models import CLASSIFIERS
from pairmill.sources.tables import SCHEMAS, read_raw_tables, read_table
from tests.support import tables, text_math
from tests.support.model_math import (
    Objective,
    compute_margins,
    pairwise_auc,
    sigmoid,
    split_features_and_labels,
)
from tests.support.results import create_df
from tests.support.tables import make_example

TRAIN = split_features_and_labels(tables.ROWS["train_features"])
TEST_VECTORS, TEST_LABELS = split_features_and_labels(tables.ROWS["test_features"])
TEXTS, TEXT_LABELS = zip(*tables.TRAINABLE_PAIRS.values())
TFIDF = text_math.Tfidf(TEXTS)


def collect_in_test_order(scored_df):
    rows_by_id = {row.example_id: row for row in scored_df.collect()}
    return [rows_by_id[example_id] for example_id, _, _ in tables.ROWS["test_features"]]


def create_examples_df(spark, rows):
    return create_df(spark, rows, SCHEMAS["train_features"])


@pytest.mark.parametrize(
    ("query", "l1_share"),
    [(queries.fit_logistic_regression, 0), (queries.fit_elastic_net, 0.5)],
)
def test_coefficients_minimise_regularised_log_loss(spark, odd_dir, query, l1_share):
    objective = Objective(*TRAIN, l1_share=l1_share)
    fitted = dict(query(spark, odd_dir).collect())
    expected = objective.minimiser()
    assert objective.value(fitted) == pytest.approx(objective.value(expected), rel=1e-4)
    assert {key: x == 0 for key, x in fitted.items()} == {
        key: x == 0 for key, x in expected.items()
    }


def test_logistic_regression_scores_match_reference(spark, odd_dir):
    rows = collect_in_test_order(queries.score_logistic_regression(spark, odd_dir))
    expected = compute_margins(Objective(*TRAIN).minimiser(), TEST_VECTORS)
    assert [row.margin for row in rows] == pytest.approx(expected, abs=0.01)
    assert [row.probability for row in rows] == pytest.approx(
        sigmoid([row.margin for row in rows])
    )
    assert all(row.prediction == (row.margin > 0) for row in rows)


def test_svm_auc_matches_reference(spark, odd_dir):
    rows = collect_in_test_order(queries.score_linear_svc(spark, odd_dir))
    expected = compute_margins(Objective(*TRAIN, hinge=True).minimiser(), TEST_VECTORS)
    auc = pairwise_auc(TEST_LABELS, [row.margin for row in rows])
    assert auc == pytest.approx(pairwise_auc(TEST_LABELS, expected), abs=0.02)
    assert all(row.prediction == (row.margin > 0) for row in rows)


def test_dropping_constant_features_preserves_coefficients(spark, odd_dir):
    examples_df = read_table(spark, odd_dir, "train_features")
    training_set = TrainingSet.prepare(examples_df, profile_features(examples_df))
    pruned_model = training_set.fit(logistic_regression())
    full_model = logistic_regression().fit(with_ml_vectors(examples_df))
    assert len(training_set.kept) < 50
    assert (
        abs(
            pruned_model.coefficients.toArray() - full_model.coefficients.toArray()
        ).max()
        < 1e-9
    )
    assert pruned_model.intercept == pytest.approx(full_model.intercept)
    assert pruned_model.getRegParam() == full_model.getRegParam()


@pytest.mark.parametrize(("entries", "tasks"), [(400_000, 4), (10**7, 8)])
def test_training_parallelism_scales_with_data_size(spark, odd_dir, entries, tasks):
    examples_df = read_table(spark, odd_dir, "train_features")
    usage = replace(profile_features(examples_df), entries=entries)
    training_set = TrainingSet.prepare(
        examples_df, usage, tasks=task_count(usage, cores=8)
    )
    fitted = dict(
        coefficient_table(
            spark, usage, training_set.fit(logistic_regression())
        ).collect()
    )
    assert len(training_set.rows.inputFiles()) == tasks
    assert fitted == pytest.approx(Objective(*TRAIN).minimiser(), abs=1e-4)


@pytest.mark.parametrize(
    ("entries", "cores", "tasks"),
    [(0, 8, 1), (450_000, 8, 5), (10**8, 8, 8), (10**9, 1, 63)],
)
def test_task_count_matches_cores_within_task_size_limits(entries, cores, tasks):
    assert task_count(FeatureUsage(1, 1, np.arange(1), entries), cores) == tasks


def test_extra_shuffle_partitions_do_not_add_training_tasks(spark, odd_dir):
    examples_df = read_table(spark, odd_dir, "train_features")
    cores = spark.sparkContext.defaultParallelism
    usage = replace(profile_features(examples_df), entries=cores * 1_000_000)
    with session_setting(spark, SHUFFLE_PARTITIONS, 5 * cores):
        assert TrainingSet.prepare(examples_df, usage).tasks == cores


def test_trains_on_dense_vectors(spark):
    rows = [(n, [float(n % 5), float(n % 3)], int(n % 5 > 2)) for n in range(60)]
    arrays_df = create_df(
        spark, rows, "example_id bigint, features array<double>, label int"
    )
    examples_df = arrays_df.withColumn("features", array_to_vector("features"))
    model = TrainingSet.prepare(examples_df, profile_features(examples_df)).fit(
        logistic_regression()
    )
    assert all(
        row.prediction == row.label for row in score(model, examples_df).collect()
    )


def test_naive_bayes_parameters_match_mllib(spark, odd_dir):
    examples_df = read_table(spark, odd_dir, "train_features")
    fitted = naive_bayes.fit(examples_df)
    expected = NaiveBayes().fit(with_ml_vectors(examples_df))
    np.testing.assert_allclose(fitted.pi.toArray(), expected.pi.toArray())
    np.testing.assert_allclose(fitted.theta.toArray(), expected.theta.toArray())


@pytest.mark.parametrize("label", [0, 1])
def test_models_trained_on_single_class_predict_that_class(spark, label):
    examples_df = create_examples_df(
        spark, [make_example(n, {n % 2: 1}, label, size=8) for n in range(9)]
    )
    for model in fit_classifiers(examples_df)[0].values():
        assert {row.prediction for row in score(model, examples_df).collect()} == {
            label
        }


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([make_example(1, {0: 1}, 2)], "label of 0 or 1"),
        ([make_example(1, {0: 1}, None)], "label of 0 or 1"),
        (
            [make_example(1, {0: 1}, 0, size=4), make_example(2, {}, 1, size=5)],
            "same size",
        ),
        ([make_example(1, {0: -1}, 0)], "not negative"),
    ],
)
def test_naive_bayes_rejects_invalid_examples(spark, rows, complaint):
    with pytest.raises(ValueError, match=complaint):
        naive_bayes.fit(create_examples_df(spark, rows))


def test_linear_models_reject_empty_training_set(spark):
    with pytest.raises(ValueError, match="no examples"):
        fit_classifiers(create_examples_df(spark, []))


def test_reloaded_classifiers_produce_identical_scores(spark, odd_dir):
    rows = queries.save_reload_classifiers(spark, odd_dir).collect()
    assert Counter(row.model for row in rows) == dict.fromkeys(
        CLASSIFIERS, len(TEST_LABELS)
    )
    assert all(row.margin_after == row.margin_before for row in rows)
    assert all(row.prediction == (row.margin_after > 0) for row in rows)


def test_unlabelled_pair_scores_match_joint_log_likelihoods(spark, odd_dir):
    def compute_log_likelihood(text, label):
        feature_sums = Counter()
        for train_text, train_label in tables.TRAINABLE_PAIRS.values():
            feature_sums.update(
                TFIDF.vector(train_text) if train_label == label else {}
            )
        smoothed_total = sum(feature_sums.values()) + tables.NUM_FEATURES
        log_likelihood = sum(
            x * math.log((feature_sums[i] + 1) / smoothed_total)
            for i, x in TFIDF.vector(text).items()
        )
        return (
            math.log((TEXT_LABELS.count(label) + 1) / (len(TEXTS) + 2)) + log_likelihood
        )

    unlabelled = {
        (qid, docid): text
        for qid, docid, _, _, text, label in tables.ROWS["labelled_pairs"]
        if label is None and text is not None
    }
    rows = queries.score_unlabelled_pairs(spark, odd_dir).collect()
    assert sorted((row.qid, row.docid) for row in rows) == sorted(unlabelled)
    for row in rows:
        text = unlabelled[row.qid, row.docid]
        assert [row.raw_0, row.raw_1] == pytest.approx(
            [compute_log_likelihood(text, 0), compute_log_likelihood(text, 1)]
        )
        assert row.prediction == (row.raw_1 > row.raw_0)


@pytest.mark.usefixtures("no_broadcast")
def test_new_pair_scores_match_concatenated_text_scores(spark, odd_dir):
    coefficients = Objective(list(map(TFIDF.vector, TEXTS)), TEXT_LABELS).minimiser()
    query_texts = text_math.get_min_text_by_key(tables.ROWS["search_queries"])
    passage_texts = text_math.get_min_text_by_key(tables.ROWS["passages"])
    pair_vectors = {
        (qid, docid): TFIDF.vector(
            text_math.build_pair_text(query_texts[qid], passage_texts[docid])
        )
        for qid, _, docid, _ in tables.ROWS["qrels"]
        if qid in query_texts and docid in passage_texts
    }
    expected = dict(
        zip(pair_vectors, sigmoid(compute_margins(coefficients, pair_vectors.values())))
    )
    rows = queries.score_new_pairs(spark, odd_dir).collect()
    probabilities = {(row.qid, row.docid): row.probability for row in rows}
    assert len(rows) == len(expected)
    assert probabilities == pytest.approx(expected, abs=1e-3)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)


def test_text_classifier_trained_on_only_negatives_predicts_zero_probability(
    spark, odd_dir
):
    negatives_df = read_table(spark, odd_dir, "labelled_pairs").filter("label = 0")
    model = fit_text_classifier(negatives_df, FeatureSettings(num_features=16))
    queries_df, qrels_df, passages_df = read_raw_tables(spark, odd_dir)
    scores_df = score_pairs(model, qrels_df, queries_df, passages_df)
    assert set(scores_df.select("probability", "prediction").collect()) == {(0.0, 0)}
