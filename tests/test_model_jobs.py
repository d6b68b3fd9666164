"""Tests for the training jobs: model comparison, baseline, tuning and the scaling experiment."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidatorModel

from pairmill.execution import SHUFFLE_PARTITIONS
from pairmill.functions.vectors import with_ml_vectors
from pairmill.operators.classifiers import score
from pairmill.operators.feature_profile import profile_features
from pairmill.operators.metrics import CONFUSION_CELLS
from pairmill.operators.sampling import with_fold
from pairmill.operators.tfidf import FeatureSettings
from pairmill.operators.tuning import GRIDS, Candidate, prepare_folds
from pairmill.plans.baseline import sample_baseline
from pairmill.plans.comparison import compare_with_tuned
from pairmill.plans.feature_tuning import FeatureGrid, tune_features
from pairmill.plans.scaling import ScalingSettings, measure_scaling
from pairmill.plans.training import train_and_compare
from pairmill.plans.tuning import tune
from pairmill.queries import models as queries
from pairmill.queries.sampling import assign_folds, sample_fraction, split_by_row
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import (
    CLASSIFIERS,
    LINEAR_SVC,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    TUNED_MODEL_NAMES,
    load_classifier,
)
from pairmill.sources.tables import read_table, table_path
from tests.support import tables
from tests.support.model_math import (
    Objective,
    compute_margins,
    pairwise_auc,
    split_features_and_labels,
)
from tests.support.results import read_csv_report, collect_sorted_rows
from tests.support.text_math import Tfidf

TRAIN = tables.ROWS["train_features"]
TEST = tables.ROWS["test_features"]


def compute_reference_auc(train, test, **objective_kwargs):
    """Fit the reference model on the `train` rows and return its ROC AUC on the `test` rows."""
    vectors, labels = split_features_and_labels(test)
    optimum = Objective(
        *split_features_and_labels(train), **objective_kwargs
    ).minimiser()
    return pairwise_auc(labels, compute_margins(optimum, vectors))


def test_exported_metrics_match_saved_models(spark, odd_dir, tmp_path):
    features = FeatureFolder.of_tables(odd_dir)
    models_dir = str(tmp_path / "models")
    rows = train_and_compare(
        spark, features, models_dir, str(tmp_path / "metrics")
    ).collect()

    assert [
        csv_row["model"] for csv_row in read_csv_report(tmp_path / "metrics")
    ] == sorted(CLASSIFIERS)
    metric_names = {
        "accuracy": "accuracy",
        "f1": "f1",
        "precision_w": "weightedPrecision",
    }
    test = with_ml_vectors(features.read_test(spark))
    for row in rows:
        scored = load_classifier(models_dir, row.model).transform(test)
        for column, metric in metric_names.items():
            expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
                scored
            )
            assert row[column] == pytest.approx(expected)
        labels, predictions, raw_scores = zip(
            *scored.select("label", "prediction", "rawPrediction").collect()
        )
        counts = Counter(zip(labels, predictions))
        assert [row[name] for name in CONFUSION_CELLS] == [
            counts[cell] for cell in CONFUSION_CELLS.values()
        ]
        assert row.roc_auc == pytest.approx(
            pairwise_auc(labels, [pos_score for _, pos_score in raw_scores])
        )
        assert row.roc_auc_margin == pytest.approx(
            pairwise_auc(labels, np.diff(raw_scores)[:, 0])
        )
        assert row.roc_auc_margin > 0.85
        assert min(row.train_time_s, row.infer_time_s) > 0


def test_baseline_regularises_unscaled_coefficients_against_summed_loss(spark, odd_dir):
    row = queries.small_sample_baseline(spark, odd_dir).first()
    expected = compute_reference_auc(
        TRAIN, TEST, reg_param=1 / len(TRAIN), scaled=False
    )
    assert (row.train_rows, row.test_rows) == (len(TRAIN), len(TEST))
    assert row.roc_auc == pytest.approx(expected, abs=0.002)
    assert row.precision == pytest.approx(row.tp / (row.tp + row.fp))
    assert row.recall == pytest.approx(row.tp / sum(label for *_, label in TEST))


def test_baseline_samples_feature_sets_without_ids(spark, odd_dir, tmp_path):
    source_folder = FeatureFolder.of_tables(odd_dir)
    target_folder = FeatureFolder(str(tmp_path))
    train = source_folder.read_train(spark)
    test = source_folder.read_test(spark)
    target_folder.write(
        train.drop("example_id"), test.drop("example_id").filter("label = 1")
    )
    row = sample_baseline(spark, target_folder, sample_rows=300).first()
    assert (row.train_rows, row.tn + row.fp, row.roc_auc) == (300, 0, None)


def test_tuning_reports_mean_cross_validation_auc_per_candidate(spark, odd_dir):
    folds = dict(
        collect_sorted_rows(assign_folds(spark, odd_dir), "example_id", "fold")
    )
    rows = queries.tune_classifiers(spark, odd_dir).collect()

    assert Counter(row.model for row in rows) == {
        name: len(grid) for name, grid in GRIDS.items()
    }
    for row in rows:
        fold_aucs = [
            compute_reference_auc(
                [example for example in TRAIN if folds[example[0]] != fold],
                [example for example in TRAIN if folds[example[0]] == fold],
                reg_param=row.reg_param,
                l1_share=row.elastic_net,
                hinge=row.model == LINEAR_SVC,
            )
            for fold in range(3)
        ]
        assert row.mean_auc == pytest.approx(np.mean(fold_aucs), abs=0.01)
        same_model_rows = [other for other in rows if other.model == row.model]
        assert row.is_best == (
            row is max(same_model_rows, key=lambda other: other.mean_auc)
        )


def test_best_model_is_refitted_on_sample_and_saved_with_grid(spark, odd_dir, tmp_path):
    # The second candidate's L1 penalty zeroes every coefficient; the last candidate is the best.
    grid = [Candidate(0.1, max_iter=0), Candidate(1.0, elastic_net=1.0), Candidate(2.0)]
    features = FeatureFolder.of_tables(odd_dir)
    result = tune(spark, features, str(tmp_path), grids={LOGISTIC_REGRESSION: grid})

    in_sample = dict(
        collect_sorted_rows(sample_fraction(spark, odd_dir), "example_id", "in_sample")
    )
    sample = [example for example in TRAIN if in_sample[example[0]]]
    (best_row,) = result.winners(features.read_test(spark)).collect()
    assert (best_row.sample_rows, best_row.reg_param) == (len(sample), 2.0)
    assert best_row.test_auc == pytest.approx(
        compute_reference_auc(sample, TEST, reg_param=2.0), abs=0.001
    )
    cv_model = CrossValidatorModel.load(
        str(tmp_path / TUNED_MODEL_NAMES[LOGISTIC_REGRESSION])
    )
    assert cv_model.avgMetrics == [0.5, 0.5, best_row.mean_auc]
    assert len(cv_model.getEstimatorParamMaps()) == len(grid)
    assert cv_model.bestModel.getRegParam() == 2.0


def test_training_and_tuning_queries_run_on_data_directory(spark, odd_dir):
    auc_by_model = dict(
        collect_sorted_rows(
            queries.train_compare_classifiers(spark, odd_dir), "model", "roc_auc"
        )
    )
    assert auc_by_model.keys() == set(CLASSIFIERS)
    assert auc_by_model[LOGISTIC_REGRESSION] == pytest.approx(
        compute_reference_auc(TRAIN, TEST), abs=0.002
    )
    best_rows = queries.tune_on_half_sample(spark, odd_dir).collect()
    assert sorted(row.model for row in best_rows) == sorted(GRIDS)
    for row in best_rows:
        assert row.sample_rows == pytest.approx(len(TRAIN) / 2, rel=0.15)
        assert row.test_auc == pytest.approx(auc_by_model[row.model], abs=0.05)


def test_svm_auc_is_close_to_reference_with_far_more_features_than_rows(
    spark, tmp_path
):
    rng = random.Random(5)

    def generate_features(label):
        informative_indices = rng.choices(
            range(40), [1 + (n % 2 == label) for n in range(40)], k=6
        )
        return dict.fromkeys(
            [*informative_indices, *rng.sample(range(40, 30_000), 12)], 1
        )

    examples = [
        tables.make_example(n, generate_features(n % 2), n % 2) for n in range(1_000)
    ]
    data_dir = tables.write_folder(tmp_path, {"train_features": examples})
    grids = {LINEAR_SVC: GRIDS[LINEAR_SVC]}
    result = tune(
        spark, FeatureFolder.of_tables(data_dir), f"{tmp_path}/models", 1, grids=grids
    )
    for candidate, mean_auc in result.searches[LINEAR_SVC].mean_auc.items():
        splits = (
            ([row for row in examples if row[0] % 3 != n], examples[n::3])
            for n in range(3)
        )
        reference_aucs = [
            compute_reference_auc(*split, reg_param=candidate.reg_param, hinge=True)
            for split in splits
        ]
        # The solver does not converge in 20 iterations, which acts as extra regularisation.
        assert -0.06 < mean_auc - np.mean(reference_aucs) < 0.15


def test_fold_filter_uses_partition_pruning(spark, odd_dir, capsys):
    examples = read_table(spark, odd_dir, "train_features")
    train = prepare_folds(examples, profile_features(examples))
    train.part(train.rows.fold != 1).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*NOT \(fold#\d+ = 1\)", capsys.readouterr().out
    )


def test_trained_and_tuned_models_load_and_score_from_shared_directory(
    spark, odd_dir, tmp_path
):
    features = FeatureFolder.of_tables(odd_dir)
    models_dir = f"{tmp_path}/models"
    report = compare_with_tuned(spark, features, models_dir, f"{tmp_path}/metrics")
    rows_by_model = {row.model: row for row in report.collect()}

    assert len(read_csv_report(tmp_path / "metrics")) == 5
    assert (
        rows_by_model[LOGISTIC_REGRESSION][1:4]
        == rows_by_model[LINEAR_SVC][1:4]
        == (0.1, 0.0, 30)
    )
    assert rows_by_model[NAIVE_BAYES][1:4] == (None, None, None)
    assert [rows_by_model[name].max_iter for name in TUNED_MODEL_NAMES.values()] == [
        20,
        20,
    ]
    test = with_ml_vectors(features.read_test(spark))
    for name, row in rows_by_model.items():
        num_correct = (
            score(load_classifier(models_dir, name), test)
            .filter("prediction = label")
            .count()
        )
        assert (row.test_rows, row.accuracy) == (
            len(TEST),
            pytest.approx(num_correct / len(TEST)),
        )
        assert row.roc_auc_margin > 0.85 and row.elapsed_s > 0


def test_feature_settings_are_evaluated_on_held_out_queries(spark, odd_dir, tmp_path):
    paths = (
        table_path(odd_dir, "labelled_pairs"),
        f"{tmp_path}/model",
        f"{tmp_path}/grid",
    )
    grid = FeatureGrid(num_features=(16, 4), min_doc_freq=(2, 500))
    rows = tune_features(
        spark, *paths, grid, FeatureSettings(tables.STOP_WORDS)
    ).collect()

    pairs = read_table(spark, odd_dir, "labelled_pairs")
    folds = dict(collect_sorted_rows(with_fold(pairs, ["qid"]), "qid", "fold"))

    def compute_fold_auc(settings, fold):
        splits = [], []
        for (qid, _), labelled_text in tables.TRAINABLE_PAIRS.items():
            splits[folds[qid] == fold].append(labelled_text)
        tfidf = Tfidf([text for text, _ in splits[0]], *settings)
        return compute_reference_auc(
            *(
                [
                    tables.make_example(0, tfidf.vector(text), label)
                    for text, label in split
                ]
                for split in splits
            )
        )

    assert [row[:2] for row in rows] == [(4, 2), (4, 500), (16, 2), (16, 500)]
    for row in rows:
        doc_freqs = Tfidf(
            [text for text, _ in tables.TRAINABLE_PAIRS.values()], row.num_features
        ).df
        assert row.kept_buckets == sum(
            count >= row.min_doc_freq for count in doc_freqs.values()
        )
        fold_aucs = [
            compute_fold_auc(row[:2], fold) if row.kept_buckets else 0.5
            for fold in range(3)
        ]
        assert row.mean_auc == pytest.approx(np.mean(fold_aucs), abs=0.005)
    assert [row.is_best for row in rows] == [False, False, True, False]
    assert PipelineModel.load(paths[1]).stages[-1].numFeatures == 16


def test_each_scaling_run_fits_with_configured_partition_count(
    spark, odd_dir, tmp_path, monkeypatch
):
    partition_counts = []
    original_fit = LogisticRegression._fit

    def record_partitions_and_fit(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "_fit", record_partitions_and_fit)
    scaling_settings = ScalingSettings(
        shuffle_partitions=(3, 16), query_limits=(1_000,), max_iter=1
    )
    measure_scaling(
        spark, table_path(odd_dir, "labelled_pairs"), str(tmp_path), scaling_settings
    )
    assert partition_counts == [3, 16]


def test_each_scaling_run_fits_on_its_own_training_subset(spark, odd_dir, tmp_path):
    scaling_settings = ScalingSettings(
        shuffle_partitions=(2, 3), query_limits=(40, 1_000)
    )
    dataset_path = table_path(odd_dir, "labelled_pairs")
    feature_settings = FeatureSettings(tables.STOP_WORDS)
    rows = measure_scaling(
        spark, dataset_path, str(tmp_path), scaling_settings, feature_settings
    ).collect()

    split_by_pair = {
        (qid, docid): split
        for qid, docid, _, split in split_by_row(spark, odd_dir).collect()
    }
    qids = sorted({row[0] for row in tables.ROWS["labelled_pairs"]})
    assert [row[1:3] for row in rows] == list(product((2, 3), (40, 1_000)))
    for row in rows:
        subset = {"train": [], "test": []}
        for key, labelled_text in tables.TRAINABLE_PAIRS.items():
            subset[split_by_pair[key]] += (
                [labelled_text] if key[0] in qids[: row.max_queries] else []
            )
        tfidf = Tfidf([text for text, _ in subset["train"]])
        train, test = (
            [tables.make_example(0, tfidf.vector(text), label) for text, label in split]
            for split in subset.values()
        )
        assert (row.subset_rows, row.train_rows) == (len(train) + len(test), len(train))
        assert row.auc == pytest.approx(compute_reference_auc(train, test), abs=0.005)
    for csv_row in read_csv_report(tmp_path):
        assert re.fullmatch(
            r"\d+\.\d{4} \d\.\d{6}", f"{csv_row['train_time_s']} {csv_row['auc']}"
        )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == "8"


def test_scaling_reports_every_configuration_for_empty_input(spark, empty_dir):
    report = queries.scalability_ladder(spark, empty_dir)
    assert collect_sorted_rows(report, "train_rows", "auc") == [(0, None)] * 9
