"""Queries for training, tuning and applying the classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmill.execution import run_concurrently
from pairmill.functions.numbers import margin, sigmoid
from pairmill.functions.vectors import NUM_FEATURES, with_ml_vectors
from pairmill.operators import naive_bayes, tfidf
from pairmill.operators.classifiers import fit_classifiers, score, union_by_model
from pairmill.operators.feature_profile import FeatureProfile, profile_features
from pairmill.operators.linear_models import (
    LinearEstimator,
    LinearModel,
    TrainingSet,
    coefficient_table,
    linear_svc,
    logistic_regression,
)
from pairmill.operators.pairs import PAIR_KEY, is_trainable
from pairmill.plans.baseline import sample_baseline
from pairmill.plans.comparison import compare_with_tuned
from pairmill.plans.end_to_end import run_all
from pairmill.plans.feature_tuning import tune_features
from pairmill.plans.scaling import measure_scaling
from pairmill.plans.scoring import (
    save_text_classifier,
    score_batch,
    score_by_similarity,
)
from pairmill.plans.training import train_and_compare
from pairmill.plans.tuning import tune
from pairmill.queries.delivery import restore_raw_files
from pairmill.queries.features import feature_settings
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import CLASSIFIERS, load_classifier, save_model
from pairmill.sources.tables import read_raw_tables, read_table, table_path
from pairmill.workspace import new_folder, temporary_stages


@temporary_stages()
def _fit_linear(
    spark: SparkSession, data_dir: str, estimator: LinearEstimator
) -> tuple[FeatureProfile, LinearModel]:
    examples = read_table(spark, data_dir, "train_features")
    profile = profile_features(examples)
    return profile, TrainingSet.prepare(examples, profile).fit(estimator)


def raw_files_to_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, feature building and training, and return row counts and metrics per model."""
    out_dir = new_folder(spark, "end-to-end")
    settings = feature_settings(spark, data_dir)
    with temporary_stages():
        raw_dir = restore_raw_files(spark, data_dir)
        metrics = run_all(spark, raw_dir, out_dir, feature_settings=settings)
    count_cols = ("positives", "negatives", "train_rows", "test_rows")
    return metrics.select("model", *count_cols, "accuracy", "roc_auc_margin")


def train_compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all three classifiers, and return their exported timings and test metrics."""
    features = FeatureFolder.of_tables(data_dir)
    out_dir = new_folder(spark, "training")
    return train_and_compare(spark, features, f"{out_dir}/models", f"{out_dir}/metrics")


def small_sample_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline logistic regression fit on 20,000 sampled examples."""
    return sample_baseline(spark, FeatureFolder.of_tables(data_dir))


def tune_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the full training set and return each candidate's cross-validated ROC AUC."""
    features = FeatureFolder.of_tables(data_dir)
    return tune(spark, features, new_folder(spark, "tuned-models"), fraction=1).grid(
        spark
    )


def tune_on_half_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on half the training set and return each model's best candidate and its test ROC AUC."""
    features = FeatureFolder.of_tables(data_dir)
    result = tune(spark, features, new_folder(spark, "tuned-models"))
    return result.winners(features.read_test(spark))


def compare_tuned_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost and test metrics of the three untuned and two tuned models after reloading."""
    features = FeatureFolder.of_tables(data_dir)
    out_dir = new_folder(spark, "comparison")
    return compare_with_tuned(
        spark, features, f"{out_dir}/models", f"{out_dir}/metrics"
    )


def tune_feature_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated ROC AUC for two vector sizes by three minimum document frequencies."""
    dataset_path = table_path(data_dir, "labelled_pairs")
    out_dir = new_folder(spark, "feature-tuning")
    settings = feature_settings(spark, data_dir)
    return tune_features(
        spark, dataset_path, f"{out_dir}/model", f"{out_dir}/grid", settings=settings
    )


def scalability_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training time and test ROC AUC for three data sizes under three shuffle settings."""
    dataset_path = table_path(data_dir, "labelled_pairs")
    report_dir = new_folder(spark, "scaling")
    return measure_scaling(
        spark, dataset_path, report_dir, settings=feature_settings(spark, data_dir)
    )


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the L2-regularised logistic regression, and return its coefficients."""
    profile, model = _fit_linear(spark, data_dir, logistic_regression())
    save_model(model, new_folder(spark, "logistic-regression"))
    return coefficient_table(spark, profile, model)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return elastic net coefficients. The L1 ratio of 0.5 shrinks most of them to exactly 0."""
    profile, model = _fit_linear(
        spark, data_dir, logistic_regression(elastic_net=0.5, max_iter=20)
    )
    return coefficient_table(spark, profile, model)


def score_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test example's log-odds (`margin`), relevance probability and prediction."""
    _, model = _fit_linear(spark, data_dir, logistic_regression())
    return score(model, read_table(spark, data_dir, "test_features")).select(
        "example_id",
        "label",
        col("raw_1").alias("margin"),
        sigmoid(col("raw_1")).alias("probability"),
        "prediction",
    )


def score_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test example's `margin` and prediction from the linear SVM."""
    _, model = _fit_linear(spark, data_dir, linear_svc())
    scored = score(model, read_table(spark, data_dir, "test_features"))
    return scored.select(
        "example_id", "label", col("raw_1").alias("margin"), "prediction"
    )


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save multinomial naive Bayes, and return its parameters per label and feature."""
    profile = profile_features(read_table(spark, data_dir, "train_features"))
    model = naive_bayes.from_profile(profile)
    save_model(model, new_folder(spark, "naive-bayes"))
    return naive_bayes.parameter_table(spark, profile, model)


def _entries_sql(table: str) -> str:
    return f"""(
        SELECT example_id, label, unnest(features.indices) AS feature,
               unnest(features.values) AS value
        FROM {table}
    )"""


_NAIVE_BAYES_CTES = f"""
WITH sums AS (
    SELECT feature, [sum(value * (1 - label)), sum(value * label)] AS by_label
    FROM {_entries_sql("train_features")} WHERE value > 0 GROUP BY feature
), totals AS (
    SELECT [coalesce(sum(by_label[1]), 0) + {NUM_FEATURES},
            coalesce(sum(by_label[2]), 0) + {NUM_FEATURES}] AS by_label
    FROM sums
), priors AS (
    SELECT [ln((count(*) - sum(label) + 1) / (count(*) + 2)),
            ln((sum(label) + 1) / (count(*) + 2))] AS by_label
    FROM train_features
)"""

FIT_NAIVE_BAYES_SQL = f"""{_NAIVE_BAYES_CTES}
SELECT label, feature, feature_sum,
       ln((feature_sum + 1) / (SELECT by_label FROM totals)[label + 1]) AS log_theta,
       (SELECT by_label FROM priors)[label + 1] AS log_prior
FROM (SELECT feature, unnest([0, 1]) AS label, unnest(by_label) AS feature_sum FROM sums)
"""


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test example's joint log-likelihoods, relevance probability and prediction."""
    model = naive_bayes.fit(read_table(spark, data_dir, "train_features"))
    probability = sigmoid(margin()).alias("probability")
    scored = score(model, read_table(spark, data_dir, "test_features"))
    return scored.select(
        "example_id", "label", "raw_0", "raw_1", probability, "prediction"
    )


def _raw_score_sql(label: int) -> str:
    element = f"by_label[{label + 1}]"
    log_theta = (
        f"ln((coalesce(sums.{element}, 0) + 1) / (SELECT {element} FROM totals))"
    )
    return f"(SELECT {element} FROM priors) + coalesce(sum(value * {log_theta}), 0) AS raw_{label}"


SCORE_NAIVE_BAYES_SQL = f"""{_NAIVE_BAYES_CTES}
SELECT *, 1 / (1 + exp(least(raw_0 - raw_1, 700))) AS probability,
       (raw_1 > raw_0)::INTEGER AS prediction
FROM (
    SELECT example_id, label, {_raw_score_sql(0)}, {_raw_score_sql(1)}
    FROM test_features
    LEFT JOIN {_entries_sql("test_features")} USING (example_id, label)
    LEFT JOIN sums USING (feature)
    GROUP BY example_id, label
)
"""


def save_reload_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's test margins before and after a save/load round trip."""
    models, _ = fit_classifiers(read_table(spark, data_dir, "train_features"))
    models_dir = new_folder(spark, "models")
    test = with_ml_vectors(read_table(spark, data_dir, "test_features"))

    def compare_margins(name: str) -> DataFrame:
        save_model(models[name], f"{models_dir}/{name}")
        scored = score(models[name], test).select(
            *test.columns, margin().alias("margin_before")
        )
        return score(load_classifier(models_dir, name), scored).select(
            "example_id",
            "label",
            "margin_before",
            margin().alias("margin_after"),
            "prediction",
        )

    comparisons = run_concurrently(
        spark, *(partial(compare_margins, name) for name in CLASSIFIERS)
    )
    return union_by_model(dict(zip(CLASSIFIERS, comparisons)))


def score_unlabelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF and naive Bayes on the labelled pairs, and classify the unlabelled pairs."""
    pairs = read_table(spark, data_dir, "labelled_pairs")
    labelled = pairs.filter(is_trainable()).select("label", "text")
    unlabelled = pairs.filter(col("label").isNull()).select(*PAIR_KEY, "text")
    settings = feature_settings(spark, data_dir)
    with tfidf.fit_and_vectorize(labelled, settings) as (feature_model, examples):
        classifier = naive_bayes.fit(examples)
    return score(classifier, tfidf.vectorize(feature_model, unlabelled)).drop(
        "features"
    )


def score_new_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a classifier on labelled pairs, then write and return all judged pair scores."""
    dataset_path = table_path(data_dir, "labelled_pairs")
    model_dir = new_folder(spark, "classifier")
    save_text_classifier(
        spark, dataset_path, model_dir, feature_settings(spark, data_dir)
    )
    queries, qrels, passages = read_raw_tables(spark, data_dir)
    return score_batch(model_dir, qrels, queries, passages, new_folder(spark, "scores"))


def score_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each judged pair's TF-IDF cosine similarity as an unsupervised baseline."""
    tables = read_raw_tables(spark, data_dir)
    settings = feature_settings(spark, data_dir)
    return score_by_similarity(
        *tables, new_folder(spark, "similarities"), settings
    ).scores
