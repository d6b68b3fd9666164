"""Baseline: a plain logistic regression on a sample, for comparison with training on all rows."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.execution import run_concurrently, timed
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators.feature_profile import profile_features
from pairmill.operators.linear_models import TrainingSet, logistic_regression
from pairmill.operators.metrics import CONFUSION_CELLS, row_count, with_binary_metrics
from pairmill.operators.sampling import fixed_size_sample
from pairmill.plans.training import evaluate
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.workspace import stage, temporary_stages

SAMPLE_ROWS = 20_000
MIN_TEST_ROWS = 5_000
MAX_ITER = 200


@temporary_stages()
def sample_baseline(
    spark: SparkSession,
    features: FeatureFolder,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on `sample_rows` examples and test on a quarter as many, with a minimum of 5,000.

    Returns one row with the sample sizes, timings and positive-class metrics.
    """

    def sample(examples: DataFrame, size: int, seed: int) -> DataFrame:
        return stage(
            fixed_size_sample(examples, ["example_id"], size, seed), "baseline-sample"
        )

    train, test = run_concurrently(
        spark,
        lambda: sample(features.read_train(spark), sample_rows, seed),
        lambda: sample(
            features.read_test(spark), max(MIN_TEST_ROWS, sample_rows // 4), seed + 1
        ),
    )
    (model, train_rows), train_seconds = timed(_fit, train)
    results = evaluate({"baseline": model}, {"baseline": train_seconds}, test)
    return with_binary_metrics(results).select(
        lit(train_rows).cast("bigint").alias("train_rows"),
        row_count().alias("test_rows"),
        *(
            "train_time_s",
            "infer_time_s",
            "accuracy",
            "f1",
            "precision",
            "recall",
            "roc_auc",
        ),
        *CONFUSION_CELLS,
    )


def _fit(examples: DataFrame) -> tuple[LogisticRegressionModel, int]:
    """Minimize the summed log loss plus half the squared coefficients, on unscaled features.

    MLlib averages the loss, so the penalty is divided by the row count to reach the same optimum.
    """
    profile = profile_features(examples)
    train = TrainingSet.prepare(examples, profile)
    estimator = logistic_regression(reg_param=1 / profile.rows, max_iter=MAX_ITER)
    return train.fit(estimator.setStandardization(False)), profile.rows
