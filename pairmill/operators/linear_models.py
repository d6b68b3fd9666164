"""MLlib logistic regression and linear SVM training on data staged for iterative fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.functions.vectors import stage_vectors, select_features
from pairmill.operators.feature_profile import FeatureUsage
from pairmill.operators.mllib_models import with_coefficients

LinearEstimator = LogisticRegression | LinearSVC
LinearModel = LogisticRegressionModel | LinearSVCModel

REG_PARAM = 0.1
MAX_ITER = 30

# Vector entries per task: the minimum justifies task overhead, and the maximum fits in memory.
_MIN_ENTRIES_PER_TASK = 100_000
_MAX_ENTRIES_PER_TASK = 16_000_000

# Approximate maximum fan-in for the tree aggregation of dense per-task gradients.
_GRADIENTS_PER_SUM = 32

# Allows the SVM to fit data containing only class 0. Do not set this for logistic regression,
# which would then treat that single class as class 1.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def logistic_regression(
    reg_param: float = REG_PARAM, elastic_net: float = 0.0, max_iter: int = MAX_ITER
) -> LogisticRegression:
    """Create a binary logistic regression estimator.

    It minimises mean log loss plus a penalty on standardised coefficients, with `elastic_net` as
    the L1 ratio.
    """
    return LogisticRegression(
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        family="binomial",
    )


def linear_svc(reg_param: float = REG_PARAM, max_iter: int = MAX_ITER) -> LinearSVC:
    """Create a linear SVM with mean hinge loss and an L2 penalty on standardised coefficients."""
    return LinearSVC(regParam=reg_param, maxIter=max_iter)


@dataclass(frozen=True)
class TrainingSet:
    """Training examples prepared once and reused across linear model fits.

    Every iteration sends dense vectors to and from each task, so its overhead scales with vector
    size and task count. Preparation reduces both: constant features are dropped, since their
    coefficients are 0 anyway, and the task count is scaled to the workload. The result is staged
    in shared storage, so losing an executor requires a re-read but no feature recomputation.

    Attributes:
        rows: The prepared `features`, the `label` and any partition columns.
        usage: The feature usage of the original examples.
        kept: The original index of each feature in the prepared vectors.
        tasks: The number of tasks per training iteration.
    """

    rows: DataFrame
    usage: FeatureUsage
    kept: np.ndarray
    tasks: int

    @classmethod
    def prepare(
        cls,
        examples: DataFrame,
        usage: FeatureUsage,
        partition_by: Sequence[str] = (),
        tasks: int | None = None,
    ) -> TrainingSet:
        """Prepare examples with `example_id`, `features` and `label`.

        Rows are distributed evenly over `tasks` partitions (default: `task_count`) and sorted
        deterministically. Fits that filter on `partition_by` columns benefit from partition pruning.
        """
        if not usage.rows:
            raise ValueError("There are no examples to train on.")
        # Shuffle partitions far outnumber the cores, and each task would add a dense gradient.
        tasks = tasks or task_count(
            usage, examples.sparkSession.sparkContext.defaultParallelism
        )
        df = examples
        feature_indices = np.arange(usage.width)
        if 0 < len(usage.varying) <= usage.width // 2:
            feature_indices = usage.varying
            df = select_features(df, feature_indices, usage.width)
        df = df.repartition(tasks, "example_id")
        df = df.sortWithinPartitions(*partition_by, "example_id")
        df = df.select("features", "label", *partition_by)
        return cls(
            stage_vectors(df, "training-set", partition_by),
            usage,
            feature_indices,
            tasks,
        )

    def part(self, condition: Column) -> DataFrame:
        """Return prepared rows matching `condition`, coalesced to at most `tasks` partitions."""
        return self.rows.filter(condition).coalesce(self.tasks)

    def fit(self, estimator: LinearEstimator) -> LinearModel:
        """Fit a model and map its coefficients back to the original feature space."""
        model = self.fit_part(estimator, lit(True))
        if len(self.kept) == self.usage.width:
            return model
        coefficients = np.zeros(self.usage.width)
        coefficients[self.kept] = model.coefficients.toArray()
        return with_coefficients(model, coefficients)

    def fit_part(self, estimator: LinearEstimator, condition: Column) -> LinearModel:
        """Fit on rows matching `condition`. The model applies only to the prepared `rows`."""
        train_df = self.part(condition)
        if isinstance(estimator, LinearSVC):
            train_df = train_df.withMetadata("label", _BINARY_LABEL_METADATA)
        tree_depth = math.log(self.tasks, _GRADIENTS_PER_SUM)
        return estimator.fit(
            train_df, {estimator.aggregationDepth: max(2, math.ceil(tree_depth))}
        )


def task_count(usage: FeatureUsage, cores: int) -> int:
    """Return the task count per iteration: one per core, subject to the task size bounds."""
    preferred_tasks = min(math.ceil(usage.entries / _MIN_ENTRIES_PER_TASK), cores)
    return max(1, preferred_tasks, math.ceil(usage.entries / _MAX_ENTRIES_PER_TASK))


def coefficient_table(
    spark: SparkSession, usage: FeatureUsage, model: LinearModel
) -> DataFrame:
    """Return the `coefficient` of each non-constant `feature`, with the intercept as feature -1."""
    coefficients = {
        "feature": np.append(usage.varying, -1).astype(np.int32),
        "coefficient": np.append(
            model.coefficients.toArray()[usage.varying], model.intercept
        ),
    }
    return spark.createDataFrame(pa.table(coefficients))
