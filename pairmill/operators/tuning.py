"""Grid search with cross-validation for the linear classifiers."""

from __future__ import annotations

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from statistics import fmean, pstdev

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from pairmill.execution import get_parallelism, run_concurrently
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators.classifiers import LINEAR_ESTIMATORS
from pairmill.operators.feature_profile import FeatureUsage
from pairmill.operators.linear_models import LinearEstimator, LinearModel, TrainingSet
from pairmill.operators.roc import roc_auc
from pairmill.operators.sampling import FOLDS, with_fold
from pairmill.sources.models import LINEAR_SVC, LOGISTIC_REGRESSION
from pairmill.workspace import stage

# Fallback ROC AUC for a fold that is missing a class. It favors no candidate.
CHANCE_AUC = 0.5

_MAX_CONCURRENT_FITS = 8


@dataclass(frozen=True, order=True)
class Candidate:
    """One hyperparameter combination. Ties in score go to the candidate that sorts first."""

    reg_param: float
    elastic_net: float = 0.0
    max_iter: int = 20


# Hyperparameter grid for each model.
GRIDS = {
    LOGISTIC_REGRESSION: (
        Candidate(0.01, 0.0),
        Candidate(0.01, 0.5),
        Candidate(0.1, 0.0),
        Candidate(0.1, 0.5),
    ),
    LINEAR_SVC: (Candidate(0.01), Candidate(0.1)),
}


@dataclass(frozen=True)
class SearchResult:
    """The result of one model's grid search.

    Attributes:
        mean_auc: Each candidate's mean held-out ROC AUC.
        best: The candidate with the highest mean AUC.
        model: The best candidate refitted on all folds, with the grid and the mean scores.
        seconds: The time from the start of the search to the end of the refit.
    """

    mean_auc: dict[Candidate, float]
    best: Candidate
    model: CrossValidatorModel
    seconds: float


def prepare_folds(
    examples: DataFrame, usage: FeatureUsage, seed: int = DEFAULT_SEED
) -> TrainingSet:
    """Assign the examples to cross-validation folds shared by all searches."""
    return TrainingSet.prepare(
        with_fold(examples, ["example_id"], FOLDS, seed), usage, ["fold"]
    )


def cross_validate(
    train: TrainingSet,
    model_name: str,
    grid: Sequence[Candidate],
    concurrent_fits: int | None = None,
) -> SearchResult:
    """Find the model's best candidate on a set from `prepare_folds`, and refit it on all folds.

    PySpark's `CrossValidator` is not used: its threads share one set of job properties, which makes
    concurrent fits fail intermittently, and it processes folds sequentially.
    """
    start = time.perf_counter()
    spark = train.rows.sparkSession
    grid, estimator = sorted(set(grid)), LINEAR_ESTIMATORS[model_name]()
    param_maps = [_build_param_map(estimator, candidate) for candidate in grid]
    candidate_folds = list(product(range(len(grid)), range(FOLDS)))
    fits = (
        partial(
            train.fit_part, estimator.copy(param_maps[candidate]), col("fold") != fold
        )
        for candidate, fold in candidate_folds
    )
    parallelism = concurrent_fits or choose_fit_parallelism(
        get_parallelism(spark), train.tasks
    )
    fold_aucs = _compute_held_out_aucs(
        train,
        dict(zip(candidate_folds, run_concurrently(spark, *fits, at_once=parallelism))),
    )

    mean_aucs = list(map(fmean, fold_aucs))
    best_index = mean_aucs.index(max(mean_aucs))
    best_model = train.fit(estimator.copy(param_maps[best_index]))
    model = CrossValidatorModel(
        best_model, mean_aucs, None, list(map(pstdev, fold_aucs))
    )
    model.set(model.estimator, estimator)
    model.set(model.estimatorParamMaps, param_maps)
    model.set(model.evaluator, BinaryClassificationEvaluator(numBins=0))
    model.set(model.numFolds, FOLDS)
    return SearchResult(
        dict(zip(grid, mean_aucs)), grid[best_index], model, time.perf_counter() - start
    )


def choose_fit_parallelism(cores: int, tasks_per_fit: int) -> int:
    """Choose enough concurrent fits for two tasks per core, since fits idle between iterations.

    More would not improve throughput, and each fit caches its own copy of the rows.
    """
    return min(math.ceil(2 * cores / tasks_per_fit), _MAX_CONCURRENT_FITS)


def compute_auc_per_fold(scores: DataFrame, num_candidates: int) -> list[list[float]]:
    """Compute the exact ROC AUC for each `candidate` index and `fold` from held-out scores."""
    rows = roc_auc(scores, ["candidate", "fold"]).dropna().collect()
    aucs = {(row.candidate, row.fold): row.roc_auc for row in rows}
    return [
        [aucs.get((candidate, fold), CHANCE_AUC) for fold in range(FOLDS)]
        for candidate in range(num_candidates)
    ]


def _build_param_map(
    estimator: LinearEstimator, candidate: Candidate
) -> dict[Param, float]:
    params = {
        estimator.regParam: candidate.reg_param,
        estimator.maxIter: candidate.max_iter,
    }
    if estimator.hasParam("elasticNetParam"):
        params[estimator.elasticNetParam] = candidate.elastic_net
    elif candidate.elastic_net:
        raise ValueError(f"{type(estimator).__name__} has no L1 penalty.")
    return params


def _compute_held_out_aucs(
    train: TrainingSet, models: Mapping[tuple[int, int], LinearModel]
) -> list[list[float]]:
    """Evaluate models keyed by (candidate, fold), in a single pass over each held-out fold."""
    candidates = range(len(models) // FOLDS)

    def score_fold(fold: int) -> DataFrame:
        fold_df = train.part(col("fold") == fold)
        for candidate in candidates:
            raw_1 = vector_to_array("rawPrediction")[1].alias(f"by_{candidate}")
            fold_df = (
                models[candidate, fold]
                .transform(fold_df)
                .select(*fold_df.columns, raw_1)
            )
        scores = posexplode(array(*(f"by_{candidate}" for candidate in candidates)))
        return fold_df.select("fold", "label", scores.alias("candidate", "raw_1"))

    scores = stage(
        reduce(DataFrame.unionByName, map(score_fold, range(FOLDS))), "held-out-scores"
    )
    return compute_auc_per_fold(scores, len(candidates))
