"""Tuning: select regularisation parameters for both linear classifiers and save the best models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairmill.functions.draws import DEFAULT_SEED
from pairmill.functions.vectors import with_ml_vectors
from pairmill.operators.classifiers import score, union_by_model
from pairmill.operators.feature_profile import profile_features
from pairmill.operators.roc import roc_auc
from pairmill.operators.sampling import in_sample
from pairmill.operators.tuning import (
    GRIDS,
    Candidate,
    SearchResult,
    cross_validate,
    prepare_folds,
)
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import TUNED_MODEL_NAMES, save_models
from pairmill.sources.tables import create_small_dataframe
from pairmill.workspace import stage, temporary_stages

log = logging.getLogger(__name__)

TUNE_FRACTION = 0.5

_GRID_SCHEMA = (
    "model string, reg_param double, elastic_net double, max_iter int, mean_auc double, "
    "is_best boolean"
)


@dataclass(frozen=True)
class TuningResult:
    """Grid search results per model and the row count of the tuning sample."""

    searches: dict[str, SearchResult]
    sample_rows: int

    def grid(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its `mean_auc` and a per-model `is_best` flag."""
        rows = [
            {
                "model": name,
                **asdict(params),
                "mean_auc": auc,
                "is_best": params == search.best,
            }
            for name, search in self.searches.items()
            for params, auc in search.mean_auc.items()
        ]
        return create_small_dataframe(spark, rows, _GRID_SCHEMA)

    def winners(self, test: DataFrame) -> DataFrame:
        """Return one row per model with its best hyperparameters and their ROC AUC on `test`."""
        test = with_ml_vectors(test)
        scores = {
            name: score(search.model, test) for name, search in self.searches.items()
        }
        all_scores = stage(
            union_by_model(scores).select("model", "label", "raw_1"), "test-scores"
        )
        test_aucs = roc_auc(all_scores, ["model"])
        return (
            self.grid(test.sparkSession)
            .filter("is_best")
            .join(test_aucs, "model", "left")
            .select(
                "model",
                lit(self.sample_rows).cast("bigint").alias("sample_rows"),
                *("reg_param", "elastic_net", "max_iter", "mean_auc"),
                col("roc_auc").alias("test_auc"),
            )
        )


@temporary_stages()
def tune(
    spark: SparkSession,
    features: FeatureFolder,
    models_dir: str,
    fraction: float = TUNE_FRACTION,
    concurrent_fits: int | None = None,
    seed: int = DEFAULT_SEED,
    grids: Mapping[str, Sequence[Candidate]] = GRIDS,
) -> TuningResult:
    """Run a grid search per model on a `fraction` of the train set, overwriting existing output.

    By default, `concurrent_fits` is derived from the data size. Each best model is saved under its
    name in `TUNED_MODEL_NAMES` as a `CrossValidatorModel`, with its grid and mean scores. Searches
    run sequentially so that their timings are comparable.
    """
    sample = features.read_train(spark).filter(
        in_sample(["example_id"], fraction, seed)
    )
    profile = profile_features(sample)
    train = prepare_folds(sample, profile, seed)
    searches = {
        name: cross_validate(train, name, grids[name], concurrent_fits)
        for name in grids
    }
    save_models(
        spark,
        {TUNED_MODEL_NAMES[name]: search.model for name, search in searches.items()},
        models_dir,
    )
    for name, search in searches.items():
        log.info("%s: %s wins a search of %.1f s", name, search.best, search.seconds)
    return TuningResult(searches, profile.rows)
