"""Resumable end-to-end pipeline from raw input files to saved models and metrics."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.operators.dataset import PairSettings
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans.features import SplitSettings, build_features
from pairmill.plans.ingest import ingest
from pairmill.plans.progress import StageRunner
from pairmill.plans.training import read_metrics, train_and_compare
from pairmill.sources import delivery, files
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import CLASSIFIERS


def run_all(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    pair_settings: PairSettings = PairSettings(),
    feature_settings: FeatureSettings = FeatureSettings(),
    split: SplitSettings = SplitSettings(),
    quoted: bool = False,
) -> DataFrame:
    """Run ingest, feature building and training into `pairs`, `features`, `models` and `metrics`.

    A rerun with the same `out_dir` resumes after the last completed stage, or from the first stage
    whose settings or input files have changed. Returns each model's test metrics along with the
    `positives`, `negatives`, `train_rows` and `test_rows` counts.
    """
    dataset_dir = f"{out_dir}/pairs"
    features = FeatureFolder(f"{out_dir}/features")
    models_dir = f"{out_dir}/models"
    metrics_dir = f"{out_dir}/metrics"

    def run_ingest_stage() -> dict[str, int]:
        label_counts = ingest(
            spark, raw_dir, dataset_dir, None, pair_settings, quoted
        ).label_counts
        return {
            "positives": label_counts.get(1, 0),
            "negatives": label_counts.get(0, 0),
        }

    def run_feature_stage() -> dict[str, int]:
        return asdict(
            build_features(spark, dataset_dir, features, feature_settings, split)
        )

    def run_training_stage() -> dict[str, int]:
        train_and_compare(spark, features, models_dir, metrics_dir)
        return {}

    input_digests = [
        files.listing_digest(spark, layout.path(raw_dir)) for layout in delivery.LAYOUTS
    ]
    feature_outputs = [features.train_path, features.test_path, features.model_path]
    model_outputs = [metrics_dir, *(f"{models_dir}/{name}" for name in CLASSIFIERS)]
    runner = StageRunner(spark, f"{out_dir}/progress")
    counts = {
        **runner.run(
            "pairs",
            run_ingest_stage,
            [input_digests, pair_settings, quoted],
            [dataset_dir],
        ),
        **runner.run(
            "features", run_feature_stage, [feature_settings, split], feature_outputs
        ),
        **runner.run("models", run_training_stage, [], model_outputs),
    }
    count_cols = {
        name: lit(count).cast("bigint") for name, count in sorted(counts.items())
    }
    return read_metrics(spark, metrics_dir).withColumns(count_cols)
