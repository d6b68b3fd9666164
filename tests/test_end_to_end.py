"""Tests for the full pipeline from raw files to metrics, including resuming an interrupted run."""

from pathlib import Path

import pytest

from pairmill.operators.dataset import PairSettings
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans import end_to_end
from pairmill.plans.progress import StageRunner
from pairmill.queries.models import raw_files_to_metrics
from pairmill.sources import files
from pairmill.sources.models import CLASSIFIERS
from tests.support import tables, text_math
from tests.support.results import read_csv_report, collect_sorted_rows


def stop(*_):
    raise InterruptedError


def test_models_separate_negatives_sampled_from_tiny_pool(spark, odd_dir):
    queries, qrels, passages = text_math.parse_delivery(tables.FILES)
    positives, _ = text_math.get_positives_and_candidate_pool(
        qrels, text_math.get_min_text_by_key(queries)
    )
    text_by_docid = text_math.get_min_text_by_key(passages)

    rows = raw_files_to_metrics(spark, odd_dir).collect()
    assert sorted(row.model for row in rows) == sorted(CLASSIFIERS)
    for row in rows:
        assert row.positives == sum(docid in text_by_docid for _, docid in positives)
        assert row.positives + row.negatives == row.train_rows + row.test_rows
        assert row.roc_auc_margin > 0.8


def test_interrupted_run_resumes_after_completed_stages(
    spark, raw_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        settings = (PairSettings(pool_fraction=1), FeatureSettings(num_features=256))
        return collect_sorted_rows(
            end_to_end.run_all(spark, raw_dir, str(tmp_path), *settings)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_and_compare", stop)
        run_pipeline()
    monkeypatch.setattr(end_to_end, "ingest", stop)
    monkeypatch.setattr(end_to_end, "build_features", stop)
    resumed_metrics = run_pipeline()
    assert (
        len(resumed_metrics)
        == len(read_csv_report(tmp_path / "metrics"))
        == len(CLASSIFIERS)
    )

    monkeypatch.setattr(end_to_end, "train_and_compare", stop)
    assert run_pipeline() == resumed_metrics


class TestProgress:
    @pytest.fixture
    def run(self, spark, tmp_path):
        """Run stages a, b and c once, then return a runner that reports which stages it executes."""

        def run_stages(stop_in=None, **settings):
            executed = []
            runner = StageRunner(spark, str(tmp_path / "progress"))
            for name in "abc":

                def execute_stage(name=name):
                    (tmp_path / name).touch()
                    executed.append(name)
                    return stop() if name == stop_in else {name: 1}

                counts = runner.run(
                    name, execute_stage, [settings.get(name)], [str(tmp_path / name)]
                )
                assert counts == {name: 1}
            return "".join(executed)

        assert run_stages() == "abc"
        return run_stages

    def test_completed_stages_are_skipped(self, run):
        assert run() == ""

    def test_changed_setting_reruns_stage_and_downstream_stages(self, run):
        assert run(b="changed") == "bc"

    def test_missing_output_is_rebuilt(self, run, tmp_path):
        (tmp_path / "c").unlink()
        assert run() == "c"

    def test_interrupted_stage_output_is_invalidated(self, run):
        with pytest.raises(InterruptedError):
            run(b="changed", stop_in="b")
        assert run() == "bc"

    def test_truncated_checkpoint_is_treated_as_missing(self, run, tmp_path):
        (tmp_path / "progress/.b.json.crc").unlink()
        # Simulate a partially written checkpoint file.
        (tmp_path / "progress/b.json").write_text('{"inputs": ')
        assert run() == "bc"


def test_listing_digest_changes_when_raw_file_changes(spark, raw_dir):
    original_digest = files.listing_digest(spark, raw_dir)
    assert files.listing_digest(spark, raw_dir) == original_digest
    Path(raw_dir, "collection.tsv").write_text("1\tanother passage\n")
    assert files.listing_digest(spark, raw_dir) != original_digest
