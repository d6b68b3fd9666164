"""Tests that tables are staged in the shared folder and each job cleans up only its own."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from pairmill.execution import run_concurrently, session_setting
from pairmill.queries import delivery
from pairmill.sources.tables import MAX_STOP_WORDS, collect_stop_words
from pairmill.workspace import (
    SHARED_FOLDER_SETTING,
    shared_folder,
    stage,
    temporary_stages,
)


def get_table_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def mock_session_without_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_tables_are_staged_in_configured_shared_folder(spark):
    staged_df = stage(spark.range(5), "numbers")
    assert get_table_folder(staged_df).is_relative_to(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )
    assert staged_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_session_without_folder(master))


def test_local_mode_reuses_default_shared_folder():
    session = mock_session_without_folder("local[2]")
    assert shared_folder(session) == shared_folder(session)
    assert Path(urlparse(shared_folder(session)).path).is_dir()


def test_temporary_stages_deletes_staged_tables_on_exit(spark, odd_dir):
    with temporary_stages():
        staging_dir = get_table_folder(delivery.read_queries_file(spark, odd_dir))
        assert staging_dir.exists()
    assert not staging_dir.exists()


def test_failed_job_deletes_only_tables_staged_by_its_threads(spark):
    existing_dir = get_table_folder(stage(spark.range(1), "earlier"))
    with pytest.raises(InterruptedError), temporary_stages():
        (job_dir,) = run_concurrently(
            spark, lambda: get_table_folder(stage(spark.range(1), "own"))
        )
        assert job_dir.exists()
        raise InterruptedError
    assert existing_dir.exists()
    assert not job_dir.exists()


def test_session_setting_restores_unset_config_on_exit(spark):
    config_key = "spark.sql.files.minPartitionNum"
    with session_setting(spark, config_key, 3):
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key, None) is None


def test_collect_stop_words_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_stop_words(spark.range(MAX_STOP_WORDS + 1).selectExpr("string(id)"))
