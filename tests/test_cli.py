"""CLI tests for argument forwarding and for chaining jobs through their stored outputs."""

import shlex

import pytest

from pairmill.cli import build_parser, jobs, main, streams
from pairmill.queries.pairs import clean_queries
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import NAIVE_BAYES, load_classifier
from pairmill.sources.pair_dataset import read_pairs
from pairmill.streaming.arrivals import StreamTarget
from pairmill.streaming.quality import read_quality
from pairmill.streaming.vocabulary import read_vocabulary
from tests.support import tables
from tests.support.results import read_csv_report, collect_sorted_rows


@pytest.fixture(scope="module")
def work(tmp_path_factory):
    return tmp_path_factory.mktemp("work")


@pytest.fixture(scope="module")
def run(spark, work):
    """Return a CLI runner that expands `@` to a directory with a dataset, features and models."""

    def run_command(command_line):
        main([arg.replace("@", str(work)) for arg in shlex.split(command_line)])

    tables.write_delivery(work / "raw", tables.FILES)
    run_command("ingest @/raw @/pairs --pool-fraction 1 --max-queries 50 --seed 7")
    run_command("features @/pairs @/features --num-features 64 --by-query")
    run_command("train @/features @/models @/metrics")
    return run_command


@pytest.mark.parametrize("command", [*jobs.COMMANDS, *streams.COMMANDS])
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert f"pairmill {command}" in capsys.readouterr().out


@pytest.mark.usefixtures("run")
def test_options_are_forwarded_to_jobs(spark, work):
    features = FeatureFolder(f"{work}/features")
    train_qids = set(collect_sorted_rows(features.read_train(spark), "qid"))
    test_qids = set(collect_sorted_rows(features.read_test(spark), "qid"))
    assert train_qids.isdisjoint(test_qids)
    assert train_qids | test_qids == set(
        collect_sorted_rows(read_pairs(spark, f"{work}/pairs"), "qid")
    )
    assert 25 < len(train_qids | test_qids) <= 50
    assert load_classifier(f"{work}/models", NAIVE_BAYES).numFeatures == 64


def test_reports_are_written_and_printed(spark, run, work, capsys):
    run("validate @/raw @/validation")
    run("quality @/pairs @/quality")
    counts = [
        int(row["count"])
        for row in read_csv_report(work / "quality/label_distribution")
    ]
    assert sum(counts) == read_pairs(spark, f"{work}/pairs").count()
    assert "bad_relevance" in capsys.readouterr().out


def test_saved_models_score_and_vectorize_raw_files(spark, run, work):
    (work / "stop.txt").write_text("\n".join(tables.STOP_WORDS))
    run(
        "fit-text-classifier @/pairs @/classifier --num-features 64 --stop-words @/stop.txt"
    )
    run("score @/classifier @/raw @/scores")
    run("vectorize @/features @/raw @/vectors")
    positives = read_pairs(spark, f"{work}/pairs").filter("label = 1")
    scores = spark.read.parquet(f"{work}/scores").filter("probability BETWEEN 0 AND 1")
    assert set(collect_sorted_rows(positives, "qid", "docid")) < set(
        collect_sorted_rows(scores, "qid", "docid")
    )
    assert spark.read.parquet(f"{work}/vectors").first().features.size == 64


def test_baseline_and_scaling_run_on_stored_outputs(run, work, capsys):
    run("baseline @/features --sample-rows 55")
    run(
        "scaling @/pairs @/scaling --shuffle-partitions 2 --query-limits 30 --num-features 64"
    )
    assert "|55 " in capsys.readouterr().out
    (row,) = read_csv_report(work / "scaling")
    assert (row["shuffle_partitions"], row["max_queries"]) == ("2", "30")


def test_similarity_and_feature_tuning_accept_cli_options(spark, run, work):
    run("similarity @/raw @/similarities --num-features 64")
    run("tune-features @/pairs @/best @/grid --num-features 32 --min-doc-freq 3")
    assert spark.read.parquet(f"{work}/similarities").filter("similarity > 0").count()
    (row,) = read_csv_report(work / "grid")
    assert (row["num_features"], row["min_doc_freq"], row["is_best"]) == (
        "32",
        "3",
        "true",
    )


def test_streamed_positives_are_readable_as_pair_dataset(spark, run, work):
    tables.write_delivery(
        work / "inbox", {"monday.tsv": tables.FILES["qrels.train.tsv"]}
    )
    run("stream-positives @/raw @/inbox @/positives")
    ingested = read_pairs(spark, f"{work}/pairs").filter("label = 1")
    streamed = read_pairs(spark, StreamTarget(f"{work}/positives").table)
    assert set(collect_sorted_rows(ingested)) < set(collect_sorted_rows(streamed))


def test_quality_and_vocabulary_streams_read_stored_dataset(spark, run, work):
    run("stream-quality @/pairs @/figures --files-per-batch 1")
    run("stream-vocabulary @/pairs @/vocabulary")
    pairs = read_pairs(spark, f"{work}/pairs")
    quality_metrics = read_quality(spark, StreamTarget(f"{work}/figures"))
    vocabulary = read_vocabulary(spark, StreamTarget(f"{work}/vocabulary"))
    assert collect_sorted_rows(
        quality_metrics, "label", "pair_count"
    ) == collect_sorted_rows(pairs.groupBy("label").count())
    assert vocabulary.first().document_count == pairs.count()


def test_streaming_scores_match_batch_accuracy(spark, run, work):
    run("stream-scores @/models @/features/test @/streamed --classifier linear_svc")
    scores = spark.read.parquet(StreamTarget(f"{work}/streamed").table).collect()
    (metrics,) = (
        row for row in read_csv_report(work / "metrics") if row["model"] == "linear_svc"
    )
    num_correct = sum(row.prediction == row.label for row in scores)
    assert num_correct / len(scores) == pytest.approx(float(metrics["accuracy"]))


def test_query_command_writes_named_query_result(spark, odd_dir, tmp_path):
    main(["query", "clean_queries", odd_dir, "--out-dir", str(tmp_path)])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(clean_queries(spark, odd_dir))
