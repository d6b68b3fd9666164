"""Ingestion: build and write a dataset of labelled pairs from the raw input files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairmill.execution import run_concurrently
from pairmill.functions.draws import DEFAULT_SEED
from pairmill.operators.dataset import PairSettings, build_pairs
from pairmill.operators.pairs import PAIR_KEY
from pairmill.operators.sampling import fixed_size_sample
from pairmill.sources import delivery
from pairmill.sources.pair_dataset import write_pairs
from pairmill.sources.tables import write_table
from pairmill.workspace import temporary_stages

log = logging.getLogger(__name__)

SAMPLE_ROWS = 50_000


@dataclass(frozen=True)
class IngestResult:
    """The stored dataset and its row count per label."""

    pairs: DataFrame
    label_counts: dict[int, int]


@temporary_stages()
def ingest(
    spark: SparkSession,
    raw_dir: str,
    dataset_dir: str,
    sample_dir: str | None = None,
    settings: PairSettings = PairSettings(),
    quoted: bool = False,
) -> IngestResult:
    """Build the pair dataset from the three files in `raw_dir`, overwriting existing output.

    If `sample_dir` is set, also write a sample there for experiments. If `quoted` is true, parse
    double quotes as field quoting instead of literal text.
    """
    queries, qrels, passages = delivery.read_files(spark, raw_dir, quoted)
    pairs = write_pairs(build_pairs(queries, qrels, passages, settings), dataset_dir)

    actions = [lambda: dict(pairs.groupBy("label").count().collect())]
    if sample_dir is not None:
        actions.append(lambda: export_sample(pairs, sample_dir, seed=settings.seed))
    label_counts = run_concurrently(spark, *actions)[0]
    total = sum(label_counts.values())
    log.info(
        "Stored %d pairs in %s; rows per label: %s", total, dataset_dir, label_counts
    )
    if label_counts.keys() == {1}:
        log.warning(
            "No drawn negative was usable; a larger pool fraction gives more candidates"
        )
    return IngestResult(pairs, label_counts)


def export_sample(
    pairs: DataFrame, sample_dir: str, rows: int = SAMPLE_ROWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Overwrite `sample_dir` with a uniform sample of the pairs and return the stored table."""
    return write_table(fixed_size_sample(pairs, PAIR_KEY, rows, seed), sample_dir)
