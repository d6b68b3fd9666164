"""Validation: find raw input lines that ingestion would silently drop, null-pad or truncate."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pairmill.sources.delivery import faulty_lines
from pairmill.sources.reports import write_report
from pairmill.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The stored tables of malformed lines and their `line_count` per `file_name` and `fault`."""

    quarantined: DataFrame
    fault_counts: DataFrame


def validate(lines: DataFrame, out_dir: str) -> ValidationResult:
    """Write malformed `lines` to `quarantine` and their counts to `fault_counts` in `out_dir`."""
    quarantined = write_table(faulty_lines(lines), f"{out_dir}/quarantine")
    counts = quarantined.groupBy("file_name", "fault").agg(
        count("*").alias("line_count")
    )
    fault_counts = write_report(counts, f"{out_dir}/fault_counts")
    log.info("Stored the faulty lines and their counts in %s", out_dir)
    return ValidationResult(quarantined, fault_counts)
