"""Summary tables for dashboards, each stored as a directory with one CSV file and a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use spreadsheet-compatible quoting and preserve whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by `write_report`."""
    # Override `nullValue` so a quoted "" stays an empty string. Unquoted empty fields remain null.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, nullValue="\0")
    return reader.schema(schema).csv(path)


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with a small, sorted report and return a DataFrame that reads it back.

    `repartition(1)` shuffles only the final rows to the write task. `coalesce(1)` would also run
    the last upstream stage in that single task.
    """
    sorted_report = report.repartition(1).sortWithinPartitions(*report.columns)
    sorted_report.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return read_report(report.sparkSession, path, report.schema)
