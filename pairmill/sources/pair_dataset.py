"""Read and write the pair dataset as Parquet partitioned by label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.sources.tables import SCHEMAS

COLUMNS = ("qid", "docid", "query", "passage", "text", "label")


def read_pairs(
    spark: SparkSession, path: str, include_position: bool = False
) -> DataFrame:
    """Read a pair dataset, whether or not it is partitioned by label.

    If `include_position` is set, also select the query position column, `place`.
    The fixed schema keeps `label` an integer even if the dataset is empty or all labels are null.
    """
    pairs = spark.read.schema(f"{SCHEMAS['labelled_pairs']}, place bigint").parquet(
        path
    )
    return pairs.select(*_columns(include_position))


def write_pairs(pairs: DataFrame, path: str) -> DataFrame:
    """Overwrite the entire dataset with `pairs` and return a DataFrame that reads it back."""
    include_position = "place" in pairs.columns
    # Each task writes one file per label. Repartitioning by label would limit parallelism to two.
    writer = pairs.select(*_columns(include_position)).write.partitionBy("label")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return read_pairs(pairs.sparkSession, path, include_position)


def _columns(include_position: bool) -> tuple[str, ...]:
    return (*COLUMNS, "place") if include_position else COLUMNS
