"""Queries that parse and validate the raw input files stored in the `tsv_lines` table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairmill.plans.validation import validate
from pairmill.sources import delivery
from pairmill.sources.delivery import COLLECTION, LAYOUTS, QRELS, QUERIES, FileLayout
from pairmill.sources.tables import read_table
from pairmill.workspace import new_folder


def restore_raw_files(
    spark: SparkSession, data_dir: str, layouts: Sequence[FileLayout] = LAYOUTS
) -> str:
    """Restore the raw files from `tsv_lines`, line for line, and return their directory."""
    raw_dir = new_folder(spark, "delivery")
    delivery.unpack(read_table(spark, data_dir, "tsv_lines"), raw_dir, layouts)
    return raw_dir


def _read(spark: SparkSession, data_dir: str, layout: FileLayout) -> DataFrame:
    return delivery.read_file(
        spark, restore_raw_files(spark, data_dir, [layout]), layout
    )


def _fields_sql(layout: FileLayout) -> str:
    return f"""(
        SELECT string_split(line, chr(9)) AS fields FROM tsv_lines
        WHERE file_name = '{layout.file_name}' AND trim(line, ' ' || chr(9)) <> ''
    )"""


_GRADE_SQL = "if(regexp_full_match(fields[4], '[+-]?[0-9]+'), TRY_CAST(fields[4] AS INTEGER), NULL)"


def read_queries_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the query file. Malformed lines are null-padded or truncated, never rejected."""
    return _read(spark, data_dir, QUERIES)


READ_QUERIES_FILE_SQL = f"""
SELECT nullif(fields[1], '') AS qid, nullif(fields[2], '') AS query FROM {_fields_sql(QUERIES)}
"""


def read_qrels_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the qrels file. Relevance grades that are not plain integers become null."""
    return _read(spark, data_dir, QRELS)


READ_QRELS_FILE_SQL = f"""
SELECT nullif(fields[1], '') AS qid, nullif(fields[2], '') AS unused,
       nullif(fields[3], '') AS docid, {_GRADE_SQL} AS relevance
FROM {_fields_sql(QRELS)}
"""


def read_collection_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the passage file, keeping passages intact regardless of length or embedded quotes."""
    return _read(spark, data_dir, COLLECTION)


READ_COLLECTION_FILE_SQL = f"""
SELECT nullif(fields[1], '') AS docid, nullif(fields[2], '') AS passage
FROM {_fields_sql(COLLECTION)}
"""


def read_quoted_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union all three files, parsing double quotes as field quoting.

    `file_name` identifies each row's source file. Columns absent from that file are null.
    """
    raw_dir = restore_raw_files(spark, data_dir)
    dfs = (
        delivery.read_file(spark, raw_dir, layout, quoted=True).select(
            lit(layout.file_name).alias("file_name"), "*"
        )
        for layout in LAYOUTS
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def validate_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines that parsing would drop, null-pad or truncate, with the reason."""
    result = validate(
        read_table(spark, data_dir, "tsv_lines"), new_folder(spark, "validation")
    )
    return result.quarantined.select("line_id", "file_name", "field_count", "fault")


VALIDATE_TSV_LINES_SQL = f"""
WITH split AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           CASE WHEN file_name = '{QRELS.file_name}' THEN 4
                WHEN file_name IN ('{QUERIES.file_name}', '{COLLECTION.file_name}') THEN 2
           END AS expected
    FROM tsv_lines
)
SELECT line_id, file_name, len(fields)::INTEGER AS field_count,
       CASE WHEN expected IS NULL THEN 'unknown_file'
            WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN len(fields) < expected THEN 'too_few_fields'
            WHEN len(fields) > expected THEN 'too_many_fields'
            WHEN fields[1] = '' OR fields[3] = '' THEN 'missing_key'
            WHEN fields[4] <> '' AND {_GRADE_SQL} IS NULL THEN 'bad_relevance'
       END AS fault
FROM split WHERE fault IS NOT NULL
"""
