"""Read a raw delivery: headerless TSV files of queries, relevance judgements and passages.

Each input may be a single file or a directory of part files. A delivery can also be stored as one
table with `file_name` and `line` columns, from which `unpack` restores the files.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    nullif,
    size,
    split,
    struct,
    when,
)

from pairmill.execution import run_concurrently


@dataclass(frozen=True)
class FileLayout:
    """The name and fields of an input file. Fields are strings unless listed in `integers`."""

    file_name: str
    fields: tuple[str, ...]
    keys: tuple[str, ...]
    integers: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        types = {
            name: "int" if name in self.integers else "string" for name in self.fields
        }
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())

    def path(self, raw_dir: str) -> str:
        return f"{raw_dir}/{self.file_name}"


# Layouts of the files in a delivery.
QUERIES = FileLayout("queries.train.tsv", ("qid", "query"), keys=("qid",))
QRELS = FileLayout(
    "qrels.train.tsv",
    ("qid", "unused", "docid", "relevance"),
    keys=("qid", "docid"),
    integers=("relevance",),
)
COLLECTION = FileLayout("collection.tsv", ("docid", "passage"), keys=("docid",))
LAYOUTS = (QUERIES, QRELS, COLLECTION)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^ \t]")


def _parse_strict_integer(field: Column) -> Column:
    """Parse a signed 32-bit integer or return null. Unlike a plain cast, reject whitespace."""
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("int"))


def parse_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse the `line` column of a batch or streaming DataFrame into the layout's fields.

    Quotes are treated as literals and whitespace is preserved. Blank lines are dropped and extra
    fields are ignored. Empty fields, missing fields and invalid integers become null.
    """

    def parse_field(index: int, name: str) -> Column:
        text = get("fields", index)
        return (
            _parse_strict_integer(text)
            if name in layout.integers
            else nullif(text, lit(""))
        )

    row = struct(
        *(parse_field(i, name).alias(name) for i, name in enumerate(layout.fields))
    )
    return (
        lines.filter(~_is_blank(col("line"))).select(
            split("line", "\t", len(layout.fields) + 1).alias("fields")
        )
        # The generator blocks predicate pushdown; each pushed filter would split the line again.
        .select(inline(array(row)))
    )


def read_file(
    spark: SparkSession, raw_dir: str, layout: FileLayout, quoted: bool = False
) -> DataFrame:
    """Read one input file from `raw_dir` with its fixed schema.

    If `quoted` is set, fields may use CSV-style double quotes: the quotes are stripped and tabs
    inside them are not delimiters. Multiline records are not supported in either mode.
    """
    if quoted:
        return spark.read.csv(layout.path(raw_dir), schema=layout.schema, sep="\t")
    return parse_lines(spark.read.text(layout.path(raw_dir)).toDF("line"), layout)


def read_files(
    spark: SparkSession, raw_dir: str, quoted: bool = False
) -> tuple[DataFrame, ...]:
    """Read the queries, judgements and passages from `raw_dir`, in that order."""
    return tuple(read_file(spark, raw_dir, layout, quoted) for layout in LAYOUTS)


def read_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the unparsed lines from `raw_dir`, with their `file_name` and `source` path."""
    file_dfs = (
        spark.read.text(layout.path(raw_dir)).select(
            lit(layout.file_name).alias("file_name"),
            col("_metadata.file_path").alias("source"),
            col("value").alias("line"),
        )
        for layout in LAYOUTS
    )
    return reduce(DataFrame.unionByName, file_dfs)


def filter_file_lines(lines: DataFrame, layout: FileLayout) -> DataFrame:
    """Select one file's lines from a batch or streaming DataFrame of raw lines."""
    return lines.filter(col("file_name") == layout.file_name).select("line")


def unpack(
    lines: DataFrame, raw_dir: str, layouts: Sequence[FileLayout] = LAYOUTS
) -> None:
    """Restore a delivery's files from its table of lines. Fail if an output path already exists."""

    def write_file(layout: FileLayout) -> None:
        filter_file_lines(lines, layout).write.text(layout.path(raw_dir))

    run_concurrently(
        lines.sparkSession, *(partial(write_file, layout) for layout in layouts)
    )


def _first_validation_error(layout: FileLayout, line: Column, fields: Column) -> Column:
    columns = {name: get(fields, i) for i, name in enumerate(layout.fields)}
    error = (
        when(_is_blank(line), "blank")
        .when(size(fields) < len(layout.fields), "too_few_fields")
        .when(size(fields) > len(layout.fields), "too_many_fields")
        .when(reduce(or_, (columns[key] == "" for key in layout.keys)), "missing_key")
    )
    for name in layout.integers:
        is_invalid = (columns[name] != "") & _parse_strict_integer(
            columns[name]
        ).isNull()
        error = error.when(is_invalid, f"bad_{name}")
    return error


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their `field_count` and first validation error (`fault`).

    These are the lines that parsing would drop, pad with nulls or truncate.
    """
    fields = col("fields")
    error = when(
        ~col("file_name").isin([spec.file_name for spec in LAYOUTS]), "unknown_file"
    )
    for layout in LAYOUTS:
        matches_file = col("file_name") == layout.file_name
        error = error.when(
            matches_file, _first_validation_error(layout, col("line"), fields)
        )
    # Drop valid lines with explode, because a filter would split the line again for every check.
    exploded_error = explode(when(col("fault").isNotNull(), array("fault")))
    return (
        lines.withColumn("fields", split("line", "\t"))
        .withColumn("fault", error)
        .select(
            *lines.columns,
            size(fields).alias("field_count"),
            exploded_error.alias("fault"),
        )
    )
