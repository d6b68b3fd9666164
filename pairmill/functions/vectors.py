"""Helpers for sparse vectors represented as MLlib vectors or plain structs.

The plain form, `struct<size, indices, values>`, is accessible to SQL functions and is what other
tools write. Everything in this library that takes features accepts either form.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    bit_count,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructField, StructType

from pairmill.functions.numbers import array_literal
from pairmill.workspace import stage

# Default feature vector size.
NUM_FEATURES = 1 << 18

# Type tag that marks a vector as sparse rather than dense in MLlib's storage format.
_SPARSE_VECTOR_TYPE = 0


def _is_ml_vector(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, VectorUDT)


def unpack_vector(df: DataFrame, column: str) -> tuple[Column, Column, Column]:
    """Return the size, indices and values of a vector column. Dense vectors yield every index."""
    if not _is_ml_vector(df, column):
        struct_col = col(column)
        return struct_col["size"], struct_col["indices"], struct_col["values"]
    unwrapped = unwrap_udt(column)
    values = unwrapped["values"]
    dense_indices = transform(values, lambda _, index: index)
    size = coalesce(unwrapped["size"], F.size(values))
    return size, coalesce(unwrapped["indices"], dense_indices), values


def to_sparse_struct(df: DataFrame, column: str = "features") -> Column:
    """Convert a vector column to the struct that MLlib uses to store sparse vectors."""
    size, indices, values = unpack_vector(df, column)
    return struct(
        lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    ).alias(column)


def stage_vectors(
    df: DataFrame, stage_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Stage `df` and read it back with `features` as MLlib vectors.

    Spark cannot cast to `VectorUDT`, but reads it from the equivalent Parquet struct at no cost.
    """
    ml_field = StructField("features", VectorUDT())
    schema = StructType(
        [ml_field if field.name == ml_field.name else field for field in df.schema]
    )
    return stage(
        df.withColumn(ml_field.name, to_sparse_struct(df)),
        stage_name,
        schema,
        partition_by,
    )


def with_ml_vectors(df: DataFrame) -> DataFrame:
    """Return `df` with `features` as MLlib vectors. Plain structs cost one `stage_vectors` call."""
    return df if _is_ml_vector(df, "features") else stage_vectors(df, "vectors")


def _build_feature_index_lookup(
    selected: np.ndarray, width: int
) -> Callable[[Column], Column]:
    """Build a function mapping a feature index to its position in `selected`, or null if absent.

    Uses popcounts over a bitmap, since a lookup table would ship `width` values with every task.
    """
    mask = np.zeros((math.ceil(width / 64), 64), dtype=bool)
    mask.flat[selected] = True
    bitmap = array_literal(np.packbits(mask, bitorder="little").view("<i8"), "bigint")
    cumulative_counts = array_literal(mask.sum(axis=1).cumsum(), "int")

    def remap_index(feature_index: Column) -> Column:
        word_index = shiftright(feature_index, 6)
        shifted_word = call_function(
            "shiftrightunsigned", bitmap[word_index], feature_index % 64
        )
        rank = cumulative_counts[word_index] - bit_count(shifted_word)
        return when(shifted_word.bitwiseAND(1) == 1, rank)

    return remap_index


def select_features(
    df: DataFrame, selected: np.ndarray, width: int, column: str = "features"
) -> DataFrame:
    """Slice vectors of size `width` to the ascending indices in `selected`, as plain structs.

    Cost scales with the stored entries. MLlib's `VectorSlicer` scans all of `selected` per row.
    """
    _, indices, values = unpack_vector(df, column)
    remapped_indices = transform(indices, _build_feature_index_lookup(selected, width))
    entries = arrays_zip(remapped_indices.alias("indices"), values.alias("values"))
    sliced_df = df.withColumn(
        column, F.filter(entries, lambda entry: entry["indices"].isNotNull())
    )
    array_cols = (col(column)[name].alias(name) for name in ("indices", "values"))
    return sliced_df.withColumn(
        column, struct(lit(len(selected)).alias("size"), *array_cols)
    )


def with_nonzero_weights(df: DataFrame, column: str = "features") -> DataFrame:
    """Replace a vector column with the `indices` and `weights` of its nonzero entries."""
    _, indices, values = unpack_vector(df, column)
    nonzero_cols = {
        "indices": F.filter(indices, lambda _, position: values[position] != 0),
        "weights": array_remove(values, 0.0),
    }
    return df.withColumns(nonzero_cols).drop(column)
