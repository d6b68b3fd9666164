"""Deterministic splits, folds and samples that depend only on the seed and each row's keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, log2, struct, when

from pairmill.functions.draws import DEFAULT_SEED, chance, draw

TRAIN_RATIO = 0.8
FOLDS = 3

# Log-scale histogram of hash values: each bin's upper bound is about 9% above the previous one.
_BANDS_PER_DOUBLING = 8


def in_train(
    keys: Sequence[str], train_ratio: float = TRAIN_RATIO, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether a row is in the training set. Rows with equal `keys` get the same split."""
    return chance(train_ratio, seed, "train", *keys)


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    train_ratio: float = TRAIN_RATIO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `split`, which is "train" or "test"."""
    split = when(in_train(keys, train_ratio, seed), "train").otherwise("test")
    return df.withColumn("split", split)


def with_fold(
    df: DataFrame, keys: Sequence[str], num_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based cross-validation `fold`."""
    return df.withColumn("fold", (draw(seed, "fold", *keys) % num_folds).cast("int"))


def in_sample(keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Return whether a row is sampled. A larger fraction yields a superset of a smaller one."""
    return chance(fraction, seed, "sample", *keys)


def fixed_size_sample(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly `size` rows, or all rows if there are fewer.

    The `keys` must be unique. The rows with the smallest seeded hashes are selected. Sorting with
    a limit would send `size` full rows from every input partition to one task. Instead, a
    histogram of the hashes locates the bin containing the cutoff, and only its keys are sorted.
    """
    row_hash = draw(seed, "fixed-size sample", *keys)
    hash_bin = floor(log2(row_hash + 1) * _BANDS_PER_DOUBLING)
    sort_key = struct(row_hash.alias("ticket"), *keys)
    remaining = size
    for bin_id, count in sorted(df.groupBy(hash_bin).count().collect()):
        if count > remaining:
            sorted_keys = (
                df.filter(hash_bin == bin_id)
                .select(sort_key.alias("turn"))
                .orderBy("turn")
            )
            cutoff = sorted_keys.offset(remaining).limit(1).scalar()
            return df.filter(sort_key < cutoff).hint("rebalance", *keys)
        remaining -= count
    return df
