"""Deterministic hash-based sampling.

Each random value is a hash of a seed, a salt and the row's keys. Unlike `rand()`, it does not
depend on row order or partitioning, so reruns and task retries produce the same values. Each use
has its own salt, which keeps decisions such as fold assignment and sampling independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

DEFAULT_SEED = 42

# Number of integer bits that a double can represent exactly.
_RANDOM_BITS = 53


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed integer in [0, 2**53)."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 64 - _RANDOM_BITS)


def chance(probability: float, seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a Bernoulli sampling predicate that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(
            f"The {salt} fraction must lie from 0 to 1, not {probability}."
        )
    return draw(seed, salt, *keys) < int(probability * 2**_RANDOM_BITS)


def sample_distinct_integers(
    count: int, upper_bound: Column, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Sample an array of `count` distinct integers from [0, `upper_bound`), or all if fewer exist.

    Floyd's sampling algorithm makes every subset equally likely with one draw per element.
    """
    if count < 0:
        raise ValueError(f"The number of draws must not be negative, but is {count}.")

    def add_sample(acc: Column, max_value: Column) -> Column:
        candidate = draw(seed, salt, *keys, size(acc)) % (max_value + 1)
        is_duplicate = array_contains(acc, candidate)
        return array_append(acc, when(is_duplicate, max_value).otherwise(candidate))

    upper_bound = upper_bound.cast("bigint")
    sample_size = least(lit(count), upper_bound)
    empty = array().cast("array<bigint>")
    sampled = aggregate(
        sequence(upper_bound - sample_size, upper_bound - 1), empty, add_sample
    )
    return when(sample_size > 0, sampled).otherwise(empty)
