"""Prefilter a large table by join key with a Bloom filter before it is shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words (1 MiB), regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 17

# Offsets into a key's hash from which its filter bit positions are extracted.
_BIT_FIELDS = (40, 48, 56)


def prefilter(df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df`, plus some false positives.

    Key types must match on both sides. A bounded-size Bloom filter is built from the keys and
    broadcast to the scan. Its false positive rate is 3% at one million keys and close to 100% at
    ten million or more.
    """
    key_hash = xxhash64(*([on] if isinstance(on, str) else on))
    word_index = pmod(key_hash, BLOOM_FILTER_WORDS)
    bit_positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_FIELDS
    )
    one = lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
