"""Column expressions for edit distance up to a small limit, measured in Unicode code points.

Texts are encoded as UTF-32 so that characters can be indexed without scanning from the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_get,
    bitwise_not,
    call_function,
    encode,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    reverse,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from pairmill.llm.corpus import bind, one_based_range

# The band of 2 * limit + 1 diagonals, plus a carry bit, must fit in a signed 64-bit integer.
MAX_DISTANCE_LIMIT = 30

_CHARACTER_BYTES = 4


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(Column.bitwiseOR, masks)


def _encode_utf32(text: Column) -> Column:
    return encode(make_valid_utf8(text), "UTF-32")


def _utf32_length(utf32: Column) -> Column:
    return (octet_length(utf32) / _CHARACTER_BYTES).cast("int")


def _utf32_substring(utf32: Column, start: Column | int, count: Column | int) -> Column:
    return substring(utf32, start * _CHARACTER_BYTES + 1, count * _CHARACTER_BYTES)


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature in which each character bigram toggles one bit.

    A single edit changes at most four bits.
    """

    def compute_parity(utf32: Column) -> Column:
        def toggle_bit(acc: Column, position: Column) -> Column:
            bigram_hash = F.hash(_utf32_substring(utf32, position - 1, 2))
            return acc.bitwiseXOR(
                call_function("shiftleft", _long_literal(1), bigram_hash)
            )

        return aggregate(
            one_based_range(_utf32_length(utf32) - 1), _long_literal(0), toggle_bit
        )

    return bind(_encode_utf32(text), compute_parity)


def may_be_within_distance(parity: Column, other_parity: Column, limit: int) -> Column:
    """Prefilter on `bigram_parity`; false only if the texts are more than `limit` edits apart."""
    return bit_count(parity.bitwiseXOR(other_parity)) <= 4 * limit


def _strip_common_affix(pair: Column, at_start: bool) -> Column:
    """Strip the common prefix (if `at_start`) or suffix from a [longer, shorter] pair of texts.

    This preserves their edit distance. The affix length is found by binary search.
    """

    def trim(texts: Column) -> Column:
        def get_affix(text: Column, count: Column) -> Column:
            return _utf32_substring(
                text, 0 if at_start else _utf32_length(text) - count, count
            )

        def extend_affix(affix_len: Column, bit: Column) -> Column:
            candidate_len = affix_len + call_function("shiftleft", lit(1), bit)
            is_common = (candidate_len <= max_len) & (
                get_affix(texts[0], candidate_len) == get_affix(texts[1], candidate_len)
            )
            return when(is_common, candidate_len).otherwise(affix_len)

        def remove_affix(affix_len: Column) -> Column:
            start = affix_len if at_start else 0
            return transform(
                texts,
                lambda text: _utf32_substring(
                    text, start, _utf32_length(text) - affix_len
                ),
            )

        max_len = _utf32_length(texts[1])
        bit_positions = sequence(length(F.bin(max_len)) - 1, lit(0))
        return bind(aggregate(bit_positions, lit(0), extend_affix), remove_affix)

    return bind(pair, trim)


def _banded_distance(longer: Column, shorter: Column, limit: int) -> Column:
    """Compute edit distance with Myers' bit-vector algorithm on a diagonal band (Hyyrö, 2003).

    In the column for the shorter text's j-th character, bit k represents row j - limit + k. The
    state fields `up` and `down` mark cells whose vertical delta (from the cell above) is +1 or -1.
    """
    band_mask = (1 << 2 * limit + 1) - 1
    top_padding_mask = (1 << limit) - 1
    length_diff = _utf32_length(longer) - _utf32_length(shorter)

    def masked_not(bits: Column) -> Column:
        return bitwise_not(bits).bitwiseAND(band_mask)

    def process_column(state: Column, column: Column) -> Column:
        vert_pos = state["up"]
        vert_neg = state["down"]
        distance = state["distance"]

        def compute_diag_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(
                vert_pos
            )
            return _bitwise_or_all(carry_bits, match_mask, vert_neg).bitwiseAND(
                band_mask
            )

        def update_state(diag_zero: Column) -> Column:
            horiz_pos = _bitwise_or_all(
                vert_neg, masked_not(_bitwise_or_all(diag_zero, vert_pos))
            )
            horiz_neg = diag_zero.bitwiseAND(vert_pos)
            shifted_diag_zero = shiftright(diag_zero, 1)
            return struct(
                _bitwise_or_all(
                    horiz_neg, masked_not(_bitwise_or_all(shifted_diag_zero, horiz_pos))
                ).alias("up"),
                shifted_diag_zero.bitwiseAND(horiz_pos).alias("down"),
                (distance + 1 - bit_get(diag_zero, limit + length_diff)).alias(
                    "distance"
                ),
            )

        def get_match_bit(bit: int) -> Column:
            row = column - limit + bit
            is_equal = _utf32_substring(longer, row - 1, 1) == _utf32_substring(
                shorter, column - 1, 1
            )
            return when((row > 0) & is_equal, _long_literal(1 << bit)).otherwise(0)

        diag_zero = bind(
            _bitwise_or_all(*map(get_match_bit, range(2 * limit + 1))),
            compute_diag_zero,
        )
        return when(distance > limit, state).otherwise(bind(diag_zero, update_state))

    initial_state = struct(
        _long_literal(band_mask ^ top_padding_mask).alias("up"),
        _long_literal(top_padding_mask).alias("down"),
        length_diff.alias("distance"),
    )
    return aggregate(
        one_based_range(_utf32_length(shorter)), initial_state, process_column
    )["distance"]


def edit_distance(first: Column, second: Column, limit: int) -> Column:
    """Return the Levenshtein distance between two texts, or `limit` + 1 if it exceeds `limit`."""
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(f"The limit must be from 0 to {MAX_DISTANCE_LIMIT} edits.")

    def sort_longest_first(texts: Column) -> Column:
        return when(
            _utf32_length(texts[0]) < _utf32_length(texts[1]), reverse(texts)
        ).otherwise(texts)

    sorted_pair = bind(
        array(_encode_utf32(first), _encode_utf32(second)), sort_longest_first
    )
    trimmed_pair = _strip_common_affix(
        _strip_common_affix(sorted_pair, at_start=True), at_start=False
    )
    distance = bind(
        trimmed_pair, lambda pair: _banded_distance(pair[0], pair[1], limit)
    )
    return least(distance, lit(limit + 1))
