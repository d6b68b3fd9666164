"""Test that packing preserves all tokens and local search uses fewer sequences than best fit."""

import math
import random

import numpy as np
import pytest

from pairmill.llm import bins, packing
from pairmill.llm.bpe import BpeCodec, get_tokenizer_path
from tests.llm.brute_force import count_tokens_per_sequence
from tests.support.results import create_df, collect_sorted_rows, count_shuffled_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


def test_swap_eliminates_extra_best_fit_bin():
    initial_bins = bins.best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, bins.consolidate_bins(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_consolidation_continues_past_many_unmergeable_bins():
    unmergeable = [[70]] * 250
    mergeable = [[20] * 4] * 5
    assert len(bins.consolidate_bins(unmergeable + mergeable, 100)) < 255


@pytest.mark.parametrize("seed", range(3))
def test_local_search_at_least_halves_gap_to_lower_bound(seed):
    lengths = random.Random(seed).choices(range(500, 1_700), k=1_500)
    initial_bins = bins.best_fit_decreasing(lengths, 4_096)
    improved_bins = bins.consolidate_bins(initial_bins, 4_096)
    lower_bound = math.ceil(sum(lengths) / 4_096)
    assert sorted(length for items in improved_bins for length in items) == sorted(
        lengths
    )
    assert max(map(sum, improved_bins)) <= 4_096
    assert len(improved_bins) - lower_bound <= (len(initial_bins) - lower_bound) / 2


@pytest.mark.parametrize(
    ("lengths", "count"), [([6] * 500, 500), ([1] * 95, 10), ([10, 10], 2)]
)
def test_packs_equal_length_items(lengths, count):
    bin_ids, _ = bins.place(lengths, 10)
    assert bin_ids.tolist() == sorted(bin_ids) and len(set(bin_ids)) == count


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [(count, bytes(4 * count)) for count in (0, 3, 4, 8)] + [(-1, None)]
    pieces_df = packing.split_into_pieces(
        create_df(spark, rows, "doc_id long, ids binary"), capacity=4
    )
    assert collect_sorted_rows(pieces_df.drop("ids")) == [
        *[(-1, 0, 0, 1), (0, 0, 0, 1), (3, 0, 0, 4), (4, 0, 0, 4), (4, 1, 4, 1)],
        *[(8, 0, 0, 4), (8, 1, 4, 4), (8, 2, 8, 1)],
    ]


def test_dirty_input_round_trips_through_packed_sequences(spark, messy):
    encoded_df = BpeCodec(spark, get_tokenizer_path()).encode(messy)
    packed_df = packing.pack_pieces(
        packing.split_into_pieces(encoded_df, capacity=500), 500, pieces_per_shard=80
    )
    sequences = dict(
        collect_sorted_rows(packing.build_sequences(packed_df), "sequence_id", "ids")
    )

    restored = {}
    for piece in packed_df.orderBy("doc_id", "piece").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        restored[piece.doc_id] = restored.get(piece.doc_id, b"") + token_ids.tobytes()
    assert restored == {
        doc_id: ids + b"\1\0\0\0" for doc_id, ids in encoded_df.collect()
    }
    assert max(count_tokens_per_sequence(packed_df.collect())) == 500


def test_sharded_packing_is_near_optimal_and_independent_of_row_order(spark):
    lengths = random.Random(1).choices(range(1, 700), k=3_000)
    pieces_df = create_df(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    pieces_df = pieces_df.selectExpr("*", "'own' AS shard", "'stale' AS offset")
    packed_df = packing.pack_pieces(pieces_df, 1_000, pieces_per_shard=1_000)
    assert (
        len(count_tokens_per_sequence(packed_df.collect())) <= sum(lengths) / 1_000 + 3
    )
    assert collect_sorted_rows(
        packing.pack_pieces(pieces_df.repartition(5), 1_000, 1_000)
    ) == collect_sorted_rows(packed_df)
    assert set(collect_sorted_rows(packed_df, "shard")) == {("own",)}


def test_integer_only_pieces_are_shuffled_once(spark, monkeypatch):
    # Disable intermediate materialisation so that a single query plan contains every shuffle.
    monkeypatch.setattr(packing, "store", lambda df, _: df)
    pieces_df = create_df(
        spark, [(n, 0, n + 1, -n) for n in range(100)], f"{PIECES_SCHEMA}, digest long"
    )
    assert (
        count_shuffled_rows(packing.pack_pieces(pieces_df, pieces_per_shard=30)) == 100
    )


@pytest.mark.parametrize("name", ["note", "shard", "Shard", "with.dot"])
def test_dirty_pieces_pack_identically_with_and_without_token_ids(spark, name):
    rows = [(None, 3, 0, 1), (2**63 - 1, 4, 1, 1), (5, 2, 0, None), (6, 2, None, 2)]
    rows += [(7, 5, 0, 3), (7, 5, 0, 3), (8, 1, 0, 3)]
    pieces_df = create_df(
        spark, rows, f"`{name}` long, length int, piece long, doc_id int"
    )
    without_ids_df = packing.pack_pieces(pieces_df, 8, pieces_per_shard=4)
    with_ids_df = packing.pack_pieces(
        pieces_df.selectExpr("*", "X'00' AS ids"), 8, pieces_per_shard=4
    )
    assert without_ids_df.dtypes == with_ids_df.drop("ids").dtypes
    assert collect_sorted_rows(without_ids_df) == collect_sorted_rows(
        with_ids_df.drop("ids")
    )
    assert set(collect_sorted_rows(without_ids_df, "doc_id", "piece")) == {
        (1, 0),
        (1, 1),
        (3, 0),
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        collect_sorted_rows(packing.pack_pieces(create_df(spark, [], PIECES_SCHEMA)))
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 4096"):
        packing.pack_pieces(
            create_df(spark, [(1, 0, 4_097), (2, 0, None)], PIECES_SCHEMA)
        )
