"""Best-fit packing of encoded documents into training sequences, improved by local search.

Pieces are hash-partitioned into shards of bounded size, so each shard follows the corpus's length
distribution and is packed by one task. This costs at most one partially filled sequence per shard.

Rows with only integer columns are sent to their shard whole and shuffled once. Wider rows, such as
those with token ids, could exhaust a task's memory, so only their keys and lengths are sent and
the placements are joined back.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StructField

from pairmill.llm import bins
from pairmill.llm.bpe import token_count
from pairmill.llm.tasks import map_shards, assign_shard, store
from pairmill.llm.tokenizer import ID_BYTES

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_SHARD = 20_000

_PIECE_KEY = ["doc_id", "piece"]
_PLACE = "sequence_id long, offset long"


def split_into_pieces(
    encoded: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Append `end_id` to each document's binary `ids` and split only those exceeding `capacity`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`.
    A document with empty or null `ids` yields a single piece containing only `end_id`.
    """
    end_token = lit(end_id.to_bytes(ID_BYTES, "little"))
    terminated = encoded.select(
        "doc_id", concat(coalesce("ids", lit(b"")), end_token).alias("ids")
    )
    starts = sequence(lit(0), token_count("ids") - 1, lit(capacity))
    piece_tokens = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    return (
        terminated.select("*", posexplode(starts).alias("piece", "start"))
        .withColumn("ids", piece_tokens)
        .select("doc_id", "piece", "start", token_count("ids").alias("length"), "ids")
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    bin_indices, offsets = bins.place(shard["length"].to_pylist(), capacity)
    sequence_ids = (shard["shard"][0].as_py() << 32) + bin_indices
    placements = {"sequence_id": sequence_ids, "offset": offsets}
    return pa.table({"doc_id": shard["doc_id"], "piece": shard["piece"], **placements})


def _pack_whole_rows(shard: pa.Table, capacity: int) -> pa.Table:
    rows = shard.drop_columns("shard")
    placements = _pack_shard(shard, capacity)
    return rows.join(placements, _PIECE_KEY, join_type="inner", use_threads=False)


def _is_passthrough_field(field: StructField) -> bool:
    """Return whether a column is integral and its name can pass through a shard task unchanged."""
    has_safe_name = (
        field.name.isidentifier() and field.name.islower() and field.name != "shard"
    )
    return has_safe_name and isinstance(field.dataType, IntegralType)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece from `split_into_pieces` a `sequence_id` and `offset`, contiguous from 0.

    Only `doc_id`, `piece` and `length` are read. Other columns pass through, except that existing
    `sequence_id` and `offset` columns are overwritten. The result depends only on the set of pieces:
    among equal lengths, the smaller (doc_id, piece) is placed first. Empty input returns no rows.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    has_valid_length = col("length").between(1, capacity)
    num_pieces, num_valid = pieces.agg(count("*"), count_if(has_valid_length)).first()
    if num_valid < num_pieces:
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens.")

    key_columns = col("doc_id").cast("long"), col("piece").cast("int")
    shard = assign_shard(xxhash64(*key_columns), num_pieces, pieces_per_shard)
    if all(map(_is_passthrough_field, pieces.schema)):
        sharded = pieces.select(shard, *_PIECE_KEY, *pieces.drop(*_PIECE_KEY).columns)
        schema = f"{sharded.drop('shard').schema.toDDL()}, {_PLACE}"
        packed = map_shards(
            sharded, partial(_pack_whole_rows, capacity=capacity), schema
        )
        return store(packed, "places")

    lengths = pieces.select(shard, *key_columns, "length")
    schema = f"doc_id long, piece int, {_PLACE}"
    placements = map_shards(lengths, partial(_pack_shard, capacity=capacity), schema)
    return pieces.join(store(placements, "places").hint("merge"), _PIECE_KEY)


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate binary `ids` per `sequence_id`, with the `doc_ids` and `offsets` of its pieces."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
