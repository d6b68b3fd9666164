"""Score documents with a log-bilinear language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, followed by one end-of-text token. The end
token and every word that meets a minimum count are units, each with its own embeddings. The model
predicts the end token, one of the most frequent words, or a word class (based on the first and last
bytes) and then a unit within that class. One fallback unit per class represents the words below the
minimum count. Its probability is split in proportion to their add-one smoothed training counts,
with one extra count reserved for unseen words, so token probabilities sum to 1 in every context.
Large classes nest their rarer words in groups, so the cost per token is logarithmic in the
vocabulary size.

All training tokens are counted and trained on. The counts stay in a table: frequent words are
broadcast, and the rest are joined. Training partitions the texts into shards of bounded size,
trains on them in parallel, and periodically averages the models. Every task holds the full model,
which grows with the number of units, but a shard copies and emits only the rows for the units it
contains. Each task processes a bundle of shards and averages their updates locally, which keeps the
shuffle small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log10,
    sequence,
    substring,
    xxhash64,
)

from pairmill.execution import get_parallelism
from pairmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sum_lists,
    mix64,
    lengths_to_offsets,
)
from pairmill.llm.corpus import select_text_bytes
from pairmill.llm.log_bilinear import (
    END_UNIT,
    LogBilinearModel,
    TrainingSettings,
    add_to_rows,
)
from pairmill.llm.tasks import (
    distribute_shards_round_robin,
    iter_chunks,
    map_batches,
    assign_shard,
    repartition_across_cores,
    store,
    stored_result,
)
from pairmill.llm.word_classes import split_large_classes
from pairmill.llm.words import TokenizedTexts
from pairmill.workspace import temporary_stages

_UNIT = np.dtype("<u4")
_HEAD = np.dtype("<u2")

# A task flushes its partial counts after this many words.
_WORDS_PER_TALLY = 2_000_000
_COUNTED = np.dtype([("key", "<i8"), ("unit", "<i4"), ("count", "<i8")])

# Longer texts are split into parts for training, to keep shard sizes bounded.
_TOKENS_PER_PART = 1 << 16

# Model updates from the shards are averaged in blocks of this many values.
_BLOCK = 1 << 16
_ROW_IN_BLOCK = np.dtype("<u2")

# Maximum shards per task, so that task size does not grow with the corpus.
_SHARDS_PER_BUNDLE = 8

# Scoring runs one class at a time, so it uses large batches.
_TOKENS_PER_SCORING = 1 << 18


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the vocabulary and for distributed training.

    Attributes:
        own_words: The number of frequent words that are predicted directly, without a class.
        classes: The number of classes for all other words.
        broadcast_words: Counts of non-unit words are broadcast up to this total number of words.
            Does not affect the result.
        merges: The number of times the shard models are averaged.
        tokens_per_shard: Approximate maximum tokens one model replica trains on between merges.
        training: The model architecture and training hyperparameters.
        min_count: Words that occur at least this often in training get their own embeddings.
        class_size: The maximum branching factor (words and word groups) within a class.
    """

    own_words: int = 511
    classes: int = 512
    broadcast_words: int = 1 << 18
    merges: int = 4
    tokens_per_shard: int = 1 << 20
    training: TrainingSettings = TrainingSettings()
    min_count: int = 5
    class_size: int = 256

    def __post_init__(self) -> None:
        if self.classes < 1 or self.own_words + self.classes > np.iinfo(_HEAD).max:
            raise ValueError(
                "There must be a class, and at most 65,535 own words and classes."
            )
        if self.class_size < 2:
            raise ValueError("class_size must be at least 2.")


@dataclass(frozen=True)
class Vocabulary:
    """Training token statistics that are broadcast to tasks.

    Attributes:
        ends: The number of end tokens, one per training text.
        tokens: The number of training tokens.
        distinct: The number of distinct training tokens.
        keys: The hashes of the most frequent words, starting with those that have their own unit.
        counts: The count of each word in `keys`.
        masses: The sum of add-one smoothed token counts per unit: end token, classes, then words.
        heads: The class of each unit, or the unit itself if it is predicted directly.
    """

    ends: int
    tokens: int
    distinct: int
    keys: np.ndarray
    counts: np.ndarray
    masses: np.ndarray
    heads: np.ndarray

    @cached_property
    def index(self) -> pd.Index:
        """An index for looking up a word's position in `keys`."""
        return pd.Index(self.keys)


def _assign_word_classes(
    words: TokenizedTexts, classes: int, indices: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash each word to a class by its first and last two bytes, a proxy for language and grammar."""
    starts = words.starts[indices]
    last = starts + words.lengths[indices] - 1
    signature = words.data.take(starts).astype(np.uint64)
    for position in (np.maximum(last - 1, starts), last):
        signature = signature << 8 | words.data.take(position)
    return (((mix64(signature) >> 32) * classes >> 32) + END_UNIT + 1).astype(_UNIT)


def _sum_word_counts(
    keys: np.ndarray, units: np.ndarray, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Return one record per distinct word with the sum of its `counts`."""
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 8)
    key_units = np.empty(len(unique_keys), units.dtype)
    sums = np.zeros(len(unique_keys), np.int64)
    key_units[codes] = units
    np.add.at(sums, codes, counts)
    return np.rec.fromarrays([unique_keys, key_units, sums], _COUNTED).view(np.ndarray)


def _count_words_by_shard(
    batches: Iterator[pa.RecordBatch], classes: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts in one row per key `shard`, which is cheaper than one per word."""

    def pack_counts(buffered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words = _sum_word_counts(*map(np.concatenate, zip(*buffered)))
        shard = (words["key"] % shards).astype(np.min_scalar_type(shards))
        words = words.take(np.argsort(shard, kind="stable"))
        nonempty_shards = np.flatnonzero(sizes := np.bincount(shard)).astype(np.int32)
        packed_words = to_binary_array(
            words, lengths_to_offsets(sizes[nonempty_shards])
        )
        return pa.record_batch({"shard": nonempty_shards, "words": packed_words})

    buffered, n_buffered = [], 0
    for chunk in iter_chunks(batches, "text"):
        words = TokenizedTexts.of(chunk["text"])
        buffered.append(
            (words.hashes().view(np.int64), _assign_word_classes(words, classes))
        )
        if (n_buffered := n_buffered + len(words.starts)) >= _WORDS_PER_TALLY:
            yield pack_counts(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield pack_counts(buffered)


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    words = np.empty(0, _COUNTED)
    for batch in batches:
        words = np.concatenate([words, flatten_bytes(batch["words"])[0].view(_COUNTED)])
        words = _sum_word_counts(words["key"], words["unit"], words["count"].copy())
    yield pa.record_batch({name: words[name].copy() for name in _COUNTED.names})


def _count_words(texts: DataFrame, classes: int) -> DataFrame:
    """Return each word's `key`, the `unit` of its class and its `count`."""
    count_partition = partial(
        _count_words_by_shard,
        classes=classes,
        shards=get_parallelism(texts.sparkSession),
    )
    partial_counts = distribute_shards_round_robin(
        map_batches(texts, count_partition, "shard int, words binary")
    )
    return map_batches(
        partial_counts, _merge_partial_counts, "key long, unit int, count long"
    )


def _select_frequent_words(counts: DataFrame, settings: ModelSettings) -> pd.DataFrame:
    """Return the words that are units, then others up to the broadcast limit, by descending count.

    The cutoff comes from a histogram of the counts, which has at most sqrt(2n) rows for n tokens.
    """
    words_per_count = counts.groupBy("count").agg(F.count("*").alias("words")).collect()
    cumulative_words, cutoff = 0, 0
    for count, n_words in sorted(words_per_count, reverse=True):
        if (cumulative_words := cumulative_words + n_words) > settings.broadcast_words:
            cutoff = min(count, settings.min_count - 1)
            break
    top_words = counts.orderBy(desc("count"), "key").limit(settings.own_words)
    frequent = (
        top_words.unionByName(counts.where(col("count") > cutoff)).toArrow().to_pandas()
    )
    return frequent.drop_duplicates("key").sort_values(
        ["count", "key"], ascending=[False, True]
    )


def _build_vocabulary(
    counts: DataFrame, ends: int, settings: ModelSettings
) -> Vocabulary:
    class_stats = counts.groupBy("unit").agg(F.sum("count"), F.count("*")).collect()
    class_units, n_tokens, n_distinct = np.array(class_stats, np.int64).reshape(-1, 3).T
    masses = np.ones(1 + settings.classes, np.int64)
    masses[END_UNIT] += ends
    masses[class_units] += n_tokens + n_distinct

    frequent = _select_frequent_words(counts, settings)
    unit_words = frequent.head(
        max(settings.own_words, (frequent["count"] >= settings.min_count).sum())
    )
    heads = np.arange(len(masses) + min(settings.own_words, len(unit_words)))
    word_masses = unit_words["count"].to_numpy() + 1
    np.subtract.at(masses, unit_words["unit"].to_numpy(), word_masses)
    return Vocabulary(
        ends=ends,
        tokens=int(n_tokens.sum()) + ends,
        distinct=int(n_distinct.sum()) + (ends > 0),
        keys=frequent["key"].to_numpy(),
        counts=frequent["count"].to_numpy(),
        masses=np.concatenate([masses, word_masses]),
        heads=np.append(
            heads, unit_words["unit"].to_numpy()[settings.own_words :]
        ).astype(_HEAD),
    )


def _encode_texts(texts: DataFrame, vocabulary: Vocabulary, classes: int) -> DataFrame:
    """Encode each text as `units`, with stats from the broadcast counts and its `rare` word keys.

    `n_known` counts the tokens that were seen in training, and `weight` sums log10(count + 1).
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = shared.value
        weights = np.append(np.log10(vocab.counts + 1), 0)
        for chunk in iter_chunks(batches, "text"):
            words = TokenizedTexts.of(chunk["text"])
            keys = words.hashes().view(np.int64)
            indices = vocab.index.get_indexer(keys)
            units = (1 + classes + indices).astype(_UNIT)
            is_rare = indices < 0
            fallback_positions = np.flatnonzero(is_rare | (units >= len(vocab.masses)))
            units[fallback_positions] = _assign_word_classes(
                words, classes, fallback_positions
            )
            units = np.insert(units, words.offsets[1:], END_UNIT)
            n_rare = sum_lists(is_rare, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "units": to_binary_array(
                        units, lengths_to_offsets(words.per_text + 1)
                    ),
                    "n_tokens": words.per_text + 1,
                    "n_known": words.per_text - n_rare + (vocab.ends > 0),
                    "weight": sum_lists(weights[indices], words.offsets)
                    + math.log10(vocab.ends + 1),
                    "rare": to_list_array(keys[is_rare], lengths_to_offsets(n_rare)),
                }
            )

    schema = "doc_id long, held_out boolean, units binary, n_tokens long, n_known long"
    return map_batches(
        texts, encode_chunks, f"{schema}, weight double, rare array<long>"
    )


def _compute_mean_updates(
    parts: pa.Table, tokens: int, model: LogBilinearModel, squared_grads: np.ndarray
) -> list[tuple]:
    """Return an updated-row mask and the mean steps across shards for each model state table."""
    mean_updates = []
    for state in model.state(squared_grads):
        # Float16 error is far below the noise in a parameter update, but accumulators overflow it.
        dtype = "<f4" if np.may_share_memory(state, squared_grads) else "<f2"
        mean_updates.append((np.zeros(len(state), bool), np.zeros(state.shape, dtype)))

    def accumulate_shard(shard_id: int) -> None:
        sort_keys = [("doc_id", "ascending"), ("start", "ascending")]
        shard_parts = parts.filter(pc.equal(parts["shard"], shard_id)).sort_by(
            sort_keys
        )
        units = flatten_bytes(shard_parts["units"].combine_chunks())[0].view(_UNIT)
        updates = model.steps(
            units, squared_grads, np.random.default_rng([model.training.seed, shard_id])
        )
        for (rows, steps), (is_updated, mean) in zip(updates, mean_updates):
            is_updated[rows], block_size = True, max(1, _BLOCK // mean.shape[1])
            steps *= len(units) / tokens
            for start in range(0, len(rows), block_size):
                add_to_rows(
                    mean,
                    rows[start : start + block_size],
                    steps[start : start + block_size],
                )

    for shard_id in sorted(parts["shard"].unique().to_pylist()):
        accumulate_shard(shard_id)
    return mean_updates


def _train_shard(parts: pa.Table, shared: Broadcast) -> pa.Table:
    """Train a model replica on each `shard` in `parts` and average their updates.

    Returns:
        One row per model state `table` and updated `block`, with its `rows` and their mean `steps`
        over `tokens` tokens. A block is identified by the index of its first row.
    """
    tokens = pc.sum(pc.binary_length(parts["units"])).as_py() // _UNIT.itemsize
    blocks = []
    first_shard = pc.min(parts["shard"]).as_py()
    for table, (is_updated, mean) in enumerate(
        _compute_mean_updates(parts, tokens, *shared.value)
    ):
        for start in range(0, len(mean), block_size := max(1, _BLOCK // mean.shape[1])):
            if len(rows := np.flatnonzero(is_updated[start : start + block_size])):
                block = {
                    "table": [table],
                    "block": [start],
                    "shard": [first_shard],
                    "tokens": [tokens],
                    "rows": _to_single_binary(rows.astype(_ROW_IN_BLOCK)),
                    "steps": _to_single_binary(mean.take(start + rows, axis=0)),
                    "dtype": [mean.dtype.str],
                }
                blocks.append(pa.record_batch(block))
    return pa.Table.from_batches(blocks)


def _train_bundle(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    if parts := list(batches):
        yield from _train_shard(pa.Table.from_batches(parts), shared).to_batches()


def _count_bundles(shards: int) -> int:
    """Return the task count for `shards` parallel shards. Bundle size never exceeds that count."""
    return math.ceil(shards / min(math.isqrt(shards), _SHARDS_PER_BUNDLE))


def _to_single_binary(values: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(values.ravel(), np.array([0, values.size]))


def _decode_updates(
    rows: bytes, steps: bytes, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    row_indices = np.frombuffer(rows, _ROW_IN_BLOCK).astype(np.intp)
    return row_indices, np.frombuffer(steps, dtype).reshape(len(row_indices), -1)


def _average_updates(
    batches: Iterator[pa.RecordBatch], tokens: int
) -> Iterator[pa.RecordBatch]:
    """Average each block's `steps` over all shards' `tokens`. Input must be grouped by block."""
    rows = (row for chunk in iter_chunks(batches, "steps") for row in chunk.to_pylist())
    for (table, block, dtype), updates in groupby(
        rows, itemgetter("table", "block", "dtype")
    ):
        sums, is_updated = None, np.zeros(_BLOCK, bool)
        for update in updates:
            updated_rows, steps = _decode_updates(
                update["rows"], update["steps"], dtype
            )
            if sums is None:
                sums = np.zeros((max(1, _BLOCK // steps.shape[1]), steps.shape[1]))
            add_to_rows(sums, updated_rows, steps * np.float64(update["tokens"]))
            is_updated[updated_rows] = True
        updated_rows = np.flatnonzero(is_updated).astype(_ROW_IN_BLOCK).tobytes()
        mean = (sums[is_updated[: len(sums)]] / tokens).astype(dtype).tobytes()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "table": table,
                    "block": block,
                    "rows": updated_rows,
                    "steps": mean,
                    "dtype": dtype,
                }
            ]
        )


def _train_model(
    encoded: DataFrame, vocabulary: Vocabulary, settings: ModelSettings
) -> LogBilinearModel:
    """Train for one epoch. Each round trains on the next set of shards and merges their updates."""
    shards_per_round = (
        math.ceil(vocabulary.tokens / settings.tokens_per_shard / settings.merges) or 1
    )
    shards = settings.merges * shards_per_round
    part_bytes = _TOKENS_PER_PART * _UNIT.itemsize
    text_bytes = col("n_tokens") * _UNIT.itemsize
    starts = sequence(lit(1), text_bytes.cast("int"), lit(part_bytes))
    parts = encoded.select("*", explode(starts).alias("start")).select(
        assign_shard(xxhash64("doc_id", "start"), shards, per_shard=1),
        "doc_id",
        "start",
        substring("units", col("start"), part_bytes).alias("units"),
        least(text_bytes - col("start") + 1, lit(part_bytes)).alias("bytes"),
    )
    shard_round = floor(col("shard") / shards_per_round)

    heads, masses = split_large_classes(
        vocabulary.heads, vocabulary.masses, settings.class_size
    )
    model = LogBilinearModel.untrained(
        masses / vocabulary.masses.sum(), settings.training, heads
    )
    squared_grads = model.first_squares()
    state = model.state(squared_grads)
    update_fields = "rows binary, steps binary, dtype string"
    for round_id, round_bytes in sorted(
        parts.groupBy(shard_round).agg(F.sum("bytes")).collect()
    ):
        shared = encoded.sparkSession.sparkContext.broadcast((model, squared_grads))
        updates = map_batches(
            parts.where(shard_round == round_id).repartitionById(
                _count_bundles(shards_per_round), "shard"
            ),
            partial(_train_bundle, shared=shared),
            f"table long, block long, shard long, tokens long, {update_fields}",
        )
        # Bundles depend on the data and are summed in order, so the mean is the same on any cluster.
        sorted_updates = repartition_across_cores(
            updates, "table", "block"
        ).sortWithinPartitions("table", "block", "shard")
        average = partial(_average_updates, tokens=round_bytes // _UNIT.itemsize)
        mean_updates = map_batches(
            sorted_updates, average, f"table long, block long, {update_fields}"
        )
        with temporary_stages():
            for table, block, *update in store(
                mean_updates, "mean-steps"
            ).toLocalIterator(True):
                add_to_rows(state[table][block:], *_decode_updates(*update))
        shared.destroy()
    return model


def _score_batches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Replace `units` with the sum of log10(probability / mass) over each text's units."""
    for chunk in iter_chunks(batches, "units", _TOKENS_PER_SCORING * _UNIT.itemsize):
        model, masses = shared.value
        data, offsets = flatten_bytes(chunk["units"])
        units = data.view(_UNIT)
        log_prob_per_mass = model.log10_probabilities(units) - np.log10(
            masses.take(units)
        )
        sums = pa.array(sum_lists(log_prob_per_mass, offsets // _UNIT.itemsize))
        yield chunk.drop_columns("units").append_column("per_share", sums)


@stored_result
def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on documents not matching `held_out`, a predicate on `doc_id`, and score all documents.

    Returns:
        `doc_id`; `held_out`; `n_tokens`; `n_known`, the number of those seen in training;
        `train_tokens`, the total number N of training tokens; `base_score`, the log10 probability
        under an add-one smoothed unigram model, (c + 1) / (N + V + 1) for V distinct tokens;
        `score`, the log10 probability under the trained model; and its per-token `perplexity`.

    A null or empty text is a single end token, and identical texts get the same score. Without
    training texts all units are about equally likely. Null and duplicate ids, extra columns and
    empty tables are handled as in the rest of this package.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_text_bytes(documents).withColumn("held_out", is_held_out)
    train_texts = texts.where(~col("held_out"))
    counts = store(
        _count_words(train_texts.select("text"), settings.classes), "word-counts"
    )
    vocabulary = _build_vocabulary(counts, train_texts.count(), settings)
    encoded = store(_encode_texts(texts, vocabulary, settings.classes), "encoded-texts")
    model = _train_model(encoded.where(~col("held_out")), vocabulary, settings)

    shared = documents.sparkSession.sparkContext.broadcast((model, vocabulary.masses))
    scored = map_batches(
        encoded.drop("rare"),
        partial(_score_batches, shared=shared),
        f"{encoded.drop('rare', 'units').schema.toDDL()}, per_share double",
    )
    rare_word_stats = (
        encoded.select("doc_id", explode("rare").alias("key"))
        .join(counts, "key")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare"),
        )
    )
    weight = col("weight") + coalesce("rare", lit(0.0))
    log_total_mass = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    score = weight + col("per_share")
    return scored.join(rare_word_stats, "doc_id", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (weight - col("n_tokens") * log_total_mass).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
