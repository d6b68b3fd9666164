"""Near-duplicate detection by a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated, and the rest are routed down random trees.
Each node samples a few MinHash positions and sends every document to one child per position, keyed
by its token there. Two documents share a branch with probability equal to their similarity, and
the branching factor is set so that a pair at the threshold shares one child on average.

Nodes are checked every few levels. A node whose documents are all in one component is resolved.
A small node has few documents outside its largest component; comparing those with all other members
resolves it. In a large node, every document is compared with a single pivot, which connects a big
cluster of near duplicates in linear time, and the node is split further. Such a cluster collides
with the same outside documents in every tree, so its small nodes are merged where that saves
comparisons.

Set sizes and sketches identify the documents that have a candidate match. Only those documents,
never pairs, are shuffled with their texts and verified on their full shingle sets. There are
therefore no false positives, and the number of trees bounds the false negative rate.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pairmill.llm import minhash
from pairmill.llm.components import connected_components
from pairmill.llm.corpus import select_text_bytes, join_annotations, exclude_documents
from pairmill.llm.tasks import (
    distribute_shards_round_robin,
    map_batches,
    map_chunks,
    assign_shard,
    store,
    stored_result,
    total,
)
from pairmill.operators.key_filter import prefilter
from pairmill.sources.tables import create_small_dataframe

_LEVELS_PER_DESCENT = 3

# Upper bound on the average number of shingles a task holds while verifying candidate pairs.
_SHINGLES_PER_SHARD = 2_000_000

_SET = ["n_shingles", "high", "low"]


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of words in a shingle.
        percent: The minimum Jaccard similarity, as a percentage, for two sets to be linked.
        recall: The probability of finding a pair at the threshold whose nodes stay large at every
            level. Recall is much higher for pairs that are more similar or in smaller nodes.
        leaf_size: A node is small if at most this many documents are outside its largest component.
        max_depth: The depth at which every node is compared exhaustively, regardless of size.
        seed: The random seed for the trees.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.99
    leaf_size: int = 250
    max_depth: int = 18
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 0 < self.recall < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "percent must be in 1-100, recall in (0, 1), shingle_words above 0."
            )

    @property
    def picks(self) -> float:
        """The mean number of signature positions sampled per node."""
        return 100 / self.percent

    def _stays_together(self, similarity: float) -> float:
        """Return the probability that a pair with this signature `similarity` survives one tree."""
        p_extra_pick, p_survive = self.picks % 1, 1.0
        for _ in range(self.max_depth):
            p_split = 1 - similarity * p_survive
            p_survive = 1 - p_split ** int(self.picks) * (
                1 - p_extra_pick + p_extra_pick * p_split
            )
        return p_survive

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach the target `recall`.

        All trees sample the same signature, so a pair with few matching tokens is more likely to be
        missed in all of them. The miss probability is therefore averaged over the match count.
        """
        threshold = self.percent / 100
        tokens = minhash.SIGNATURE_LENGTH
        match_counts = range(tokens + 1)
        match_probs = [
            math.comb(tokens, n) * threshold**n * (1 - threshold) ** (tokens - n)
            for n in match_counts
        ]
        miss_probs = [1 - self._stays_together(n / tokens) for n in match_counts]

        def meets_recall(num_trees: int) -> bool:
            miss_rate = sum(
                p_match * p_miss**num_trees
                for p_match, p_miss in zip(match_probs, miss_probs)
            )
            return miss_rate <= 1 - self.recall

        tree_counts = range(1 << 31)
        if not meets_recall(tree_counts[-1]):
            raise ValueError(
                f"{tokens} tokens cannot reach this recall at so low a percent."
            )
        return bisect_left(tree_counts, True, key=meets_recall)


def _expand_to_child_nodes(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Route each `doc_id` from its `node` to descendant nodes according to its `signature`."""
    for _ in range(_LEVELS_PER_DESCENT):
        has_extra_pick = pmod(xxhash64("node"), 1 << 20) < settings.picks % 1 * (
            1 << 20
        )
        picks = sequence(lit(1), int(settings.picks) + has_extra_pick.cast("int"))
        pick_hash = xxhash64("node", "pick")
        token = col("signature")[pmod(pick_hash, minhash.SIGNATURE_LENGTH).cast("int")]
        members = members.select("*", explode(picks).alias("pick")).select(
            xxhash64(pick_hash, token).alias("node"), "doc_id", "signature"
        )
    return members.drop("signature")


@stored_result
def _first_nodes(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Expand the roots and return the members of non-singleton nodes, with each node's `pivot`."""
    trees = explode(sequence(lit(1), lit(settings.trees))).alias("tree")
    roots = sets.select("*", trees).withColumn(
        "node", xxhash64(lit(settings.seed), "tree")
    )
    members = _expand_to_child_nodes(roots, settings)
    shared_nodes = (
        members.groupBy("node")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    # Materialize the nodes before the join so that Spark can split the members of a skewed node.
    return members.join(store(shared_nodes.drop("size"), "shared-nodes"), "node")


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, leaf_size: int, at_max_depth: bool
) -> DataFrame:
    """Return the members of nodes that span multiple components.

    Each row has its `component_id`, the node's `is_small` flag, and a `leads` flag marking members
    to compare with all others in the node. For a small node, `crowd` is the id of its largest
    component if that has more than `leaf_size` members; otherwise it is null.
    """
    labelled_members = members.join(components, "doc_id", "left").select(
        "node", "doc_id", coalesce("component_id", "doc_id").alias("component_id")
    )
    largest_component = F.max(struct("size", "component_id", "pivot"))
    unresolved_nodes = (
        labelled_members.groupBy("node", "component_id")
        .agg(count("*").alias("size"), F.min("doc_id").alias("pivot"))
        .groupBy("node")
        .agg(
            largest_component.alias("largest"),
            (F.sum("size") - F.max("size")).alias("outside"),
        )
        .filter(col("outside") > 0)
    )
    is_small = lit(at_max_depth) | (col("outside") <= leaf_size)
    large_component_id = when(
        is_small & (col("largest.size") > leaf_size), col("largest.component_id")
    )
    is_outside = col("component_id") != col("largest.component_id")
    is_lead = when(is_small, is_outside).otherwise(
        col("doc_id") == col("largest.pivot")
    )
    return labelled_members.join(store(unresolved_nodes, "open-nodes"), "node").select(
        *labelled_members.columns,
        is_small.alias("is_small"),
        is_lead.alias("leads"),
        large_component_id.alias("crowd"),
    )


def _merge_overlapping_nodes(members: DataFrame, leaf_size: int) -> DataFrame:
    """Merge nodes that share a large component (`crowd`) where that reduces comparisons.

    A merged group compares each lead with all its documents, so no candidate pair is lost. To
    balance the load, the leads are hash-partitioned into new nodes of about `leaf_size` leads each.
    """
    mergeable = members.filter(col("crowd").isNotNull())
    if not mergeable.count():
        return members
    documents = mergeable.dropDuplicates(["crowd", "doc_id"])
    num_pairs = (count_if("leads") * count("*")).alias("pairs")
    num_blocks = ceil(count_if("leads") / max(1, leaf_size)).alias("blocks")
    pairs_per_node = mergeable.groupBy("crowd", "node").agg(num_pairs)
    merge_groups = (
        documents.groupBy("crowd")
        .agg(num_pairs, num_blocks)
        .join(
            pairs_per_node.groupBy("crowd").agg(F.sum("pairs").alias("unpooled")),
            "crowd",
        )
        .filter(col("pairs") < col("unpooled"))
    )
    merge_groups = store(merge_groups.select("crowd", "blocks"), "pools")
    in_block = pmod(xxhash64("doc_id"), "blocks") == col("block")
    merged = (
        documents.join(merge_groups, "crowd")
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"node": xxhash64("crowd", "block"), "leads": col("leads") & in_block}
        )
        .select(*members.columns)
        .unionByName(mergeable.join(merge_groups, "crowd", "left_anti"))
    )
    return members.filter(col("crowd").isNull()).unionByName(
        store(merged, "pooled-members")
    )


def _is_candidate_pair(percent: int) -> Column:
    """Build the join condition for `lead`/`other` candidates that pass size and sketch filters."""
    sizes = "lead.n_shingles", "other.n_shingles"
    return (
        (col("lead.node") == col("other.node"))
        & (col("lead.component_id") != col("other.component_id"))
        & (~col("other.leads") | (col("lead.doc_id") < col("other.doc_id")))
        & (100 * least(*sizes) >= percent * greatest(*sizes))
        & minhash.sketches_may_match(col("lead.sketch"), col("other.sketch"), percent)
    )


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """Return the documents with a candidate match in each `shard`, and the `nodes` involved.

    Each build-side document is assigned to one shard. Leads are replicated to their candidates'
    shards as probe rows, flagged by `visits`, which spreads the work of a lead with many candidates.
    """
    leads = members.filter("leads")
    candidates = members.alias("other").join(
        leads.alias("lead"), _is_candidate_pair(percent), "left_semi"
    )
    candidates = store(candidates, "sought-members")
    shard = assign_shard(
        xxhash64("doc_id"), total(candidates, "n_shingles"), _SHINGLES_PER_SHARD
    )
    build_side = candidates.select("*", shard)
    is_candidate_in_shard = _is_candidate_pair(percent) & (
        col("lead.shard") == col("other.shard")
    )
    probe_side = (
        leads.join(build_side.select("node", "shard").distinct(), "node")
        .alias("lead")
        .join(build_side.alias("other"), is_candidate_in_shard, "left_semi")
    )
    return (
        build_side.withColumn("visits", lit(False))
        .unionByName(probe_side.withColumn("visits", lit(True)))
        .groupBy("shard", "visits", "doc_id", "component_id")
        .agg(collect_set("node").alias("nodes"))
    )


def _update_components(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Verify candidate pairs among the sketched `members` and merge the links into `components`."""
    texts = candidates.select("doc_id", "text")
    sharded_candidates = join_annotations(
        _meetings(members, settings.percent), texts, "inner"
    )
    sorted_candidates = distribute_shards_round_robin(
        sharded_candidates
    ).sortWithinPartitions("shard", "visits")
    confirm = partial(
        minhash.confirm_links, width=settings.shingle_words, percent=settings.percent
    )
    links = store(
        map_batches(sorted_candidates, confirm, "doc_id long, other long"),
        "confirmed-links",
    )
    return (
        connected_components(links.union(components)) if links.count() else components
    )


def _join(sets: DataFrame, texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Run the similarity self-join on distinct shingle sets and return the connected components."""
    members = _first_nodes(sets, settings)
    candidate_sets = sets.join(members.select("doc_id").distinct(), "doc_id")
    candidates = store(
        join_annotations(prefilter(texts, members, "doc_id"), candidate_sets, "inner"),
        "suspects",
    )

    def attach_sketches(df: DataFrame) -> DataFrame:
        sketches = candidates.select("doc_id", "n_shingles", "sketch")
        return store(df.join(sketches, "doc_id"), "sketched-members")

    # Compare against each node's pivot first to avoid all-pairs comparisons among near duplicates.
    is_pivot = col("doc_id") == col("pivot")
    pivot_groups = members.select(
        col("pivot").alias("node"),
        "doc_id",
        col("doc_id").alias("component_id"),
        is_pivot.alias("leads"),
    )
    components = create_small_dataframe(
        sets.sparkSession, [], "doc_id long, component_id long"
    )
    components = _update_components(
        attach_sketches(pivot_groups.distinct()), candidates, components, settings
    )

    depth = _LEVELS_PER_DESCENT
    while True:
        leaf_size = settings.leaf_size
        at_max_depth = depth >= settings.max_depth
        members = attach_sketches(
            _find_unresolved_nodes(members, components, leaf_size, at_max_depth)
        )
        components = _update_components(
            _merge_overlapping_nodes(members, leaf_size),
            candidates,
            components,
            settings,
        )
        large_node_members = members.filter(~col("is_small"))
        if not large_node_members.count():
            return components
        members = _expand_to_child_nodes(
            large_node_members.join(candidates.select("doc_id", "signature"), "doc_id"),
            settings,
        )
        depth += _LEVELS_PER_DESCENT


@stored_result
def find_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Group near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each.

    A document's shingles are the distinct sequences of `shingle_words` words in its full text, with
    A-Z lowercased; a shorter text yields one shingle. `component_id` is the smallest id in the
    connected component, and that document is kept. Texts that are null or have no words are never
    linked. Null and duplicate ids, extra columns and empty inputs follow the package conventions.
    """
    texts = select_text_bytes(documents)
    compute_sketches = partial(minhash.sketch_chunk, width=settings.shingle_words)
    sketches = store(
        map_chunks(texts, "text", compute_sketches, minhash.SKETCH_SCHEMA), "sketches"
    )
    non_empty = sketches.filter(col("n_shingles") > 0)
    originals = (
        non_empty.groupBy(*_SET)
        .agg(F.min("doc_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = non_empty.join(store(originals, "originals"), _SET).select(
        "doc_id", "original"
    )
    duplicates = store(duplicates.filter(col("doc_id") != col("original")), "copies")

    sets = non_empty.join(duplicates, "doc_id", "left_anti").drop("high", "low")
    components = _join(sets, texts, settings).withColumnRenamed("doc_id", "original")
    return (
        sketches.join(duplicates, "doc_id", "left")
        .withColumn("original", coalesce("original", "doc_id"))
        .join(components, "original", "left")
        .withColumn("component_id", coalesce("component_id", "original"))
        .select("doc_id", "n_shingles", "component_id")
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the document that `find_groups` keeps from each group, with all its columns."""
    return exclude_documents(
        documents, find_groups(documents, settings).filter(~col("kept"))
    )
