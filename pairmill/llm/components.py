"""Connected components of a document graph, computed by hooking and pointer jumping.

Every step is an aggregation or a many-to-one join over materialized tables, so Spark can spread a
very large component across partitions, and losing an executor recomputes at most one step.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from pairmill.llm.tasks import store, stored_result


def to_star_edges(links: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    """Reduce one task's `links` to a minimal edge set, from each id to its component's minimum."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    for link in links:
        smaller, larger = sorted(map(find_root, link))
        if smaller != larger:
            parents[larger] = smaller
    endpoints = {"doc_id": list(parents), "other": list(map(find_root, parents))}
    return pa.record_batch(
        {name: pa.array(ids, pa.int64()) for name, ids in endpoints.items()}
    )


@stored_result
def connected_components(links: DataFrame) -> DataFrame:
    """Given (`doc_id`, `other`) edges, return each id's `component_id`: the smallest reachable id.

    The smallest id in each component has no output row.
    """
    endpoint_cols = "doc_id", "other"
    edges = links.filter(col("doc_id") != col("other")).select(
        greatest(*endpoint_cols).alias("doc_id"), least(*endpoint_cols).alias("other")
    )
    while True:
        parents = store(
            edges.groupBy("doc_id").agg(F.min("other").alias("parent")), "parents"
        )
        # A node's smallest neighbour is its parent. Reattach its other neighbours to that parent.
        hooked_edges = (
            edges.join(parents, "doc_id")
            .filter(col("other") != col("parent"))
            .select("other", "parent", lit(True))
        )
        shortcut_edges = parents.join(
            parents.toDF("parent", "above"), "parent", "left"
        ).select("doc_id", coalesce("above", "parent"), col("above").isNotNull())
        edges = store(
            hooked_edges.union(shortcut_edges).toDF("doc_id", "other", "moved"), "edges"
        )
        if not edges.filter("moved").count():
            return parents.withColumnRenamed("parent", "component_id")
        edges = edges.drop("moved").distinct()
