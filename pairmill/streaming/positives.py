"""Incrementally build a dataset of positive pairs from a stream of relevance judgements.

Each batch looks up its keys in the existing pairs and the static query and passage tables. All
three lookup tables are clustered by a hash bucket of their key and use small row groups. Filtering
on the batch's buckets lets Parquet skip row groups that contain none of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from pairmill.operators.joins import prefilter_if_large
from pairmill.operators.pairs import (
    PAIR_KEY,
    attach_texts,
    distinct_keys,
    all_not_null,
    is_relevant,
)
from pairmill.sources.tables import SCHEMAS
from pairmill.streaming.arrivals import StreamTarget
from pairmill.streaming.batch_table import BatchTable
from pairmill.workspace import stage, temporary_stages

# Also bounds the number of bucket IDs that each batch collects to the driver.
_BUCKETS = 1 << 14

_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}


def _bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), _BUCKETS).cast("int").alias("bucket")


def _cluster_by_bucket(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "bucket").sortWithinPartitions("bucket")


def _filter_matching_buckets(
    lookup_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    buckets = [
        str(bucket) for (bucket,) in batch_df.select(_bucket(keys)).distinct().collect()
    ]
    return lookup_df.filter(f"bucket IN ({', '.join(buckets) or 'NULL'})").drop(
        "bucket"
    )


def _pairs(target: StreamTarget) -> BatchTable:
    return BatchTable(target.table, SCHEMAS["labelled_pairs"])


def append_positive_pairs(
    qrels: DataFrame, queries: DataFrame, passages: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append each relevant pair once, joined to the static `queries` and `passages` tables.

    The static tables are read once per stream start. Pairs are deduplicated against earlier
    batches' output, so no streaming state is needed regardless of how late a duplicate arrives.
    """
    pair_table = _pairs(target)
    key_schema = "qid string, docid string, bucket int"
    key_table = BatchTable(
        f"{target.folder}/keys", key_schema, _cluster_by_bucket, **_SMALL_ROW_GROUPS
    )

    @cache
    def build_text_lookup(key: str) -> DataFrame:
        texts = {"qid": queries, "docid": passages}[key]
        path = f"{target.folder}/texts/{key}"
        texts = _cluster_by_bucket(
            texts.filter(all_not_null(key)).select("*", _bucket([key]))
        )
        texts.write.options(**_SMALL_ROW_GROUPS).mode("overwrite").parquet(path)
        return texts.sparkSession.read.schema(texts.schema).parquet(path)

    @temporary_stages()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = stage(distinct_keys(batch_df, *PAIR_KEY), "arrived-pairs")
        existing_keys = _filter_matching_buckets(
            key_table.read(batch_df.sparkSession), batch_keys, PAIR_KEY
        )
        new_pairs = batch_keys.join(
            prefilter_if_large(existing_keys, batch_keys, PAIR_KEY),
            list(PAIR_KEY),
            "left_anti",
        )
        new_pairs = stage(new_pairs.withColumn("label", lit(1)), "new-pairs")
        texts = (
            _filter_matching_buckets(build_text_lookup(key), new_pairs, [key])
            for key in PAIR_KEY
        )
        # Commit pairs before keys, so a replay recovers from a failure between the two writes.
        pair_table.append(attach_texts(new_pairs, *texts), batch_id)
        new_keys = pair_table.read_batch(batch_df.sparkSession, batch_id).select(
            *PAIR_KEY, _bucket(PAIR_KEY)
        )
        key_table.append(_cluster_by_bucket(new_keys), batch_id)

    relevant_keys = qrels.filter(is_relevant()).select(*PAIR_KEY)
    return target.start(relevant_keys.writeStream.foreachBatch(write_batch))


def read_positive_pairs(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Read all committed pairs. The batch jobs can read the table like any other pair dataset."""
    return _pairs(target).read(spark)
