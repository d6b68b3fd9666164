"""Queries for building the pair dataset, both end to end and as individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pairmill.operators import negatives, pairs
from pairmill.operators.dataset import PairSettings, build_pairs
from pairmill.operators.joins import sample_for_skew
from pairmill.operators.pairs import PAIR_KEY
from pairmill.plans.ingest import export_sample, ingest
from pairmill.queries import sql
from pairmill.queries.delivery import restore_raw_files
from pairmill.sources.pair_dataset import COLUMNS, write_pairs
from pairmill.sources.tables import read_raw_tables, read_table
from pairmill.workspace import new_folder, stage, temporary_stages

WORKING_SET_QUERIES = 20_000
NEGATIVES_PER_QUERY = 3


def _judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    queries, qrels, _ = read_raw_tables(spark, data_dir)
    return pairs.filter_known_keys(
        pairs.judged_pairs(qrels), queries, "qid", sample_for_skew(qrels)
    )


def _ingest(spark: SparkSession, data_dir: str, settings: PairSettings) -> DataFrame:
    out_dir = new_folder(spark, "ingest")
    with temporary_stages():
        raw_dir = restore_raw_files(spark, data_dir)
        return ingest(
            spark, raw_dir, f"{out_dir}/pairs", f"{out_dir}/sample", settings
        ).pairs


def ingest_pair_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw files into a dataset of positives and one sampled negative per query."""
    return _ingest(spark, data_dir, PairSettings())


def ingest_first_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with three negatives per query, adding the rank (`place`) used by query limits."""
    settings = PairSettings(
        negatives_per_query=NEGATIVES_PER_QUERY, number_queries=True
    )
    return _ingest(spark, data_dir, settings)


def build_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write pairs with both texts present, sampling negatives from all judged passages."""
    settings = PairSettings(pool_fraction=1, avoid_positives=True, require_texts=True)
    dataset_dir = new_folder(spark, "complete-pairs")
    with temporary_stages():
        return write_pairs(
            build_pairs(*read_raw_tables(spark, data_dir), settings), dataset_dir
        )


def clean_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate queries by `qid`, recording the input row count per key in `source_rows`."""
    queries = read_table(spark, data_dir, "search_queries")
    return pairs.deduplicate_texts(
        queries, "qid", "query", count("*").alias("source_rows")
    )


CLEAN_QUERIES_SQL = """
SELECT qid, min(query) AS query, count(*) AS source_rows
FROM search_queries WHERE qid IS NOT NULL GROUP BY qid
"""


def first_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20,000 queries by `qid`, as selected by a run with that query limit."""
    queries = read_table(spark, data_dir, "search_queries")
    subset = pairs.filter_first_queries(queries, WORKING_SET_QUERIES)
    return pairs.deduplicate_texts(
        subset, "qid", "query", F.min("place").cast("int").alias("place")
    )


FIRST_QUERIES_SQL = f"""
SELECT qid, query, (row_number() OVER (ORDER BY qid))::INTEGER AS place
FROM {sql.QUERY_TEXTS} QUALIFY place <= {WORKING_SET_QUERIES}
"""


def judgements_of_known_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter judgements to those whose query exists, preserving duplicates."""
    queries, qrels, _ = read_raw_tables(spark, data_dir)
    return pairs.filter_known_keys(qrels, queries, "qid")


JUDGEMENTS_OF_KNOWN_QUERIES_SQL = f"SELECT * FROM {sql.KNOWN_JUDGEMENTS}"


def positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs for known queries that were judged relevant at least once."""
    queries, qrels, _ = read_raw_tables(spark, data_dir)
    relevant = pairs.filter_known_keys(
        pairs.relevant_pairs(qrels), queries, "qid", sample_for_skew(qrels)
    )
    return relevant.withColumn("label", lit(1))


POSITIVE_PAIRS_SQL = f"""
SELECT DISTINCT qid, docid, 1 AS label FROM {sql.KNOWN_JUDGEMENTS}
WHERE docid IS NOT NULL AND relevance > 0
"""


def never_relevant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return judged pairs for known queries with no positive judgement, for use as negatives."""
    judged = _judged_pairs(spark, data_dir)
    return judged.filter(col("label") == 0).select(*PAIR_KEY, "label", "judgements")


NEVER_RELEVANT_PAIRS_SQL = f"""
SELECT qid, docid, 0 AS label, count(*) AS judgements
FROM {sql.KNOWN_JUDGEMENTS} ANTI JOIN ({POSITIVE_PAIRS_SQL}) USING (qid, docid)
WHERE docid IS NOT NULL GROUP BY qid, docid
"""


def needed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated passages referenced by judgements of known queries."""
    queries, qrels, passages = read_raw_tables(spark, data_dir)
    passage_keys = stage(pairs.judged_passages(qrels, queries), "needed-passages")
    return pairs.get_texts_for_keys(passage_keys, passages, "docid", "passage")


NEEDED_PASSAGES_SQL = f"""
SELECT * FROM {sql.PASSAGE_TEXTS} WHERE docid IN (SELECT docid FROM {sql.KNOWN_JUDGEMENTS})
"""


def assemble_judged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join graded pairs to their texts, taking labels from judgements instead of sampling."""
    queries, qrels, passages = read_raw_tables(spark, data_dir)
    graded = pairs.judged_pairs(qrels.filter(pairs.all_not_null("relevance")))
    labelled = graded.select(*PAIR_KEY, "label")
    joined = pairs.attach_texts(
        labelled, queries, passages, key_sample=sample_for_skew(qrels)
    )
    return joined.select(*COLUMNS)


ASSEMBLE_JUDGED_PAIRS_SQL = f"""
SELECT qid, docid, query, passage, concat_ws(' [SEP] ', query, passage) AS text, label
FROM (
    SELECT qid, docid, (max(relevance) > 0)::INTEGER AS label
    FROM qrels WHERE relevance IS NOT NULL GROUP BY qid, docid
)
JOIN {sql.QUERY_TEXTS} USING (qid) JOIN {sql.PASSAGE_TEXTS} USING (docid)
"""


def sample_negative_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all judged passages for known queries, flagging the 0.1% sample with `in_pool`."""
    queries, qrels, _ = read_raw_tables(spark, data_dir)
    return pairs.judged_passages(qrels, queries).withColumn(
        "in_pool", negatives.in_pool()
    )


def draw_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one candidate from the negative pool for each query that has a positive.

    `kept` is false when the candidate is itself a positive pair.
    """
    judged = stage(
        _judged_pairs(spark, data_dir).select(*PAIR_KEY, "label"), "judged-pairs"
    )
    return negatives.sample_candidates(
        judged.filter("label = 1"), negatives.build_pool(judged)
    )


def draw_several_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three negatives for each query that has a positive.

    Candidates come from all judged passages, excluding the query's own positives.
    """
    judged = stage(
        _judged_pairs(spark, data_dir).select(*PAIR_KEY, "label"), "judged-pairs"
    )
    pool = negatives.build_pool(judged, fraction=1)
    return negatives.sample_excluding_positives(
        judged.filter("label = 1"), pool, NEGATIVES_PER_QUERY
    )


def store_pairs_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair dataset partitioned by label and read it back."""
    return write_pairs(
        read_table(spark, data_dir, "labelled_pairs"), new_folder(spark, "pairs")
    )


STORE_PAIRS_BY_LABEL_SQL = (
    "SELECT qid, docid, query, passage, text, label FROM labelled_pairs"
)


def export_pair_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deterministic sample of 50,000 pairs for experiments."""
    return export_sample(
        read_table(spark, data_dir, "labelled_pairs"), new_folder(spark, "sample")
    )
