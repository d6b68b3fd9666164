"""Data quality queries for the raw inputs and the pair dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from pairmill.operators import lengths, quality
from pairmill.operators.pairs import PAIR_KEY
from pairmill.plans.quality import export_quality
from pairmill.queries import sql
from pairmill.sources.tables import (
    read_raw_tables,
    read_stop_words,
    read_table,
    table_path,
)
from pairmill.workspace import new_folder

PERCENTS = (5, 25, 50, 75, 99)

# Key columns and value column for each raw table.
_RAW_TABLES = {
    "search_queries": (("qid",), "query"),
    "passages": (("docid",), "passage"),
    "qrels": (PAIR_KEY, "relevance"),
}


def data_quality_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return label counts with dataset-wide null counts and text length statistics."""
    dataset_path = table_path(data_dir, "labelled_pairs")
    return export_quality(spark, dataset_path, new_folder(spark, "quality")).overview()


DATA_QUALITY_EXPORT_SQL = """
SELECT DISTINCT label, count(*) OVER (PARTITION BY label) AS count,
       count(*) OVER () - count(query) OVER () AS missing_query,
       count(*) OVER () - count(passage) OVER () AS missing_passage,
       count(*) OVER () - count(label) OVER () AS missing_label,
       (quantile_disc(length(query), 0.5) OVER ())::INTEGER AS query_len_median,
       (quantile_disc(length(passage), 0.5) OVER ())::INTEGER AS passage_len_median,
       avg(length(query)) OVER () AS query_len_mean,
       avg(length(passage)) OVER () AS passage_len_mean,
       (max(length(passage)) OVER ())::INTEGER AS passage_len_max
FROM labelled_pairs
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's pair count, share of the dataset and distinct query and passage counts."""
    summary = quality.label_summary(read_table(spark, data_dir, "labelled_pairs"))
    return summary.select(
        "label", "pair_count", "share", "query_count", "passage_count"
    )


DATASET_SUMMARY_SQL = """
SELECT label, count(*) AS pair_count, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT qid) AS query_count, count(DISTINCT docid) AS passage_count
FROM labelled_pairs GROUP BY label
"""


def text_length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact query and passage length statistics per label."""
    pairs = read_table(spark, data_dir, "labelled_pairs")
    histogram = lengths.length_histogram(pairs, ["query", "passage"], by=["label"])
    median = col("len_p50").alias("len_median")
    return lengths.length_statistics(histogram, ["label", "field"]).select(
        "label", "field", "missing", "present", median, "len_mean", "len_max"
    )


TEXT_LENGTH_BY_LABEL_SQL = """
SELECT label, field, count(*) - count(len) AS missing, count(len) AS present,
       quantile_disc(len, 0.5) AS len_median, avg(len) AS len_mean, max(len) AS len_max
FROM (
    SELECT label, 'query' AS field, length(query)::INTEGER AS len FROM labelled_pairs
    UNION ALL SELECT label, 'passage', length(passage)::INTEGER FROM labelled_pairs
)
GROUP BY label, field
"""


def length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact length quantiles for the raw queries and passages using a histogram."""
    queries, _, passages = read_raw_tables(spark, data_dir)
    query_quantiles = lengths.length_quantiles(queries, "query", PERCENTS)
    quantiles = query_quantiles.unionByName(
        lengths.length_quantiles(passages, "passage", PERCENTS)
    )
    return quantiles.select("field", "percent", "text_count", "text_length")


LENGTH_QUANTILES_APPROX_SQL = " UNION ALL ".join(
    f"""
    SELECT '{field}' AS field, {percent} AS percent, count({field}) AS text_count,
           quantile_disc(length({field}), {percent / 100})::INTEGER AS text_length
    FROM {table}
    """
    for table, field in (("search_queries", "query"), ("passages", "passage"))
    for percent in PERCENTS
)


def raw_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, null values and duplicate keys in each of the three raw tables."""
    reports = (
        quality.profile_key_quality(
            read_table(spark, data_dir, table), keys, value_col
        ).select(lit(table).alias("table_name"), "*")
        for table, (keys, value_col) in _RAW_TABLES.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _key_quality_sql(table: str, keys: tuple[str, ...], value_col: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE NOT ({keys_not_null})) AS null_key_rows,
           (SELECT count(*) FROM {table} WHERE {value_col} IS NULL) AS null_value_rows,
           count(*) AS distinct_keys, count(*) FILTER (copies > 1) AS repeated_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT count(*) AS copies, count(DISTINCT {value_col}) AS variants
        FROM {table} WHERE {keys_not_null} GROUP BY {", ".join(keys)}
    )
    """


RAW_INPUT_QUALITY_SQL = " UNION ALL ".join(
    _key_quality_sql(table, keys, value_col)
    for table, (keys, value_col) in _RAW_TABLES.items()
)


def judgement_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all judgements by outcome: kept as a positive pair or dropped for a given reason."""
    queries, qrels, passages = read_raw_tables(spark, data_dir)
    return quality.count_judgement_outcomes(qrels, queries, passages)


JUDGEMENT_LOSSES_SQL = f"""
SELECT outcome, count(fate) AS row_count
FROM (
    SELECT unnest(['null_key', 'unknown_query', 'not_relevant', 'unknown_passage', 'positive',
                   'repeated']) AS outcome
)
LEFT JOIN (
    SELECT CASE WHEN qid IS NULL OR docid IS NULL THEN 'null_key'
                WHEN qid NOT IN (SELECT qid FROM {sql.QUERY_TEXTS}) THEN 'unknown_query'
                WHEN coalesce(relevance, 0) <= 0 THEN 'not_relevant'
                WHEN docid NOT IN (SELECT docid FROM {sql.PASSAGE_TEXTS}) THEN 'unknown_passage'
                WHEN row_number() OVER best_first = 1 THEN 'positive'
                ELSE 'repeated'
           END AS fate
    FROM qrels WINDOW best_first AS (PARTITION BY qid, docid ORDER BY relevance DESC NULLS LAST)
) ON fate = outcome
GROUP BY outcome
"""


def negative_passage_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report passage reuse among negatives. A classifier could memorise heavily reused passages."""
    return quality.negative_reuse(read_table(spark, data_dir, "labelled_pairs"))


NEGATIVE_PASSAGE_REUSE_SQL = """
SELECT docid, count(*) FILTER (label = 0) AS negative_pairs,
       count(*) FILTER (label = 1) AS positive_pairs,
       negative_pairs / (SELECT count(*) FROM labelled_pairs WHERE label = 0) AS negative_share
FROM labelled_pairs GROUP BY docid HAVING negative_pairs > 0
"""


def empty_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by label and text state: usable, or the reason the text has no usable terms."""
    pairs = read_table(spark, data_dir, "labelled_pairs")
    states = quality.with_text_state(pairs, read_stop_words(spark, data_dir))
    return states.groupBy("label", "state").agg(count("*").alias("pair_count"))


EMPTY_TEXT_REPORT_SQL = f"""
SELECT label,
       CASE WHEN text IS NULL THEN 'null_text'
            WHEN replace(text, ' ', '') = '' THEN 'empty'
            WHEN len(tokens) = 0 THEN 'no_tokens'
            WHEN len(terms) = 0 THEN 'only_stop_words'
            WHEN list_distinct(terms) = ['sep'] THEN 'only_separator'
            ELSE 'usable'
       END AS state,
       count(*) AS pair_count
FROM {sql.TOKENIZED_PAIRS} GROUP BY label, state
"""
