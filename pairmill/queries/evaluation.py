"""Model evaluation queries over the `scored_pairs` table. Duplicate rows are counted separately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.functions.numbers import margin
from pairmill.operators import diagnostics, metrics, roc
from pairmill.queries import sql
from pairmill.sources.reports import write_report
from pairmill.sources.tables import read_raw_tables, read_table
from pairmill.workspace import new_folder


def _read_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_pairs")


def _confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_scored_pairs(spark, data_dir), ["model"])


_CONFUSION_COUNTS = (
    f"(SELECT model, {sql.CONFUSION_CELLS} FROM {sql.CLASSIFIED} GROUP BY model)"
)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, with one row per true label."""
    return metrics.to_confusion_matrix(_confusion_counts(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT model, 0 AS label, tn AS predicted_0, fp AS predicted_1 FROM {_CONFUSION_COUNTS}
UNION ALL SELECT model, 1, fn, tp FROM {_CONFUSION_COUNTS}
"""


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each model's accuracy and class-weighted F1, precision and recall."""
    metrics_df = metrics.with_weighted_metrics(_confusion_counts(spark, data_dir))
    return write_report(
        metrics_df.drop(*metrics.CONFUSION_CELLS), new_folder(spark, "metrics")
    )


WEIGHTED_METRICS_SQL = f"""
WITH classes AS (
    SELECT model, tp AS hits, tp + fp AS predicted, tp + fn AS actual FROM {_CONFUSION_COUNTS}
    UNION ALL SELECT model, tn, tn + fn, tn + fp FROM {_CONFUSION_COUNTS}
)
SELECT model, sum(actual)::BIGINT AS row_count, sum(hits) / sum(actual) AS accuracy,
       sum(actual * 2 * hits / greatest(predicted + actual, 1)) / sum(actual) AS f1,
       sum(actual * hits / greatest(predicted, 1)) / sum(actual) AS precision_w,
       sum(actual * hits / greatest(actual, 1)) / sum(actual) AS recall_w
FROM classes GROUP BY model
"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 for the positive (relevant) class."""
    metrics_df = metrics.with_binary_metrics(_confusion_counts(spark, data_dir))
    return metrics_df.select(
        "model", "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


BINARY_METRICS_SQL = f"""
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM {_CONFUSION_COUNTS}
"""


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC by class-1 score and by margin (`raw_1 - raw_0`)."""
    return roc.roc_auc_by_score_and_margin(
        _read_scored_pairs(spark, data_dir), ["model"]
    )


def _mean_rank_sql(score: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY model, {score})"
    return f"rank() OVER (PARTITION BY model ORDER BY {score}) + ({tie_count} - 1) / 2"


def _auc_sql(rank_col: str) -> str:
    mann_whitney_u = f"sum({rank_col} * label) - positives * (positives + 1) / 2"
    return f"({mann_whitney_u}) / nullif(positives * negatives, 0)"


ROC_AUC_EXACT_SQL = f"""
SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       {_auc_sql("by_score")} AS roc_auc, {_auc_sql("by_margin")} AS roc_auc_margin
FROM (
    SELECT model, label, {_mean_rank_sql("raw_1")} AS by_score,
           {_mean_rank_sql("raw_1 - raw_0")} AS by_margin
    FROM scored_pairs WHERE label IN (0, 1) AND isfinite(raw_0) AND isfinite(raw_1)
)
GROUP BY model
"""


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC with about 1,000 score bins, which is cheaper at scale."""
    return roc.binned_roc_auc(_read_scored_pairs(spark, data_dir), ["model"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC curve, with one point per distinct class-1 score."""
    return roc.roc_points(_read_scored_pairs(spark, data_dir), ["model"])


ROC_CURVE_SQL = """
SELECT DISTINCT model, raw_1 + 0 AS threshold,
       (sum(label) OVER at_or_above)::BIGINT AS tp, (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
       tp / nullif(sum(label) OVER (PARTITION BY model), 0) AS tpr,
       fp / nullif(sum(1 - label) OVER (PARTITION BY model), 0) AS fpr
FROM scored_pairs WHERE label IN (0, 1) AND isfinite(raw_1)
WINDOW at_or_above AS (PARTITION BY model ORDER BY raw_1 DESC)
"""


def precision_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision and the margin threshold that maximises its F1."""
    scored = _read_scored_pairs(spark, data_dir).withColumn("margin", margin())
    return roc.precision_recall(scored, ["model"], "margin")


PRECISION_RECALL_SUMMARY_SQL = """
SELECT model, avg(tp / predicted) AS average_precision, max(f1) AS best_f1,
       first(margin ORDER BY f1 DESC, margin DESC) AS best_threshold
FROM (
    SELECT model, label, raw_1 - raw_0 + 0 AS margin, sum(label) OVER at_or_above AS tp,
           count(*) OVER at_or_above AS predicted,
           2 * tp / (predicted + sum(label) OVER (PARTITION BY model)) AS f1
    FROM scored_pairs WHERE label IN (0, 1) AND isfinite(raw_1 - raw_0)
    WINDOW at_or_above AS (PARTITION BY model ORDER BY raw_1 - raw_0 DESC)
)
WHERE label = 1 GROUP BY model
"""


def accuracy_by_passage_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean class-1 score per 100-character bin to reveal length bias."""
    passages = read_table(spark, data_dir, "passages")
    return diagnostics.accuracy_by_length(_read_scored_pairs(spark, data_dir), passages)


ACCURACY_BY_PASSAGE_LENGTH_SQL = f"""
SELECT model,
       if(passage IS NULL, -1, least(length(passage) // 100 * 100, 1000))::INTEGER AS length_from,
       count(*) AS row_count, avg((label = prediction)::INTEGER) AS accuracy,
       avg(raw_1) FILTER (isfinite(raw_1)) AS mean_raw_1
FROM {sql.CLASSIFIED} LEFT JOIN {sql.PASSAGE_TEXTS} USING (docid)
GROUP BY model, length_from
"""


def worst_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 50 most confident false positives and false negatives, with texts."""
    queries, _, passages = read_raw_tables(spark, data_dir)
    errors = diagnostics.most_confident_mistakes(
        _read_scored_pairs(spark, data_dir), queries, passages
    )
    return errors.select(
        "model", "label", "place", "qid", "docid", "confidence", "query", "passage"
    )


WORST_MISTAKES_SQL = f"""
SELECT model, label,
       (row_number() OVER (PARTITION BY model, label ORDER BY confidence DESC, qid, docid))::INTEGER
           AS place,
       qid, docid, confidence, query, passage
FROM (
    SELECT model, label, qid, docid, max(abs(raw_1 - raw_0)) AS confidence FROM {sql.CLASSIFIED}
    WHERE label <> prediction AND isfinite(raw_0) AND isfinite(raw_1) GROUP BY ALL
)
LEFT JOIN {sql.QUERY_TEXTS} USING (qid) LEFT JOIN {sql.PASSAGE_TEXTS} USING (docid)
QUALIFY place <= 50
"""


def compare_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracy pairwise on shared examples using McNemar's chi-square statistic."""
    return diagnostics.error_comparison(_read_scored_pairs(spark, data_dir))


COMPARE_MODEL_ERRORS_SQL = f"""
WITH verdicts AS (
    SELECT model, qid, docid, label = prediction AS hit FROM {sql.CLASSIFIED}
    QUALIFY row_number() OVER (
        PARTITION BY model, qid, docid
        ORDER BY scored_at DESC NULLS LAST, label DESC, prediction DESC
    ) = 1
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared_pairs,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong,
       (only_a_right - only_b_right) / shared_pairs AS accuracy_gap,
       pow(only_a_right - only_b_right, 2) / greatest(only_a_right + only_b_right, 1) AS chi_square
FROM verdicts a JOIN verdicts b USING (qid, docid) WHERE a.model < b.model GROUP BY a.model, b.model
"""


def top_passages_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three passages by margin for each model and query."""
    top_passages = diagnostics.get_top_passages(_read_scored_pairs(spark, data_dir))
    return top_passages.select("model", "qid", "place", "docid", "margin")


TOP_PASSAGES_PER_QUERY_SQL = """
SELECT model, qid,
       (row_number() OVER (PARTITION BY model, qid ORDER BY margin DESC, docid))::INTEGER AS place,
       docid, margin
FROM (
    SELECT model, qid, docid, max(raw_1 - raw_0) AS margin FROM scored_pairs
    WHERE isfinite(raw_0) AND isfinite(raw_1) GROUP BY ALL
)
QUALIFY place <= 3
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MRR@10, recall@10 and nDCG@10, averaged over queries."""
    return diagnostics.compute_ranking_metrics(_read_scored_pairs(spark, data_dir))


RANKING_METRICS_SQL = """
WITH pairs AS (
    SELECT model, qid, docid, max(raw_1 - raw_0) AS margin, max(label) AS label FROM scored_pairs
    WHERE label IN (0, 1) AND isfinite(raw_0) AND isfinite(raw_1) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, qid ORDER BY margin DESC, docid) AS place,
           row_number() OVER (PARTITION BY model, qid ORDER BY label DESC) AS ideal_place
    FROM pairs
), per_query AS (
    SELECT model, max(if(place <= 10, 1 / place, 0)) AS mrr, avg(if(place <= 10, 1, 0)) AS recall,
           sum(if(place <= 10, 1 / log2(place + 1), 0))
               / sum(if(ideal_place <= 10, 1 / log2(ideal_place + 1), 0)) AS ndcg
    FROM ranked WHERE label = 1 GROUP BY model, qid
)
SELECT model, count(*) AS query_count, avg(mrr) AS mrr, avg(recall) AS recall, avg(ndcg) AS ndcg
FROM per_query GROUP BY model
"""
