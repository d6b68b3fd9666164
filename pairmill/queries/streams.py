"""Streaming queries. Each processes all available data in a table and returns the stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmill.operators import naive_bayes
from pairmill.queries import sql
from pairmill.queries.delivery import READ_COLLECTION_FILE_SQL
from pairmill.queries.models import SCORE_NAIVE_BAYES_SQL
from pairmill.queries.pairs import ASSEMBLE_JUDGED_PAIRS_SQL
from pairmill.sources.delivery import COLLECTION, filter_file_lines
from pairmill.sources.models import NAIVE_BAYES, load_classifier, save_model
from pairmill.sources.tables import read_raw_tables, read_stop_words, read_table
from pairmill.streaming import collection, positives, quality, scoring, vocabulary
from pairmill.streaming.arrivals import StreamTarget, stream_table
from pairmill.workspace import new_folder


def stream_collection_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed collection file lines into a passage table, deduplicated by `docid`."""
    target = StreamTarget(new_folder(spark, "collection"))
    lines = filter_file_lines(stream_table(spark, data_dir, "tsv_lines"), COLLECTION)
    collection.merge_collection(lines, target).awaitTermination()
    return collection.read_collection(spark, target)


STREAM_COLLECTION_MERGE_SQL = f"""
SELECT docid, min(passage) AS passage FROM ({READ_COLLECTION_FILE_SQL})
WHERE docid IS NOT NULL GROUP BY docid
"""


def stream_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated positive pairs with their texts as judgements arrive."""
    target = StreamTarget(new_folder(spark, "positive-pairs"))
    queries, _, passages = read_raw_tables(spark, data_dir)
    qrels = stream_table(spark, data_dir, "qrels")
    positives.append_positive_pairs(qrels, queries, passages, target).awaitTermination()
    return positives.read_positive_pairs(spark, target)


STREAM_POSITIVE_PAIRS_SQL = (
    f"SELECT * FROM ({ASSEMBLE_JUDGED_PAIRS_SQL}) WHERE label = 1"
)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute pair counts, null text counts and text length statistics per label."""
    target = StreamTarget(new_folder(spark, "quality"))
    pairs = stream_table(spark, data_dir, "labelled_pairs")
    quality.track_quality(pairs, target).awaitTermination()
    return quality.read_quality(spark, target)


STREAM_QUALITY_COUNTS_SQL = """
SELECT label, count(*) AS pair_count, count(*) - count(query) AS missing_query,
       count(*) - count(passage) AS missing_passage, avg(length(query)) AS query_len_mean,
       avg(length(passage)) AS passage_len_mean, max(length(passage))::INTEGER AS passage_len_max
FROM labelled_pairs GROUP BY label
"""


def stream_term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each term's document frequency and IDF as pairs arrive."""
    target = StreamTarget(new_folder(spark, "vocabulary"))
    pairs = stream_table(spark, data_dir, "labelled_pairs")
    vocabulary.track_vocabulary(
        pairs, read_stop_words(spark, data_dir), target
    ).awaitTermination()
    return vocabulary.read_vocabulary(spark, target)


STREAM_TERM_IDF_SQL = f"""
SELECT term, df, idf, (SELECT count(*) FROM {sql.LABELLED_TEXTS}) AS document_count
FROM {sql.VOCABULARY}
"""


def stream_score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of test examples with a saved naive Bayes model."""
    target = StreamTarget(new_folder(spark, "scores"))
    models_dir = new_folder(spark, "models")
    fitted_model = naive_bayes.fit(read_table(spark, data_dir, "train_features"))
    save_model(fitted_model, f"{models_dir}/{NAIVE_BAYES}")
    loaded_model = load_classifier(models_dir, NAIVE_BAYES)
    examples = stream_table(spark, data_dir, "test_features")
    scoring.score_stream(examples, loaded_model, target).awaitTermination()
    return scoring.read_scores(spark, target)


STREAM_SCORE_EXAMPLES_SQL = (
    f"SELECT * EXCLUDE (probability) FROM ({SCORE_NAIVE_BAYES_SQL})"
)


def stream_daily_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix and accuracy per UTC day, including all late data."""
    target = StreamTarget(new_folder(spark, "daily-confusion"))
    scored = stream_table(spark, data_dir, "scored_pairs")
    scoring.track_daily_confusion(scored, target).awaitTermination()
    return scoring.read_daily_confusion(spark, target)


STREAM_DAILY_CONFUSION_SQL = f"""
SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS score_date, {sql.CONFUSION_CELLS},
       (tp + tn) / count(*) AS accuracy
FROM {sql.CLASSIFIED} WHERE scored_at IS NOT NULL GROUP BY model, score_date
"""
