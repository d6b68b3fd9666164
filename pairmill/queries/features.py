"""Queries for hashed TF-IDF vectors and the feature model that produces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit

from pairmill.functions.vectors import unpack_vector, with_nonzero_weights
from pairmill.operators import tfidf
from pairmill.operators.pairs import PAIR_KEY, is_labelled_text
from pairmill.operators.sampling import with_split
from pairmill.operators.terms import hash_collisions
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans.features import build_features
from pairmill.plans.scoring import vectorize_collection
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.models import save_model
from pairmill.sources.tables import read_stop_words, read_table, table_path
from pairmill.workspace import new_folder, stage

VECTOR_SIZES = (1 << 14, 1 << 16, 1 << 18, 1 << 20)


def feature_settings(spark: SparkSession, data_dir: str) -> FeatureSettings:
    """Return the default feature settings with the stop words from `data_dir`."""
    return FeatureSettings(stop_words=read_stop_words(spark, data_dir))


def _read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = read_table(spark, data_dir, "labelled_pairs")
    return pairs.filter(is_labelled_text()).select(*PAIR_KEY, "label", "text")


def build_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the train and test vectors, and return them with their non-zero weights."""
    features = FeatureFolder(new_folder(spark, "features"))
    dataset_path = table_path(data_dir, "labelled_pairs")
    build_features(spark, dataset_path, features, feature_settings(spark, data_dir))
    vectors = features.read_both(spark).select(*PAIR_KEY, "label", "split", "features")
    return with_nonzero_weights(vectors)


def tfidf_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectorize both splits, fitting TF-IDF on the train split only to avoid data leakage."""
    documents = with_split(_read_labelled_texts(spark, data_dir), PAIR_KEY)
    train = documents.filter(col("split") == "train")
    model = tfidf.fit_feature_model(train, feature_settings(spark, data_dir))
    return with_nonzero_weights(tfidf.vectorize(model, documents))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's terms per hash bucket. Requires no vocabulary or shuffle."""
    documents = read_table(spark, data_dir, "labelled_pairs").select(*PAIR_KEY, "text")
    tf_vectors = tfidf.count_buckets(
        tfidf.build_term_counter(feature_settings(spark, data_dir)), documents
    )
    _, indices, counts = unpack_vector(tf_vectors, "counts")
    unpacked = tf_vectors.select(
        *PAIR_KEY, indices.alias("indices"), counts.cast("array<int>").alias("counts")
    )
    return unpacked.withColumn(
        "term_count", aggregate("counts", lit(0), lambda acc, x: acc + x)
    )


def fit_hashed_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature model, and return the IDF weight of each hash bucket."""
    documents = _read_labelled_texts(spark, data_dir).select("text")
    with tfidf.fit_and_vectorize(documents, feature_settings(spark, data_dir)) as (
        model,
        vectors,
    ):
        save_model(model, new_folder(spark, "feature-model"))
        return stage(tfidf.bucket_weights(model, vectors), "bucket-weights")


def apply_saved_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a feature model on labelled pairs, then write and return all passage vectors."""
    documents = _read_labelled_texts(spark, data_dir)
    model_dir = new_folder(spark, "feature-model")
    save_model(
        tfidf.fit_feature_model(documents, feature_settings(spark, data_dir)), model_dir
    )
    passages = read_table(spark, data_dir, "passages")
    vectors = vectorize_collection(
        model_dir, passages, new_folder(spark, "passage-vectors")
    )
    return with_nonzero_weights(vectors)


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions at four vector sizes to help choose the number of features."""
    documents = _read_labelled_texts(spark, data_dir)
    return hash_collisions(documents, read_stop_words(spark, data_dir), VECTOR_SIZES)


def store_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test features as MLlib vectors and read them back."""
    source = FeatureFolder.of_tables(data_dir)
    target = FeatureFolder(new_folder(spark, "features"))
    target.write(source.read_train(spark), source.read_test(spark))
    vectors = target.read_both(spark)
    size, _, _ = unpack_vector(vectors, "features")
    label = col("label").cast("double")
    return with_nonzero_weights(
        vectors.select("split", "example_id", label, size.alias("size"), "features")
    )


STORE_FEATURE_SETS_SQL = """
SELECT split, example_id, label::DOUBLE AS label, features.size AS size,
       list_filter(features.indices, lambda index, i: features.values[i] <> 0) AS indices,
       list_filter(features.values, lambda weight: weight <> 0) AS weights
FROM (SELECT 'train' AS split, * FROM train_features UNION ALL SELECT 'test', * FROM test_features)
"""
