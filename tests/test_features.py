"""Tests for hashed TF-IDF vectors against a pure-Python reference implementation."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors, VectorUDT

from pairmill.functions import vectors
from pairmill.operators import tfidf
from pairmill.operators.feature_profile import profile_features
from pairmill.operators.pairs import is_trainable
from pairmill.operators.tfidf import FeatureSettings
from pairmill.plans.features import SplitSettings, build_features
from pairmill.queries import features as queries
from pairmill.queries.terms import vocabulary_size_approx
from pairmill.sources.feature_sets import FeatureFolder
from pairmill.sources.tables import SCHEMAS, read_table, table_path
from tests.support import tables, text_math
from tests.support.results import assert_binomial, create_df, collect_sorted_rows
from tests.support.tables import LABELLED_TEXTS, STOP_WORDS
from tests.support.text_math import Tfidf

FULL_CORPUS_TFIDF = Tfidf(LABELLED_TEXTS.values())


def assert_has_vector(row, expected):
    assert row.indices == list(expected)
    assert row.weights == pytest.approx(list(expected.values()), rel=1e-12)


def test_reference_murmur3_matches_known_value():
    assert text_math.murmur3(b"hello", seed=0) == 0x248BFA47


def test_terms_are_counted_per_bucket(spark, odd_dir):
    expected = []
    for qid, docid, _, _, text, _ in tables.ROWS["labelled_pairs"]:
        if text is not None:
            counts = dict(sorted(text_math.bucket_counts(text).items()))
            expected.append(
                (qid, docid, list(counts), list(counts.values()), sum(counts.values()))
            )
    assert collect_sorted_rows(queries.hashed_term_counts(spark, odd_dir)) == sorted(
        expected
    )


def test_bucket_idf_matches_reference(spark, odd_dir):
    rows = queries.fit_hashed_idf(spark, odd_dir).collect()
    assert {row.bucket: row.df for row in rows} == FULL_CORPUS_TFIDF.df
    assert {row.bucket: row.idf for row in rows} == pytest.approx(FULL_CORPUS_TFIDF.idf)
    assert {row.document_count for row in rows} == {len(LABELLED_TEXTS)}


def test_stored_vectors_use_full_corpus_idf(spark, shuffled_dir):
    rows = queries.build_tfidf_features(spark, shuffled_dir).collect()
    assert sorted((row.qid, row.docid) for row in rows) == sorted(LABELLED_TEXTS)
    assert_binomial(sum(row.split == "train" for row in rows), len(rows), 0.8)
    for row in rows:
        assert_has_vector(
            row, FULL_CORPUS_TFIDF.vector(LABELLED_TEXTS[row.qid, row.docid])
        )


def test_idf_fitted_on_train_applies_to_both_splits(spark, odd_dir):
    rows = queries.tfidf_fit_on_train(spark, odd_dir).collect()
    train_tfidf = Tfidf(
        [LABELLED_TEXTS[row.qid, row.docid] for row in rows if row.split == "train"]
    )
    assert len(rows) == len(LABELLED_TEXTS)
    for row in rows:
        assert_has_vector(row, train_tfidf.vector(LABELLED_TEXTS[row.qid, row.docid]))


def test_saved_model_vectorizes_passages_without_refitting(spark, odd_dir):
    texts = text_math.get_min_text_by_key(
        [row for row in tables.ROWS["passages"] if row[1] is not None]
    )
    rows = queries.apply_saved_tfidf(spark, odd_dir).collect()
    assert sorted(row.docid for row in rows) == sorted(texts)
    for row in rows:
        assert_has_vector(row, FULL_CORPUS_TFIDF.vector(texts[row.docid]))


def test_rerun_with_new_settings_overwrites_splits_and_model(spark, odd_dir, tmp_path):
    dataset_path = table_path(odd_dir, "labelled_pairs")
    folder = FeatureFolder(str(tmp_path))
    build_features(spark, dataset_path, folder, FeatureSettings(num_features=16))
    settings = FeatureSettings(STOP_WORDS, num_features=64, min_doc_freq=40)
    split_settings = SplitSettings(
        train_ratio=0.5, by_query=True, fit_on_train=True, seed=3
    )
    counts = build_features(spark, dataset_path, folder, settings, split_settings)

    train, test = (
        vectors.with_nonzero_weights(split_df).collect()
        for split_df in (folder.read_train(spark), folder.read_test(spark))
    )
    assert (counts.train_rows, counts.test_rows) == (len(train), len(test))
    assert len(train) + len(test) == len(LABELLED_TEXTS)
    assert {row.qid for row in train}.isdisjoint(row.qid for row in test)
    train_tfidf = Tfidf(
        [LABELLED_TEXTS[row.qid, row.docid] for row in train], 64, min_doc_freq=40
    )
    for row in test:
        assert_has_vector(row, train_tfidf.vector(LABELLED_TEXTS[row.qid, row.docid]))
    assert PipelineModel.load(folder.model_path).stages[-1].numDocs == len(train)


@pytest.mark.parametrize(
    ("settings", "terms"),
    [
        (FeatureSettings(), ["ber", "isn"]),
        (FeatureSettings(("ÜBER",), unicode_words=True), ["the", "isn", "t"]),
    ],
)
def test_settings_control_tokenization_and_stop_words(spark, settings, terms):
    documents = create_df(spark, [("The Über isn't",)], "text string")
    assert (
        tfidf.build_term_counter(settings).transform(documents).first().terms == terms
    )


def test_model_feature_usage_matches_data_profile(spark, odd_dir):
    documents = read_table(spark, odd_dir, "labelled_pairs").filter(is_trainable())
    with tfidf.fit_and_vectorize(documents, FeatureSettings(min_doc_freq=1)) as (
        model,
        examples,
    ):
        usage = tfidf.feature_usage(model)
        profile = profile_features(examples)
    assert (usage.width, usage.entries) == (profile.width, profile.entries)
    assert usage.varying.tolist() == profile.varying.tolist()


def test_hash_collisions_are_reported_per_vector_size(spark, sample_dir):
    pairs = read_table(spark, sample_dir, "labelled_pairs").dropna(
        subset=["text", "label"]
    )
    stop_words = [
        word for (word,) in read_table(spark, sample_dir, "stop_words").collect()
    ]
    terms = {
        term
        for row in pairs.collect()
        for term in text_math.terms(row.text, stop_words)
    }
    expected = []
    for size in queries.VECTOR_SIZES:
        bucket_sizes = Counter(
            text_math.murmur3(term.encode()) % size for term in terms
        ).values()
        expected.append(
            (
                size,
                len(terms),
                len(bucket_sizes),
                sum(n for n in bucket_sizes if n > 1),
                max(bucket_sizes),
            )
        )
    assert (
        collect_sorted_rows(queries.hash_collision_report(spark, sample_dir))
        == expected
    )


def test_approx_vocabulary_size_is_close_to_exact(spark, odd_dir):
    query_terms, passage_terms = (
        [term for _, text in tables.ROWS[table] for term in text_math.terms(text or "")]
        for table in ("search_queries", "passages")
    )
    sources = {
        "both": query_terms + passage_terms,
        "passages": passage_terms,
        "queries": query_terms,
    }
    assert collect_sorted_rows(vocabulary_size_approx(spark, odd_dir)) == [
        (name, len(terms), pytest.approx(len(set(terms)), abs=2))
        for name, terms in sources.items()
    ]


def test_reports_return_zero_counts_for_empty_input(spark, empty_dir):
    collisions = collect_sorted_rows(queries.hash_collision_report(spark, empty_dir))
    assert collisions == [(size, 0, 0, 0, 0) for size in queries.VECTOR_SIZES]
    assert [
        row[1:] for row in collect_sorted_rows(vocabulary_size_approx(spark, empty_dir))
    ] == [(0, 0)] * 3


@pytest.mark.parametrize(
    "query",
    [queries.fit_hashed_idf, queries.build_tfidf_features, queries.tfidf_fit_on_train],
)
def test_empty_input_produces_no_weights(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_struct_vectors_convert_to_mllib_vectors_losslessly(spark, odd_dir):
    converted = vectors.with_ml_vectors(read_table(spark, odd_dir, "test_features"))
    assert converted.schema["features"].dataType == VectorUDT()
    assert dict(converted.drop("label").collect()) == {
        example_id: Vectors.sparse(*vector.values())
        for example_id, vector, _ in tables.ROWS["test_features"]
    }


@pytest.mark.parametrize("kept", [[1, 63, 64, 127, 199], list(range(30, 170))])
def test_selected_features_are_reindexed(spark, kept):
    entries = [
        {index: index + 1 for index in range(200)},
        {},
        {0: 1},
        {63: 0, 64: 2, 199: 3},
    ]
    rows = [
        tables.make_example(n, values, 0, size=200) for n, values in enumerate(entries)
    ]
    examples = create_df(spark, rows, SCHEMAS["train_features"])
    selected = vectors.select_features(examples, np.array(kept), 200)
    converted = vectors.with_ml_vectors(selected).orderBy("example_id")
    dense = [row.features.toArray().tolist() for row in converted.collect()]
    assert dense == [[values.get(index, 0) for index in kept] for values in entries]
