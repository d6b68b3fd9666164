"""Test the corpus pipeline end to end, from raw documents to packed sequences."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from pairmill.llm.bpe import get_tokenizer_path
from pairmill.workspace import shared_folder
from tests.llm.brute_force import count_tokens_per_sequence
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support.results import create_df, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(documents_df, labels=()):
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        labels = create_df(spark, labels, "doc_id long, quality int")
        labels.write.parquet(f"{tmp_path}/labels.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_applies_all_stages_and_preserves_clean_documents(spark, run):
    clean = {n: generate_text(n, 200, per_line=100) for n in range(60)}
    # Synthetic low-quality documents for training the classifier.
    low_quality = {
        n: generate_text(n, 200).upper().replace(" ", "!! ") for n in range(60, 90)
    }
    passage = clean[3][100:500]
    duplicates = {
        100: f"{generate_text(100, 100, 100)}\n{clean[1].splitlines()[0]}?\n{generate_text(200, 100, 100)}",
        101: "\n".join(
            replace_random_words(line, 1, 1) for line in clean[2].splitlines()
        ),
        102: f"{generate_text(102, 70, 70)}x{passage}x\n{generate_text(202, 70, 70)}",
    }
    labels = [*((n, 1) for n in clean), *((n, 0) for n in range(60, 85))]
    existing_markers = set(Path(shared_folder(spark)).glob("pairmill/*/_SUCCESS"))
    pieces_df = run(
        create_documents_df(spark, {**clean, **low_quality, **duplicates}), labels
    )

    reference = tokenizers.Tokenizer.from_file(get_tokenizer_path())
    expected_texts = {
        **clean,
        100: f"{generate_text(100, 100, 100)}\n{generate_text(200, 100, 100)}",
        102: duplicates[102].replace(passage, ""),
    }
    expected_ids = {
        doc_id: np.array([*reference.encode(text).ids, 1], "<u4")
        for doc_id, text in expected_texts.items()
    }
    actual = collect_sorted_rows(pieces_df, "doc_id", "ids", "ids_crc32")
    assert actual == [
        (doc_id, ids.tobytes(), zlib.crc32(ids)) for doc_id, ids in expected_ids.items()
    ]
    assert max(count_tokens_per_sequence(pieces_df.collect())) <= 4_096
    assert (
        len(
            set(Path(shared_folder(spark)).glob("pairmill/*/_SUCCESS"))
            - existing_markers
        )
        == 1
    )


def test_handles_dirty_input(run, messy):
    lengths = dict(collect_sorted_rows(run(messy).groupBy("doc_id").sum("length")))
    assert lengths.keys() == EDGE_CASE_TEXTS.keys() - {3, 7}
    assert [lengths[doc_id] for doc_id in (-1, 0, 1, 8)] == [1, 1, 1, 2]


def test_handles_empty_input(run, no_documents):
    assert collect_sorted_rows(run(no_documents)) == []
