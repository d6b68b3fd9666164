"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns. `sf_dir` is a directory containing the Parquet tables
`documents` and `labels`.

Every stage drops rows with a null `doc_id`, deduplicates on `doc_id` by keeping the smallest row,
and treats null text as empty. Text is never truncated, extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from pairmill.llm import (
    line_dedup,
    near_duplicates,
    packing,
    quality_classifier,
    repeated_passages,
)
from pairmill.llm.queries import (
    read_corpus_table,
    build_token_pieces,
    read_training_labels,
)
from pairmill.llm.tasks import stored_result
from pairmill.workspace import temporary_stages


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels. With no labels, keep all."""
    return quality_classifier.drop_rejected(docs, read_training_labels(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and drop documents this empties."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Documents with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate 100 or more earlier bytes, and drop documents this empties."""
    return repeated_passages.drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its token ids and position. Empty text is one end token."""
    packed_df = packing.pack_pieces(build_token_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@stored_result
def _through_all_stages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = stored_result(stage)(spark, docs, sf_dir)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir` and return the packed sequence pieces.

    Each stage's output is materialized as Parquet in the session's shared directory and read back
    by the next, so executor loss never recomputes an earlier stage. Only the final table is kept.
    """
    return _through_all_stages(spark, read_corpus_table(spark, sf_dir), sf_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder of the tables `documents` and `labels`"
    )
    parser.add_argument("out_dir", help="new folder for the sequences")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    with temporary_stages():
        packing.build_sequences(
            run(builder.getOrCreate(), args.data_dir)
        ).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
