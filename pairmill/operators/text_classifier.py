"""Text classification pipeline combining a feature model and a logistic regression."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl, when

from pairmill.functions.numbers import sigmoid
from pairmill.functions.text import SEPARATOR
from pairmill.operators.classifiers import score
from pairmill.operators.joins import lookup_join, sample_for_skew
from pairmill.operators.linear_models import REG_PARAM, TrainingSet, logistic_regression
from pairmill.operators.pairs import all_not_null, get_texts_for_keys, with_example_id
from pairmill.operators.tfidf import (
    FeatureSettings,
    feature_usage,
    fit_and_vectorize,
    vectorize,
)
from pairmill.workspace import stage, temporary_stages

MAX_ITER = 20


@temporary_stages()
def fit_text_classifier(
    pairs: DataFrame,
    settings: FeatureSettings,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
    tasks: int | None = None,
) -> PipelineModel:
    """Fit the feature model and classifier. Every pair must have a text and a label of 0 or 1.

    `tasks` sets the number of tasks for the classifier fit; by default it is chosen from the data.
    """
    documents = with_example_id(pairs).select("example_id", "label", "text")
    with fit_and_vectorize(documents, settings) as (feature_model, examples):
        train = TrainingSet.prepare(examples, feature_usage(feature_model), tasks=tasks)
    classifier = train.fit(logistic_regression(reg_param, max_iter=max_iter))
    return PipelineModel([*feature_model.stages, classifier])


def score_texts(model: PipelineModel, documents: DataFrame) -> DataFrame:
    """Replace `text` with `raw_0`, `raw_1` (the log-odds of relevance) and `prediction`."""
    *feature_stages, classifier = model.stages
    return score(classifier, vectorize(PipelineModel(feature_stages), documents)).drop(
        "features"
    )


def _with_log_odds_contribution(
    model: PipelineModel, df: DataFrame, text: Column, output_col: str
) -> DataFrame:
    """Add the log-odds contribution of `text` as `output_col`, or null if `text` is null."""
    documents = df.withColumns(
        {"present": text.isNotNull(), "text": coalesce(text, lit(""))}
    )
    # A model trained on a single class has an infinite intercept, and its terms contribute 0.
    term_log_odds = nanvl(col("raw_1") - model.stages[-1].intercept, lit(0.0))
    contribution = when(col("present"), term_log_odds)
    return score_texts(model, documents).select(
        *df.columns, contribution.alias(output_col)
    )


def score_pairs(
    model: PipelineModel, pairs: DataFrame, queries: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return `probability` and `prediction` for the pairs whose query and passage exist.

    The log-odds are a sum over term occurrences, and no term spans the separator. Each referenced
    query and passage is therefore scored once, and each pair sums the query, passage and separator
    contributions. This is equivalent to scoring the concatenated text, but avoids building it or
    tokenizing the same passage for each of its pairs.
    """
    spark = pairs.sparkSession
    scored = pairs
    for texts, key, text_col in (
        (queries, "qid", "query"),
        (passages, "docid", "passage"),
    ):
        referenced_texts = get_texts_for_keys(pairs, texts, key, text_col)
        contributions = _with_log_odds_contribution(
            model, referenced_texts, col(text_col), f"of_{text_col}"
        ).drop(text_col)
        scored = lookup_join(
            scored,
            stage(contributions, "evidence"),
            key,
            key_sample=sample_for_skew(pairs),
        )

    separator_log_odds = _with_log_odds_contribution(
        model, spark.range(1), lit(SEPARATOR), "value"
    ).first()["value"]
    log_odds = (
        model.stages[-1].intercept
        + coalesce("of_query", lit(0.0))
        + coalesce("of_passage", lit(0.0))
        + when(all_not_null("of_query", "of_passage"), separator_log_odds).otherwise(
            0.0
        )
    )
    return scored.select(
        *pairs.columns,
        sigmoid(log_odds).alias("probability"),
        (log_odds > 0).cast("int").alias("prediction"),
    )
