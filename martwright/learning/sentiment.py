"""Detect negative reviews using naive Bayes over the distinct words in each comment.

The model is a table with one weight per word, so it supports any vocabulary size without feature hashing.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    exp,
    explode,
    explode_outer,
    expr,
    lit,
)

from martwright.functions.dates import moment
from martwright.functions.labels import NEUTRAL_FROM
from martwright.functions.parsing import is_not_blank
from martwright.functions.text import words
from martwright.operators.joins import skew_join
from martwright.runtime.scratch import materialize_and_measure

# Smoothing pseudocount per word, split by each class's share of all words, so rare words get small weights.
PRIOR_WORD_COUNT = 10


def score_comments(reviews: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on commented reviews before `cutoff` and predict `negative_probability` for those on or after it."""
    commented_reviews = reviews.dropna(
        subset=["review_score", "review_creation_date"]
    ).filter(is_not_blank("review_comment_message"))
    tokenized = commented_reviews.select(
        "review_id",
        (col("review_score") < NEUTRAL_FROM).alias("is_negative"),
        (col("review_creation_date") < moment(cutoff)).alias("training"),
        array_distinct(words("review_comment_message")).alias("words"),
    )
    tokenized, stats = materialize_and_measure(
        tokenized,
        negatives=expr("count_if(training AND is_negative)"),
        others=expr("count_if(training AND NOT is_negative)"),
        negative_words=expr(
            "coalesce(sum(IF(training AND is_negative, size(words), 0)), 0)"
        ),
        all_words=expr("coalesce(sum(IF(training, size(words), 0)), 0)"),
    )
    weights = _compute_word_weights(
        tokenized.filter("training"),
        (stats["negative_words"] + 1) / (stats["all_words"] + 2),
    )
    has_training_data = stats["negatives"] + stats["others"] > 0
    prior_log_odds = (
        math.log((stats["negatives"] + 1) / (stats["others"] + 1))
        if has_training_data
        else None
    )
    log_odds = expr("double(coalesce(sum(weight), 0))") + lit(prior_log_odds)

    review_words = tokenized.filter("NOT training").select(
        "review_id", "is_negative", explode_outer("words").alias("word")
    )
    return (
        skew_join(review_words, weights, "word")
        .groupBy("review_id", "is_negative")
        .agg((1 / (1 + exp(-log_odds))).alias("negative_probability"))
    )


def _compute_word_weights(training: DataFrame, negative_share: float) -> DataFrame:
    """Compute each word's log-likelihood ratio, cast to decimal so that sums do not depend on row order."""
    negative_frequency = (
        f"count_if(is_negative) / {negative_share}D + {PRIOR_WORD_COUNT}"
    )
    other_frequency = (
        f"count_if(NOT is_negative) / {1 - negative_share}D + {PRIOR_WORD_COUNT}"
    )
    return (
        training.select("is_negative", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            expr(
                f"CAST(ln({negative_frequency}) - ln({other_frequency}) AS DECIMAL(8, 5)) AS weight"
            )
        )
    )
