"""Sentiment rules: labels from stars, model-label normalisation, polarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.numbers import round_half_up

POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"

# Raw model labels (upper-cased) that map to a polarity; anything else is neutral.
MODEL_POSITIVE_LABELS = ("POSITIVE", "LABEL_2")
MODEL_NEGATIVE_LABELS = ("NEGATIVE", "LABEL_0")

# Confidence given to a label derived from the star rating.
RATING_CONFIDENCE = {POSITIVE: 0.85, NEUTRAL: 0.70, NEGATIVE: 0.85}
# Label and confidence given to a failed inference batch.
FAILED_LABEL, FAILED_SCORE = NEUTRAL, 0.5


def rating_label(rating: Column) -> Column:
    """4 or more is positive, 3 is neutral, anything else negative."""
    return F.when(rating >= 4, POSITIVE).when(rating == 3, NEUTRAL).otherwise(NEGATIVE)


def rating_score(rating: Column) -> Column:
    """Confidence of the rating-derived label."""
    return (
        F.when(rating >= 4, RATING_CONFIDENCE[POSITIVE])
        .when(rating == 3, RATING_CONFIDENCE[NEUTRAL])
        .otherwise(RATING_CONFIDENCE[NEGATIVE])
        .cast("double")
    )


def model_label(raw_label: Column) -> Column:
    """Map a raw model label to positive/negative/neutral (upper-cased, not trimmed)."""
    up = F.upper(raw_label)
    return (
        F.when(up.isin(*MODEL_POSITIVE_LABELS), POSITIVE)
        .when(up.isin(*MODEL_NEGATIVE_LABELS), NEGATIVE)
        .otherwise(NEUTRAL)
    )


def normalized_model_columns(raw_label: Column, raw_score: Column) -> dict[str, Column]:
    """sentiment_label, sentiment_score and sentiment_method for one model output."""
    failed = raw_label.isNull() | raw_score.isNull()
    return {
        "sentiment_label": F.when(failed, F.lit(FAILED_LABEL)).otherwise(model_label(raw_label)),
        "sentiment_score": F.when(failed, F.lit(FAILED_SCORE)).otherwise(round_half_up(raw_score, 3)),
        "sentiment_method": F.when(failed, F.lit("error")).otherwise(F.lit("model")),
    }


def polarity(label: Column) -> Column:
    """+1 for positive, -1 for negative, 0 for neutral, null or anything else."""
    return F.when(label == POSITIVE, 1.0).when(label == NEGATIVE, -1.0).otherwise(0.0)
