"""Benchmarking own apps against competitors from landed Play records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.numbers import clamp, pct, round_half_up
from revlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, rating_label, rating_score
from revlens.operators.prepare import with_clean_text
from revlens.sources.store import first_per_key

COMPETITOR_SOURCE = "Competitor"
MIN_TEXT_LENGTH = 10


def standardize_play_rows(play_reviews: DataFrame) -> DataFrame:
    """Per app: cleaned text longer than 10 characters, first row per exact text by
    (fetched_at, fetch_id, position), rating clamped to 1..5, rating-rule sentiment."""
    cleaned = with_clean_text(play_reviews, MIN_TEXT_LENGTH)
    first = first_per_key(cleaned, ["app_id", "text"], ["fetched_at", "fetch_id", "position"])
    out = first.withColumn("rating", clamp(F.col("rating"), 1, 5).cast("int"))
    return out.withColumn("sentiment_label", rating_label(F.col("rating"))).withColumn(
        "sentiment_score", rating_score(F.col("rating"))
    )


def ingest_competitor_reviews(play_reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Standardised, rating-scored reviews of competitor apps, tagged with name and rival."""
    comp = apps.where(F.col("role") == "competitor").select(
        "app_id", F.col("name").alias("competitor_name"), "rival_of"
    )
    rows = play_reviews.join(comp, "app_id", "inner")
    std = standardize_play_rows(rows)
    return std.select(
        "review_id",
        "app_id",
        "competitor_name",
        "rival_of",
        F.lit(COMPETITOR_SOURCE).alias("source"),
        "date",
        "rating",
        "text",
        "sentiment_label",
        "sentiment_score",
    )


def competitor_metrics(rows: DataFrame, apps: DataFrame) -> DataFrame:
    """Per app with rows: total, mean rating and the three sentiment shares."""
    label = F.col("sentiment_label")
    agg = rows.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(F.col("rating").cast("double")).alias("_avg"),
        F.count_if(label == POSITIVE).alias("_pos"),
        F.count_if(label == NEUTRAL).alias("_neu"),
        F.count_if(label == NEGATIVE).alias("_neg"),
    )
    named = agg.join(apps.select("app_id", "name", "role"), "app_id", "left")
    return named.select(
        "app_id",
        "name",
        "role",
        "total",
        round_half_up(F.col("_avg"), 2).alias("avg_rating"),
        pct(F.col("_pos"), F.col("total")).alias("positive_pct"),
        pct(F.col("_neu"), F.col("total")).alias("neutral_pct"),
        pct(F.col("_neg"), F.col("total")).alias("negative_pct"),
    )


def competitor_rating_distribution(rows: DataFrame, apps: DataFrame) -> DataFrame:
    """Star histogram per app (ratings that occur)."""
    counts = rows.groupBy("app_id", "rating").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.join(apps.select("app_id", "name"), "app_id", "left").select("app_id", "name", "rating", "reviews")


def competitor_head_to_head(metrics: DataFrame, apps: DataFrame) -> DataFrame:
    """Each own app against each rival with metrics: rating and positive-share gaps and leader."""
    pairs = apps.where((F.col("role") == "competitor") & F.col("rival_of").isNotNull()).select(
        F.col("rival_of").alias("app_id"), F.col("app_id").alias("competitor_app_id")
    )
    own = metrics.where(F.col("role") == "own").select(
        "app_id", F.col("name").alias("own_name"), F.col("avg_rating").alias("own_rating"),
        F.col("positive_pct").alias("own_pos"),
    )
    comp = metrics.select(
        F.col("app_id").alias("competitor_app_id"), F.col("name").alias("comp_name"),
        F.col("avg_rating").alias("comp_rating"), F.col("positive_pct").alias("comp_pos"),
    )
    j = pairs.join(own, "app_id").join(comp, "competitor_app_id")
    return j.select(
        "app_id",
        "competitor_app_id",
        round_half_up(F.col("own_rating") - F.col("comp_rating"), 2).alias("rating_diff"),
        round_half_up(F.col("own_pos") - F.col("comp_pos"), 1).alias("positive_pct_diff"),
        F.when(F.col("own_rating") > F.col("comp_rating"), F.col("own_name"))
        .when(F.col("own_rating") < F.col("comp_rating"), F.col("comp_name"))
        .otherwise(F.lit("Tie"))
        .alias("leader"),
    )
