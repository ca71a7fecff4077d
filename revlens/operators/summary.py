"""Aggregate summaries of a review table: shares, distributions, weekly and language
breakdowns, segments, word-cloud terms and store totals. All are hash aggregates
with map-side partial aggregation; windows run only over the aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import week_label
from revlens.functions.language import ENGLISH, language_first_match, language_last_match
from revlens.functions.numbers import pct, round_half_up
from revlens.functions.segments import segment, segment_action
from revlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from revlens.functions.text import cloud_terms
from revlens.operators.common import top_per_group
from revlens.operators.filters import filter_reviews

BY = ("app_id",)


def sentiment_summary(
    reviews: DataFrame, by: Sequence[str] = BY, date_from=None, date_to=None, sources=None
) -> DataFrame:
    """Per group: totals, label counts and shares, mean rating, sources and date range.

    Optional inclusive date range and source set restrict the rows first (the
    predicates reach the scan).
    """
    reviews = filter_reviews(reviews, date_from=date_from, date_to=date_to, sources=sources)
    label = F.col("sentiment_label")
    agg = reviews.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(label == POSITIVE).alias("positive"),
        F.count_if(label == NEUTRAL).alias("neutral"),
        F.count_if(label == NEGATIVE).alias("negative"),
        F.avg(F.col("rating").cast("double")).alias("_avg_rating"),
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(
        *by,
        "total",
        "positive",
        "neutral",
        "negative",
        pct(F.col("positive"), F.col("total")).alias("positive_pct"),
        pct(F.col("neutral"), F.col("total")).alias("neutral_pct"),
        pct(F.col("negative"), F.col("total")).alias("negative_pct"),
        round_half_up(F.col("_avg_rating"), 2).alias("avg_rating"),
        "sources",
        F.size("sources").alias("source_count"),
        "first_date",
        "last_date",
    )


def count_by(reviews: DataFrame, columns: Sequence, by: Sequence[str] = BY, name: str = "reviews") -> DataFrame:
    """Number of rows per group and value combination of ``columns``."""
    return reviews.groupBy(*by, *columns).agg(F.count(F.lit(1)).alias(name))


def sentiment_distribution(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return count_by(reviews, ["sentiment_label"], by)


def rating_distribution(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return count_by(reviews, ["rating"], by)


def source_sentiment(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    return count_by(reviews, ["source", "sentiment_label"], by)


def weekly_breakdown(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per group and Monday-Sunday week: total, mean rating, positive/negative counts and shares."""
    label = F.col("sentiment_label")
    agg = reviews.groupBy(*by, week_label(F.col("date")).alias("week")).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg(F.col("rating").cast("double")).alias("_avg"),
        F.count_if(label == POSITIVE).alias("positive"),
        F.count_if(label == NEGATIVE).alias("negative"),
    )
    return agg.select(
        *by,
        "week",
        "total",
        round_half_up(F.col("_avg"), 2).alias("avg_rating"),
        "positive",
        "negative",
        pct(F.col("positive"), F.col("total")).alias("pos_pct"),
        pct(F.col("negative"), F.col("total")).alias("neg_pct"),
    )


def store_stats(reviews: DataFrame) -> DataFrame:
    """Store totals -- overall, per source, per sentiment label -- in one grouping-sets scan."""
    g = reviews.groupingSets([[], ["source"], ["sentiment_label"]], "source", "sentiment_label").agg(
        F.count(F.lit(1)).alias("reviews"), F.grouping_id().alias("_gid")
    )
    kind = F.when(F.col("_gid") == 3, "total").when(F.col("_gid") == 1, "source").otherwise("sentiment")
    value = F.when(F.col("_gid") == 1, F.col("source")).when(F.col("_gid") == 2, F.col("sentiment_label"))
    return g.select(kind.alias("kind"), value.alias("value"), "reviews")


def term_frequencies(
    reviews: DataFrame, label: str = NEGATIVE, top: int = 100, by: Sequence[str] = BY
) -> DataFrame:
    """The ``top`` most frequent non-stopword words of a label's reviews per group."""
    words = reviews.where(F.col("sentiment_label") == label).select(
        *by, F.explode(cloud_terms(F.col("text"))).alias("word")
    )
    counts = words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_per_group(counts, by, [F.col("occurrences").desc(), F.col("word")], top, "rank")
    return ranked.select(*by, "word", "occurrences", F.col("rank").cast("int"))


def language_distribution(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reviews per first-match language per group; English is always listed."""
    counts = count_by(reviews, [language_first_match(F.col("text")).alias("language")], by)
    english = counts.select(*by).distinct().select(*by, F.lit(ENGLISH).alias("language"), F.lit(0).cast("bigint").alias("reviews"))
    return counts.unionByName(english).groupBy(*by, "language").agg(F.sum("reviews").cast("bigint").alias("reviews"))


def language_sentiment(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Reviews per last-match language and sentiment label per group."""
    return count_by(reviews, [language_last_match(F.col("text")).alias("language"), "sentiment_label"], by)


def with_segment(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("segment", segment(F.col("rating"), F.col("sentiment_label")))


def segment_summary(reviews: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per group and segment: count, share, mean rating and engagement action."""
    agg = with_segment(reviews).groupBy(*by, "segment").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("rating").cast("double")).alias("_avg")
    )
    total = F.sum("reviews").over(Window.partitionBy(*by))
    return agg.select(
        *by,
        "segment",
        "reviews",
        pct(F.col("reviews"), total).alias("pct"),
        round_half_up(F.col("_avg"), 2).alias("avg_rating"),
        segment_action(F.col("segment")).alias("action"),
    )
