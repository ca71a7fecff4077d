"""Landed Play Store records to review rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import as_date, utc_date

PLAY_SOURCE = "Google Play"


def latest_records(records: DataFrame, *fields: str) -> DataFrame:
    """The latest record of every ``reviewId``: ``fields`` of it, and ``first_at``, the earliest ``at`` of any version.

    Records without a ``reviewId`` are set aside. The kept record has the latest
    ``at`` (null last), then the latest ``fetched_at``, then the smallest
    ``fetch_id`` and ``position``. Re-fetches and double landings collapse
    before the shuffle, so a hot review or app never lands whole in one task.
    """
    kept = records.where(F.col("reviewId").isNotNull())
    order = F.struct(
        F.col("at").isNotNull().alias("has_at"),
        F.col("at").alias("at"),
        F.col("fetched_at").alias("fetched_at"),
        (-F.col("fetch_id")).alias("neg_fetch_id"),
        (-F.col("position")).alias("neg_position"),
    )
    latest = kept.groupBy("reviewId").agg(
        F.max(F.struct(order.alias("o"), F.struct(*fields).alias("r"))).alias("b"), F.min("at").alias("first_at")
    )
    return latest.select("reviewId", "first_at", "b.r.*")


def ingest_play_reviews(records: DataFrame, as_of, source: str = PLAY_SOURCE, extra: Sequence[str] = ()) -> DataFrame:
    """One review row per distinct ``reviewId`` from its latest record; ``extra`` keeps more of that record's fields."""
    spark = records.sparkSession
    fields = ["app_id", "at", "score", "content", "thumbsUpCount", "fetch_id", "position", "fetched_at"]
    return latest_records(records, *fields, *[c for c in extra if c not in fields]).select(
        F.col("reviewId").alias("review_id"),
        F.col("app_id").alias("app_id"),
        F.lit(source).alias("source"),
        F.coalesce(utc_date(F.col("at"), spark), as_date(as_of)).alias("date"),
        F.coalesce(F.col("score"), F.lit(3)).cast("int").alias("rating"),
        F.coalesce(F.col("content"), F.lit("")).alias("text"),
        F.coalesce(F.col("thumbsUpCount"), F.lit(0)).cast("int").alias("thumbs_up"),
        F.col("fetch_id").alias("fetch_id"),
        F.col("position").alias("position"),
        F.col("fetched_at").alias("fetched_at"),
        *extra,
    )
