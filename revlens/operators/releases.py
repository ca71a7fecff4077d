"""Health of app releases: how each version is rated and what its negative reviews complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numbers import clamp
from revlens.functions.sentiment import NEGATIVE, rating_label
from revlens.functions.text import clean_text, keywords_simple
from revlens.operators.common import join_by, top_per_group

VERSION = ("app_id", "version")
TOP_ISSUES = 5


def release_health(reviews: DataFrame, top: int = TOP_ISSUES) -> DataFrame:
    """Per app and version: ratings, negative share and top complaints, compared with the version before.

    ``reviews`` holds ``app_id``, ``version``, ``date``, ``rating`` and ``text``. Versions follow each
    other by their earliest review, ties by name; reviews without a version form one row that is
    compared with nothing. A complaint counts once per negative review, ties go by code point.
    """
    rated = reviews.withColumn("rating", clamp(F.col("rating"), 1, 5))
    negative = rating_label(F.col("rating")) == NEGATIVE
    health = rated.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("date").alias("first_date"),
        F.avg("rating").alias("avg_rating"),
        (F.count_if(negative) * 100.0 / F.count(F.lit(1))).alias("negative_pct"),
    )
    by_release = Window.partitionBy("app_id", F.col("version").isNull()).orderBy("first_date", "version")
    compared = health.select(
        "*",
        F.lag("version").over(by_release).alias("previous_version"),
        (F.col("avg_rating") - F.lag("avg_rating").over(by_release)).alias("rating_change"),
        (F.col("negative_pct") - F.lag("negative_pct").over(by_release)).alias("negative_pct_change"),
    )
    words = rated.where(negative).select(
        *VERSION, F.explode(F.array_distinct(keywords_simple(clean_text(F.col("text"))))).alias("word")
    )
    counts = words.groupBy(*VERSION, "word").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_per_group(counts, VERSION, [F.col("n").desc(), F.col("word")], top)
    issues = ranked.groupBy(*VERSION).agg(F.sort_array(F.collect_list(F.struct("position", "word"))).alias("_top"))
    return join_by(compared, issues, VERSION, "left").select(
        *compared.columns, F.coalesce(F.col("_top.word"), F.array().cast("array<string>")).alias("top_issues")
    )
