"""How often and how fast support teams answer reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numbers import clamp
from revlens.functions.text import WS
from revlens.operators.common import join_by
from revlens.sources.play import latest_records

BY = ("app_id", "rating")
_HOUR = 3_600_000_000  # microseconds


def exact_median(values: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """The exact median of the non-null ``value`` of each group, without ordering a whole group in one task.

    Values are counted per whole number first; only those that share a whole number with the middle
    are ranked.
    """
    counted = values.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    ).withColumn("_whole", F.floor("_v"))
    group = Window.partitionBy(*by)
    steps = counted.groupBy(*by, "_whole").agg(F.sum("_n").alias("_here")).select(
        *by,
        "_whole",
        (F.sum("_here").over(group.orderBy("_whole")) - F.col("_here")).alias("_before"),
        "_here",
        F.sum("_here").over(group).alias("_all"),
    )
    # Places of the one or two middle values, counted from 1.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = steps.where((F.col("_before") < high) & (F.col("_before") + F.col("_here") >= low)).drop("_here")
    near = join_by(counted, middle, [*by, "_whole"])
    last = F.col("_before") + F.sum("_n").over(Window.partitionBy(*by, "_whole").orderBy("_v"))
    placed = near.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def at(place):
        return F.max(F.when((F.col("_first") <= place) & (F.col("_last") >= place), F.col("_v")))

    return placed.groupBy(*by).agg(((at(low) + at(high)) / 2).alias(name))


def support_replies(records: DataFrame) -> DataFrame:
    """Per app and star rating: reviews, answered reviews and the median hours until the reply.

    Each review counts once, by its latest record. The reply time runs from the first version of the
    review; a reply dated before it, or without a date, has no known time.
    """
    latest = latest_records(records, "app_id", "score", "replyContent", "repliedAt")
    hours = (F.unix_micros("repliedAt") - F.unix_micros("first_at")) / _HOUR
    reviews = latest.select(
        "app_id",
        clamp(F.coalesce("score", F.lit(3)), 1, 5).cast("int").alias("rating"),
        F.coalesce(F.col("replyContent").rlike(f"[^{WS}]"), F.lit(False)).alias("answered"),
        F.when(hours >= 0, hours).alias("hours"),
    )
    report = reviews.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("answered").alias("answered")
    ).withColumn("answered_pct", F.col("answered") / F.col("reviews") * 100)
    return join_by(report, exact_median(reviews.where("answered"), BY, "hours", "median_hours"), BY, "left")
