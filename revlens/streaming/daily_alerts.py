"""Streaming daily sentiment with alerts re-evaluated after every micro-batch.

Reviews stream in; a stateful streaming aggregation keeps per (group, date)
sums and counts, emitted in update mode. Each micro-batch writes the days it
changed to a log of versions, which is folded together now and then, so its
output does not grow with the table. The daily table is read from there, and
the alerts are computed anew. Sums of integers make the result independent of
batch boundaries and arrival order; a late review updates its own day. Writes
are named by epoch and happen once, so a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, polarity
from revlens.operators.trends import DAILY_COLUMNS, rolling_sentiment, sentiment_alerts
from revlens.sources.files import write_once, written_once
from revlens.sources.versions import VersionedTable

BY = ("app_id",)


def daily_sums(reviews: DataFrame, by: Sequence[str] = BY, extra: Sequence[str] = ()) -> DataFrame:
    """Streaming (or batch) per-day sums and counts; ``extra`` adds grouping columns."""
    label = F.col("sentiment_label")
    return reviews.groupBy(*by, "date", *extra).agg(
        F.sum(polarity(label).cast("bigint")).alias("_pol"),
        F.sum(F.col("rating").cast("bigint")).alias("_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.count_if(label == POSITIVE).alias("positive_count"),
        F.count_if(label == NEGATIVE).alias("negative_count"),
        F.count_if(label == NEUTRAL).alias("neutral_count"),
    )


def daily_from_sums(sums: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """The daily table (with rolling mean) from per-day sums."""
    d = sums.select(
        *by,
        "date",
        (F.col("_pol") / F.col("review_count")).alias("avg_sentiment"),
        (F.col("_rating") / F.col("review_count")).alias("avg_rating"),
        "review_count",
        "positive_count",
        "negative_count",
        "neutral_count",
    )
    return rolling_sentiment(d, by).select(*by, *DAILY_COLUMNS)


def _days(spark: SparkSession, out: str) -> VersionedTable:
    return VersionedTable(spark, f"{out}/days", key="day", buckets=1)


def daily_table(spark: SparkSession, out: str, by: Sequence[str] = BY) -> DataFrame | None:
    """The daily table of everything received so far; None before the first batch."""
    sums = _days(spark, out).rows()
    return None if sums is None else daily_from_sums(sums, by)


def current_alerts(spark: SparkSession, out: str) -> DataFrame | None:
    """The alerts after the newest batch; None before the first one."""
    versions = {int(n): folder for n, folder in written_once(spark, f"{out}/alerts", "epoch").items()}
    return spark.read.parquet(versions[max(versions)]) if versions else None


def upsert_writer(out: str, by: Sequence[str] = BY, threshold: float = -0.3, compact_after: int = 20):
    """The ``foreachBatch`` function: write the changed days, then the alerts; every ``compact_after`` batches fold the log."""

    def write(changed: DataFrame, epoch_id: int) -> None:
        spark = changed.sparkSession
        days = _days(spark, out)
        days.write(changed.withColumn("day", F.to_json(F.struct(*by, "date"))), f"{epoch_id:012d}", F.lit(epoch_id))
        if epoch_id % compact_after == compact_after - 1:
            days.compact()
        write_once(sentiment_alerts(daily_table(spark, out, by), threshold, by), f"{out}/alerts/epoch={epoch_id}")

    return write


def start_daily_alerts(
    reviews_stream: DataFrame,
    out: str,
    checkpoint: str,
    by: Sequence[str] = BY,
    watermark_days: int | None = None,
    trigger_interval: str | None = None,
):
    """Start the streaming daily table and alerts; returns the ``StreamingQuery``.

    By default every late review updates its own day, so state holds one row
    per group and day seen. With ``watermark_days``, days older than the latest
    review date minus that many days are finalised and their state dropped;
    reviews arriving later than that are ignored. ``trigger_interval`` (such as
    ``"5 minutes"``) keeps the query running; without it, it processes what
    has landed and stops.
    """
    if watermark_days is None:
        sums = daily_sums(reviews_stream, by)
    else:
        event = reviews_stream.withColumn("_event", F.col("date").cast("timestamp"))
        event = event.withWatermark("_event", f"{watermark_days} days")
        sums = daily_sums(event, by, extra=["_event"]).drop("_event")
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(upsert_writer(out, by))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def run_daily_alerts(reviews_stream: DataFrame, out: str, checkpoint: str, by: Sequence[str] = BY) -> None:
    """Run until everything available is processed, then stop."""
    start_daily_alerts(reviews_stream, out, checkpoint, by).awaitTermination()
