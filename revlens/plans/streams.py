"""Streaming jobs run over a data folder until everything landed is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens import schemas
from revlens.plans import params
from revlens.session import new_run_dir
from revlens.sources.store import ReviewStore
from revlens.sources.tables import read_table
from revlens.streaming import daily_alerts, ingest


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every landed table into a store seeded with ``stored_reviews``; return the added reviews."""
    run = new_run_dir(spark, "stream_ingest")
    store = ReviewStore(spark, f"{run}/store_appends", base=read_table(spark, data_dir, "stored_reviews"))
    ingest.run_stream_ingest(spark, data_dir, store, read_table(spark, data_dir, "apps"), f"{run}/checkpoints", params.AS_OF)
    out = ingest.arrived_reviews(store)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} {schemas.REVIEW_TYPES[c]}" for c in schemas.ENRICHED_COLUMNS))
    return out


def stream_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review store through the daily table; return the final daily rows."""
    run = new_run_dir(spark, "stream_daily_alerts")
    stream = ingest.landed_stream(spark, data_dir, "stored_reviews")
    daily_alerts.run_daily_alerts(stream, run, f"{run}/checkpoint")
    return daily_alerts.daily_table(spark, run)
