"""Streaming ingestion: newly landed files are standardised, enriched and stored as they arrive.

Each landed table is a file stream over its folder. Every micro-batch is
parsed by its source's ingester, cleaned and enriched, and written to the
store as versions of its reviews. A review that lands again in a later batch,
edited or not, thus ends up in its latest version; one whose latest text is too
short goes away. Since versions carry their own order, it doesn't matter in
which order batches arrive. Reading the arrivals removes repeated texts over
all of them, so the result equals that of one batch run over everything landed.

A retried epoch finds its write finished and adds nothing, and the stream
checkpoint records which files were processed, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.operators import prepare, sentiment
from revlens.schemas import ENRICHED_COLUMNS
from revlens.sources import appstore, csv_files, email, play
from revlens.sources.store import ReviewStore
from revlens.sources.versions import VERSION

# Streams in processing order: (name, landed table).
STREAMS = [("play", "play_records"), ("app_store", "appstore_pages"), ("csv", "csv_uploads"), ("email", "mailboxes")]


def landed_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one landed table: ``<table>*.parquet`` in ``folder``, single files or folders of part files.

    A micro-batch takes all files that have landed, or at most ``files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(schemas.LANDED[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _version(*order: Column | str) -> Column:
    """Versions of one review compare by these numbers; nulls are lowest."""
    values = [F.col(o) if isinstance(o, str) else o for o in order]
    values += [F.lit(0)] * (4 - len(values))
    return F.struct(*[F.coalesce(v.cast("bigint"), F.lit(-(1 << 63))).alias(f"v{i}") for i, v in enumerate(values)]).alias(VERSION)


def _parse(name: str, batch: DataFrame, apps: DataFrame, as_of) -> DataFrame:
    """Review rows of a micro-batch with their place among all landed rows and their version, as the ingesters rank versions."""
    back = lambda c: -F.col(c)
    if name == "play":
        version = _version(F.unix_micros("at"), F.unix_micros("fetched_at"), back("fetch_id"), back("position"))
        return prepare.ordered_union(play=play.ingest_play_reviews(batch, as_of, extra=["at"]), keep=[version])
    if name == "app_store":
        version = _version(F.unix_micros("fetched_at"), "page_id", back("entry_no"))
        return prepare.ordered_union(app_store=appstore.ingest_app_store_feed(batch, apps, as_of, extra=["fetched_at"]), keep=[version])
    if name == "csv":
        version = _version(back("upload_id"), back("row_no"))
        return prepare.ordered_union(csv=csv_files.ingest_csv_reviews(batch, as_of), keep=[version])
    messages = email.ingest_email_feedback(email.split_mailboxes(batch), as_of)
    return prepare.ordered_union(email=messages, keep=[_version(back("mailbox_id"), back("message_no"))])


def micro_batch_writer(name: str, store: ReviewStore, apps: DataFrame, as_of) -> Callable:
    """The ``foreachBatch`` function of one source stream."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = _parse(name, batch, apps, as_of)
        rows = prepare.with_clean_text(rows, min_length=-1)
        rows = sentiment.enrich_reviews(prepare.with_standard_rating(rows)).withColumnRenamed("_order", "place")
        too_short = F.length("text") <= prepare.MIN_TEXT_LENGTH
        store.arrivals.write(rows, f"{name}-{epoch_id}", F.col(VERSION), too_short)

    return write


def _start(spark, landing, name, table, store, apps, checkpoints, as_of, trigger_interval, files_per_trigger=None):
    writer = (
        landed_stream(spark, landing, table, files_per_trigger)
        .writeStream.foreachBatch(micro_batch_writer(name, store, apps, as_of))
        .option("checkpointLocation", f"{checkpoints}/{name}")
        .queryName(f"ingest_{name}")
    )
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def run_stream_ingest(
    spark: SparkSession,
    landing: str,
    store: ReviewStore,
    apps: DataFrame,
    checkpoints: str,
    as_of,
    files_per_trigger: int | None = None,
) -> None:
    """Process everything landed in ``landing`` so far, source by source, then stop."""
    for name, table in STREAMS:
        _start(spark, landing, name, table, store, apps, checkpoints, as_of, None, files_per_trigger).awaitTermination()


def start_stream_ingest(
    spark: SparkSession,
    landing: str,
    store: ReviewStore,
    apps: DataFrame,
    checkpoints: str,
    as_of,
    trigger_interval: str = "1 minute",
) -> list:
    """Start one continuously running stream per landed source; returns the ``StreamingQuery`` list.

    Sources write disjoint id spaces (store ids, content hashes with a source
    prefix), so the streams can append to one store side by side.
    """
    return [
        _start(spark, landing, name, table, store, apps, checkpoints, as_of, trigger_interval)
        for name, table in STREAMS
    ]


def arrived_reviews(store: ReviewStore, by: Sequence[str] = ("app_id",)) -> DataFrame | None:
    """Every review that arrived and that the store lacked at start, in its latest version; None before any arrival.

    Of reviews with equal texts within a ``by`` group, the one that landed first stays.
    """
    arrived = store.arrivals.rows()
    if arrived is None:
        return None
    new = store.lacking(prepare.first_texts(arrived, by, "place"), store.base)
    group = [F.col("place.r"), F.col("place.k1"), F.col("place.k2")]
    return prepare.with_global_sequence(new, group, F.col("place.k3")).select(*ENRICHED_COLUMNS)
