"""The review store: typed reads across schema versions, append-only writes, issue snapshots.

The store is Parquet. Existing reviews (a table written by an earlier system)
are read as the base; reviews added by these jobs go to an append folder with
one sub-folder per appended batch, so every append is a separate, complete
Parquet write. Parquet offers no unique key or transaction, so appends assume
a single writer at a time.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir
from revlens.sources.files import finished, folders, write_once, written_once
from revlens.sources.versions import VersionedTable

# A JSON array whose elements are all strings (JSON whitespace allowed).
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_STRING_LIST = rf"^[ \t\n\r]*\[[ \t\n\r]*(?:{_JSON_STRING}[ \t\n\r]*(?:,[ \t\n\r]*{_JSON_STRING}[ \t\n\r]*)*)?\][ \t\n\r]*$"

# Defaults for rows written before the store gained category, language and is_urgent.
LEGACY_DEFAULTS = {"category": "uncategorized", "language": "English", "is_urgent": False}

STORE_COLUMNS = [
    "ingest_seq", "review_id", "app_id", "source", "date", "rating", "text", "thumbs_up",
    "sentiment_label", "sentiment_score", "keywords", "is_flagged", "is_urgent", "category",
    "language", "created_at",
]


def is_keyword_list(json_text: Column) -> Column:
    """Whether a stored value is a JSON list of strings; never null."""
    parsed = F.from_json(json_text, "array<string>")
    return F.coalesce(json_text.rlike(_JSON_STRING_LIST) & parsed.isNotNull(), F.lit(False))


def keyword_list(json_text: Column) -> Column:
    """A stored JSON keyword list as ``array<string>``; anything else gives []."""
    parsed = F.from_json(json_text, "array<string>")
    return F.when(is_keyword_list(json_text), parsed).otherwise(F.array().cast("array<string>"))


def read_review_store(stored: DataFrame) -> DataFrame:
    """Typed review rows from a stored-review table of any schema version.

    Older rows get the legacy defaults, null flags become false, null votes 0,
    keywords are decoded, and ``ingest_seq`` is the store key ``id``.
    """
    return stored.select(
        F.col("id").cast("bigint").alias("ingest_seq"),
        "review_id",
        "app_id",
        "source",
        "date",
        "rating",
        "text",
        F.coalesce("thumbs_up", F.lit(0)).alias("thumbs_up"),
        "sentiment_label",
        "sentiment_score",
        keyword_list(F.col("keywords")).alias("keywords"),
        F.coalesce("is_flagged", F.lit(False)).alias("is_flagged"),
        F.coalesce("is_urgent", F.lit(LEGACY_DEFAULTS["is_urgent"])).alias("is_urgent"),
        F.coalesce("category", F.lit(LEGACY_DEFAULTS["category"])).alias("category"),
        F.coalesce("language", F.lit(LEGACY_DEFAULTS["language"])).alias("language"),
        "created_at",
    )


def first_per_key(df: DataFrame, key: list[str], order: list[Column | str]) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order`` (ascending).

    Runs as a hash aggregate with map-side partial aggregation, so a key that
    repeats millions of times is reduced before the shuffle.
    """
    payload = [c for c in df.columns if c not in key]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_key = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order_cols)])
    best = F.min(F.struct(sort_key.alias("_key"), F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, "_best._row.*").select(*df.columns)


MONTH = "month"


def write_review_table(reviews: DataFrame, path: str) -> None:
    """Write reviews partitioned by ``month`` (``yyyy-MM`` of ``date``), sorted by app and date.

    Date-range filters that also constrain ``month`` (``filter_reviews`` adds it)
    read only the matching partitions, and the sort makes per-app row groups
    tight for min/max skipping. The rebalance hint groups rows by month but
    lets adaptive execution split a hot month over several tasks and files.
    """
    (
        reviews.withColumn(MONTH, F.date_format("date", "yyyy-MM"))
        .hint("rebalance", MONTH)
        .sortWithinPartitions("app_id", "date")
        .write.partitionBy(MONTH)
        .parquet(path)
    )


class ReviewStore:
    """A review store: a base table, appended batches, and newer versions of reviews.

    ``base`` is the existing store (any DataFrame with ``review_id``), and ``append_path`` a shared
    folder. Each append writes ``batch_id=<id>`` there. ``edits`` holds changed rows of the base,
    ``arrivals`` the reviews that streams bring, each in all its versions.
    """

    def __init__(self, spark: SparkSession, append_path: str, base: DataFrame | None = None):
        self.spark = spark
        self.append_path = append_path.rstrip("/")
        self.base = base
        self.edits = VersionedTable(spark, f"{self.append_path}/edits", base)
        self.arrivals = VersionedTable(spark, f"{self.append_path}/arrivals")

    def stored(self) -> DataFrame | None:
        """The base table with every edit in place."""
        return self.edits.rows()

    def appended(self, exclude_batch: str | None = None) -> DataFrame | None:
        """The rows of all finished appends, optionally without one batch; None if there are none."""
        batches = written_once(self.spark, self.append_path, "batch_id")
        batches.pop(exclude_batch, None)
        return self.spark.read.parquet(*batches.values()) if batches else None

    def lacking(self, candidates: DataFrame, *held: DataFrame | None) -> DataFrame:
        """Candidates whose review id occurs in none of the tables ``held`` (exact match).

        The tables' ids are first reduced to those that are candidates (a
        semi join: a small batch of candidates is broadcast and the store is
        only scanned, never shuffled), then candidates are anti-joined with
        that overlap.
        """
        wanted = candidates.select("review_id").distinct()
        parts = [rows.select("review_id").join(wanted, "review_id", "left_semi") for rows in held if rows is not None]
        if not parts:
            return candidates
        found = reduce(DataFrame.unionByName, parts).distinct()
        return candidates.join(found, "review_id", "left_anti").select(*candidates.columns)

    def new_rows(self, candidates: DataFrame, exclude_batch: str | None = None) -> DataFrame:
        """Candidates whose review id the store lacks; of streamed reviews, only the candidates' partitions are read."""
        arrived = self.arrivals.look_up(candidates)
        return self.lacking(candidates, self.base, self.appended(exclude_batch), arrived)

    def append(self, candidates: DataFrame, batch_id: str | None = None) -> tuple[int, str]:
        """Append the candidates the store lacks; return (rows appended, batch folder).

        An append with a ``batch_id`` that already committed (a retried stream
        epoch) writes nothing again, so appends are idempotent.
        """
        batch_id = batch_id or uuid.uuid4().hex
        batch = f"{self.append_path}/batch_id={batch_id}"
        if not finished(self.spark, f"{batch}/attempt=*"):
            # The candidates feed both the id check and the appended rows; computing
            # them once (checkpointed to the shared folder) avoids running their
            # whole upstream plan twice.
            ensure_checkpoint_dir(self.spark)
            candidates = self.new_rows(candidates.checkpoint(eager=True), exclude_batch=batch_id)
        written = write_once(candidates, batch)
        return self.spark.read.parquet(written).count(), written


SNAPSHOT_COLUMNS = [
    "app_id", "issue_keyword", "priority", "frequency", "recent_count", "avg_sentiment_score", "sample_quote",
]
SNAPSHOT_SCHEMA = (
    "app_id string, issue_keyword string, priority string, frequency bigint, "
    "recent_count bigint, avg_sentiment_score double, sample_quote string"
)


def _snapshot_rows(issues: DataFrame) -> DataFrame:
    return issues.select(
        "app_id",
        F.col("issue").alias("issue_keyword"),
        "priority",
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("recent_count").cast("bigint").alias("recent_count"),
        "avg_sentiment_score",
        F.substring("sample_quote", 1, 500).alias("sample_quote"),
    )


def write_issue_snapshot(issues: DataFrame, snapshot_path: str) -> str | None:
    """Replace the stored issue snapshot of every app present in ``issues``.

    The rows go to a new ``version=<n>`` folder, partitioned by app, and a new
    manifest names it for these apps. Other apps keep their folders. An
    empty input writes no version. Quotes are cut to 500 characters. Returns
    the new version folder, if any.
    """
    ensure_checkpoint_dir(issues.sparkSession)
    new = _snapshot_rows(issues).checkpoint()
    if new.isEmpty():
        return None
    root, number = snapshot_path.rstrip("/"), f"{time.time_ns():020d}"
    version = f"{root}/version={number}"
    new.withColumn("app", F.col("app_id")).repartition("app").write.partitionBy("app").parquet(version)
    current = _current_folders(issues.sparkSession, root)
    current |= {folder.rpartition("/")[2]: folder for folder in folders(issues.sparkSession, f"{version}/app=*")}
    manifest = issues.sparkSession.createDataFrame(sorted(current.items()), "app string, folder string")
    manifest.coalesce(1).write.parquet(f"{root}/current/manifest={number}")
    return version


def _current_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every app's newest snapshot, from the newest manifest: one short entry per app."""
    manifests = finished(spark, f"{root}/current/manifest=*")
    return {r["app"]: r["folder"] for r in spark.read.parquet(manifests[-1]).collect()} if manifests else {}


def read_issue_snapshot(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """The current issue snapshot: every app's newest rows. Older versions are not opened."""
    current = _current_folders(spark, snapshot_path.rstrip("/"))
    if not current:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(*current.values()).select(*SNAPSHOT_COLUMNS)
