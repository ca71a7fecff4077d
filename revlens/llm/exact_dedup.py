"""Exact de-duplication of documents by tree-merging runs of text digests.

Every input partition first reduces its documents to a run with one entry per digest: how many
documents share it, and which of them stays. Runs are then merged in rounds, ``FAN_IN`` runs into
one, until a single run is left; each round keeps, for every digest, the best document and the sum
of the counts. A digest with any number of copies thus enters a round at most ``FAN_IN`` times per
merged run. Only digests and identifiers move between partitions, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir

FAN_IN = 16

def without_space(text: Column) -> Column:
    """The text without white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def document_digests(documents: DataFrame) -> DataFrame:
    """Per row: a row number, ``doc_id``, the original length and the SHA-256 of the normalised text."""
    return documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.spark_partition_id().alias("run"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
        F.unhex(F.sha2(without_space(F.col("text")), 256)).alias("digest"),
    )


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs of (run, digest, best, copies) until one run is left."""
    while True:
        runs = runs.groupBy("run", "digest").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        if n_runs <= 1:
            return runs.drop("run")
        n_runs = -(-n_runs // fan_in)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))


def _groups(digests: DataFrame, n_runs: int) -> DataFrame:
    best = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    return merge_runs(digests.select("run", "digest", best.alias("best"), F.lit(1).alias("copies")), n_runs)


def _winners(documents: DataFrame) -> DataFrame:
    return _groups(document_digests(documents), documents.rdd.getNumPartitions())


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` the group of equal texts it belongs to.

    Texts are equal when they are identical without white space. Of equal texts, the one with the
    most characters stays, then the smallest ``doc_id`` (rows without one last), then the first
    row; so of whole rows that repeat, one stays. Null texts count as empty and equal each other.
    Returns ``row``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    digests = document_digests(documents).checkpoint()  # texts are read once; row numbers stay fixed
    groups = _groups(digests, documents.rdd.getNumPartitions())
    return digests.join(groups, "digest").select(
        "row",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; see :func:`exact_duplicates`."""

    def key(digest: Column, doc_id: Column, n_chars: Column) -> Column:
        return F.sha2(F.concat_ws("/", digest, F.coalesce(doc_id, F.lit("none")), n_chars), 256).alias("key")

    n_chars = F.coalesce(F.char_length("text"), F.lit(0))
    winners = _winners(documents).select(
        key(F.lower(F.hex("digest")), F.col("best.doc_id").cast("string"), -F.col("best.n"))
    )
    digest = F.sha2(without_space(F.col("text")), 256)
    keyed = documents.select(key(digest, F.col("doc_id").cast("string"), n_chars), F.struct("*").alias("document"))
    # Only whole rows that repeat still share a key; the join has brought them together.
    return keyed.join(winners, "key").dropDuplicates(["key"]).select("document.*")
