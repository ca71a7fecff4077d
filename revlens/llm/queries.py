"""The subpackage's jobs over a folder of tables: functions ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    chat_format,
    exact_dedup,
    near_duplicates,
    packing,
    periodic_runs,
    quality_rules,
    repeated_bytes,
    repeated_words,
    token_counts,
    token_files,
    toxicity,
    turn_repair,
    word_bpe,
)
from revlens.session import new_run_dir, ship_package
from revlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, with the SHA-256 of the text without white space."""
    found = exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether quality rules learned from the labels keep it."""
    documents = _table(spark, data_dir, "documents")
    rules = quality_rules.learn_decision_list(documents, _table(spark, data_dir, "labels"))
    return quality_rules.apply_quality_rules(documents, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 2,048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and report what the files hold per document."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_file_digests(spark.read.parquet(path))


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text that they decode to."""
    return word_bpe.round_trip(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without 35-word sequences that repeat anywhere, as counts and a digest of what is left."""
    found = repeated_words.remove_repeated_words(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without 400-byte strings that repeat anywhere, as counts and a digest of what is left."""
    found = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, named by its smallest ``doc_id``."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


TOXIC_FROM = 0.3


def held_out() -> Column:
    """A fixed quarter of the documents, whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine | None:
    return toxicity.fit_toxicity(documents, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out quarter's labels."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity_model(documents, _table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its periodic stretches of words, the longest of them, and digests of all and of what is left."""
    ship_package(documents.sparkSession)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return periodic_runs.collapse_runs(documents).withColumn("longest", longest).select(
        "document.doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        "longest.length",
        (-F.col("longest.col3")).alias("period"),
        F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and report per conversation what can be read back."""
    ship_package(conversations.sparkSession)
    return chat_format.formatted_digests(chat_format.format_conversations(conversations))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair."""
    ship_package(conversations.sparkSession)
    return turn_repair.repair_reports(turn_repair.repair_conversations(conversations))
