"""Turn raw documents into packed training sequences, one written stage after another.

Every stage takes ``(spark, docs, data_dir)``, works on all documents that the stage before it kept,
and is written as Parquet before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm.exact_dedup import drop_exact_duplicates
from revlens.llm.near_duplicates import drop_near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.queries import TOXIC_FROM, tokenizer_file, toxicity_model
from revlens.llm.repeated_bytes import drop_repeated_passages
from revlens.llm.toxicity import drop_toxic
from revlens.session import new_run_dir, ship_package
from revlens.sources.tables import table_path

PASSAGE_WORDS = 51


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labels doesn't reject as toxic."""
    ship_package(spark)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return drop_toxic(docs, toxicity_model(docs, labels), TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of over 50 words or of 400 bytes that stand in more than one place."""
    return drop_repeated_passages(docs, n_words=PASSAGE_WORDS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in pieces, with the place of each piece in a training sequence."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    ship_package(spark)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
