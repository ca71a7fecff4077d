"""Find which 64-bit keys occur more than once in a whole table of documents.

Documents are dealt evenly into portions. A portion sends each of its distinct keys as a row with
its count. Counts are summed per key, and every portion gets those of its keys back that occur at
least twice. A key that is everywhere thus costs one row per portion, and texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PORTIONS_PER_TASK = 2
KEYS = "portion int, key long, copies long"


def tasks_for(documents: DataFrame) -> int:
    """Tasks for an exchange of the table: the session's setting, or more if the table has more splits."""
    setting = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(setting, documents.rdd.getNumPartitions())


def deal(documents: DataFrame, tasks: int) -> DataFrame:
    """``portion``, ``text`` and all other columns as the struct ``document``, dealt out evenly."""
    others = [c for c in documents.columns if c != "text"]
    portion = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks * PORTIONS_PER_TASK)).cast("int")
    rows = documents.select(portion.alias("portion"), "text", F.struct(*[f"`{c}`" for c in others]).alias("document"))
    return rows.repartitionById(tasks * PORTIONS_PER_TASK, "portion")


def key_ranges(keys: np.ndarray, n: int) -> np.ndarray:
    """The number (0 to n - 1) of the key range that each key falls in; rising with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int32)


def _counted(portion: int, keys: Iterator[np.ndarray]) -> pa.Table:
    found, copies = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
    return pa.table({"portion": np.full(len(found), portion, np.int32), "key": found.view(np.int64), "copies": copies})


def key_set(keys: pa.ChunkedArray) -> np.ndarray:
    """The distinct keys of a column, sorted; nulls are left out."""
    return np.unique(keys.drop_null().to_numpy().view(np.uint64))


def shared_keys(
    dealt: DataFrame, tasks: int, keys_of: Callable[..., Iterator[np.ndarray]], known: DataFrame | None = None
) -> DataFrame:
    """Per portion the keys from ``keys_of(texts)`` that occur at least twice in the whole table.

    Returns ``portion``, ``key`` and ``copies``, the number of times that the table has the key. With
    an earlier answer as ``known``, keys come from ``keys_of(texts, known_keys)``.
    """
    if known is None:
        sent = dealt.groupBy("portion").applyInArrow(lambda key, docs: _counted(key[0].as_py(), keys_of(docs["text"])), KEYS)
    else:
        sent = with_answers(
            dealt, known, lambda key, docs, keys: _counted(key[0].as_py(), keys_of(docs["text"], keys)), KEYS
        )
    copies = F.sum("copies").over(Window.partitionBy("key"))
    answers = sent.repartition(tasks, "key").withColumn("copies", copies).where("copies > 1")
    return answers.repartitionById(tasks * PORTIONS_PER_TASK, "portion")


def with_answers(dealt: DataFrame, answers: DataFrame, function: Callable, schema) -> DataFrame:
    """Apply ``function(key, documents, sorted keys)`` to every portion and the keys it was answered."""

    def apply(key, docs: pa.Table, found: pa.Table) -> pa.Table:
        return function(key, docs, key_set(found["key"]))

    return dealt.groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(apply, schema)


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys are in a sorted array."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys
