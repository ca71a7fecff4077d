"""Token ids of documents as Parquet files that can be read column by column.

One row per document, in ascending ``doc_id`` order over the whole table, with its ids as a
list column. Ids are dictionary-encoded, row groups are small, and Parquet's page indexes let
a reader fetch one document's ids, or only the lengths, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import load_byte_bpe

FILE_SCHEMA = "file_part int, local_start bigint, doc_id bigint, n_tokens bigint, ids array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
BATCH_TOKENS = 1 << 20


def _encoder(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, start = load_byte_bpe(tokenizer), TaskContext.get().partitionId(), 0

        def out(doc_ids, ids):
            nonlocal start
            lengths = np.array([len(x) for x in ids], dtype=np.int64)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), np.concatenate(ids).astype(np.int32))
            columns = [np.full(len(ids), part, np.int32), start + bounds[:-1], pa.array(doc_ids, pa.int64()), lengths]
            start += int(bounds[-1])
            return pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), lists], ["file_part", "local_start", "doc_id", "n_tokens", "ids"]
            )

        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_ids.append(doc_id.as_py())
                ids.append(np.append(bpe.encode(text.as_py() or ""), np.uint32(end_id)))
                held += len(ids[-1])
                if held >= BATCH_TOKENS:
                    yield out(doc_ids, ids)
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield out(doc_ids, ids)

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ``doc_id`` order.

    A null text is empty and gives just the end id; rows without a ``doc_id`` come first; rows that
    share one stay next to each other. An empty table writes an empty file.
    """
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text")
    parts = max(documents.sparkSession.sparkContext.defaultParallelism, _scan_parts(documents))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(_encoder(tokenizer, end_id), FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.dictionary.page.size", PAGE_BYTES * 2)
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def _scan_parts(df: DataFrame) -> int:
    """The number of input splits, which grows with the table."""
    return df.rdd.getNumPartitions()


def document_index(files: DataFrame) -> DataFrame:
    """Per document the number of ids before it; reads only the lengths, not the ids."""
    sizes = files.groupBy("file_part").agg(F.sum("n_tokens").alias("_size"))
    before = Window.orderBy("file_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    # One row per written file, so this side stays small at any size of the table.
    joined = files.join(F.broadcast(offsets), "file_part")
    return joined.withColumn("start", F.col("_before") + F.col("local_start")).drop("_before")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        ids = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
        bounds = lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"],
        )


def token_file_digests(files: DataFrame) -> DataFrame:
    """Per document, read back from its files: ``start``, ``n_tokens`` and the crc32 of its ids."""
    rows = document_index(files).select("doc_id", "start", "n_tokens", "ids")
    return rows.mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
