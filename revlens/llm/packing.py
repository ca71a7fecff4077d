"""Pack documents into training sequences of a fixed token length.

Documents longer than a sequence are cut into full pieces, with the shorter piece first. Pieces
are dealt into blocks of a fixed expected size, and each block is packed by sum of squares: a
piece goes where the sum, over all gaps, of the squared number of open sequences with that gap
becomes smallest; a new sequence opens only for a piece that fits nowhere. This keeps the open gaps
varied, so later pieces find a gap that they fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import load_byte_bpe
from revlens.session import ensure_checkpoint_dir

BLOCK_PIECES = 16384
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut(n_tokens: int, capacity: int) -> np.ndarray:
    """Bounds of a document's pieces: all are full but the first, which takes the remainder."""
    first = n_tokens % capacity
    return np.unique(np.concatenate([[0], np.arange(first, n_tokens + 1, capacity)]))


def _cutter(tokenizer: str, capacity: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_byte_bpe(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(bpe.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                bounds = cut(len(ids), capacity).tolist()
                doc_id = doc_id.as_py()
                rows += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return pieces


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The pieces of every document's ids (with ``end_id`` after them); a null text is empty."""
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(_cutter(tokenizer, capacity, end_id), PIECE_SCHEMA)


def pack_block(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum-of-squares packing: per piece its sequence and offset, and per sequence its used length.

    Longer pieces go first. ``open_count[g]`` is the number of open sequences with gap ``g``.
    """
    open_count = np.zeros(capacity + 1, dtype=np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    used: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 (after - before) + 2; a
        # filled sequence no longer counts.
        change = 2 * (open_count[: capacity + 1 - size] - open_count[size:]) + 2
        change[0] = 1 - 2 * open_count[size]
        change[open_count[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(np.argmin(change)) if open_count[size:].any() else capacity
        if gap == capacity:
            at = len(used)
            used.append(0)
        else:
            at = stacks[gap].pop()
            open_count[gap] -= 1
        sequence[i], offset[i] = at, used[at]
        used[at] += size
        if gap > size:
            stacks[gap - size].append(at)
            open_count[gap - size] += 1
    return sequence, offset, np.array(used, dtype=np.int64)


def _packer(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        # A fixed order gives the same packing when a lost task runs again.
        block = pa.Table.from_batches(rows).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        sequence, offset, _ = pack_block(block["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 32
        block = block.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))
        yield from block.combine_chunks().to_batches()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each one gets; an empty table gives no rows.

    The number of blocks follows the number of pieces, so a task packs about ``block_pieces`` of
    them at any size of the table. A block wastes one partly filled sequence at most in practice.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()  # tokenising runs once, for the count and for the packing
    blocks = max(1, -(-pieces.count() // block_pieces))
    dealt = pieces.repartition(blocks, "doc_id", "piece", "ids_crc32")
    return dealt.mapInArrow(_packer(capacity), f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise, cut and pack all documents; one row per piece with its place."""
    return pack_pieces(token_pieces(documents, tokenizer, capacity, end_id), capacity)
