"""Remove word sequences that repeat anywhere in a table of documents, found by recompression.

Every document is a sequence of words. Rounds replace runs of one symbol and pairs of neighbouring
symbols by new symbols, whose names follow from what they replace, so equal passages get equal
symbols in every document. Only near a passage's ends can they differ: each symbol keeps the range
of words it depends on. A symbol that occurs once in the table proves that no window around that
range repeats. The windows left over consist of shared symbols; they are named as wholes and
compared, which verifies the repeats.

Names are 64-bit fingerprints: among n windows, about n * n / 2**65 pairs are taken for equal wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from revlens.llm.key_exchange import contains, deal, shared_keys, tasks_for, with_answers
from revlens.llm.text_blocks import Block, RangeHash, blocks, byte_values, mix, words

ROUNDS = 6
RUN_ROUNDS = (0, 4)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def recompress(names: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after all rounds, and the range ``[low, high)`` of input symbols each depends on.

    ``fixed`` marks separators between texts; they never join a run or pair.
    """
    low, high = np.arange(len(names)), np.arange(1, len(names) + 1)
    for step in range(ROUNDS):
        if step in RUN_ROUNDS and len(names) > 1:
            joins = (names[1:] == names[:-1]) & ~fixed[1:] & ~fixed[:-1]
            heads = np.flatnonzero(np.concatenate([[True], ~joins]))
            tails = np.append(heads[1:], len(names)) - 1
            count = (tails - heads + 1).astype(np.uint64)
            # How long a run is depends on both neighbours.
            low = np.minimum(low[heads], low[np.maximum(heads - 1, 0)])
            high = np.maximum(high[tails], high[np.minimum(tails + 1, len(names) - 1)])
            names = np.where(count > 1, mix(names[heads] + count * _GOLDEN), names[heads])
            fixed = fixed[heads]
        opens = (mix(names + np.uint64(step + 1)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), dtype=bool)  # this symbol and the next one become one
        pair[:-1] = opens[:-1] & ~opens[1:] & ~fixed[:-1] & ~fixed[1:]
        second = np.concatenate([[False], pair[:-1]])
        alone = ~pair & ~second & ~fixed
        # A symbol that stays alone depends on the neighbour that it could have joined.
        before, after = np.roll(low, 1), np.roll(high, -1)
        before[0], after[-1] = low[0], high[-1]
        new_low = np.where(alone & ~opens, np.minimum(low, before), low)
        new_high = np.where(alone & opens, np.maximum(high, after), high)
        following = np.roll(names, -1)
        joined = mix(names * np.uint64(3) + mix(following + _GOLDEN))
        new_high = np.where(pair, np.roll(high, -1), new_high)
        names, low, high, fixed = (x[~second] for x in (np.where(pair, joined, names), new_low, new_high, fixed))
    return names[~fixed], low[~fixed], high[~fixed]


class WordSequence:
    """The words of a block as one sequence, with a separator before each text and at the end."""

    def __init__(self, block: Block):
        self.starts, self.ends, self.first = words(block)
        n_words = len(self.starts)
        text = np.searchsorted(self.first, np.arange(n_words), side="right") - 1
        self.place = np.arange(n_words) + text + 1
        self.names = np.zeros(n_words + len(block) + 1, dtype=np.uint64)
        self.names[self.place] = RangeHash(byte_values(block.data))(self.starts, self.ends)
        self.fixed = np.ones(len(self.names), dtype=bool)
        self.fixed[self.place] = False

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of all windows by start, and which of them lie in one text."""
        names = RangeHash(mix(self.names + np.uint64(1))).windows(width)
        separators = np.concatenate([[0], np.cumsum(self.fixed)])
        return names, separators[width : width + len(names)] == separators[: len(names)]


def _symbols(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        sequence = WordSequence(block)
        yield recompress(sequence.names, sequence.fixed)[0]


def _candidates(width: int):
    def windows(texts: pa.ChunkedArray, shared: np.ndarray) -> Iterator[np.ndarray]:
        for block in blocks(texts):
            sequence = WordSequence(block)
            names, valid = sequence.windows(width)
            symbols, low, high = recompress(sequence.names, sequence.fixed)
            single = ~contains(shared, symbols) & (high - low <= width)
            excluded = np.zeros(len(names) + 1, dtype=np.int64)
            start, end = np.maximum(high[single] - width, 0), low[single] + 1
            np.add.at(excluded, np.minimum(start, len(names)), 1)
            np.add.at(excluded, np.minimum(end, len(names)), -1)
            yield names[valid & (np.cumsum(excluded[:-1]) == 0)]

    return windows


def repeated_word_windows(dealt: DataFrame, tasks: int, width: int) -> DataFrame:
    """Per portion the names of its windows of ``width`` words that occur twice or more in the table."""
    symbols = shared_keys(dealt, tasks, _symbols)
    return shared_keys(dealt, tasks, _candidates(width), symbols)


def _without_repeats(width: int):
    def remove(key, docs: pa.Table, repeated: np.ndarray) -> pa.Table:
        n_words, n_removed, kept_texts = [], [], []
        for block in blocks(docs["text"]):
            sequence = WordSequence(block)
            names, valid = sequence.windows(width)
            hits = np.flatnonzero(valid & contains(repeated, names))
            covered = np.zeros(len(sequence.names) + 1, dtype=np.int64)
            covered[hits] += 1
            covered[hits + width] -= 1
            kept = np.cumsum(covered)[sequence.place] == 0
            counts = np.concatenate([[0], np.cumsum(kept)])[sequence.first]
            n_words.append(np.diff(sequence.first))
            n_removed.append(np.diff(sequence.first) - np.diff(counts))
            # Keep each kept word and, unless it is a text's last, one space from the gap after it.
            starts, ends = sequence.starts[kept], sequence.ends[kept]
            last = np.zeros(len(starts), dtype=bool)
            last[counts[1:][np.diff(counts) > 0] - 1] = True
            inside = np.zeros(len(block.data) + 1, dtype=np.int8)
            inside[starts] += 1
            inside[ends] -= 1
            stays = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            data = block.data.copy()
            data[ends[~last]] = 0x20
            stays[ends[~last]] = True
            bounds = np.concatenate([[0], np.cumsum(stays)])[block.bounds].astype(np.int64)
            kept_texts.append(
                pa.Array.from_buffers(
                    pa.large_string(), len(block), [None, pa.py_buffer(bounds), pa.py_buffer(data[stays].tobytes())]
                ).cast(pa.string())
            )
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
        return pa.table(
            {
                "document": docs["document"],
                "n_words": join(n_words),
                "n_removed": join(n_removed),
                "kept_text": pa.chunked_array(kept_texts, pa.string()),
            }
        )

    return remove


def remove_repeated_words(documents: DataFrame, width: int = 35) -> DataFrame:
    """Per row of ``documents`` its text without words in windows of ``width`` words that occur twice or more.

    Words are separated by ASCII white space and compared unchanged. Returns ``document`` (a struct
    of all columns but ``text``), ``n_words``, ``n_removed`` and ``kept_text``, the other words with
    one space between them. Null and empty texts have no words; of rows that repeat, every copy
    loses its windows. ``documents`` is read once per session and must give the same rows again if
    an executor is lost, as tables do.
    """
    tasks = tasks_for(documents)
    dealt = deal(documents, tasks)
    repeated = repeated_word_windows(dealt, tasks, width)
    schema = StructType(
        [
            StructField("document", dealt.schema["document"].dataType),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
            StructField("kept_text", StringType()),
        ]
    )
    return with_answers(dealt, repeated, _without_repeats(width), schema)
