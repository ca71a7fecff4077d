"""Remove byte strings that repeat anywhere in a table of documents, found with suffix arrays.

The suffix array is sparse and split over tasks. Every window of ``width`` bytes names one anchor
inside it, the start of its smallest ``GRAM``-byte string by hash, so equal windows name the same
anchor. Anchors whose string occurs once in the table are dropped. The others go, with the bytes of
the windows that named them, to the task for their string. There the suffixes at the anchors are
sorted, and a stack scan over their common prefixes visits the prefix intervals from the deepest
on. In each interval the texts left of the anchors are compared: where they diverge, a repeat is
maximal, and all its occurrences are marked, not just neighbours in the array.

Contexts are named before they travel. One that occurs again repeats with all its windows, which its
name tells; a single portion of documents sends it, and only if its string has other contexts to compare.
So copies of a document cost a few numbers each. A string with more than ``MOST_CONTEXTS`` different
contexts would overload its task. The windows of those contexts are compared in parts of ``PART`` windows:
equal parts repeat as wholes, and only parts that differ around the string that all their windows share
are divided into single windows. All that is counted by name across all tasks, and finds the same
repeats, as equal windows have equal anchors. Fingerprints have 64 bits.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from revlens.llm.key_exchange import (
    PORTIONS_PER_TASK,
    contains,
    deal,
    key_ranges,
    key_set,
    shared_keys,
    tasks_for,
    with_answers,
)
from revlens.llm.repeated_words import WordSequence, repeated_word_windows
from revlens.llm.text_blocks import Block, RangeHash, blocks, byte_values, mix, runs
from revlens.session import ensure_checkpoint_dir

GRAM = 128
MOST_CONTEXTS = 1000
PART = 16
_CHUNK = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
NAMED = "portion int, gram long, context long, copies long, low int, high int"
CONTEXT = "bucket int, portion int, context long, before int, bytes binary"
FOUND = "portion int, context long, low int, high int"
PARTS = f"{FOUND}, core long, name long"


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes the place of its smallest one, the leftmost if they tie."""
    found = []
    for first in range(0, len(hashes) - width + 1, _CHUNK):
        part = hashes[first : first + _CHUNK + width - 1]
        keys = (part & ~_PLACE) | np.arange(len(part), dtype=np.uint64)
        n = len(part) - width + 1
        padded = np.full(-(-len(part) // width) * width, ~np.uint64(0))
        padded[: len(part)] = keys
        grid = padded.reshape(-1, width)
        from_left = np.minimum.accumulate(grid, axis=1).ravel()
        from_right = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        smallest = np.minimum(from_right[:n], from_left[width - 1 : width - 1 + n])
        found.append((smallest & _PLACE).astype(np.int64) + first)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class _Contexts:
    """The anchors of a block with the ranges ``[start, end)`` of the windows that named them."""

    def __init__(self, block: Block, width: int):
        self._range = RangeHash(byte_values(block.data))
        grams = self._range.windows(GRAM)
        anchors = _smallest(grams, width - GRAM + 1)
        starts = np.arange(len(anchors))
        text = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(anchors)]
        in_text = starts + width <= block.bounds[text + 1]
        starts, anchors, text = starts[in_text], anchors[in_text], text[in_text]
        new = np.ones(len(starts), dtype=bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        self.anchor, self.start = anchors[heads], starts[heads]
        self.end = starts[np.append(heads[1:], len(starts))[: len(heads)] - 1] + width
        self.gram = grams[self.anchor]

    def names(self) -> np.ndarray:
        """Fingerprints of the contexts' bytes and of the anchors' places in them."""
        return mix(self._range(self.start, self.end) + (self.anchor - self.start).astype(np.uint64))


def _grams(width: int):
    def grams(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        return (_Contexts(block, width).gram for block in blocks(texts))

    return grams


def _named_contexts(width: int):
    def name(key, docs: pa.Table, shared: np.ndarray) -> pa.Table:
        """The different contexts of shared anchor strings, with how far their windows reach around the anchor."""
        names, places = [np.zeros(0, np.uint64)], [np.zeros((3, 0), np.int64)]
        for block in blocks(docs["text"]):
            found = _Contexts(block, width)
            chosen = contains(shared, found.gram)
            names.append(found.names()[chosen])
            low, high = width - (found.end - found.anchor), found.anchor - found.start
            places.append(np.stack([found.gram.view(np.int64), low, high])[:, chosen])
        names, first, copies = np.unique(np.concatenate(names), return_index=True, return_counts=True)
        gram, low, high = np.concatenate(places, axis=1)[:, first]
        portion = np.full(len(names), key[0].as_py(), np.int32)
        columns = [portion, gram, names.view(np.int64), copies, low.astype(np.int32), high.astype(np.int32)]
        return pa.table(columns, names=["portion", "gram", "context", "copies", "low", "high"])

    return name


def _context_texts(width: int, n_ranges: int):
    def send(key, docs: pa.Table, wanted: np.ndarray) -> pa.Table:
        sent, columns = np.zeros(0, np.uint64), [[], [], [], []]
        for block in blocks(docs["text"]) if len(wanted) else ():
            found = _Contexts(block, width)
            names, at = np.unique(found.names(), return_index=True)
            new = contains(wanted, names) & ~contains(sent, names)  # blocks can hold the same context
            names, at = names[new], at[new]
            sent = np.union1d(sent, names)
            data, start, end = block.data.tobytes(), found.start[at], found.end[at]
            texts = [data[a:b] for a, b in zip(start.tolist(), end.tolist())]
            for column, values in zip(columns, (key_ranges(mix(found.gram[at]), n_ranges), names, found.anchor[at] - start, texts)):
                column.extend(values)
        bucket, names, before, texts = columns
        return pa.table(
            {
                "bucket": np.array(bucket, np.int32),
                "portion": np.full(len(names), key[0].as_py(), np.int32),
                "context": np.array(names, np.uint64).view(np.int64),
                "before": np.array(before, np.int32),
                "bytes": pa.array(texts, pa.binary()),
            }
        )

    return send


def _parts(width: int, size: int):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Divide each context's windows from ``low`` to ``high`` into parts of ``size`` starts before the anchor."""
        for batch in batches:
            texts = batch.column("bytes").to_pylist()
            before, low, high = (batch.column(c).to_numpy().astype(np.int64) for c in ("before", "low", "high"))
            hashes = RangeHash(byte_values(np.frombuffer(b"".join(texts), np.uint8)))
            anchor = np.cumsum([0, *map(len, texts)])[:-1] + before
            times = high // size - low // size + 1
            row = np.repeat(np.arange(len(times)), times)
            first = (np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + (low // size)[row]) * size
            last, at = first + size - 1, anchor[row]
            low, high = np.maximum(first, low[row]), np.minimum(last, high[row])
            core = mix(hashes(at - first, at + width - last) + first.astype(np.uint64))
            name = hashes(at - high, at + width - low)
            found = batch.select(["portion", "context"]).take(pa.array(row))
            values = [low.astype(np.int32), high.astype(np.int32), core.view(np.int64), name.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*found.columns, *map(pa.array, values)], ["portion", "context", "low", "high", "core", "name"]
            )

    return parts


def _repeats_in_parts(contexts: DataFrame, width: int) -> DataFrame:
    """What :func:`_scan` finds, for strings with any number of different contexts."""
    reach = {"low": F.lit(width) - F.length("bytes") + F.col("before"), "high": F.col("before")}
    parts = contexts.withColumns(reach).mapInArrow(_parts(width, PART), PARTS).checkpoint()
    one = F.min(F.struct("portion", "context", "low", "high")).alias("one")
    different = parts.groupBy("core", "name").agg(F.count("*").alias("copies"), one).checkpoint()
    mixed = different.groupBy("core").count().where("count > 1")
    divided = different.join(mixed, "core", "left_semi").select("one.*")
    windows = contexts.join(divided, ["portion", "context"]).mapInArrow(_parts(width, 1), PARTS).checkpoint()
    again = windows.groupBy("name").count().where("count > 1")
    found = parts.join(different.where("copies > 1"), "name", "left_semi").union(windows.join(again, "name", "left_semi"))
    return found.select("portion", "context", "low", "high")


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    a, b = a[:n], b[:n]
    if a == b:
        return n
    return n - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def repeated_ranges(lefts: list[bytes], rights: list[bytes], width: int) -> list[tuple[int, int, int]]:
    """(context, low, high): windows starting ``low`` to ``high`` bytes before its anchor occur in another context.

    ``lefts`` are the bytes before each anchor, read backwards, and ``rights`` those from it on.
    Contexts that join in an interval of prefix length d repeat windows of up to d bytes after the
    anchor. Only the closest left texts matter there, so the smaller child's members are put into
    the larger one's order and compared with their neighbours; all other pairs share less than a
    pair already compared at a deeper interval.
    """
    by_left = sorted(range(len(lefts)), key=lefts.__getitem__)
    rank = [0] * len(lefts)
    for place, i in enumerate(by_left):
        rank[i] = place
    order = sorted(range(len(rights)), key=rights.__getitem__)
    found = []

    def join(one: list[int], other: list[int], depth: int) -> list[int]:
        large, small = (one, other) if len(one) >= len(other) else (other, one)
        for place in small:
            at = bisect_left(large, place)
            for beside in large[max(at - 1, 0) : at + 1]:
                shared = common_prefix(lefts[by_left[place]], lefts[by_left[beside]])
                if shared + depth >= width:
                    found.append((by_left[place], width - depth, shared))
                    found.append((by_left[beside], width - depth, shared))
            large.insert(at, place)
        return large

    stack: list[tuple[int, list[int]]] = []
    for k, i in enumerate(order):
        depth = common_prefix(rights[i], rights[order[k + 1]]) if k + 1 < len(order) else 0
        members = [rank[i]]
        while stack and stack[-1][0] >= depth:
            above, earlier = stack.pop()
            if above >= GRAM:  # anchors with different strings share no window
                members = join(earlier, members, above)
        stack.append((depth, members))
    return found


def _scan(width: int):
    def scan(table: pa.Table) -> pa.Table:
        before, texts = table["before"].to_pylist(), table["bytes"].to_pylist()
        lefts, rights = [t[:n][::-1] for t, n in zip(texts, before)], [t[n:] for t, n in zip(texts, before)]
        ranges = np.array(repeated_ranges(lefts, rights, width), dtype=np.int64).reshape(-1, 3)
        context, low, high = np.unique(ranges, axis=0).T
        found = table.select(["portion", "context"]).take(pa.array(context))
        return found.append_column("low", pa.array(low.astype(np.int32))).append_column("high", pa.array(high.astype(np.int32)))

    return scan


def _cover_words(covered: np.ndarray, block: Block, repeated: np.ndarray, n_words: int) -> None:
    """Add the windows of ``n_words`` words that are named in ``repeated``, from first to last byte."""
    sequence = WordSequence(block)
    names, valid = sequence.windows(n_words)
    word = np.searchsorted(sequence.place, np.flatnonzero(valid & contains(repeated, names)))
    np.add.at(covered, sequence.starts[word], 1)
    np.add.at(covered, sequence.ends[word + n_words - 1], -1)


def _without_repeats(width: int, n_words: int | None):
    def remove(key, docs: pa.Table, found: pa.Table) -> pa.Table:
        repeated_words = key_set(found["words"]) if n_words else None
        found = found.filter(found["context"].is_valid())
        order = np.argsort(found["context"].to_numpy().view(np.uint64), kind="stable")
        names = found["context"].to_numpy().view(np.uint64)[order]
        low, high = found["low"].to_numpy()[order], found["high"].to_numpy()[order]
        n_bytes, spans, kept = [], [], []
        for block in blocks(docs["text"]):
            contexts = _Contexts(block, width)
            own = contexts.names()
            start, end = np.searchsorted(names, own), np.searchsorted(names, own, side="right")
            times = end - start
            anchor = np.repeat(contexts.anchor, times)
            at = np.arange(len(anchor)) + np.repeat(start - (np.cumsum(times) - times), times)
            covered = np.zeros(len(block.data) + 1, dtype=np.int64)
            np.add.at(covered, anchor - high[at], 1)
            np.add.at(covered, anchor - low[at] + width, -1)
            if n_words:
                _cover_words(covered, block, repeated_words, n_words)
            removed = np.cumsum(covered[:-1]) > 0
            n_bytes.append(np.diff(block.bounds))
            starts, ends = runs(removed, block.bounds)
            text = np.searchsorted(block.bounds, starts, side="right") - 1
            own_bounds = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
            pairs = np.stack([starts, ends], axis=1) - block.bounds[text][:, None]
            inner = pa.ListArray.from_arrays(np.arange(0, 2 * len(starts) + 1, 2, dtype=np.int32), pairs.ravel())
            spans.append(pa.ListArray.from_arrays(own_bounds, inner))
            bounds = np.concatenate([[0], np.cumsum(~removed)])[block.bounds].astype(np.int64)
            data = pa.py_buffer(block.data[~removed].tobytes())
            kept.append(
                pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(bounds), data]).cast(pa.binary())
            )
        return pa.table(
            {
                "document": docs["document"],
                "n_bytes": np.concatenate([np.zeros(0, np.int64), *n_bytes]),
                "spans": pa.chunked_array(spans, pa.list_(pa.list_(pa.int64()))),
                "kept_bytes": pa.chunked_array(kept, pa.binary()),
            }
        )

    return remove


def _with_repeats(documents: DataFrame, width: int, n_words: int | None) -> PandasCogroupedOps:
    """The dealt documents, portion by portion, with the repeats that :func:`_without_repeats` removes from them."""
    ensure_checkpoint_dir(documents.sparkSession)
    tasks = tasks_for(documents)
    dealt = deal(documents, tasks)
    shared = shared_keys(dealt, tasks, _grams(width))
    holders = Window.partitionBy("context")
    named = with_answers(dealt, shared, _named_contexts(width), NAMED).repartition(tasks, "context")
    named = named.withColumns({"copies": F.sum("copies").over(holders), "sender": F.min("portion").over(holders)}).checkpoint()
    different = named.where("portion = sender").select("portion", "gram", F.col("context").alias("key"))
    strings = different.groupBy("gram").count()

    def of_strings(condition: str) -> DataFrame:
        chosen = different.join(strings.where(condition), "gram", "left_semi")
        return chosen.select("portion", "key").repartitionById(tasks * PORTIONS_PER_TASK, "portion")

    scanned = of_strings(f"count BETWEEN 2 AND {MOST_CONTEXTS}")
    contexts = with_answers(dealt, scanned, _context_texts(width, tasks * 8), CONTEXT)
    found = contexts.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(_scan(width), FOUND)
    found = found.union(named.where("copies > 1").select("portion", "context", "low", "high"))
    if not strings.where(F.col("count") > MOST_CONTEXTS).isEmpty():
        crowded = with_answers(dealt, of_strings(f"count > {MOST_CONTEXTS}"), _context_texts(width, tasks * 8), CONTEXT)
        found = found.union(_repeats_in_parts(crowded.checkpoint(), width))
    if n_words:
        words = repeated_word_windows(dealt, tasks, n_words).select("portion", F.col("key").alias("words"))
        found = found.unionByName(words, allowMissingColumns=True)
    found = found.repartitionById(tasks * PORTIONS_PER_TASK, "portion")
    return dealt.groupBy("portion").cogroup(found.groupBy("portion"))


def _others(documents: DataFrame) -> StructField:
    """All columns but the text, as :func:`deal` puts them together."""
    return StructField("document", StructType([f for f in documents.schema if f.name != "text"]))


def remove_repeated_bytes(documents: DataFrame, width: int = 400, n_words: int | None = None) -> DataFrame:
    """Per row of ``documents`` its text without bytes in strings of ``width`` bytes that occur twice or more.

    With ``n_words``, sequences of that many words that occur twice or more go too, however few bytes
    they have. Words are separated by ASCII white space, which may differ between the places.

    Returns ``document`` (a struct of all columns but ``text``), ``n_bytes``, ``spans`` (the removed
    runs as [start, end] byte offsets) and ``kept_bytes``. Null and empty texts have no bytes; of
    rows that repeat, every copy loses its strings. A cut can fall inside a character, so what is
    left need not be valid UTF-8. ``width`` must exceed ``GRAM``.
    """
    schema = StructType(
        [
            _others(documents),
            StructField("n_bytes", LongType()),
            StructField("spans", ArrayType(ArrayType(LongType()))),
            StructField("kept_bytes", BinaryType()),
        ]
    )
    return _with_repeats(documents, width, n_words).applyInArrow(_without_repeats(width, n_words), schema)


def drop_repeated_passages(documents: DataFrame, width: int = 400, n_words: int | None = None) -> DataFrame:
    """``documents`` without the strings that :func:`remove_repeated_bytes` finds, with all their columns.

    Of a character that a cut divides, the rest goes too. A document stays even if nothing of its
    text is left; ``n_chars``, if there is one, is counted anew.
    """

    remove = _without_repeats(width, n_words)

    def whole_characters(key, docs: pa.Table, found: pa.Table) -> pa.Table:
        left = remove(key, docs, found)
        texts = [t.as_py().decode("utf-8", "ignore") for t in left["kept_bytes"]]
        return pa.table({"document": left["document"], "text": pa.array(texts, pa.string())})

    # Texts are decoded where they are cut: a second Python step would double the Python processes of every task.
    schema = StructType([_others(documents), StructField("text", StringType())])
    left = _with_repeats(documents, width, n_words).applyInArrow(whole_characters, schema)
    column = {"text": F.col("text"), "n_chars": F.char_length("text").cast(dict(documents.dtypes).get("n_chars", "int"))}
    return left.select(*[column.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])
