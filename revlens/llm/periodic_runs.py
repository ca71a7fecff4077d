"""Find stretches of words that repeat with a fixed period, and keep one copy of each.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words by the first place where
the same words stand, each length from two names of the length before. Per length, the later
occurrences of a stretch within four times its length propose periods: where copies overlap, their
distances form an arithmetic progression. A proposed period is extended to both sides with the
names, longest first, so the work grows with n log n however often a word repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 19
RESULT = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _groups(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (ascending) whose key occurs more than once, ordered by key, and the number of each one's group."""
    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    starts = np.concatenate([[True], keys[1:] != keys[:-1]])
    repeated = ~starts | ~np.concatenate([starts[1:], [True]])
    return places[repeated], np.cumsum(starts[repeated]) - 1


class BasicFactors:
    """Names of all stretches of 1, 2, 4, ... symbols; the last symbol must occur nowhere else.

    ``names[k][i]`` is the first place that holds the same 2**k symbols as place i.
    """

    def __init__(self, first_places: np.ndarray):
        n = len(first_places)
        self.names: list[np.ndarray] = []
        self.repeated: list[tuple[np.ndarray, np.ndarray]] = []
        places, group = _groups(np.arange(n), first_places) if n else (np.zeros(0, int), np.zeros(0, int))
        while len(places):
            firsts = places[np.concatenate([[True], group[1:] != group[:-1]])]
            names = np.arange(n)
            names[places] = firsts[group]
            self.names.append(names)
            self.repeated.append((places, group))
            found = np.zeros(n + (1 << len(self.names)), dtype=bool)
            found[places] = True
            width = 1 << (len(self.names) - 1)
            both = np.flatnonzero(found[:n] & found[width : n + width])
            if not len(both):
                break
            places, group = _groups(both, names[both] * n + names[both + width])

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places a and b on (a < b) are alike."""
        same = np.zeros_like(a)
        for k in reversed(range(len(self.names))):
            same += (self.names[k][a + same] == self.names[k][b + same]).astype(a.dtype) << k
        return same

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols just before places a and b (a < b) are alike."""
        same = np.zeros_like(a)
        for k in reversed(range(len(self.names))):
            x, y = a - same - (1 << k), b - same - (1 << k)
            same += ((x >= 0) & (self.names[k][np.maximum(x, 0)] == self.names[k][np.maximum(y, 0)])).astype(a.dtype) << k
        return same


def _proposed(places: np.ndarray, group: np.ndarray, n: int, width: int, done: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places with the same ``width`` symbols, a period of ``2 * width`` to ``4 * width - 1`` apart.

    A run of such a period holds, within its first period, a stretch that starts at a multiple of
    ``width``; so only those need their later occurrences. Where ``done`` says that a run of a
    shorter period goes on beyond all of these, they can only give multiples of that period.
    """
    keys = group * n + places
    anchors = np.flatnonzero((places % width == 0) & (done[places] < places + 5 * width))
    at, base = places[anchors], group[anchors] * n
    first = np.searchsorted(keys, base + np.minimum(at + (2 * width if width > 1 else 1), n))
    count = np.searchsorted(keys, base + np.minimum(at + 4 * width, n)) - first
    total = np.cumsum(count)
    start = 0
    while start < len(at):
        before = total[start - 1] if start else 0
        end = max(int(np.searchsorted(total, before + PAIRS_AT_ONCE, side="right")), start + 1)
        size = count[start:end]
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        yield np.repeat(at[start:end], size), places[np.repeat(first[start:end], size) + inner]
        start = end


def find_runs(first_places: np.ndarray, shortest: int) -> np.ndarray:
    """All runs as rows (start, end, period), by start, then period.

    A run has at least ``shortest`` symbols and two periods, its period is its smallest, and no
    neighbouring symbol continues it.
    """
    n = len(first_places)
    factors = BasicFactors(first_places)
    runs = np.zeros((0, 3), dtype=np.int64)
    done = np.zeros(n, dtype=np.int64)
    for k, (places, group) in enumerate(factors.repeated):
        found = [runs]
        for a, b in _proposed(places, group, n, 1 << k, done):
            start, end = a - factors.common_before(a, b), b + factors.common_after(a, b)
            twice = end - start >= 2 * (b - a)
            found.append(np.unique(np.stack([start, end, b - a], axis=1)[twice], axis=0))
        runs = np.concatenate(found)
        # The same stretch also has the multiples of its period; sorting puts the smallest first.
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs
        short = runs[runs[:, 2] <= 2 << k]
        done = np.zeros(n, dtype=np.int64)
        np.maximum.at(done, short[:, 0], short[:, 1])
        done = np.maximum.accumulate(done)
    runs = runs[runs[:, 1] - runs[:, 0] >= shortest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[list[bytes]], shortest: int) -> Iterator[dict]:
    """Word count, runs and remaining words of texts given as words."""
    bounds = np.cumsum([0] + [len(words) + 1 for words in texts])
    names = np.arange(bounds[-1])  # the place after each text keeps a name of its own, so no run crosses it
    for words, base in zip(texts, bounds.tolist()):
        seen: dict[bytes, int] = {}
        names[base : base + len(words)] = [seen.setdefault(w, i) for i, w in enumerate(words, base)]
    runs = find_runs(names, shortest)
    dropped = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    keep = np.cumsum(dropped) == 0
    rows = np.searchsorted(runs[:, 0], bounds)
    for words, base, first, last in zip(texts, bounds.tolist(), rows[:-1], rows[1:]):
        own = [{"start": s - base, "length": e - s, "period": p} for s, e, p in runs[first:last].tolist()]
        kept = [w for w, k in zip(words, keep[base : base + len(words)].tolist()) if k] if own else words
        yield {"n_words": len(words), "runs": own, "collapsed": b" ".join(kept).decode()}


def collapse_runs(documents: DataFrame, shortest: int = 12) -> DataFrame:
    """Per row of ``documents``: ``document`` (all its columns), ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists start (word number from 0), length and period, in words, of every maximal run of
    at least ``shortest`` words and two periods. ``collapsed`` is the text without the words that
    follow a run's first period, its words joined by one space. Words are separated by
    ``[\\x20\\x09-\\x0D]``. A null or empty text has no words and no runs; every repeated row is
    handled by itself, and an empty table gives an empty result.
    """

    @F.arrow_udf(RESULT)
    def collapsed(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for text in texts:
            # Splitting bytes, unlike text, knows these separators only.
            waiting.append((text.as_py() or "").encode().split())
            size += len(waiting[-1])
            if size >= WORDS_AT_ONCE:
                found += _collapse(waiting, shortest)
                waiting, size = [], 0
        found += _collapse(waiting, shortest) if waiting else []
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())]))

    rows = documents.select(F.struct("*").alias("document"), collapsed("text").alias("found"))
    return rows.select("document", "found.*")
