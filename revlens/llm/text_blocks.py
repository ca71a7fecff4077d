"""Vectorised access to the texts of Arrow batches: byte blocks, word bounds and range hashes.

Texts are handled as UTF-8 bytes in blocks of a few documents, so the working memory of a
task depends on the block size and on the longest single text, not on the batch. Nulls
count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# [\x20\x09-\x0D], the characters that separate words. UTF-8 never uses them inside a character.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for exponents 0 to n."""
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class RangeHash:
    """64-bit hashes of any range ``[i, j)`` of a sequence; equal ranges get equal hashes anywhere."""

    def __init__(self, values: np.ndarray):
        up, self._down = _power_tables(len(values))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + length)

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all ranges of one width, by start."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width : width + n] - self._sums[:n]) * self._down[:n] + np.uint64(width))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


@dataclass
class Block:
    """Texts ``first`` to ``first + len(bounds) - 1`` of a batch; text k is data[bounds[k]:bounds[k + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of a column as blocks of about ``size`` bytes; a longer text has a block of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    texts = texts.cast(pa.large_string()) if texts.type != pa.large_string() else texts
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        start, end = offsets[first], offsets[last]
        yield Block(first, data[start:end], offsets[first : last + 1] - start)
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true bytes; runs never cross a text's bounds."""
    joined = np.zeros(len(inside) + 1, dtype=bool)  # byte i belongs with byte i - 1
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    return np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words ``[^\\x20\\x09-\\x0D]+`` of a block, and per text the index of its first word."""
    starts, ends = runs(~SPACE[block.data], block.bounds)
    return starts, ends, np.searchsorted(starts, block.bounds)
