"""Token counts of documents without producing their ids.

Byte-level BPE never merges across pre-tokens, so a document's count is the sum over its
pre-tokens. Each block of documents is split into pre-tokens, every distinct pre-token of the
task is counted once, and the counts are joined to the documents' pre-token frequencies and
summed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import PATTERN, load_byte_bpe

# Distinct pre-tokens a task remembers; beyond it the memory starts anew and counts stay exact.
MEMORY = 1 << 20
PIECES_AT_ONCE = 1 << 16


class PreTokenCounts:
    """Counts tokens of texts through the counts of their distinct pre-tokens."""

    def __init__(self, tokenizer: str):
        self._bpe = load_byte_bpe(tokenizer)
        self._special = self._bpe.special_pattern()
        self._pretokens = regex.compile(PATTERN)
        self._known: dict[str, int] = {}

    def _frequencies(self, text: str) -> tuple[int, Iterator[Counter]]:
        """The number of special strings, and pre-token frequencies in bounded portions."""
        parts = self._special.split(text) if self._special else [text]

        def portions():
            for part in parts:
                if len(part) <= PIECES_AT_ONCE:
                    yield Counter(self._pretokens.findall(part))
                else:
                    found = (m.group() for m in self._pretokens.finditer(part))
                    while portion := Counter(islice(found, PIECES_AT_ONCE)):
                        yield portion

        return len(parts) - 1, portions()

    def count(self, text: str) -> int:
        total, portions = self._frequencies(text)
        for frequencies in portions:
            known = self._known
            if new := [p for p in frequencies if p not in known]:
                if len(known) + len(new) > MEMORY:
                    known.clear()
                    new = list(frequencies)
                known.update(zip(new, self._bpe.piece_lengths(new)))
            total += sum(n * known[p] for p, n in frequencies.items())
        return total


def _counter(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PreTokenCounts(tokenizer)
        for batch in batches:
            texts = batch.column("text")
            totals = np.fromiter((counts.count(t.as_py() or "") for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals)], ["doc_id", "n_bytes", "n_tokens"]
            )

    return count


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    A null text counts as empty; repeated rows are counted each; other columns are not read.
    """
    rows = documents.select(
        F.col("doc_id").cast("bigint"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    return rows.mapInArrow(_counter(tokenizer), "doc_id bigint, n_bytes bigint, n_tokens bigint")
