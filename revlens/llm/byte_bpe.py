"""Fast ids of a byte-level BPE tokenizer file, equal to those of the tokenizers library."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 16
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_TEXT)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes whole texts to ids; special strings inside a text become their special ids.

    The vocabulary must list its merges in the order of their ids, as byte-level files do.
    Texts with white-space runs of at least ``LONG_TEXT`` characters go through the tokenizers library itself,
    since the fast encoder's pattern engine limits backtracking.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        alphabet = byte_alphabet()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self._fast = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = sorted(special, key=len, reverse=True)
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONG_TEXT and _LONG_SPACE.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return self._fast.encode_to_numpy(text, allowed_special="all").astype(np.uint32, copy=False)

    def special_pattern(self) -> re.Pattern | None:
        """Matches the special strings that the tokenizer takes out of a text before splitting it."""
        return re.compile("|".join(map(re.escape, self._special))) if self._special else None

    def piece_lengths(self, pieces: list[str]) -> list[int]:
        """How many ids each pre-token has; pre-tokens hold no special strings."""
        return [len(self._fast.encode_ordinary(p) if len(p) < LONG_TEXT else self.encode(p)) for p in pieces]


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker process and file."""
    return ByteBpe(path)
