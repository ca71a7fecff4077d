"""BPE encoding and decoding of documents as streams with constant memory.

How a byte-pair encoding starts can depend on what follows, but only through a chain of competing
merges with ever lower ranks. The longest such chain in a merge list gives its sufficient
lookahead: once that many further symbols are known, a token can no longer change and is emitted.
So even a single word of any length is encoded with a short buffer. Decoding is a state machine
fed with ids in portions of any size.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.byte_bpe import byte_alphabet

KNOWN_BYTES = 32 << 20  # memory for words met before; beyond it the memory starts anew
KNOWN_LENGTH = 64
ENTRY_BYTES = 200  # what Python needs for a remembered word besides its characters
IDS_AT_ONCE = 1 << 16
NO_MERGE = 1 << 63


def sufficient_lookahead(merges: list[tuple[str, str]], size: dict[str, int]) -> int:
    """Symbols that must be known after a token before it is certain.

    A merge (u, v) can fail because some token on v's right edge merges with what follows before v
    takes it in; that merge again depends on what follows it. ``reach[left]`` holds, by rank, the
    farthest reach of merges with that left side; ranks fall along a chain, so one pass suffices.
    """
    made: dict[str, list[int]] = defaultdict(list)
    ranks: dict[str, list[int]] = defaultdict(list)
    reach: dict[str, list[int]] = defaultdict(list)
    longest = 0
    for rank, (left, right) in enumerate(merges):
        far, edge, seen = 0, [(right, rank)], set()
        while edge:
            token, before = edge.pop()
            if (token, before) in seen:
                continue
            seen.add((token, before))
            if (k := bisect_left(ranks[token], before)) and token in reach:
                far = max(far, reach[token][k - 1])
            edge += [(merges[r][1], r) for r in made[token] if r < before]
        far += size[right]
        ranks[left].append(rank)
        reach[left].append(max(far, reach[left][-1] if reach[left] else 0))
        made[left + right].append(rank)
        longest = max(longest, far)
    return longest


class BpeTransducer:
    """Encodes words symbol by symbol, emitting each id as soon as it is certain."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str):
        alphabet = byte_alphabet()
        self._inner = [0] * 256
        self._last = [0] * 256
        for char, byte in alphabet.items():
            self._inner[byte], self._last[byte] = vocab[char], vocab[char + word_end]
        size = {t: len(t.removesuffix(word_end)) if word_end and t != word_end else len(t) for t in vocab}
        self._size = {vocab[t]: n for t, n in size.items()}
        self._merges = {
            (vocab[a], vocab[b]): r << 32 | vocab[a + b] for r, (a, b) in reversed([*enumerate(merges)])
        }
        self.lookahead = sufficient_lookahead(merges, size)
        self._buffer = 2 * self.lookahead + max(size.values())

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply merges in the order of their ranks. A merge is held as its rank and new id in one number."""
        merge = self._merges.get
        found = [merge(p, NO_MERGE) for p in zip(ids, ids[1:])]
        while found and (best := min(found)) != NO_MERGE:
            at = found.index(best)
            new = best & 0xFFFFFFFF
            ids[at : at + 2] = [new]
            del found[at]
            if at:
                found[at - 1] = merge((ids[at - 1], new), NO_MERGE)
            if at < len(found):
                found[at] = merge((new, ids[at + 1]), NO_MERGE)
        return ids

    def encode(self, word: bytes) -> Iterator[int]:
        """The ids of one non-empty word."""
        start, held = 0, []  # held: symbols from the first uncertain token on
        while len(word) - start > self._buffer:
            held = [self._inner[b] for b in word[start : start + self._buffer]]
            certain = self._buffer - self.lookahead
            end = 0
            for token in self._merge(held):
                if end + self._size[token] > certain:
                    break
                end += self._size[token]
                yield token
            start += end
        yield from self._merge([*(self._inner[b] for b in word[start:-1]), self._last[word[-1]]])


class TextEncoder:
    """Encodes whole texts as the tokenizer file says: special strings, normal form, words, merges."""

    def __init__(self, spec: dict):
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        kinds = [s["type"] for s in steps]
        splits = [s for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if kinds != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or not model["end_of_word_suffix"]:
            raise ValueError("the file is not a word-level byte-pair tokenizer of the supported form")
        self._words = regex.compile(splits[0]["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        merges = [tuple(m) for m in model["merges"]]
        self.transducer = BpeTransducer(model["vocab"], merges, model["end_of_word_suffix"])
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def _word(self, word: str) -> bytes:
        ids = np.fromiter(self.transducer.encode(word.encode()), "<u4").tobytes()
        if len(word) <= KNOWN_LENGTH:
            if self._known_bytes > KNOWN_BYTES:
                self._known.clear()
                self._known_bytes = 0
            self._known[word] = ids
            self._known_bytes += ENTRY_BYTES + len(word) + len(ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for part in self._special_split.split(text) if self._special_split else [text]:
            if part in self._special:
                out.append(self._special[part].to_bytes(4, "little"))
                continue
            # Lower case goes by single characters, so a capital sigma never becomes a final one.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self._known
            out += [known.get(w) or self._word(w) for w in self._words.findall(part)]
        return b"".join(out)


class TextDecoder:
    """Turns ids into text portion by portion.

    With a byte-level decoder in the file, tokens stand for bytes, and a character may spread over
    portions; without one, the text is the tokens with a space between them.
    """

    def __init__(self, spec: dict):
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self._bytes = bool(spec["decoder"]) and spec["decoder"]["type"] == "ByteLevel"
        if spec["decoder"] and not self._bytes:
            raise ValueError(f"decoder {spec['decoder']['type']} is not supported")
        self._tokens: list = [b"" if self._bytes else ""] * (max(tokens) + 1)
        alphabet = byte_alphabet()
        special = {t["id"] for t in spec["added_tokens"]}
        for i, token in tokens.items():
            if not self._bytes:
                self._tokens[i] = token
            elif i in special:
                self._tokens[i] = token.encode()
            else:
                self._tokens[i] = bytes(alphabet[c] for c in token)
        self.start()

    def start(self) -> None:
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def push(self, ids: Iterable[int]) -> str:
        tokens = map(self._tokens.__getitem__, ids)
        if self._bytes:
            return self._utf8.decode(b"".join(tokens))
        text = " ".join(tokens)
        text, self._begun = (" " + text if self._begun and text else text), self._begun or bool(text)
        return text

    def finish(self) -> str:
        rest = self._utf8.decode(b"", final=True)
        self.start()
        return rest


def _spec(tokenizer: str) -> dict:
    with open(tokenizer, encoding="utf-8") as f:
        return json.load(f)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> TextEncoder:
    """One encoder per Python worker process."""
    return TextEncoder(_spec(tokenizer))


@lru_cache(maxsize=1)
def _decoder(tokenizer: str) -> TextDecoder:
    """One decoder per Python worker process."""
    return TextDecoder(_spec(tokenizer))


def decode_ids(decoder: TextDecoder, ids: bytes) -> str:
    """The text of little-endian unsigned 32-bit ids, decoded in portions."""
    portions = range(0, len(ids), 4 * IDS_AT_ONCE)
    parts = [decoder.push(np.frombuffer(ids[a : a + 4 * IDS_AT_ONCE], "<u4").tolist()) for a in portions]
    return "".join([*parts, decoder.finish()])


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Per row ``doc_id`` and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

    A null text is empty and has no ids. Repeated rows are encoded each; other columns are not read.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer)
        return pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))

    return documents.select(F.col("doc_id").cast("bigint"), encode("text").alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Rows of :func:`encode_documents` with the ``text`` that their ids decode to."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoder = _decoder(tokenizer)
        return pa.array((decode_ids(decoder, i.as_py() or b"") for i in ids), pa.string(), size=len(ids))

    return encoded.select("doc_id", "ids", decode("ids").alias("text"))


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Encode documents and decode their ids again, in one pass: ``doc_id``, ``ids`` and ``text``.

    Nulls and repeated rows are handled as in :func:`encode_documents`.
    """

    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        encoder, decoder = _encoder(tokenizer), _decoder(tokenizer)
        ids = pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary(), size=len(texts))
        decoded = pa.array((decode_ids(decoder, i.as_py()) for i in ids), pa.string(), size=len(texts))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    return documents.select(F.col("doc_id").cast("bigint"), both("text").alias("found")).select("doc_id", "found.*")
