r"""Format conversations for training as text that can be read back turn by turn.

The template is a regular grammar::

    conversation = (prompt | answer)*
    prompt       = "[INST]" role "\n" text "[/INST]"
    answer       = text "</s>"

Each formatted turn is parsed again and compared with its source. If they differ, for instance since
the text holds ``</s>`` itself, the control strings inside the text are escaped with a backslash
behind their first character, and the turn is parsed once more. Turns end with a control string, so
what holds for each turn holds for a whole conversation: its turns joined without a separator.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.turn_order import batch_rows, in_turn_order, to_batch

ANSWERS = "assistant"
OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = re.compile(r"\[/?INST\]|</s>")
# A control string with any number of backslashes behind its first character.
_ESCAPABLE = re.compile(r"(?<=\[)(\\*)(?=/?INST\])|(?<=<)(\\*)(?=/s>)")
FORMATTED = "struct<formatted: string, loss_start: int, loss_end: int>"


def escape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m.group() + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPABLE.sub(lambda m: m.group()[1:], text)


def _write(role: str, text: str) -> str:
    if role == ANSWERS:
        return text + END
    return f"{OPEN}{role}\n{text}{CLOSE}"


def parse_conversation(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation; raises ValueError if it breaks the grammar."""
    turns, place = [], 0
    while place < len(formatted):
        prompt = formatted.startswith(OPEN, place)
        start = place + len(OPEN) if prompt else place
        stop = _CONTROL.search(formatted, start)
        if stop is None or stop.group() != (CLOSE if prompt else END):
            raise ValueError(f"turn at character {place} is not closed")
        role, line_end, text = formatted[start : stop.start()].partition("\n") if prompt else (ANSWERS, "\n", formatted[start : stop.start()])
        if not line_end:
            raise ValueError(f"turn at character {place} has no role")
        turns.append((unescape(role), unescape(text)))
        place = stop.end()
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return parse_conversation(formatted) == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn as text, with the bounds of the part that a model learns to write (an answer's text)."""
    role = role.replace("\n", " ")
    written = text
    formatted = _write(role, written)
    if not _reads_back(formatted, role, text):
        written = escape(text)
        formatted = _write(role if role == ANSWERS else escape(role), written)
        if not _reads_back(formatted, role, text):
            raise ValueError(f"the template cannot hold a turn of role {role!r}")
    return formatted, 0, len(written) if role == ANSWERS else 0


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Per row of ``conversations``: ``conv_id``, ``turn``, ``role``, ``formatted``, ``loss_start`` and ``loss_end``.

    A conversation's training text is its ``formatted`` texts in the order of ``turn``; each holds its
    loss mask as character bounds. A null or empty text gives an empty turn and a null role an empty
    one; a line break in a role becomes a space. Repeated rows are turns like all others. Other columns are not read.
    """

    @F.arrow_udf(FORMATTED)
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turns = [format_turn(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        text, start, end = zip(*turns) if turns else ((), (), ())
        parts = [pa.array(text, pa.string()), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
        return pa.StructArray.from_arrays(parts, ["formatted", "loss_start", "loss_end"])

    rows = conversations.select("conv_id", "turn", "role", formatted("role", "text").alias("found"))
    return rows.select("conv_id", "turn", "role", "found.*")


READ_BACK = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, begun = None, False
    for rows in batch_rows(batches):
        done = []
        for conv_id, formatted, start, end in rows:
            if not begun or conv_id != current:
                if begun:
                    done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                current, begun = conv_id, True
                n_turns = loss_chars = chars = 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, text in parse_conversation(formatted):
                turns.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            learned = unescape(formatted[start:end])
            loss.update(learned.encode())
            loss_chars += len(learned)
            chars += len(formatted)
        yield to_batch(done, READ_BACK)
    if begun:
        yield to_batch([(current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)], READ_BACK)


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what :func:`format_conversations` wrote, parsed back.

    A digest takes a conversation's turns one after the other, so each is read by one task, as a stream.
    """
    rows = in_turn_order(formatted, "turn", "role", "formatted").select("conv_id", "formatted", "loss_start", "loss_end")
    return rows.mapInArrow(
        _read_back,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
