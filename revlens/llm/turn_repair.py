"""Repair the turn structure of conversations at the least cost.

A repaired conversation has the form ``(system? (user assistant)+)?``. Turns can be kept (K), given
another role (R) or deleted (D), and empty turns inserted (I). Weighted CYK parsing finds the cheapest
edits. A nonterminal (p, q) of the repair grammar derives the turns that take the form from state p to
state q: by one edit, or by the rule (p, q) -> (p, r) (r, q). A cell holds the minimal (cost, edits) of
each nonterminal for a span of turns, and spans are combined bottom-up by their length. Since both ends'
states are known, one split point per span covers all its derivations, and the work stays in proportion
to the conversation. Equal costs go to the edits that sort first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.turn_order import batch_rows, in_turn_order, to_batch

SPACE = " \t\n\x0b\x0c\r"
STATES = range(4)
# What follows a state: nothing yet (0), a system turn (1), a user turn (2), an assistant turn (3).
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FINAL = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
LEGAL = {"su", "ua", "au"}

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(cells: Iterator[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    best: Cell = {}
    for ends, derived in cells:
        if ends not in best or derived < best[ends]:
            best[ends] = derived
    return best


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans, by the rules (p, q) -> (p, r) (r, q)."""
    return _least(
        ((p, q), (a + b, x + y)) for (p, r), (a, x) in left.items() for (s, q), (b, y) in right.items() if r == s
    )


def _insertions() -> Cell:
    """The cheapest insertions from every state to every other: single ones, combined until nothing improves."""
    closure = {(p, p): (0, "") for p in STATES}
    single = closure | {(p, q): (COST["I"], "I") for (p, role), q in NEXT.items() if role in ROLES}
    while (longer := combine(closure, single)) != closure:
        closure = longer
    return closure


INSERTIONS = _insertions()


@lru_cache(maxsize=1 << 10)
def turn_cell(initial: str, fault: str) -> Cell:
    """One turn's cell: its own edits after any insertions. Blank and duplicate turns can only be deleted."""
    edits = [((p, p), (COST["D"], "D")) for p in STATES]
    if fault not in ("blank", "duplicate"):
        extra = fault == "truncated"
        for (p, role), q in NEXT.items():
            if role == initial:
                edits.append(((p, q), (COST["K"] + extra, "K")))
            if role in ROLES:
                edits.append(((p, q), (COST["R"] + extra, "R")))
    return combine(INSERTIONS, _least(edits))


def _parse(turns: list[tuple[str, str]]) -> tuple[int, str]:
    cells = [turn_cell(*turn) for turn in turns]
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2 :]
    whole = combine(cells[0], INSERTIONS) if cells else INSERTIONS
    return min(whole[0, q] for q in FINAL if (0, q) in whole)


_parse_short = lru_cache(maxsize=1 << 14)(_parse)


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """(cost, edits) that repair turns given as (first letter of the role, fault)."""
    return _parse_short(tuple(turns)) if len(turns) <= 16 else _parse(turns)


REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ("cost", pa.int64()), ("fault", pa.string()), ("gap", pa.int64()), ("illegal", pa.bool_()),
])


class _Conversation:
    """Takes a conversation's turns twice: first to find their faults and edits, then to apply these."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self._seen: set[tuple[str, str]] = set()
        self._turns: list[tuple[str, str]] = []
        self._edits: str | None = None
        self._done = self._read = self._state = 0
        self._last_turn, self._last_initial = None, None

    def learn(self, role: str, digest: str, fault: str) -> None:
        if fault != "blank":
            fault = "duplicate" if (role, digest) in self._seen else fault
            self._seen.add((role, digest))
        self._turns.append((role[:1], fault))

    def _insert(self) -> Iterator[tuple]:
        """Turns to insert at this point."""
        while self._edits[self._done : self._done + 1] == "I":
            self._done += 1
            yield self.conv_id, None, "I", ROLES[self._step("I", "")], "", COST["I"], None, 0, False

    def _step(self, edit: str, initial: str) -> str:
        """Go to the next state and return the first letter of the turn's role."""
        if edit != "K":
            initial = next(r for r in ROLES if (self._state, r) in NEXT)
        self._state = NEXT[self._state, initial]
        return initial

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if self._edits is None:
            self._seen.clear()
            self._edits = cheapest_edits(self._turns)[1]
        yield from self._insert()
        initial, fault = self._turns[self._read]
        edit = self._edits[self._done]
        self._done, self._read = self._done + 1, self._read + 1
        gap = turn - self._last_turn - 1 if None not in (turn, self._last_turn) and turn > self._last_turn else 0
        illegal = self._last_initial is not None and self._last_initial + initial not in LEGAL
        self._last_turn, self._last_initial = turn, initial
        if edit != "D":
            found = self._step(edit, initial)
            role = role if edit == "K" else ROLES[found]
        cost = COST[edit] + (edit != "D" and fault == "truncated")
        yield self.conv_id, turn, edit, role, text, cost, fault or None, gap, illegal
        if self._read == len(self._turns):
            yield from self._insert()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for rows in batch_rows(batches):
        out: list[tuple] = []
        for conv_id, applying, turn, role, digest, fault, text in rows:
            if current is None or conv_id != current.conv_id:
                current = _Conversation(conv_id)
            if applying:
                out.extend(current.apply(turn, role, text))
            else:
                current.learn(role, digest, fault)
        yield to_batch(out, REPAIRED)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The turns of every conversation after the cheapest repair, in order within each partition.

    Per turn: ``conv_id``, ``turn`` (null if inserted), ``edit`` (K, R, D or I), ``role``, ``text``, the
    edit's ``cost``, and about the turn as it was: its first ``fault`` (blank; duplicate: role and text
    seen earlier; truncated: no end of a sentence), the ``gap`` of missing turns before it, and whether its
    role is ``illegal`` after the one before. Deleted turns are listed too, with edit D. Turns are taken by
    ``turn``, nulls first, then role. Null roles and texts count as one space; an empty table stays empty.

    Texts pass through as a stream; a task remembers a digest and an edit per turn of one conversation.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "").otherwise("truncated")
    rows = conversations.select("conv_id", "turn", role.alias("role"), F.md5(text).alias("digest"), fault.alias("fault"), text.alias("text"))
    twice = F.inline(F.array(
        F.struct(F.lit(False).alias("applying"), F.lit(None).cast("string").alias("text")),
        F.struct(F.lit(True).alias("applying"), F.col("text").alias("text")),
    ))
    rows = rows.select("conv_id", "turn", "role", "digest", "fault", twice)
    ordered = in_turn_order(rows, "applying", "turn", "role", "digest")
    return ordered.select("conv_id", "applying", "turn", "role", "digest", "fault", "text").mapInArrow(
        _repair,
        "conv_id bigint, turn bigint, edit string, role string, text string, cost bigint, fault string, gap bigint, illegal boolean",
    )


REPORT = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string()),
])


class _Report:
    """Sums up the repaired turns of one conversation, taken in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self._faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self._gaps = self._illegal = self._cost = 0
        self._audit: list[str] = []
        self._digest = hashlib.sha256()
        self._begun = False

    def add(self, edit: str, role: str, text: str, cost: int, fault: str | None, gap: int, illegal: bool) -> None:
        self._audit.append(edit)
        self._gaps += gap
        self._illegal += illegal
        self._cost += cost
        if fault:
            self._faults[fault] += 1
        if edit != "D":
            self._digest.update(f"{chr(10) if self._begun else ''}{role}:{text}".encode())
            self._begun = True

    def row(self) -> tuple:
        audit, digest = "".join(self._audit), self._digest.hexdigest()
        return self.conv_id, self._gaps, *self._faults.values(), self._illegal, self._cost, audit, digest


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for rows in batch_rows(batches):
        done = []
        for conv_id, *turn in rows:
            if current is None or conv_id != current.conv_id:
                done += [current.row()] if current else []
                current = _Report(conv_id)
            current.add(*turn)
        yield to_batch(done, REPORT)
    if current:
        yield to_batch([current.row()], REPORT)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """Per conversation of :func:`repair_conversations`: its faults, the repair's cost and edits, and a digest.

    Reads the turns in the order in which the repair returns them. The digest is the SHA-256 of the repaired
    conversation as ``role:text`` lines. A conversation without turns has no row.
    """
    turns = repaired.select("conv_id", "edit", "role", "text", "cost", "fault", "gap", "illegal")
    return turns.mapInArrow(
        _report,
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )
