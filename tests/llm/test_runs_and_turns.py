"""Periodic runs, chat formatting and turn repair against plain Python versions. All texts and chats are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from revlens.llm import chat_format, periodic_runs, turn_repair

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run, by trying each period."""
    period_of: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i + p - start >= max(2 * p, shortest):
                    period_of.setdefault((start, i + p), p)
                start = i + 1
    return sorted((s, e, p) for (s, e), p in period_of.items())


def _periodic(rng: random.Random) -> list[int]:
    letters, n = rng.choice([1, 2, 3, 6]), rng.randint(0, 80)
    words = [rng.randrange(letters) for _ in range(n)]
    if n > 4:
        start = rng.randrange(n - 2)
        period = rng.randint(1, (n - start) // 2)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        words[rng.randrange(n)] = rng.randrange(letters)
    return words


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_are_those_found_by_trying_every_period(shortest):
    rng = random.Random(3)
    for _ in range(400):
        words = _periodic(rng)
        first: dict[int, int] = {}
        names = np.array([first.setdefault(w, i) for i, w in enumerate(words)] + [len(words)])
        assert [tuple(r) for r in periodic_runs.find_runs(names, shortest).tolist()] == _plain_runs(words, shortest)


def test_collapsed_documents(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "no " * 11, "no " * 12, "again and " * 40_000]
    texts += ["\t".join(f"w{w}" for w in _periodic(rng)) for _ in range(60)]
    rows = [(i // 2, t, "r", i) for i, t in enumerate([*texts, texts[-1]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    for r in periodic_runs.collapse_runs(documents).collect():
        words = WORD.findall(r.document.text or "")
        runs = _plain_runs(words, 12) if len(words) < 100 else [(0, len(words), 2)]
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        assert [(x.start, x.start + x.length, x.period) for x in r.runs] == runs
        assert (r.n_words, r.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in dropped))
    assert periodic_runs.collapse_runs(documents).count() == len(rows)
    assert periodic_runs.collapse_runs(documents.limit(0)).count() == 0


CONTROL = ["[INST]", "[/INST]", "</s>", "[\\INST]", "<\\\\/s>", "[", "<", "\\", "/s>", "INST]", "\n", "é", "word "]


def test_formatted_conversations_read_back_as_they_were():
    rng = random.Random(5)
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "system", "", "[INST]"]), "".join(rng.choices(CONTROL, k=rng.randint(0, 6)))) for _ in range(3)]
        formatted = [chat_format.format_turn(*t) for t in turns]
        assert chat_format.parse_conversation("".join(f for f, *_ in formatted)) == turns
        learned = [chat_format.unescape(f[a:b]) for f, a, b in formatted]
        assert learned == [text if role == "assistant" else "" for role, text in turns]
    assert chat_format.format_turn("user", "plain [text]")[0] == "[INST]user\nplain [text][/INST]"
    with pytest.raises(ValueError):
        chat_format.parse_conversation("no end")


CHATS = "conv_id long, turn long, role string, text string, formatted string"


def test_formatted_digests(spark):
    rows = [(1, 1, "assistant", "Yes.</s>", ""), (1, 0, "user", None, ""), (1, None, None, "x", None), (2, 0, "assistant", "é" * 70_000, "")]
    chats = spark.createDataFrame([*rows, rows[-1]], CHATS).repartition(3)
    found = {r.conv_id: r for r in chat_format.formatted_digests(chat_format.format_conversations(chats)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].turns_sha256 == sha("\nx\nuser\n\nassistant\nYes.</s>\n")
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, 8, sha("Yes.</s>"))
    assert (found[2].n_turns, found[2].loss_chars, found[2].loss_sha256) == (2, 140_000, sha("é" * 140_000))
    assert chat_format.formatted_digests(chat_format.format_conversations(chats.limit(0))).count() == 0


def _cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Edits found by trying all, cheapest first."""
    waiting, seen = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, state = heapq.heappop(waiting)
        if at == len(turns) and state in (0, 3):
            return cost, edits
        if (at, state) in seen:
            continue
        seen.add((at, state))
        initial, fault = turns[at] if at < len(turns) else ("", "blank")
        extra = fault == "truncated"
        for before, role, after in [(0, "s", 1), (0, "u", 2), (1, "u", 2), (2, "a", 3), (3, "u", 2)]:
            if before != state:
                continue
            if role != "s":
                heapq.heappush(waiting, (cost + 2, edits + "I", at, after))
            if fault in ("", "truncated"):
                if role == initial:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, after))
                if role != "s":
                    heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, after))
        if at < len(turns):
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, state))


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(6)
    for _ in range(600):
        turns = [(rng.choice("suaaux"), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(rng.randint(0, 20))]
        assert turn_repair.cheapest_edits(turns) == _cheapest(turns)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hello?", ""), (1, 1, "assistant", "Hello!", ""),
        (2, 0, "user", "Hello?", ""), (2, 0, "user", "Hello?", ""), (2, 3, "assistant", "It stops", ""), (2, 4, "user", " \n", ""),
        (3, None, None, None, ""), (4, 0, "assistant", "Alone.", ""),
        *[(5, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "") for i in range(3001)],
    ]
    repaired = turn_repair.repair_conversations(spark.createDataFrame(rows, CHATS).repartition(3))
    turns = defaultdict(list)
    for r in repaired.collect():
        turns[r.conv_id].append((r.edit, r.role, r.text))
    assert turns[1] == [("K", "user", "Hello?"), ("K", "assistant", "Hello!")]
    assert turns[2] == [("K", "user", "Hello?"), ("D", "user", "Hello?"), ("K", "assistant", "It stops"), ("D", "user", " \n")]
    assert turns[4] == [("I", "user", ""), ("K", "assistant", "Alone.")]
    found = {r.conv_id: tuple(r)[1:-1] for r in turn_repair.repair_reports(repaired).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2] == (2, 1, 1, 1, 1, 7, "KDKD")
    assert found[3] == (0, 1, 0, 0, 0, 3, "D")
    assert found[5] == (0, 0, 0, 0, 0, 2, "K" * 3000 + "KI")
    assert turn_repair.repair_reports(turn_repair.repair_conversations(repaired.limit(0))).count() == 0
