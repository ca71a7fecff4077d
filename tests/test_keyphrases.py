"""Key phrases against a direct Python implementation of the same term features."""

from __future__ import annotations

import math
import statistics

import pytest
import regex

from revlens.operators.keyphrases import DEDUP_LIMIT, STOPWORDS, TOP, keyphrases

# Made-up review texts, including odd ones (empty, one word, repeats, acronyms).
DOCS = [
    "The Bluetooth connection drops every time. Bluetooth audio lags badly! Fix the Bluetooth connection please.",
    "Great app. Love the offline mode and the dark mode. Offline mode works on the train.",
    "",
    "Crash",
    "GPS GPS GPS keeps failing, GPS tracking is broken. Support never replied to my GPS ticket.",
    "Payment failed twice; payment page froze. Refund please!\nStill waiting for the refund.",
]


def is_stop(term):
    return term in STOPWORDS or len(term) < 3 or regex.fullmatch(r"[\p{N}'’-]+", term) is not None


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(text):
    toks = []
    for s, sent in enumerate(regex.split(r"(?<=[.!?])[ \t\n\x0B\f\r]+|[\r\n]+", text)):
        ws = regex.findall(r"[\p{L}\p{N}][\p{L}\p{N}'’-]*", sent)
        for i, w in enumerate(ws):
            toks.append(dict(s=s, w=i, word=w, term=w.lower(), left=ws[i - 1].lower() if i > 0 else None,
                             right=ws[i + 1].lower() if i + 1 < len(ws) else None))
    if not toks:
        return []
    terms = {}
    for t in toks:
        terms.setdefault(t["term"], []).append(t)
    n_sent = max(t["s"] for t in toks) + 1
    cand_tf = [len(v) for k, v in terms.items() if not is_stop(k)]
    mean_tf = statistics.mean(cand_tf) if cand_tf else None
    std_tf = statistics.pstdev(cand_tf) if cand_tf else 0.0
    max_tf = max(len(v) for v in terms.values())
    score = {}
    for term, occ in terms.items():
        tf = len(occ)
        upper = sum(1 for o in occ if o["w"] > 0 and regex.match(r"\p{Lu}", o["word"]))
        acr = sum(1 for o in occ if regex.fullmatch(r"\p{Lu}{2,}", o["word"]))
        case = max(upper, acr) / (1 + math.log(tf))
        pos = math.log(math.log(3 + statistics.median(o["s"] for o in occ)))
        freq = tf / max((mean_tf or 0) + std_tf, 1e-9) if mean_tf is not None else None
        lefts = [o["left"] for o in occ if o["left"]]
        rights = [o["right"] for o in occ if o["right"]]
        dl = len(set(lefts)) / len(lefts) if lefts else 0.0
        dr = len(set(rights)) / len(rights) if rights else 0.0
        rel = 1 + (dl + dr) * tf / max_tf
        spread = len({o["s"] for o in occ}) / n_sent
        if freq is not None:
            score[term] = rel * pos / (case + freq / rel + spread / rel)
    phrases = {}
    for t in toks:
        if is_stop(t["term"]):
            continue
        phrases.setdefault((t["term"], None), 0)
        phrases[(t["term"], None)] += 1
        if t["right"] is not None and not is_stop(t["right"]):
            phrases.setdefault((t["term"], t["right"]), 0)
            phrases[(t["term"], t["right"])] += 1
    cands = []
    for (a, b), n in phrases.items():
        s1, s2 = score[a], (score[b] if b else None)
        prod = s1 * (s2 if s2 is not None else 1.0)
        total = s1 + (s2 or 0.0)
        cands.append((prod / (n * (1 + total)), a if b is None else f"{a} {b}"))
    picked = []
    for sc, ph in sorted(cands):
        if len(picked) < TOP and all(
            1 - levenshtein(p, ph) / max(len(p), len(ph), 1) <= DEDUP_LIMIT for _, p in picked
        ):
            picked.append((sc, ph))
    return picked


def test_keyphrases_match_direct_implementation(spark):
    df = spark.createDataFrame(list(enumerate(DOCS)), "id bigint, text string")
    got = {}
    for r in keyphrases(df).collect():
        got.setdefault(r.id, []).append((r.rank, r.keyphrase, r.score))
    for i, text in enumerate(DOCS):
        want = brute(text)
        mine = sorted(got.get(i, []))
        assert [p for _, p, _ in mine] == [p for _, p in want], text
        for (_, _, s), (w, _) in zip(mine, want):
            assert s == pytest.approx(w, rel=1e-9)
    assert len(got[0]) == TOP and 2 not in got


def test_words_are_never_shuffled(spark):
    df = spark.range(3).selectExpr("id", "'The battery drains. Battery life is short' AS text")
    plan = keyphrases(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
