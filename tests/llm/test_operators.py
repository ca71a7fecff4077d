"""Operators on small tables built here, against plain Python versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from revlens.llm import (
    exact_dedup,
    key_exchange,
    near_duplicates,
    packing,
    quality_rules,
    repeated_bytes,
    repeated_words,
    token_counts,
    token_files,
    toxicity,
    word_bpe,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, row string, node int"  # the last two clash with names used inside


def _texts() -> list[str | None]:
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))
    passage, long = say(90), say(300)
    near = long.split(" ")
    near[150] = "changed"
    return [
        None, "", " \n\t", "one", "one two three", passage, say(60) + " " + passage + "\n" + say(40),
        long, " ".join(near), long.replace(" ", "\n"), "same " * 200, "x" * 3000, say(2500), "A b C d e f", "a b c d e f",
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rows = [(i + 1, text, "r", i) for i, text in enumerate(_texts())]
    return [*rows, rows[7], (None, "a row without an id", None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _uncovered(sequences: list, width: int) -> list[list[bool]]:
    seen = Counter(tuple(s[i : i + width]) for s in sequences for i in range(len(s) - width + 1))
    kept = []
    for s in sequences:
        keep = [True] * len(s)
        for i in range(len(s) - width + 1):
            if seen[tuple(s[i : i + width])] > 1:
                keep[i : i + width] = [False] * width
        kept.append(keep)
    return kept


def test_repeated_words(documents, empty, rows):
    words = [WORD.findall(t or "") for _, t, *_ in rows]
    expected = Counter(
        (r[0], len(w), " ".join(x for x, k in zip(w, keep) if k)) for r, w, keep in zip(rows, words, _uncovered(words, 35))
    )
    found = repeated_words.remove_repeated_words(documents).collect()
    assert Counter((r.document.doc_id, r.n_words, r.kept_text) for r in found) == expected
    assert repeated_words.remove_repeated_words(empty).count() == 0


def test_repeated_bytes(documents, empty, rows):
    data = [(t or "").encode() for _, t, *_ in rows]
    expected = Counter((r[0], bytes(x for x, k in zip(d, keep) if k)) for r, d, keep in zip(rows, data, _uncovered(data, 400)))
    found = repeated_bytes.remove_repeated_bytes(documents).collect()
    assert Counter((r.document.doc_id, bytes(r.kept_bytes)) for r in found) == expected
    assert all(r.n_bytes - len(r.kept_bytes) == sum(b - a for a, b in r.spans) for r in found)
    assert repeated_bytes.drop_repeated_passages(empty).columns == empty.columns
    assert repeated_bytes.drop_repeated_passages(documents).count() == len(rows)


def test_shared_keys_are_counted_over_all_portions(documents):
    lengths = lambda texts: (np.array([len(t.as_py() or "")], np.uint64) for t in texts)
    times = Counter(len(r.text or "") for r in documents.collect())
    dealt = key_exchange.deal(documents, 8)
    found = key_exchange.shared_keys(dealt, 8, lengths).select("key", "copies").distinct().collect()
    assert {r.key: r.copies for r in found} == {k: n for k, n in times.items() if n > 1}


def test_contexts_of_a_common_passage_do_not_meet_in_one_task(spark, monkeypatch):
    rng = random.Random(7)
    say = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, scan = say(450), repeated_bytes._scan

    def small_groups_only(width):
        def checked(table):
            anchors = Counter(t[n : n + 128] for t, n in zip(table["bytes"].to_pylist(), table["before"].to_pylist()))
            assert max(anchors.values(), default=0) <= 1000
            return scan(width)(table)

        return checked

    monkeypatch.setattr(repeated_bytes, "_scan", small_groups_only)
    around = [(say(300), say(300)) for _ in range(1200)]
    made = spark.createDataFrame([(i, a + passage + b) for i, (a, b) in enumerate(around)], "doc_id long, text string")
    found = {r.document.doc_id: r.spans for r in repeated_bytes.remove_repeated_bytes(made).collect()}
    # A few neighbours of the passage start or end alike by chance.
    assert all(len(s) == 1 and 290 < s[0][0] <= 300 and 750 <= s[0][1] < 760 for s in found.values())
    assert len(found) == 1200


def test_strings_with_many_contexts_lose_exactly_what_repeats(spark, monkeypatch):
    """Made-up texts around one passage, whole or cut, with changed letters and copies."""
    monkeypatch.setattr(repeated_bytes, "MOST_CONTEXTS", 20)
    rng = random.Random(11)
    say = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, texts = say(900), []
    for i in range(150):
        part = passage[rng.randrange(300) : 900 - rng.randrange(300)]
        at = rng.randrange(len(part))
        texts.append(say(rng.randrange(80)) + (part[:at] + "#" + part[at + 1 :] if i % 3 else part) + say(rng.randrange(80)))
    texts += texts[:9]
    data = [t.encode() for t in texts]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.document.doc_id: bytes(r.kept_bytes) for r in repeated_bytes.remove_repeated_bytes(made).collect()}
    assert found == {i: bytes(x for x, k in zip(d, keep) if k) for i, (d, keep) in enumerate(zip(data, _uncovered(data, 400)))}


def test_corpus_loses_short_worded_passages(spark):
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage, shorter = say("p", 51), say("q", 50)
    assert len(passage) < 250
    texts = [f"{say('a', 9)}\n{passage}\n{say('b', 9)}", f"{say('c', 9)} {passage.replace(' ', '  ')}", shorter, f"d {shorter}"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, made, "").collect()}
    assert found == {0: f"{say('a', 9)}\n\n{say('b', 9)}", 1: f"{say('c', 9)} ", 2: shorter, 3: f"d {shorter}"}


def test_near_duplicates(documents, empty, rows):
    found = defaultdict(set)
    for r in near_duplicates.near_duplicates(documents).collect():
        found[r.component_id].add(r.doc_id)
    assert {8, 9, 10} in found.values() and {14, 15} in found.values()
    assert all({i} in found.values() for i in (1, 2, 3, 4, 5, 6, 7))
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(documents).count() == len(rows) - 4


def test_near_duplicates_are_those_of_all_pairs(spark):
    """Sets of all size bands, with lines that many unrelated documents share."""
    rng = random.Random(8)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    lines = [say(20) for _ in range(3)]
    texts = []
    for i in range(90):
        words = say(rng.choice([3, 9, 25, 70, 110, 300, 900]))
        if i % 2:
            words += rng.choice(lines)
        for _ in range(rng.choice([1, 2, 4])):
            texts.append(" ".join(words))
            changes = rng.choice([1, 1, 2, len(words) // 90 + 1, len(words) // 40 + 1])
            for _ in range(changes):
                words[rng.randrange(len(words))] = "changed"
    rng.shuffle(texts)
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert 90 < len(set(group)) < len(sets)
    made = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(made).collect()}
    assert found == dict(enumerate(group))


def _family(members: int) -> list[np.ndarray]:
    """Sets of one family: each differs from the first in two shingles of its own."""
    rng = np.random.default_rng(6)
    base = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    return [np.unique(np.append(base[2:], rng.integers(0, 1 << 63, 2).astype(np.uint64))) for _ in range(members)]


def test_near_copies_cost_one_comparison_each(monkeypatch):
    compared = []
    link = near_duplicates.link
    monkeypatch.setattr(near_duplicates, "link", lambda a, b, percent: compared.append(1) or link(a, b, percent))
    sets = _family(300)
    names = [near_duplicates.signatures(s)[0][0] for s in sets]
    found = [*near_duplicates.linked_sets(names, sets, 80)]
    assert len({i for pair in found for i in pair}) == 300 and len(found) == len(compared) == 299


def test_families_in_blocks_find_the_same(spark):
    rows = [(i, i, len(s), near_duplicates.signatures(s)[0][0].view(np.int64).tolist(), s.tobytes()) for i, s in enumerate(_family(40))]
    made = spark.createDataFrame(rows, "row long, node long, n_shingles long, signatures array<long>, shingles binary")
    for block_shingles in (1 << 20, 500):
        found = near_duplicates._components(made, 80, block_shingles).collect()
        assert sorted((r.node, r.component) for r in found) == [(i, 0) for i in range(40)]


def _meet(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets choose a common signature, for some numbers of copies that other texts have of them."""
    names = [np.concatenate([n for n, _ in near_duplicates.signatures(s)]) for s in (a, b)]
    shared = np.intersect1d(*names)
    copies = np.random.default_rng(len(a)).integers(2, 9, len(shared))
    chosen = [near_duplicates.chosen_signatures(s, shared, copies) for s in (a, b)]
    return len(np.intersect1d(*chosen)) > 0


def test_signatures_meet_at_the_threshold():
    rng = np.random.default_rng(3)
    for size in (5, 12, 24, 30, 60, 120, 130, 400, 2000):
        for _ in range(20):
            union = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
            differ = rng.permutation(len(union))[: len(union) // 5]
            split = rng.integers(0, len(differ) + 1)
            a, b = (np.sort(np.delete(union, d)) for d in (differ[:split], differ[split:]))
            assert near_duplicates.link(a, b, 80)
            assert len(differ) == 0 or _meet(a, b)


def test_signatures_meet_if_all_equal_parts_are_empty():
    # Sets of 25 to 31 shingles share a scheme of three partitions with five parts each.
    hashes = np.unique(np.random.default_rng(4).integers(0, 1 << 63, 4000).astype(np.uint64))
    part = (near_duplicates.mix(hashes ^ near_duplicates.mix(np.array([3], np.uint64))) >> np.uint64(8)) % np.uint64(15)
    small = hashes[part < 10][:25]
    # Six more shingles spoil the first two partitions, and the third one is empty.
    more = [hashes[part == p][-1] for p in (0, 1, 2, 5, 6, 7)]
    large = np.union1d(small, np.array(more, np.uint64))
    assert len(large) == 31 and near_duplicates.link(small, large, 80)
    assert _meet(small, large)


def test_exact_duplicates(documents, empty, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(WORD.findall(text or ""))].append((-len(text or ""), doc_id is None, doc_id))
    found = exact_dedup.exact_duplicates(documents).collect()
    expected = Counter((i, min(g)[2], len(g)) for g in groups.values() for _, _, i in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.drop_exact_duplicates(documents).count() == len(groups)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_tokens_are_those_of_the_library(documents, empty, rows, tmp_path):
    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    lengths = Counter((i, len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(documents, path).collect()) == lengths
    token_files.write_token_files(documents, str(tmp_path / "ids"), path)
    written = token_files.token_file_digests(documents.sparkSession.read.parquet(str(tmp_path / "ids"))).collect()
    assert Counter((r.doc_id, r.n_tokens - 1) for r in written) == lengths
    before = 0
    for r in sorted(written, key=lambda r: r.start):
        assert r.start == before
        before += r.n_tokens
    assert token_counts.count_tokens(empty, path).count() == 0


@pytest.mark.parametrize("text", ["\n" * 1_200_000 + "end", "a" + " " * 1_200_000, "x" * 1_200_000])
def test_tokens_of_very_long_pieces(spark, text):
    path = _tokenizer("byte_bpe_50k.json")
    made = spark.createDataFrame([(1, text)], "doc_id long, text string")
    expected = len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(made, path).first().n_tokens == expected


def test_packing_fills_sequences_without_gaps(documents, empty, rows):
    path = _tokenizer("byte_bpe_50k.json")
    places = defaultdict(list)
    for r in packing.pack_documents(documents, path, capacity=256).collect():
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(length for pieces in places.values() for _, length in pieces)
    assert len(places) <= total / 256 * 1.05 + 1
    assert packing.pack_documents(empty, path).count() == 0


def test_word_bpe_round_trip(documents, empty, rows):
    path = _tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    found = word_bpe.decode_documents(word_bpe.encode_documents(documents, path), path).collect()
    digest = lambda ids, text: hashlib.sha256(bytes(ids) + text.encode()).digest()
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t, *_ in rows]
    expected = Counter(digest(np.array(i, "<u4").tobytes(), library.decode(i, skip_special_tokens=False)) for i in ids)
    assert Counter(digest(r.ids, r.text) for r in found) == expected
    assert sorted(word_bpe.round_trip(documents, path).collect(), key=repr) == sorted(found, key=repr)
    assert word_bpe.round_trip(empty, path).count() == 0


def test_quality_statistics_and_learned_rule(spark, documents, rows):
    found = {r.doc_id: r for r in quality_rules.text_statistics(documents).collect()}
    assert (found[1].n_words, found[1].n_repeat_words) == (0, 0)
    assert (found[11].n_words, found[11].n_repeat_words, found[11].word_chars) == (200, 200, 800)
    rng = random.Random(1)
    say = lambda extra: " ".join(f"{rng.randint(0, 10**6)}{extra * (i % 3 == 0)}" for i in range(80))
    made = spark.createDataFrame([(i, say("#$" if i % 3 == 0 else "")) for i in range(240)], "doc_id long, text string")
    labels = made.selectExpr("doc_id", "int(doc_id % 3 != 0) AS quality")
    rules = quality_rules.learn_decision_list(made, labels)
    judged = quality_rules.apply_quality_rules(made, rules).collect()
    assert all(r.kept == (r.doc_id % 3 != 0) for r in judged)


def test_toxicity_on_held_out_rows(spark, empty):
    rng = random.Random(2)
    say = lambda bad: " ".join(rng.choices([f"w{chr(97 + i)}{chr(97 + i)}" for i in range(26)], k=30) + ["nastyword"] * bad)
    made = spark.createDataFrame([(i, say(i % 4 == 0)) for i in range(400)], "doc_id long, text string")
    labels = made.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    model = toxicity.fit_toxicity(made, labels.where("doc_id < 300"))
    scores = toxicity.score_toxicity(made.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scores)
    assert toxicity.fit_toxicity(empty, labels) is None
    assert toxicity.drop_toxic(made, model).count() == 300


def test_toxicity_of_pairs_of_terms(spark):
    """Each of four terms is as often clean as toxic; only which two stand together tells. No sum of weights can."""
    rng = random.Random(3)
    fill = [f"w{chr(97 + i)}{chr(97 + i)}" for i in range(26)]
    toxic, clean = [("north", "plums"), ("south", "pears")], [("north", "pears"), ("south", "plums")]
    marks = [*toxic, *clean, (), (), (), ()]
    texts = [[*rng.choices(fill, k=8), *marks[i % 8]] for i in range(2400)]
    made = spark.createDataFrame([(i, " ".join(rng.sample(t, len(t)))) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = made.selectExpr("doc_id", "int(doc_id % 8 < 2) AS toxic")
    model = toxicity.fit_toxicity(made, labels.where("doc_id < 1600"))
    scores = toxicity.score_toxicity(made.where("doc_id >= 1600"), model).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 8 < 2) for r in scores) > 0.97 * len(scores)
