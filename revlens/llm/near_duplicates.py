"""Join documents whose word shingles overlap by at least 80 %, with PartEnum signatures.

Two sets at that similarity differ in at most a quarter of the smaller one's size. So with the
shingles dealt into partitions by hash, sets of a similar size agree on some partition, or on some
subset of a partition's parts. Every set gives one signature per such choice; documents without a
signature in common are never compared. Sets in a band of sizes share a scheme; those near the end
of a band also use the next one's. Of its single partitions, a large set needs only some in an order
common to all sets: it takes those with the rarest content in the table, which shared lines are not.

Sets that chains of common signatures connect form a family. A task walks through a family from link
to link: it compares each set with those that share a signature and weren't reached before, so copies
of one text cost about one comparison each. A family too large for one task is dealt into blocks, and
every two blocks meet in a task. Documents with equal sets count as one throughout. Sets and signatures
are named by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.key_exchange import contains, deal, shared_keys, tasks_for
from revlens.llm.text_blocks import LOWER, RangeHash, blocks, byte_values, mix, words
from revlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SMALL, MIDDLE = 24, 128
BLOCK_SHINGLES = 1 << 21  # 16 MB of shingles; a task compares two blocks at most
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SUBSETS = np.array([[i in s for s in combinations(range(5), 3)] for i in range(5)], dtype=np.uint64)
SLOT_BITS = 18
BROADCAST_SETS = 1 << 19  # at most 16 MB of row numbers; more sets are joined by shuffle
NAME_BITS = np.uint64(40)  # equal names only lead to a comparison, so short ones lose nothing and take less space
DESCRIBED = "row long, doc_id long, n_shingles long, node long, signatures array<long>, shingles binary"


@lru_cache(maxsize=1)
def _bands() -> np.ndarray:
    """First sizes of the bands; sets of linked documents lie in one band or in neighbouring ones."""
    starts = [1, SMALL + 1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 5 // 4 + 1 if starts[-1] < MIDDLE else starts[-1] * 5 // 2)
    return np.array(starts)


def _short(names: np.ndarray) -> np.ndarray:
    return np.unique(names >> (np.uint64(64) - NAME_BITS))


def signatures(shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Groups of distinct signatures of a set, given as sorted distinct hashes, and how many of each group it needs.

    Linked sets share a signature in some group among the first ones needed, in any order common to all sets.
    """
    size = len(shingles)
    if size < 4:
        return []  # linked only with equal sets
    allowed = size // 4
    band = int(np.searchsorted(_bands(), size, side="right"))
    found = []
    # A linked set can lie in the next band only if this one is large for its own.
    for scheme in (band, band + 1) if size * 5 // 4 >= _bands()[band] else (band,):
        largest = int(_bands()[scheme]) - 1
        salt = mix(np.array([scheme + 1], np.uint64))
        if largest <= SMALL:
            # Of the first common shingles, three rank among the first allowed + 3 of either set.
            first = mix(shingles[: allowed + 3] + salt)
            names = _short(mix(first[list(combinations(range(len(first)), 3))].sum(axis=1)))
            found.append((names, len(names)))
            continue
        place, value = mix(shingles ^ salt), mix(shingles + salt)
        if largest <= MIDDLE:
            # Some partition holds at most two differences, so three of its five parts agree.
            n = largest // 4 // 3 + 1
            cell = ((place >> np.uint64(8)) % np.uint64(n * 5)).astype(np.int64)
            sums, counts = np.zeros(n * 5, np.uint64), np.bincount(cell, minlength=n * 5)
            np.add.at(sums, cell, value)
            joined = sums.reshape(n, 5) @ _SUBSETS + np.arange(10, dtype=np.uint64)
            filled = counts.reshape(n, 5) @ _SUBSETS.astype(np.int64) > 0
            # Sets that agree on empty parts need a shingle too: the first common one is among these of either.
            empty = mix(np.flatnonzero(~filled).astype(np.uint64) + np.uint64(1))
            names = _short(np.concatenate([mix(joined[filled]), mix(value[: allowed + 1] + empty[:, None]).ravel()]))
            found.append((names, len(names)))
            continue
        # Each difference spoils one partition, so of the first ones in a common order one agrees.
        part = ((place >> np.uint64(8)) % np.uint64(largest // 3)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        heads = np.flatnonzero(np.diff(part[order], prepend=-1))
        found.append((_short(mix(np.add.reduceat(value[order], heads))), allowed + 1))
    return found


def chosen_signatures(shingles: np.ndarray, shared: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """The signatures that a set needs and shares; ``copies`` counts the sorted keys ``shared`` in the whole table."""
    found = [np.zeros(0, np.uint64)]
    for names, needed in signatures(shingles):
        times = np.ones(len(names), np.int64)
        known = contains(shared, names)
        times[known] = copies[np.searchsorted(shared, names[known])]
        first = np.lexsort((names, times))[:needed]
        found.append(names[first[times[first] > 1]])
    return np.unique(np.concatenate(found))


def shingle_sets(texts) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its shingles; ASCII capitals count as small letters."""
    for block in blocks(texts):
        starts, ends, first = words(block)
        names = mix(RangeHash(byte_values(LOWER[block.data]))(starts, ends) + np.uint64(1))
        shingles = RangeHash(names).windows(SHINGLE_WORDS)
        whole = RangeHash(names)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield whole(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def set_name(shingles: np.ndarray) -> int | None:
    """One fingerprint for a set; None for the empty one."""
    total = np.add.reduce(mix(shingles ^ _ODD), keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else None


def _set_signatures(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    seen = set()
    for shingles in shingle_sets(texts):
        if (name := set_name(shingles)) not in seen:
            seen.add(name)
            yield np.concatenate([np.zeros(0, np.uint64), *(names for names, _ in signatures(shingles))])


def _described(key, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """All rows of a portion; the first of each set with shared signatures carries what a comparison needs."""
    keys = answers["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    shared, copies = keys[order], answers["copies"].to_numpy()[order]
    seen: set[int] = set()
    columns: list[list] = [[], [], [], []]
    for shingles in shingle_sets(docs["text"]):
        name, found = set_name(shingles), (None, None)
        if name is not None and name not in seen:
            seen.add(name)
            own = chosen_signatures(shingles, shared, copies)
            if len(own):
                found = own.view(np.int64), shingles.tobytes()
        for column, value in zip(columns, (len(shingles), name, *found)):
            column.append(value)
    ids = docs["document"].combine_chunks()
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())
    arrays = [ids.field("row"), ids.field("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))]
    return pa.table(arrays, names=["row", "doc_id", "n_shingles", "node", "signatures", "shingles"])


def link(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = np.count_nonzero(contains(a, b))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_sets(signatures: list[np.ndarray], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links (places of two sets) that connect all sets which links connect; each one reaches a new set."""
    sizes = np.array([len(s) for s in sets])
    slots = [(s >> np.uint64(64 - SLOT_BITS)).astype(np.int32) for s in sets]
    places = np.repeat(np.arange(len(sets)), [len(s) for s in signatures])
    _, names = np.unique(np.concatenate(signatures), return_inverse=True)
    order = np.argsort(names, kind="stable")
    sharing = np.split(places[order], np.flatnonzero(np.diff(names[order])) + 1)
    names = np.split(names, np.cumsum([len(s) for s in signatures])[:-1])
    waiting, taken = np.ones(len(sets), bool), np.zeros(1 << SLOT_BITS, bool)
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            one = reached.pop()
            for name in names[one]:
                sharing[name] = sharing[name][waiting[sharing[name]]]
            others = np.unique(np.concatenate([sharing[name] for name in names[one]]))
            others = others[100 * np.minimum(sizes[others], sizes[one]) >= percent * np.maximum(sizes[others], sizes[one])]
            if not len(others):
                continue
            # Equal shingles have equal slots, so this counts at least the common ones.
            taken[slots[one]] = True
            firsts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat(taken[np.concatenate([slots[i] for i in others])], firsts, dtype=np.int64)
            taken[slots[one]] = False
            for other in others[100 * common >= percent * (sizes[others] + sizes[one] - common)].tolist():
                if link(sets[one], sets[other], percent):
                    waiting[other] = False
                    reached.append(other)
                    yield one, other


def connect(links: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the links (a, b); a component is named by its smallest node."""
    edges, before = links.select("a", "b").where("a != b").distinct().checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("component")).distinct()
        before = state
        # Link every node's larger neighbours, then its smaller ones, with the smallest node around it.
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        lower = edges.join(smallest, "a").where("b != low").select(F.greatest("b", "low").alias("a"), F.least("b", "low"))
        edges = smallest.union(lower).toDF("a", "b").distinct().checkpoint()


def _families(candidates: DataFrame) -> DataFrame:
    """(node, family) of all sets that chains of common signatures connect with another one."""
    members = candidates.select(F.explode("signatures").alias("signature"), F.col("node").alias("a"))
    first = F.min("a").over(Window.partitionBy("signature"))
    return connect(members.withColumn("b", first)).withColumnRenamed("component", "family")


def _components(candidates: DataFrame, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(node, component) of all sets that link with another one; ``candidates`` can hold copies of a set."""

    def compared(key, sets):
        nodes = sets["node"].to_numpy()
        names = [np.array(s.values, np.int64) for s in sets["signatures"]]
        shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets["shingles"]]
        links = np.array([*linked_sets(names, shingles, percent)], np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    # One row of every set, chosen without moving the sets themselves.
    chosen = candidates.groupBy("node").agg(F.min("row").alias("row"), F.max("n_shingles").alias("size"))
    chosen = chosen.join(_families(candidates), "node").select("row", "size", "family").checkpoint()
    large = chosen.groupBy("family").agg(F.ceil(F.sum("size") / block_shingles).alias("blocks")).where("blocks > 1")
    # One row per family of more than a block, so broadcasting is safe.
    places = chosen.join(F.broadcast(large), "family", "left").select("row", "family", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    if chosen.count() <= BROADCAST_SETS:
        places = F.broadcast(places)
    sets = candidates.select("row", "node", "signatures", "shingles").join(places, "row")
    own = F.pmod(F.xxhash64("node"), "blocks")
    sets = sets.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    sets = sets.where("blocks = 1 OR own != met").withColumns({"one": F.least("own", "met"), "other": F.greatest("own", "met")})
    sets = sets.select("family", "one", "other", "node", "signatures", "shingles")
    return connect(sets.groupBy("family", "one", "other").applyInArrow(compared, "a long, b long"))


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of ``documents`` its group of near duplicates.

    Documents link when their sets of five-word shingles share at least ``percent`` (80 or more) of
    their union; a text of one to four words is one shingle. Returns ``row`` (a row number),
    ``doc_id``, ``n_shingles``, ``component`` (null for texts without words) and ``component_id``,
    the smallest ``doc_id`` that links reach. Null and empty texts link with nothing and keep their
    own ``doc_id``; repeated rows link with each other.
    """
    if percent < 80:
        raise ValueError("signatures cover similarities of 80 % or more")
    ensure_checkpoint_dir(documents.sparkSession)
    row = F.monotonically_increasing_id().alias("row")
    texts = documents.select(row, F.col("doc_id").cast("long").alias("doc_id"), "text")
    tasks = tasks_for(texts)
    dealt = deal(texts, tasks)
    shared = shared_keys(dealt, tasks, _set_signatures)
    described = dealt.groupBy("portion").cogroup(shared.groupBy("portion")).applyInArrow(_described, DESCRIBED).checkpoint()
    labels = _components(described.where("signatures IS NOT NULL"), percent)
    named = described.select("row", "doc_id", "n_shingles", "node").join(labels, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    ids = named.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(ids, "component", "left").select(
        "row", "doc_id", "n_shingles", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group: the smallest ``doc_id``, rows without one last.

    Texts without words all stay. ``documents`` must be a table that reads the same each time.
    """
    found = near_duplicates(documents, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = found.where("component IS NOT NULL").groupBy("component").agg(first).select("first.row")
    kept = kept.union(found.where("component IS NULL").select("row"))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return rows.join(kept, "row", "left_semi").select("document.*")
