"""Toxicity scores of documents from a factorization machine over hashed terms.

A term is a word or the beginning of one, so inflected and compound forms share terms. Besides a
weight, every term has a short vector, and the product of two terms' vectors is the weight of the
two occurring together; an insult thus counts differently next to the mention of a group. Terms
are hashed into a fixed number of buckets, of which the fit keeps the most telling ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text_blocks import LOWER, Block, RangeHash, blocks, byte_values, runs
from revlens.session import ensure_checkpoint_dir

BUCKET_BITS = 20
PREFIX_BYTES = (5, 7)

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def block_terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(text index, bucket) of the distinct terms of every text in a block, sorted by text."""
    data = LOWER[block.data]
    starts, ends = runs(LETTER[data], block.bounds)
    text = np.searchsorted(block.bounds, starts, side="right") - 1
    hashes = RangeHash(byte_values(data))
    found = [(text, hashes(starts, ends))]
    for n in PREFIX_BYTES:
        longer = ends - starts > n
        # The added constant keeps a prefix apart from the word of the same letters.
        found.append((text[longer], hashes(starts[longer], starts[longer] + n) + np.uint64(n << 50)))
    keys = [t.astype(np.uint64) << np.uint64(BUCKET_BITS) | h >> np.uint64(64 - BUCKET_BITS) for t, h in found]
    keys = np.unique(np.concatenate(keys))
    return (keys >> np.uint64(BUCKET_BITS)).astype(np.int64), (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


@dataclass
class FactorizationMachine:
    """``bucket_term`` gives each bucket's term number, -1 for buckets that the model ignores."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    bucket_term: np.ndarray

    def score(self, n_texts: int, text: np.ndarray, term: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_margin(self.bias, self.weights, self.factors, n_texts, text, term)[0]))


def _sums(n_texts: int, text: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(text, v, n_texts) for v in values.T], axis=1)


def _margin(bias, weights, factors, n_texts, text, term):
    """Bias, weights and half of (sum of vectors) squared less the sum of squares, i.e. all pairs."""
    vectors = factors[term]
    total = _sums(n_texts, text, vectors)
    pairs = 0.5 * ((total**2).sum(1) - np.bincount(text, (vectors**2).sum(1), n_texts))
    return bias + np.bincount(text, weights[term], n_texts) + pairs, total


def fit_factors(
    n_terms: int, text: np.ndarray, term: np.ndarray, labels: np.ndarray, rank: int, steps: int, penalty: float, seed: int = 7
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit bias, weights and vectors to 0/1 labels by logistic loss with Adam steps over all rows."""
    n = len(labels)
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    params = np.concatenate([[np.log(share / (1 - share))], np.zeros(n_terms), rng.normal(0, 0.02, n_terms * rank)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        bias, weights, factors = params[0], params[1 : n_terms + 1], params[n_terms + 1 :].reshape(n_terms, rank)
        margin, total = _margin(bias, weights, factors, n, text, term)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / n
        by_row = error[text]
        slope = by_row[:, None] * (total[text] - factors[term])
        grad = np.concatenate(
            [[error.sum()], np.bincount(term, by_row, n_terms), _sums(n_terms, term, slope).ravel()]
        )
        grad[1:] += penalty * params[1:]
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        params = params - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return float(params[0]), params[1 : n_terms + 1], params[n_terms + 1 :].reshape(n_terms, rank)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(float)
        for block in blocks(batch.column("text")):
            text, bucket = block_terms(block)
            found, at = np.unique(bucket, return_inverse=True)
            marked = np.bincount(at, toxic[text + block.first], len(found)).astype(np.int64)
            columns = [found, np.bincount(at, minlength=len(found)).astype(np.int64), marked]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "n", "n_toxic"])


def _chosen_terms(bucket_term: np.ndarray):
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                text, bucket = block_terms(block)
                term = bucket_term[bucket]
                text, term = text[term >= 0], term[term >= 0]
                bounds = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                toxic = batch.column("toxic").slice(block.first, len(block))
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(term.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([toxic, lists], ["toxic", "terms"])

    return terms


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 12_000,
    max_terms: int = 3_000,
    min_deviation: float = 4.0,
    rank: int = 4,
    steps: int = 250,
    penalty: float = 2e-5,
) -> FactorizationMachine | None:
    """Fit on at most ``max_labelled`` rows of ``labels`` with ``toxic`` 0 or 1, chosen by a hash of ``doc_id``.

    Labels without a ``doc_id`` or value are not used; a document labelled both ways counts as
    toxic. Returns None when no labelled document is found.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # Broadcasting is safe: max_labelled bounds this side.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint()
    size = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not size[0]:
        return None
    counts = rows.mapInArrow(_bucket_counts, "bucket bigint, n bigint, n_toxic bigint").groupBy("bucket")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")).where("n >= 4")
    expected = F.col("n") * F.lit((size[1] + 0.5) / (size[0] + 1))
    telling = F.abs(F.col("n_toxic") - expected) / F.sqrt(expected)
    counts = counts.where(telling >= min_deviation).orderBy(telling.desc(), "bucket").limit(max_terms)
    kept = [r["bucket"] for r in counts.select("bucket").collect()]
    bucket_term = np.full(1 << BUCKET_BITS, -1, dtype=np.int16)
    bucket_term[kept] = np.arange(len(kept))
    table = rows.mapInArrow(_chosen_terms(bucket_term), "toxic int, terms array<int>").toArrow()
    lists = table["terms"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    term = lists.values.to_numpy(zero_copy_only=False)
    labelled = table["toxic"].to_numpy().astype(float)
    return FactorizationMachine(*fit_factors(len(kept), text, term, labelled, rank, steps, penalty), bucket_term)


def toxicity_score(text: Column, model: FactorizationMachine | None) -> Column:
    """The score of a text column, from 0 to 1; only the text goes through Python."""
    if model is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(model)  # its size is fixed by the fit's parameters

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for block in blocks(texts):
            text, bucket = block_terms(block)
            term = shared.value.bucket_term[bucket]
            known = term >= 0
            scores[block.first : block.first + len(block)] = shared.value.score(len(block), text[known], term[known])
        return pa.array(scores)

    return score(text)


def score_toxicity(documents: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """Per row ``doc_id`` and ``score`` from 0 to 1 over the whole text; only the text is an input.

    An empty or null text gets the score of a text without known terms; without a model all scores are 0.
    Repeated rows are scored each.
    """
    return documents.select(F.col("doc_id").cast("bigint"), toxicity_score(F.col("text"), model).alias("score"))


def drop_toxic(documents: DataFrame, model: FactorizationMachine | None, toxic_from: float = 0.3) -> DataFrame:
    """The rows of ``documents`` that score below ``toxic_from``, with all their columns.

    Repeated rows stay or go together; a null text counts as empty.
    """
    rows = documents.select(F.struct("*").alias("kept"), toxicity_score(F.col("text"), model).alias("score"))
    return rows.where(F.col("score") < toxic_from).select("kept.*")
