"""Statistical key phrases per review from single-document term features.

Follows the feature set of Campos et al., "YAKE! Keyword extraction from
single documents using multiple local features" (Information Sciences 509,
2020): casing, position, normalised frequency, context relatedness and
sentence spread, combined per term; phrases of up to two words are scored from
their terms, and near-duplicate phrases are skipped greedily.

All features come from array functions within a review's row, so words are never shuffled or joined. A
review's words are sorted by term once, and each term's occurrences are a slice of them.
Neighbour context uses the immediately adjacent word in the same sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English stopwords: never a phrase's first or last word.
STOPWORDS = (
    "a about above after again against all am an and any are as at be because been before being below between "
    "both but by can could did do does doing down during each few for from further had has have having he her "
    "here hers herself him himself his how i if in into is it its itself just me more most my myself no nor not "
    "now of off on once only or other our ours ourselves out over own same she should so some such than that the "
    "their theirs them themselves then there these they this those through to too under until up very was we "
    "were what when where which while who whom why will with would you your yours yourself yourselves"
).split()

TOP = 5
MAX_WORDS = 2
DEDUP_LIMIT = 0.7
MIN_TERM_CHARS = 3

_SENTENCE_SPLIT = r"(?<=[.!?])[\s]+|[\r\n]+"
_WORD = r"[\p{L}\p{N}][\p{L}\p{N}'’-]*"


def _similarity(a: Column, b: Column) -> Column:
    """1 - Levenshtein distance / longer length."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.lit(1.0) - F.levenshtein(a, b) / F.when(longest == 0, 1).otherwise(longest)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _is_stop(term: Column) -> Column:
    stop = F.array(*[F.lit(w) for w in STOPWORDS])
    return F.array_contains(stop, term) | (F.length(term) < MIN_TERM_CHARS) | term.rlike(r"^[\p{N}'’-]+$")


def tokens(text: Column) -> Column:
    """The words of a text, sorted by term: term, sentence and word number, word and neighbours."""

    def words(sentence: Column, s: Column) -> Column:
        token = lambda ws: lambda w, i: F.struct(
            F.lower(w).alias("term"),
            s.alias("s"),
            i.alias("w"),
            w.alias("word"),
            F.when(i > 0, F.lower(F.try_element_at(ws, i))).alias("left"),
            F.lower(F.try_element_at(ws, i + 2)).alias("right"),
        )
        return _let(F.regexp_extract_all(sentence, F.lit(_WORD), F.lit(0)), lambda ws: F.transform(ws, token(ws)))

    sentences = F.split(F.coalesce(text, F.lit("")), _SENTENCE_SPLIT)
    return F.sort_array(F.flatten(F.transform(sentences, words)))


def _grouped(items: Column, key: Callable[[Column], Column]) -> Column:
    """A sorted array cut into one array per key."""
    starts = F.filter(F.transform(items, lambda x, i: F.when((i == 0) | (key(x) != key(F.get(items, i - 1))), i + 1)), F.isnotnull)
    end = lambda at, k: F.coalesce(F.get(at, k + 1), F.size(items) + 1)
    return _let(starts, lambda at: F.transform(at, lambda a, k: F.slice(items, a, end(at, k) - a)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _variety(words: Column) -> Column:
    """The share of distinct words; 0 without words."""
    return _let(F.array_compact(words), lambda ws: F.coalesce(F.try_divide(F.size(F.array_distinct(ws)), F.size(ws)), F.lit(0.0)))


def _median(ordered: Column) -> Column:
    n = F.size(ordered)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2.0


def term_scores(toks: Column) -> Column:
    """Term -> score of a text's tokens, from casing, position, frequency, relatedness and spread."""
    count = lambda occ, test: F.size(F.filter(occ, test))
    stats = F.transform(
        _grouped(toks, lambda t: t["term"]),
        lambda occ: F.struct(
            occ[0]["term"].alias("term"),
            _is_stop(occ[0]["term"]).alias("is_stop"),
            F.size(occ).cast("double").alias("tf"),
            F.greatest(
                count(occ, lambda t: (t["w"] > 0) & t["word"].rlike(r"^\p{Lu}")),
                count(occ, lambda t: t["word"].rlike(r"^\p{Lu}{2,}$")),
            ).alias("cased"),
            _median(F.transform(occ, lambda t: t["s"])).alias("median_s"),
            F.size(F.array_distinct(F.transform(occ, lambda t: t["s"]))).alias("sf"),
            (_variety(F.transform(occ, lambda t: t["left"])) + _variety(F.transform(occ, lambda t: t["right"]))).alias("variety"),
        ),
    )
    n_sentences = F.array_max(F.transform(toks, lambda t: t["s"])) + 1

    def scored(stats: Column) -> Column:
        candidates = F.transform(F.filter(stats, lambda t: ~t["is_stop"]), lambda t: t["tf"])
        mean = lambda tfs: F.try_divide(_sum(tfs), F.size(tfs))
        deviation = lambda tfs, m: F.sqrt(F.try_divide(_sum(F.transform(tfs, lambda f: (f - m) * (f - m))), F.size(tfs)))
        usual = _let(candidates, lambda tfs: _let(mean(tfs), lambda m: m + deviation(tfs, m)))
        review = F.struct(
            F.greatest(usual, F.lit(1e-9)).alias("usual"),
            F.array_max(F.transform(stats, lambda t: t["tf"])).alias("max_tf"),
            n_sentences.alias("sentences"),
        )

        def score(t: Column, r: Column) -> Column:
            rel = 1.0 + t["variety"] * t["tf"] / r["max_tf"]
            case = t["cased"] / (1.0 + F.log(t["tf"]))
            position = F.log(F.log(3.0 + t["median_s"]))
            return rel * position / (case + t["tf"] / r["usual"] / rel + t["sf"] / r["sentences"] / rel)

        return _let(review, lambda r: F.map_from_entries(F.transform(stats, lambda t: F.struct(t["term"], score(t, r)))))

    return _let(stats, scored)


def candidate_phrases(toks: Column, scores: Column) -> Column:
    """Phrases of one or two words as (score, phrase), best first."""
    pair = lambda a, b: F.struct(a.alias("t1"), b.alias("t2"))
    starting = F.filter(toks, lambda t: ~_is_stop(t["term"]))
    one = F.transform(starting, lambda t: pair(t["term"], F.lit(None).cast("string")))
    two = F.transform(F.filter(starting, lambda t: t["right"].isNotNull() & ~_is_stop(t["right"])), lambda t: pair(t["term"], t["right"]))

    def scored(same: Column) -> Column:
        s1, s2 = scores[same[0]["t1"]], scores[same[0]["t2"]]
        prod = s1 * F.coalesce(s2, F.lit(1.0))
        total = s1 + F.coalesce(s2, F.lit(0.0))
        score = prod / (F.size(same) * (1.0 + total))
        return F.struct(score.alias("score"), F.concat_ws(" ", same[0]["t1"], same[0]["t2"]).alias("phrase"))

    phrase = lambda p: F.concat_ws(" ", p["t1"], p["t2"])
    return _let(F.sort_array(F.concat(one, two)), lambda pairs: F.sort_array(F.transform(_grouped(pairs, phrase), scored)))


def keyphrases(docs: DataFrame, key: str = "id", text: str = "text", top: int = TOP,
               dedup_limit: float = DEDUP_LIMIT) -> DataFrame:
    """The ``top`` best phrases of one or two words per review (lower score is better)."""
    empty = F.array().cast("array<struct<score:double,phrase:string>>")

    def picked(candidates: Column) -> Column:
        return F.aggregate(
            candidates,
            empty,
            lambda acc, c: F.when(
                (F.size(acc) < top) & F.forall(acc, lambda s: _similarity(s["phrase"], c["phrase"]) <= dedup_limit),
                F.concat(acc, F.array(c)),
            ).otherwise(acc),
        )

    best = _let(tokens(F.col(text)), lambda toks: _let(term_scores(toks), lambda scores: picked(candidate_phrases(toks, scores))))
    out = docs.select(key, F.posexplode(best).alias("i", "k"))
    return out.select(key, (F.col("i") + 1).cast("int").alias("rank"), F.col("k.phrase").alias("keyphrase"),
                      F.col("k.score").alias("score"))
