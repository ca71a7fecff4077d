"""Quality filtering with a decision list learned from labelled documents.

Each document is described by a few text statistics. From labelled documents, sequential covering
learns an ordered list of rules that reject: a rule is a conjunction of thresholds, grown one
condition at a time on two thirds of the labelled rows, pruned on the other third, and kept if it
is precise there; the rows it covers are then set aside and the next rule is learned. The list
becomes one ordered Spark conditional expression. Everything runs as DataFrame operations; the
program only receives counts per statistic and threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.session import ensure_checkpoint_dir

SPACE_RUN = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# What rules may test: names and their expressions over the columns of `text_statistics`.
MEASURES = {
    "n_words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id`` and counts over the whole text; a null text has no words and all counts 0.

    ``n_repeat_words`` counts words inside three-word windows that occur twice or more in the text,
    the first occurrence included. ``n_dup_lines`` counts lines with a word that equal an earlier one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = texts.select(
        "doc_id",
        F.array_remove(F.split("text", SPACE_RUN), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike("\\S")).alias("lines"),
        F.char_length(F.regexp_replace("text", SPACE_RUN, "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
    )
    windows = split.select(
        "*",
        F.when(
            F.size("words") >= 3,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - 3),
                lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
            ),
        )
        .otherwise(F.array().cast("array<bigint>"))
        .alias("windows"),
    )
    # Sorting brings equal windows together; most texts have none and skip it.
    sorted_windows = windows.withColumn(
        "windows",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))),
        ),
    )
    same = lambda j, k: F.get("windows", j)["w"] == F.get("windows", k)["w"]
    repeated = F.filter(
        F.sequence(F.lit(0), F.size("windows") - 1),
        lambda j: F.coalesce(same(j, j - 1), F.lit(False)) | F.coalesce(same(j, j + 1), F.lit(False)),
    )
    first = lambda j: F.get("windows", j)["i"]
    covered = F.flatten(F.transform(repeated, lambda j: F.array(first(j), first(j) + 1, first(j) + 2)))
    return sorted_windows.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("windows").isNull(), 0)
        .otherwise(F.size(F.array_distinct(covered)))
        .cast("bigint")
        .alias("n_repeat_words"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct_words"),
    )


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def _gain(p: float, n: float, p0: float, n0: float) -> float:
    """FOIL's information gain of narrowing (p0, n0) to (p, n)."""
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


class DecisionListLearner:
    """Sequential covering over a table of labelled statistics with a boolean column ``bad``."""

    def __init__(self, labelled: DataFrame, n_cuts: int, max_conditions: int, min_precision: float, min_covered: int):
        self.max_conditions, self.min_precision, self.min_covered = max_conditions, min_precision, min_covered
        steps = [(i + 1) / (n_cuts + 1) for i in range(n_cuts)]
        quantiles = labelled.agg(*[F.percentile_approx(F.expr(e), steps).alias(m) for m, e in MEASURES.items()]).first()
        self.cuts = {m: sorted(set(quantiles[m] or [])) for m in MEASURES}
        places = F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    sum((F.when(F.expr(MEASURES[m]) >= c, 1).otherwise(0) for c in cuts), F.lit(0)).alias("place"),
                )
                for m, cuts in self.cuts.items()
            ]
        )
        self.rows = labelled.withColumn("places", places).checkpoint()

    def _counts(self, rows: DataFrame) -> dict[tuple[str, int], tuple[int, int]]:
        """Bad and good rows per measure and place between its cuts."""
        found = rows.select(F.explode("places").alias("p"), "bad").groupBy("p.measure", "p.place")
        found = found.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
        return {(r["measure"], r["place"]): (r["bad"], r["good"]) for r in found.collect()}

    def _grow(self, rows: DataFrame) -> Rule:
        rule: Rule = ()
        while len(rule) < self.max_conditions:
            counts = self._counts(rows.where(matches(rule)))
            any_measure = next(iter(MEASURES))
            p0, n0 = (sum(c[i] for (m, _), c in counts.items() if m == any_measure) for i in (0, 1))
            if not p0 or not n0:
                break
            options = []
            for measure, cuts in self.cuts.items():
                below = [0, 0]
                for place, cut in enumerate(cuts):
                    below = [a + b for a, b in zip(below, counts.get((measure, place), (0, 0)))]
                    options.append((_gain(*below, p0, n0), Condition(measure, False, cut)))
                    options.append((_gain(p0 - below[0], n0 - below[1], p0, n0), Condition(measure, True, cut)))
            gain, best = max(options, key=lambda o: (o[0], str(o[1])), default=(0.0, None))
            if gain <= 1e-9:
                break
            rule += (best,)
        return rule

    def _prune(self, rule: Rule, rows: DataFrame) -> tuple[Rule, float, int]:
        """The best leading part of the rule on rows it was not grown on, its precision and its cover."""
        parts = [rule[: k + 1] for k in range(len(rule))]
        counts = rows.agg(*[F.count_if(matches(r) & (F.col("bad") == b)) for r in parts for b in (True, False)]).first()
        scored = [(p / (p + n) if p + n else 0.0, p, r) for p, n, r in zip(counts[::2], counts[1::2], parts)]
        precise = [s for s in scored if s[0] >= self.min_precision]
        precision, covered, best = max(precise, key=lambda s: s[1]) if precise else max(scored, key=lambda s: s[0])
        return best, precision, covered

    def learn(self, max_rules: int) -> list[Rule]:
        rules: list[Rule] = []
        left = self.rows
        while len(rules) < max_rules:
            rule = self._grow(left.where("part != 0"))
            if not rule:
                break
            rule, precision, covered = self._prune(rule, left.where("part = 0"))
            if precision < self.min_precision or covered < self.min_covered:
                break
            rules.append(rule)
            left = left.where(~matches(rule))
        return rules


def base_failed() -> Column:
    """True for texts of under 50 words, or with over half their words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_decision_list(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_rules: int = 8,
    max_conditions: int = 3,
    n_cuts: int = 24,
    min_precision: float = 0.9,
    min_covered: int = 2,
) -> list[Rule]:
    """Rules that reject documents like those labelled ``quality`` 0, beyond the base check.

    Learns from at most ``max_labelled`` labelled rows, chosen by a hash of their ``doc_id``. Rows
    without a label or ``doc_id`` are not used; with no usable rows the list is empty.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # Broadcasting is safe: max_labelled bounds this side.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Written before the filter, which would otherwise repeat the statistics' expressions in itself.
    statistics = text_statistics(rows).checkpoint().join(F.broadcast(chosen), "doc_id")
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)).alias("part")
    learner = DecisionListLearner(
        statistics.where(~base_failed()).select("*", part).checkpoint(), n_cuts, max_conditions, min_precision, min_covered
    )
    return learner.learn(max_rules)


def verdict(rules: Sequence[Rule]) -> Column:
    """The number (from 1) of the first rule that rejects a document; null if none does."""
    out = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        out = out.when(matches(rule), number)
    return out


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The statistics of every document with ``base_failed``, ``rule`` and ``kept``.

    The learned list decides on the texts that pass the base check.
    """
    judged = text_statistics(documents).withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
