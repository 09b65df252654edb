"""Quality rules learned as a decision list over text measurements."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.llm.common import SPACE, whole_text, words, written

SYMBOLS = "#*$%&|<>"
#: Ratios that the learned conditions may test.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
}


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts that describe each text; ``docs`` needs ``doc_id`` and ``text``.

    Null counts as empty.  A word is repeated when it lies in a three-word window
    that occurs at least twice in the text.
    """
    text = whole_text(F.col("text"))
    split = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("words"))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - 3),
        lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1),
                                      F.get("words", i + 2)).alias("hash"), i.alias("at")))
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        _count("text", "[#*$%&|<>]").alias("n_symbols"),
        _count("text", r"\p{Lu}").alias("n_capitals"),
        _count("text", "!").alias("n_exclamations"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        lines.alias("lines"),
        F.when(F.size("words") >= 3, F.sort_array(windows)).alias("windows"))
    neighbours = F.transform("windows", lambda w, i: F.when(
        (w["hash"] == F.get("windows", i - 1)["hash"])
        | (w["hash"] == F.get("windows", i + 1)["hash"]), w["at"]))
    repeated = F.aggregate(
        F.array_sort(F.array_compact(neighbours)),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered")),
        lambda state, at: F.struct(
            at.alias("last"),
            (state["covered"] + F.least(F.lit(3), at - state["last"])).alias("covered")),
        lambda state: state["covered"])
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeated, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_capitals", "n_exclamations",
        "n_distinct_words")


def _count(column: str, pattern: str) -> Column:
    text = F.col(column)
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above (``above``) or below a threshold."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.above else value < self.threshold


def _all_of(rule: list[Condition]) -> Column:
    test = F.lit(True)
    for condition in rule:
        test = test & condition.column()
    return test


def interval(value: Column, edges: list[float]) -> Column:
    """How many of the edges are at or below the value."""
    known = F.array(*map(F.lit, edges)).cast("array<double>")
    return F.size(F.filter(known, lambda edge: edge <= value))


def _histogram(rows: DataFrame, cuts: dict[str, list[float]]) -> dict:
    """Good and bad rows per feature and interval between cuts, in one pass."""
    bins = [F.struct(F.lit(name).alias("feature"),
                     interval(F.expr(FEATURES[name]), edges).alias("bin"))
            for name, edges in cuts.items()]
    counts = (rows.select("bad", F.explode(F.array(*bins)).alias("at"))
              .groupBy("at.feature", "at.bin").agg(
                  F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
    return {(r["feature"], r["bin"]): (r["bad"], r["good"]) for r in counts}


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """How much a condition raises the information in a rule's bad rows."""
    if bad == 0:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn_decision_list(labelled: DataFrame, max_rules: int = 8, max_conditions: int = 4,
                        min_precision: float = 0.97, min_share: float = 0.002,
                        intervals: int = 32) -> list[list[Condition]]:
    """Learn ordered conjunctions of thresholds that describe low-quality texts.

    ``labelled`` holds the measurements of labelled texts and ``bad`` (0 or 1).  Rules
    are learned one after the other (sequential covering): a rule grows by the
    condition with the highest information gain on two thirds of the rows, is cut
    back to the conditions that serve it best on the other third, and its rows are
    set aside.  Learning stops at a rule whose precision on the other third is below
    ``min_precision`` or that covers less than ``min_share`` of it.  Only counts per
    feature interval are read back.  Without bad rows there are no rules.
    """
    rows = labelled.withColumn("grow", F.pmod(F.xxhash64("doc_id", F.lit("grow")), F.lit(3)) > 0)
    marks = [i / intervals for i in range(1, intervals)]
    found = rows.select(*[F.percentile_approx(F.expr(e), marks).alias(n)
                          for n, e in FEATURES.items()]).first()
    cuts = {name: sorted(set(found[name] or [])) for name in FEATURES}
    n_prune = rows.where("NOT grow").count()
    rules: list[list[Condition]] = []
    while len(rules) < max_rules:
        grow, rule = rows.where("grow"), []
        while len(rule) < max_conditions:
            counts = _histogram(grow.where(_all_of(rule)), cuts)
            best, best_gain = None, 0.0
            for name, edges in cuts.items():
                per_bin = [counts.get((name, b), (0, 0)) for b in range(len(edges) + 1)]
                all_bad, all_good = (sum(c[i] for c in per_bin) for i in (0, 1))
                if not all_bad or not all_good:
                    continue
                bad = good = 0
                for edge, (b, g) in zip(edges, per_bin):
                    bad, good = bad + b, good + g
                    for above, x, y in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                        gain = _gain(x, y, all_bad, all_good)
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, edge), gain
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        sums = rows.where("NOT grow").agg(*[
            F.sum(F.when(_all_of(rule[:n]), value)).alias(f"{kind}_{n}")
            for n in range(1, len(rule) + 1)
            for kind, value in (("bad", F.col("bad")), ("all", F.lit(1)))]).first()
        scored = [((sums[f"bad_{n}"] or 0) / max(sums[f"all_{n}"] or 0, 1),
                   sums[f"all_{n}"] or 0, n) for n in range(1, len(rule) + 1)]
        good_enough = [s for s in scored if s[0] >= min_precision and s[1] >= min_share * n_prune]
        if not good_enough:
            break
        rule = rule[:max(good_enough, key=lambda s: (s[1], -s[2]))[2]]
        rules.append(rule)
        rows = rows.where(~_all_of(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: false for low quality."""
    if not rules:
        return F.lit(True)
    chain = F.when(_all_of(rules[0]), False)
    for rule in rules[1:]:
        chain = chain.when(_all_of(rule), False)
    return chain.otherwise(True)


def apply_quality_rules(docs: DataFrame, labels: DataFrame, min_words: int = 50,
                        max_repeated_percent: int = 50) -> DataFrame:
    """Decide which documents to keep, by two fixed limits and a learned decision list.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality``
    (1 good, 0 bad; null labels are left out).  Other columns are ignored.  A text with
    fewer than ``min_words`` words or more than ``max_repeated_percent`` % repeated
    words fails at once (``base_failed``); the list is learned from the labelled texts
    among the others and decides on them.  Returns one row per input row with the
    measurements of :func:`measure_texts`, ``base_failed`` and ``kept``.  Null and empty
    texts fail; without labels only the limits decide.
    """
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    measured = written(measure_texts(docs).withColumn("base_failed", failed), "text_measurements")
    known = labels.where("quality IN (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad"))
    labelled = written(measured.where("NOT base_failed").join(known, "doc_id"), "labelled_texts")
    return measured.withColumn(
        "kept", ~F.col("base_failed") & verdict(learn_decision_list(labelled)))
