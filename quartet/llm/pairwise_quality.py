"""A quality score learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.llm.common import written
from quartet.llm.decision_list import FEATURES, interval, measure_texts
from quartet.operators.relational import consecutive_index
from quartet.operators.stats import exact_percentiles

#: Every text of the larger class stands in this many pairs, and in more when there are few texts.
PAIRS_EACH = 5
LEAST_PAIRS = 100_000
INTERVALS = 12
RIDGE = 1.0


def preference_pairs(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Pairs of a good and a bad text that together hold every row.

    ``rows`` needs ``doc_id``, ``quality`` and ``bins``.  Texts are numbered in a random
    order per class, and each of the larger class meets several of the other, evenly
    apart.  Returns ``better`` and ``worse``, the ``bins`` of both, and ``pair``, a number.
    """
    indexed = written(consecutive_index(rows, F.xxhash64("doc_id", F.lit(1)), ["doc_id", "bins"],
                                        group=["quality"], total=n_good + n_bad), "numbered_texts")
    good, bad = (indexed.where(F.col("quality") == quality).select("idx", F.col("bins").alias(name))
                 for quality, name in ((1, "better"), (0, "worse")))
    many, few, n_many, n_few = (good, bad, n_good, n_bad) if n_good >= n_bad else (bad, good, n_bad, n_good)
    each = max(PAIRS_EACH, -(-LEAST_PAIRS // n_many))
    rounds = many.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(each - 1))))
    other = (F.col("idx") + F.floor(F.col("round") * n_few / each)) % n_few
    return rounds.select(*many.columns[1:], (F.col("idx") + F.col("round")).alias("pair"), other.alias("idx")).join(
        few, "idx").select("better", "worse", "pair")


def _one_hot(bins: str, sizes: list[int]) -> Column:
    """One number per interval of every feature: 1 where the text lies, else 0."""
    places = [(F.get(bins, F.lit(i)), size) for i, size in enumerate(sizes)]
    return F.concat(*[part for at, size in places for part in (
        F.array_repeat(F.lit(0.0), at), F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), size - 1 - at))])


def fit_preferences(pairs: DataFrame, sizes: list[int]) -> list[float]:
    """Weights under which the better of each pair most likely wins.

    The chance that one text beats another is the logistic function of their difference
    in score.  Every other pair is turned round, so that both outcomes occur.
    """
    gap = F.zip_with(_one_hot("better", sizes), _one_hot("worse", sizes), lambda a, b: a - b)
    wins = F.col("pair") % 2
    games = pairs.select(wins.cast("double").alias("wins"), array_to_vector(
        F.transform(gap, lambda x: x * (2 * wins - 1))).alias("gap"))
    model = LogisticRegression(featuresCol="gap", labelCol="wins", fitIntercept=False, standardization=False,
                               regParam=RIDGE / pairs.count()).fit(games)
    return model.coefficients.toArray().tolist()


def quality_score(labelled: DataFrame) -> Column:
    """Learn a score between 0 and 1 over the measurements of texts.

    ``labelled`` holds the measurements of labelled texts and ``quality`` (1 good, 0
    bad); the model is fitted on all of them.  Scores at the quantile that matches the
    share of bad texts become one half.  Without both kinds of labels every score is one
    half.
    """
    labelled = written(labelled.select("doc_id", "quality", *[F.expr(e).alias(n) for n, e in FEATURES.items()]),
                       "labelled_texts")
    marks = [i / INTERVALS for i in range(1, INTERVALS)]
    classes = {r["quality"]: r for r in labelled.groupBy("quality").agg(
        F.count("*").alias("n"), *[F.percentile_approx(name, marks).alias(name) for name in FEATURES]).collect()}
    if len(classes) < 2:
        return F.lit(0.5)
    edges = {name: sorted({edge for found in classes.values() for edge in found[name]}) for name in FEATURES}
    n_good, n_bad = classes[1]["n"], classes[0]["n"]
    rows = labelled.select("doc_id", "quality", F.array(*[interval(F.col(n), e) for n, e in edges.items()]).alias("bins"))
    sizes = [len(e) + 1 for e in edges.values()]
    weights = fit_preferences(preference_pairs(rows, n_good, n_bad), sizes)

    def total(values: dict[str, Column]) -> Column:
        score, start = F.lit(0.0), 0
        for (name, e), size in zip(edges.items(), sizes):
            score = score + F.get(F.array(*map(F.lit, weights[start:start + size])), interval(values[name], e))
            start += size
        return score

    # Half-way between the last of the bad texts' number of lowest scores and the next one.
    middle = (n_bad - 0.5) / (n_good + n_bad - 1)
    threshold = exact_percentiles(labelled, {"score": (total({n: F.col(n) for n in FEATURES}), None)},
                                  {"score": [middle]})["score", middle]
    return 1 / (1 + F.exp(threshold - total({n: F.expr(e) for n, e in FEATURES.items()})))


def classify_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every text for quality, learning only from documents not held out.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``quality``
    (null labels are left out).  ``held_out`` may use ``doc_id`` alone.  Scores depend
    on the text alone; null and empty texts are scored like any other.  Returns
    ``doc_id``, ``held_out``, ``score`` (higher: more likely good) and ``predicted`` (1
    from one half up), one row per input row; an empty table gives no rows.
    """
    measured = written(measure_texts(docs), "text_measurements")
    is_held_out = F.coalesce(held_out, F.lit(False))
    labelled = measured.where(~is_held_out).join(
        labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
    return measured.select("doc_id", is_held_out.alias("held_out"),
                           quality_score(labelled).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
