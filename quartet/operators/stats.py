"""Statistics over whole columns without gathering a column into one task.

* ``exact_percentiles`` finds exact, linearly interpolated quantiles by distributed
  selection: a mergeable quantile sketch of some rows brackets each wanted order statistic,
  exact counts over all rows confirm the bracket, and running totals over the distinct values
  inside it find the rank.  Spark's ``percentile`` aggregate would instead hold every distinct
  value of a group in one task's memory.
* ``column_modes`` finds the most frequent value of several columns in one
  shuffle with map-side combining.
* ``pairwise_pearson`` computes a pairwise-complete correlation matrix in one scan.
* ``welch_ttest`` runs a two-sided unequal-variance t-test from one aggregate row.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: About this many rows are sketched to bracket the order statistics of a whole table.
SKETCHED_ROWS = 250_000


@dataclass
class _Target:
    series: str
    rank: int                 # 0-based order statistic wanted
    lo: float | None = None   # bracket, inclusive; None = unbounded
    hi: float | None = None
    below: int = 0            # values strictly below lo
    inside: int = 0           # values within [lo, hi]
    value: float | None = None
    done: bool = False
    widen: int = 0
    history: list = field(default_factory=list)


def _in_bracket(v: Column, t: _Target) -> Column:
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def _series_values(series: dict[str, tuple[Column, Column | None]], key: str) -> Column:
    value, where = series[key]
    return value if where is None else F.when(where, value)


def _reach(p: float, n: int, share: float, accuracy: int) -> tuple[float, float]:
    """Where in a sketch of this share of ``n`` values the quantile at ``p`` must be sought."""
    margin = 3.0 / accuracy
    if share < 1.0:
        margin += 4.0 * math.sqrt(p * (1.0 - p) / (share * n))
    return p - margin, p + margin


def exact_percentiles(df: DataFrame, series: dict[str, tuple[Column, Column | None]],
                      probs: dict[str, list[float]], accuracy: int = 10000,
                      max_collect: int = 1_000_000, max_rounds: int = 6) -> dict:
    """Exact quantiles with linear interpolation between order statistics.

    ``series`` maps a name to ``(value, where)``: the values are ``value`` over rows
    where ``where`` holds (all rows when None); nulls are ignored, so map NaN to null
    first.  ``probs`` maps a series name to the wanted probabilities.  The quantile
    at p sits at 0-based position p x (n - 1).

    Returns ``{(name, p): value}`` (None for an empty series) and the counts under
    ``{(name, "n"): n}``.  Every round is one Spark job over all series at once.  Sketching
    costs far more than counting, so the first brackets come from ``SKETCHED_ROWS`` rows,
    wide enough for what a sample may miss; counts over all rows then confirm or widen them.
    Brackets shrink until they hold at most ``max_collect`` rows or cannot shrink for
    repeated values, which are counted and never gathered.  One value per wanted order
    statistic is read back to the Spark driver.
    """
    names = list(probs)
    df = df.select(*[_series_values(series, k).alias(f"v{i}") for i, k in enumerate(names)])
    vals = {k: F.col(f"v{i}") for i, k in enumerate(names)}
    row = df.agg(F.count("*").alias("rows"), *[F.count(vals[k]).alias(f"n_{i}") for i, k in enumerate(names)]).first()
    counts = {k: int(row[f"n_{i}"]) for i, k in enumerate(names)}
    share = min(1.0, SKETCHED_ROWS / max(row["rows"], 1))
    filled = [k for k in names if counts[k]]
    targets: dict[tuple[str, int], _Target] = {}
    if filled:
        ends = {k: [end for p in probs[k] for end in _reach(p, counts[k], share, accuracy)] for k in filled}
        sketches = (df if share == 1.0 else df.sample(share, seed=1)).agg(*[
            F.percentile_approx(vals[k], [min(1.0, max(0.0, end)) for end in ends[k]], accuracy).alias(f"q_{i}")
            for i, k in enumerate(filled)]).first()
        for k, sketch in zip(filled, sketches):
            # Beyond its ends, and for a series that it lacks, a sample says nothing.
            found = [value if 0.0 <= end <= 1.0 or share == 1.0 else None
                     for end, value in zip(ends[k], sketch or [None] * len(ends[k]))]
            for p, lo, hi in zip(probs[k], found[::2], found[1::2]):
                pos = p * (counts[k] - 1)
                for r in {math.floor(pos), math.ceil(pos)}:
                    targets.setdefault((k, r), _Target(k, r, lo, hi))
    _refine(df, vals, counts, targets, accuracy, max_collect, max_rounds)
    out: dict = {}
    for k in names:
        out[(k, "n")] = counts[k]
        for p in probs[k]:
            n = counts[k]
            if n == 0:
                out[(k, p)] = None
                continue
            pos = p * (n - 1)
            a = targets[(k, math.floor(pos))].value
            b = targets[(k, math.ceil(pos))].value
            out[(k, p)] = a + (pos - math.floor(pos)) * (b - a)
    return out


def _verify(df: DataFrame, vals: dict, counts: dict, pending: list[_Target]) -> None:
    brackets = {(t.series, t.lo, t.hi): t for t in pending}  # neighbours share theirs
    aggs = []
    for t in brackets.values():
        v = vals[t.series]
        below = v < F.lit(t.lo) if t.lo is not None else F.lit(False)
        aggs += [F.count_if(v.isNotNull() & below), F.count_if(_in_bracket(v, t))]
    row = df.agg(*aggs).first()
    counted = dict(zip(brackets, zip(row[::2], row[1::2])))
    for t in pending:
        below, inside = counted[t.series, t.lo, t.hi]
        if below <= t.rank < below + inside:
            t.below, t.inside = below, inside
            if t.lo is not None and t.lo == t.hi:
                t.value, t.done = float(t.lo), True
        else:
            # The sketch missed (it only bounds rank error): fall back to the
            # previous bracket, or the whole series.
            prev = t.history[-1] if t.history else (None, None, 0, counts[t.series])
            t.lo, t.hi, t.below, t.inside = prev
            t.widen += 1


def _refine(df, vals, counts, targets, accuracy, max_collect, max_rounds) -> None:
    pending = list(targets.values())
    _verify(df, vals, counts, pending)
    for _ in range(max_rounds):
        big = [t for t in pending if not t.done and t.inside > max_collect and t.widen < 3]
        if not big:
            break
        aggs = []
        for j, t in enumerate(big):
            t.history.append((t.lo, t.hi, t.below, t.inside))
            rel = (t.rank - t.below) / max(t.inside - 1, 1)
            m = (3.0 * (1 + t.widen)) / accuracy
            ps = [max(0.0, rel - m), min(1.0, rel + m)]
            v = F.when(_in_bracket(vals[t.series], t), vals[t.series])
            aggs.append(F.percentile_approx(v, ps, accuracy).alias(f"q{j}"))
        row = df.agg(*aggs).first()
        for j, t in enumerate(big):
            t.lo, t.hi = float(row[f"q{j}"][0]), float(row[f"q{j}"][1])
        _verify(df, vals, counts, big)
    rest = [t for t in pending if not t.done]
    if not rest:
        return
    # Count each value inside the remaining brackets and find the ranks by running totals.
    inside = [_in_bracket(vals[t.series], t) for t in rest]
    picks = F.array(*[F.struct(F.lit(j).alias("t"), F.when(inside[j], vals[t.series].cast("double")).alias("v"),
                               F.lit(t.rank - t.below).cast("long").alias("before"))
                      for j, t in enumerate(rest)])
    values = (df.where(functools.reduce(Column.__or__, inside)).select(F.inline(picks))
              .where("v IS NOT NULL").groupBy("t", "v", "before").count())
    running = F.sum("count").over(Window.partitionBy("t").orderBy("v"))
    found = (values.withColumn("running", running).where("running > before")
             .groupBy("t").agg(F.min("v").alias("v")).collect())
    by_target = {r["t"]: r["v"] for r in found}
    for j, t in enumerate(rest):
        t.value, t.done = float(by_target[j]), True


def exact_median(df: DataFrame, value: Column, where: Column | None = None) -> float | None:
    res = exact_percentiles(df, {"x": (value, where)}, {"x": [0.5]})
    return res[("x", 0.5)]


def grouped_exact_median(df: DataFrame, key: str, value: str,
                         max_groups: int = 256) -> DataFrame:
    """(key, median) per group, exact with interpolation for even counts.

    With a bounded number of groups each group's median is found by distributed
    selection, so a huge group never lands in one task.  With many groups each
    group is small, and Spark's own exact ``median`` aggregate is used.
    """
    spark = df.sparkSession
    keys = [r[key] for r in df.select(key).distinct().limit(max_groups + 1).collect()]
    dtype = df.schema[key].dataType.simpleString()
    if len(keys) > max_groups:
        return df.groupBy(key).agg(F.median(value).alias("median"))
    series = {f"g{i}": (F.col(value), F.col(key).eqNullSafe(F.lit(k)))
              for i, k in enumerate(keys)}
    res = exact_percentiles(df, series, {s: [0.5] for s in series})
    rows = [(k, res[(f"g{i}", 0.5)]) for i, k in enumerate(keys)]
    return spark.createDataFrame(rows, f"{key} {dtype}, median double")


def column_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column (ties: smallest in binary order).

    One shuffle for all columns: values are tagged with their column, counted
    with map-side combining, and reduced to one row per column.
    """
    if not cols:
        return {}
    tagged = F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("string").alias("v"))
                       for i, c in enumerate(cols)])
    counts = (df.select(F.inline(tagged)).where(F.col("v").isNotNull())
              .groupBy("c", "v").count())
    best = counts.groupBy("c").agg(F.min(F.struct((-F.col("count")).alias("nc"), "v"))
                                   .alias("b")).collect()
    found = {r["c"]: r["b"]["v"] for r in best}
    return {c: found.get(i) for i, c in enumerate(cols)}


def pairwise_pearson(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over rows where both are non-null.

    r is null when either column is constant on those rows or fewer than two rows
    remain (also on the diagonal); otherwise the diagonal is exactly 1.

    Columns are first centred on their own means (one small aggregate), which keeps
    the moment sums well conditioned.  Each task then reduces its Arrow batches to
    per-pair counts, sums, cross products and ranges with matrix products - a
    bounded k x k result per task - and one aggregation adds those up.
    """
    import numpy as np
    import pandas as pd

    k = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    means = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)]).first()
    centred = df.select(*[(v - F.lit(means[f"m{i}"] or 0.0)).alias(f"c{i}")
                          for i, v in enumerate(x)])
    schema = ("i int, j int, n double, sx double, sy double, sxx double, syy double, "
              "sxy double, xmin double, xmax double, ymin double, ymax double")

    def partial(batches):
        acc = None
        for pdf in batches:
            v = pdf.to_numpy(dtype=float)
            m = ~np.isnan(v)
            z = np.where(m, v, 0.0)
            mf = m.astype(float)
            part = [mf.T @ mf, z.T @ mf, (mf.T @ z), (z * z).T @ mf, mf.T @ (z * z), z.T @ z]
            lo = np.full((k, k), np.inf)
            hi = np.full((k, k), -np.inf)
            for j in range(k):
                both = m & m[:, [j]]
                if both.any():
                    lo[:, j] = np.where(both, v, np.inf).min(axis=0)
                    hi[:, j] = np.where(both, v, -np.inf).max(axis=0)
            if acc is None:
                acc = part + [lo, hi]
            else:
                acc = [a + b for a, b in zip(acc[:6], part)] + [
                    np.minimum(acc[6], lo), np.maximum(acc[7], hi)]
        if acc is None:
            return
        n, sx, sy, sxx, syy, sxy, lo, hi = acc
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel(), "sx": sx.ravel(), "sy": sy.ravel(), "sxx": sxx.ravel(),
            "syy": syy.ravel(), "sxy": sxy.ravel(), "xmin": lo.ravel(), "xmax": hi.ravel(),
            "ymin": lo.T.ravel(), "ymax": hi.T.ravel()})

    sums = (centred.mapInPandas(partial, schema)
            .groupBy("i", "j")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
                 F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"),
                 F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax")))
    n = F.col("n")
    vxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    vxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    ok = (n >= 2) & (F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin"))
    r = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                         vxy / F.sqrt(vxx * vyy)))))
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"), r.alias("r"))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: Pearson r of x and y; null when either is constant."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return df.agg(sxx.alias("xx"), syy.alias("yy"), sxy.alias("xy")).select(
        F.when((F.col("xx") > 0) & (F.col("yy") > 0),
               F.col("xy") / F.sqrt(F.col("xx") * F.col("yy"))).alias("correlation"))


def _student_t_two_sided(t: float, dof: float) -> float:
    """Two-sided p-value of Student's t: I_x(dof/2, 1/2) at x = dof / (dof + t^2)."""
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta by continued fraction (modified Lentz)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    ln_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                + a * math.log(x) + b * math.log1p(-x))
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(ln_front) * h / a


def welch_ttest(df: DataFrame, group: str, value: str, a: str, b: str) -> DataFrame:
    """Two-sided Welch t-test of ``value`` between groups ``a`` and ``b``.

    One conditional aggregate gives both groups' counts, means and sample
    variances.  The statistic, the Welch-Satterthwaite degrees of freedom and the
    p-value are then evaluated on that single aggregated row.  No row results
    unless both groups have at least two values and not both variances are 0.
    """
    g, v = F.col(group), F.col(value)
    r = df.agg(
        F.count(F.when(g == a, v)).alias("na"), F.avg(F.when(g == a, v)).alias("ma"),
        F.var_samp(F.when(g == a, v)).alias("va"),
        F.count(F.when(g == b, v)).alias("nb"), F.avg(F.when(g == b, v)).alias("mb"),
        F.var_samp(F.when(g == b, v)).alias("vb")).first()
    spark = df.sparkSession
    schema = "tstat double, dof double, pvalue double"
    na, nb = r["na"], r["nb"]
    if na < 2 or nb < 2 or (r["va"] == 0 and r["vb"] == 0):
        return spark.createDataFrame([], schema)
    se_a, se_b = r["va"] / na, r["vb"] / nb
    t = (r["ma"] - r["mb"]) / math.sqrt(se_a + se_b)
    dof = (se_a + se_b) ** 2 / (se_a ** 2 / (na - 1) + se_b ** 2 / (nb - 1))
    return spark.createDataFrame([(t, dof, _student_t_two_sided(t, dof))], schema)
