"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

* Sampling: each of the T trees needs psi rows (256).  One seeded Bernoulli
  sample of about 4 x T x psi rows is drawn, every sampled row is given a tree at
  random (a small input gives each row several distinct trees), and each tree
  keeps at most psi of its rows.  The table is never multiplied by the number of
  trees.
* Growing: ``groupBy(tree).applyInPandas`` grows each tree on an executor from
  its psi rows (a bounded group) and returns its nodes as rows.
* Scoring: the forest (T x at most 2 psi nodes, a few hundred kilobytes) is
  broadcast and every row is scored with ``mapInPandas`` in Arrow batches:
  s(x) = 2 ^ (-mean path length / c(psi)).
* Cutting: the top ``contamination`` share is flagged against an exact quantile
  of the scores, found by distributed selection.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.operators.stats import exact_percentiles
from quartet.session import ship_package

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size int")


def average_path(n: float) -> float:
    """c(n): average unsuccessful-search path length of a binary search tree."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(tree: int, x: np.ndarray, seed: int, max_depth: int) -> list[tuple]:
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([tree, me, -1, 0.0, -1, -1, int(idx.size)])
        if depth >= max_depth or idx.size <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < t]
        right = idx[sub[:, f] >= t]
        nodes[me][2], nodes[me][3] = f, t
        nodes[me][4] = build(left, depth + 1)
        nodes[me][5] = build(right, depth + 1)
        return me

    build(np.arange(x.shape[0]), 0)
    return [tuple(n) for n in nodes]


def fit_isolation_forest(df: DataFrame, cols: list[str], trees: int = 200,
                         sample_size: int = 256, seed: int = 42) -> tuple[list, int]:
    """Grow the forest; returns (node rows, psi actually used)."""
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f{i}")
             for i, c in enumerate(cols)]
    # Chosen by the row's own values, so the choice does not depend on partitions.  The hashes
    # are persisted: a filter on them would otherwise work out every column several times.
    rows = df.select(*feats, F.xxhash64(F.lit(seed), *df.columns).alias("_row")).persist(
        StorageLevel.MEMORY_AND_DISK)
    n = rows.count()
    psi = min(sample_size, n)
    # About four candidate rows per needed row; small inputs are reused across
    # trees (each row goes to ``rep`` distinct trees) instead of starving them.
    target = 4.0 * trees * psi
    frac = min(1.0, target / max(n, 1))
    rep = int(min(trees, max(1, math.ceil(target / max(n, 1)))))
    stride = max(1, trees // rep)
    first_tree = F.pmod(F.xxhash64("_row", F.lit(1)), F.lit(trees))
    sampled = (rows
               .where(F.pmod(F.xxhash64("_row", F.lit(0)), F.lit(1 << 40)) < frac * (1 << 40))
               .withColumn("_t0", first_tree)
               .select("*", F.explode(F.sequence(F.lit(0), F.lit(rep - 1))).alias("_j"))
               .withColumn("tree", F.pmod(F.col("_t0") + F.col("_j") * stride, F.lit(trees))
                           .cast("int"))
               .withColumn("_r", F.xxhash64("_row", "tree"))
               .drop("_t0", "_j", "_row"))
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    k = len(cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_r", *(f"f{i}" for i in range(k))]).head(psi)
        tree = int(pdf["tree"].iloc[0])
        x = pdf[[f"f{i}" for i in range(k)]].to_numpy(dtype=float)
        return pd.DataFrame(_grow(tree, x, seed, max_depth),
                            columns=["tree", "node", "feature", "threshold", "left", "right",
                                     "size"])

    forest = sampled.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).collect()
    rows.unpersist()
    return forest, psi


def _packed(nodes: list) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A tree for walking many rows at once: its depth, and four values per node.

    They are the feature, the threshold, the right child (the left one comes just before it)
    and the path length that ends there.  A leaf is its own right child, and no value lies
    below its threshold, so that a row stays there.
    """
    by_number = {node["node"]: node for node in nodes}
    order, depths = [by_number[0]], [0]
    feature, threshold, right, length = [], [], [], []
    for at, node in enumerate(order):  # grows while it is read
        leaf = node["feature"] < 0
        if not leaf:
            order += [by_number[node["left"]], by_number[node["right"]]]
            depths += [depths[at] + 1] * 2
        feature.append(0 if leaf else node["feature"])
        threshold.append(-np.inf if leaf else node["threshold"])
        right.append(at if leaf else len(order) - 1)
        length.append(depths[at] + average_path(node["size"]))
    return max(depths), np.array(feature), np.array(threshold), np.array(right), np.array(length)


def _path_lengths(x: np.ndarray, trees: list) -> np.ndarray:
    """The mean path length of every row over packed trees."""
    values, starts = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    total = np.zeros(len(x))
    for depth, feature, threshold, right, length in trees:
        at = np.zeros(len(x), dtype=np.int64)
        for _ in range(depth):
            below = values.take(starts + feature.take(at)) < threshold.take(at)
            at = right.take(at) - below
        total += length.take(at)
    return total / len(trees)


def isolation_forest_flags(df: DataFrame, cols: list[str], trees: int = 200,
                           sample_size: int = 256, contamination: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Adds ``anomaly_score`` and ``anomaly_iforest`` (top ``contamination`` share).

    Missing values count as 0.  With fewer than two feature columns nothing is
    flagged.
    """
    cols = [c for c in cols if c in df.columns]
    if len(cols) < 2:
        return df.withColumns({"anomaly_score": F.lit(None).cast("double"),
                               "anomaly_iforest": F.lit(False)})
    ship_package(df.sparkSession)
    forest, psi = fit_isolation_forest(df, cols, trees, sample_size, seed)
    by_tree: dict = {}
    for r in forest:
        by_tree.setdefault(r["tree"], []).append(r)
    packed = [_packed(nodes) for nodes in by_tree.values()]
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(packed)
    norm = average_path(psi)
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]

    @F.pandas_udf("double")
    def score(*values: pd.Series) -> pd.Series:
        x = np.column_stack(values).astype(float)
        mean_path = _path_lengths(x, shared.value)
        return pd.Series(np.power(2.0, -mean_path / norm) if norm > 0 else np.full(len(x), 0.5))

    scored = df.withColumn("anomaly_score", score(*feats)).persist(StorageLevel.MEMORY_AND_DISK)
    cut = exact_percentiles(scored, {"s": (F.col("anomaly_score"), None)},
                            {"s": [1.0 - contamination]})[("s", 1.0 - contamination)]
    return scored.withColumn("anomaly_iforest", F.coalesce(F.col("anomaly_score") > F.lit(cut),
                                                           F.lit(False)))
