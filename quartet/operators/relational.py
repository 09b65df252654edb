"""Relational helpers that keep ordering work distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """A 64-bit pseudo-random key fixed by ``seed`` and the row's own values."""
    return F.xxhash64(F.lit(seed), *cols)


def consecutive_index(df: DataFrame, key: Column, tiebreak: list[str | Column],
                      group: list[str] | None = None, rows_per_bucket: int = 1_000_000,
                      index_col: str = "idx", total: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in the order of (``key``, ``tiebreak``) per group.

    A global ``row_number`` would move every row into one task.  Instead the
    64-bit key's top bits split each group into buckets whose order agrees with
    the key order; one small aggregate counts rows per bucket, a window over those
    counts (one row per bucket) gives each bucket's offset, and rows are numbered
    within their bucket in parallel.  The bucket count grows with the data.
    """
    group = group or []
    df = df.withColumn("_k", key)
    total = df.count() if total is None else total
    buckets = max(1, -(-total // rows_per_bucket))
    bits = max(0, (buckets - 1).bit_length())
    bucket = F.shiftrightunsigned(F.col("_k"), 64 - bits) if bits else F.lit(0).cast("long")
    df = df.withColumn("_b", bucket)
    counts = df.groupBy(*group, "_b").agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group, "_b").orderBy("_k", *tiebreak)
    numbered = df.withColumn("_r", F.row_number().over(within) - 1)
    return (numbered.join(F.broadcast(offsets) if buckets <= 4096 else offsets, [*group, "_b"])
            .withColumn(index_col, (F.col("_off") + F.col("_r")).cast("long"))
            .drop("_k", "_b", "_r", "_off"))


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2,
                     seed: int = 36, split_col: str = "split") -> DataFrame:
    """Exact per-class split: each class sends round(test_share x k) rows to test.

    Rows are ordered per class by a seeded hash of ``key`` and the first ones go
    to test, so the same seed and input give the same split.
    """
    indexed = consecutive_index(df, seeded_key(seed, key), [key], group=[label],
                                index_col="_i")
    sizes = df.groupBy(label).agg(F.count("*").alias("_k"))
    quota = F.round(F.col("_k") * test_share)
    return (indexed.join(F.broadcast(sizes), label)
            .withColumn(split_col, F.when(F.col("_i") < quota, "test").otherwise("train"))
            .drop("_i", "_k"))
