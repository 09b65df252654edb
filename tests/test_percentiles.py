"""Exact percentiles of columns with heavily repeated values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quartet.operators import stats


def test_repeated_values_are_counted_not_gathered(spark, monkeypatch):
    def gather(*_):
        raise AssertionError("values are gathered")

    monkeypatch.setattr(stats.F, "collect_list", gather)
    df = spark.range(4000).select((F.col("id") % 2).cast("double").alias("bit"),
                                  (F.col("id") * 7 % 4001).cast("double").alias("spread"))
    probs = [0.25, 0.5, 0.9]
    found = stats.exact_percentiles(df, {c: (F.col(c), None) for c in df.columns},
                                    {c: probs for c in df.columns}, max_collect=100)
    values = df.toPandas()
    for c in df.columns:
        assert np.allclose([found[(c, p)] for p in probs], np.quantile(values[c], probs))


def test_brackets_from_few_rows_give_exact_results(spark, monkeypatch):
    monkeypatch.setattr(stats, "SKETCHED_ROWS", 200)
    df = spark.range(6000).select((F.col("id") * 7 % 6007).cast("double").alias("spread"),
                                  F.when(F.col("id") % 1500 == 3, F.col("id").cast("double")).alias("rare"))
    probs = [0.0, 0.01, 0.5, 0.99, 1.0]
    found = stats.exact_percentiles(df, {c: (F.col(c), None) for c in df.columns},
                                    {c: probs for c in df.columns}, max_collect=500)
    values = df.toPandas()
    for c in df.columns:
        assert np.allclose([found[(c, p)] for p in probs], np.quantile(values[c].dropna(), probs))
