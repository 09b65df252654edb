"""The Welch t-test against an independent computation, and the laws the
isolation forest must satisfy: flag share, recall on extreme rows, repeatability."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quartet.jobs import telemetry
from quartet.operators import anomaly
from quartet.operators.anomaly import isolation_forest_flags
from quartet.plans.sql.telemetry import CLEANED, FULL
from quartet.plans.telemetry import impute_measurements

from helpers import duck


def _t_two_sided(t: float, dof: float, steps: int = 200000) -> float:
    """2 x upper tail of Student's t by Simpson's rule after mapping [|t|, inf) to [0, 1)."""
    c = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)

    def f(u: float) -> float:
        if u >= 1.0:
            return 0.0
        x = abs(t) + u / (1 - u)
        return c * (1 + x * x / dof) ** (-(dof + 1) / 2) / (1 - u) ** 2

    h = 1.0 / steps
    s = f(0.0) + f(1.0)
    for i in range(1, steps):
        s += (4 if i % 2 else 2) * f(i * h)
    return 2 * s * h / 3


def test_welch_ttest_matches_independent_computation(spark, sf_mid):
    con = duck(sf_mid)
    a, b = (con.execute(CLEANED + f"""SELECT avg(latency_ms), var_samp(latency_ms), count(*)
        FROM scored WHERE network_type = '{g}'""").fetchone() for g in ("4G", "5G"))
    va, vb = a[1] / a[2], b[1] / b[2]
    t = (a[0] - b[0]) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (a[2] - 1) + vb ** 2 / (b[2] - 1))
    (row,) = telemetry.latency_welch_ttest(spark, sf_mid).collect()
    assert row.tstat == pytest.approx(t, rel=1e-9)
    assert row.dof == pytest.approx(dof, rel=1e-9)
    assert row.pvalue == pytest.approx(_t_two_sided(t, dof), rel=1e-6, abs=1e-12)


def test_isolation_forest_laws(spark, sf_mid):
    flags = telemetry.isolation_forest_anomalies(spark, sf_mid).collect()
    n = len(flags)
    flagged = {r.record_id for r in flags if r.anomaly_iforest}
    assert 0.005 * n <= len(flagged) <= 0.02 * n
    con = duck(sf_mid)
    extreme = con.execute(FULL + """,
        q AS (SELECT quantile_cont(latency_ms, 0.999) AS ql,
                     quantile_cont(packet_loss_percent, 0.999) AS qp FROM full_rows)
        SELECT record_id FROM full_rows, q
        WHERE anomaly_z_any AND (latency_ms > ql OR packet_loss_percent > qp)""").fetchall()
    extreme = [r[0] for r in extreme]
    if extreme:
        assert sum(r in flagged for r in extreme) >= 0.8 * len(extreme)
    again = {r.record_id for r in telemetry.isolation_forest_anomalies(spark, sf_mid).collect()
             if r.anomaly_iforest}
    assert again == flagged


def test_isolation_forest_ignores_partitioning(spark):
    rows = spark.range(5000).select("id", *(F.rand(i).alias(f"m{i}") for i in range(3))).toPandas()
    df = spark.createDataFrame(rows)
    flagged = [{r["id"] for r in isolation_forest_flags(df.repartition(n), ["m0", "m1", "m2"], trees=20)
                .where("anomaly_iforest").collect()} for n in (3, 8)]
    assert flagged[0] == flagged[1] and 25 <= len(flagged[0]) <= 75


def test_packed_trees_give_the_path_of_each_row():
    x = np.random.default_rng(3).normal(size=(300, 3)).round(1)
    names = ["tree", "node", "feature", "threshold", "left", "right", "size"]
    trees = [[dict(zip(names, node)) for node in anomaly._grow(t, x[t::4], 1, 6)] for t in range(4)]
    x[0, 1] = np.nan

    def path(row, nodes, at=0):
        node = nodes[at]
        if node["feature"] < 0:
            return anomaly.average_path(node["size"])
        below = row[node["feature"]] < node["threshold"]
        return 1 + path(row, nodes, node["left"] if below else node["right"])

    expected = [sum(path(row, nodes) for nodes in trees) / 4 for row in x]
    assert anomaly._path_lengths(x, [anomaly._packed(nodes) for nodes in trees]) == pytest.approx(expected)


def test_dates_are_parsed_once(spark):
    """Passes over the imputed rows read dates that were parsed when the rows were persisted."""
    raw = spark.createDataFrame([("a", "2024-03-07 12:57:49", 1.0), ("a", "2024-03-07 12:57:49", 1.0),
                                 ("b", "soon", None)], "record_id string, date string, latency_ms double")
    imputed = impute_measurements(raw)
    assert sorted((r["record_id"], r["latency_ms"], r["year"], r["month"], r["hour"]) for r in imputed.collect()) == [
        ("a", 1.0, 2024, 3, 12), ("b", 1.0, None, None, None)]
    later = imputed._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
    assert "year(" not in later and "RLIKE" not in later


def test_sampling_for_trees_hashes_rows_once(spark):
    """Columns that are worked out from others are not worked out again to choose the rows of trees."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def derived(number):
        calls.add(1)
        return float(number % 17)

    df = spark.range(400).select(F.col("id").cast("double").alias("a"), derived("id").alias("b"))
    anomaly.fit_isolation_forest(df, ["a", "b"], trees=5, sample_size=16)
    assert calls.value == 400
