"""The stored warehouse: refreshes against full builds, stopped runs, and missing hours."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quartet.jobs import energy, tables
from quartet.operators.quality import row_digest
from quartet.plans import energy as E
from quartet.sources.store import Store

STORED = [*E.BY_MONTH, "price_by_hour_of_day", "used_chunks", "data_tests"]


def _rounded(df):
    return df.select(*[F.round(name, 6).alias(name) if kind == "double" else F.col(name)
                       for name, kind in sorted(df.dtypes)])


def _state(store):
    return {name: row_digest(_rounded(store.table(name))) for name in STORED}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_a_full_build(spark, data_root, tmp_path, folder):
    landed = tables(spark, f"{data_root}/{folder}", *energy.LANDED)
    chunks, index, catalog = landed
    early = chunks.where("fetched_at < TIMESTAMP_NTZ '2026-01-07 00:00:00'")
    refreshed, built = Store(spark, str(tmp_path / "refreshed")), Store(spark, str(tmp_path / "built"))
    E.build_warehouse(refreshed, early, index, catalog)
    before = refreshed.table("int_energy_hourly")
    report = E.refresh_warehouse(refreshed, *landed).collect()
    E.build_warehouse(built, *landed)
    assert _state(refreshed) == _state(built)
    after = built.table("int_energy_hourly")
    values = ["region", "timestamp_utc", "timestamp_local", *E.SOURCES, "total_load_mw", E.PRICE]
    changed = before.select(*values).exceptAll(after.select(*values)).union(
        after.select(*values).exceptAll(before.select(*values))).select("region", "timestamp_utc", "timestamp_local").distinct()
    expected = changed.groupBy("region", F.to_date("timestamp_local").alias("day")).count().collect()
    assert {(r.region, r.report_date): r.revised_hours for r in report} == {
        (r.region, r.day): r["count"] for r in expected}
    paths = {name: refreshed.paths(name) for name in STORED}
    assert E.refresh_warehouse(refreshed, *landed).count() == 0
    assert {name: refreshed.paths(name) for name in STORED} == paths


def test_stopped_publication_changes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    assert "a" not in store
    store.publish({"a": spark.range(3), "b": spark.range(4)})

    def stop(written):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.publish({"a": spark.range(30), "b": stop})
    assert (store.table("a").count(), store.table("b").count()) == (3, 4)
    store.publish({"a": spark.range(30), "b": lambda written: written["a"].limit(7)})
    assert (store.table("a").count(), store.table("b").count()) == (30, 7)


def test_parts_are_replaced_alone(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([(1, "x"), (2, "y"), (3, "y"), (4, "z")], "n long, part string")
    store.publish({"t": rows}, parts={"t": "part"})
    store.publish({"t": rows.where("n = 3")}, parts={"t": "part"}, replaced={"t": ["y", "z"]})
    assert sorted(r.n for r in store.table("t").collect()) == [1, 3]
    store.publish({"t": rows.limit(0)}, parts={"t": "part"})
    assert store.table("t").count() == 0 and store.table("t").columns == ["n"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gaps_match_a_grid_of_hours(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    index, = tables(spark, base, "chunk_index")
    stitched = {(r.metric_id, r.region, r.timestamp_utc): r.value
                for r in energy.stitch_metric_series(spark, base).collect()}
    expected = []
    for metric, region in index.where("resolution = 'hour'").select("metric_id", "region").distinct().collect():
        at, run = datetime(2024, 1, 1), []
        while at <= datetime(2025, 12, 31, 1):
            key = metric, region, at
            if at <= datetime(2025, 12, 31) and stitched.get(key) is None:
                run.append(key in stitched)
            elif run:
                expected.append((metric, region, at - timedelta(hours=len(run)), at - timedelta(hours=1), len(run), sum(run)))
                run = []
            at += timedelta(hours=1)
    assert sorted(map(tuple, energy.series_gap_report(spark, base).collect())) == sorted(expected)
