"""The typed catalog, on titles made up for the test."""

from __future__ import annotations

from datetime import date

from quartet.jobs import catalog
from quartet.plans.catalog import clean_catalog
from quartet.sources.store import job_store


def test_types_repairs_and_conflicts(spark):
    columns = ("show_id string, type string, title string, director string, casts string, "
               "country string, date_added string, release_year int, rating string, "
               "duration string, listed_in string, description string")

    def title(show_id, name, added, rating, duration):
        return (show_id, "Movie", name, None, "A, ,B ,A", None, added, 2020, rating, duration, "X", "")

    titles = spark.createDataFrame([
        title("s1", "one", " september 09, 2021", "74 min", None),
        title("s1", "one", " september 09, 2021", "74 min", None),
        title("s2", "two", "February 30, 2021", "PG", "2 Seasons"),
        title("s3", "three", "TBA", None, "99999999999 min"),
        title("s4", "four", None, "PG", "1 min"), title("s4", "other", None, "PG", "1 min"),
    ], columns)
    typed, conflicts = clean_catalog(titles)
    found = {r["show_id"]: r for r in typed.collect()}
    assert {k: (r["date_added"], r["rating"], r["minutes"], r["seasons"]) for k, r in found.items()} == {
        "s1": (date(2021, 9, 9), None, 74, None), "s2": (None, "PG", None, 2),
        "s3": (None, None, None, None)}
    assert found["s1"]["cast_members"] == ["A", "B", "A"] and found["s1"]["countries"] is None
    assert sorted(r["title"] for r in conflicts.collect()) == ["four", "other"]


def test_catalog_and_conflicts_are_published(spark, sf_small):
    typed = catalog.clean_catalog(spark, sf_small)
    titles = spark.read.parquet(f"{sf_small}/titles*").distinct()
    single = titles.groupBy("show_id").count().where("count = 1").count()
    assert typed.count() == single > 0
    assert job_store(spark, "clean_catalog", sf_small).table("clean_catalog").count() == single
    assert "catalog_conflicts" in job_store(spark, "catalog_conflicts", sf_small)
