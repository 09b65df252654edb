"""Catalog: aggregate reports over a media catalog exported as text.

Every report first drops exact repeated rows (an export can list a title twice);
lists such as genres, countries and casts are compared as whole strings unless a
report says it splits them.  Top-k reports break ties on the group key so their
output does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions.expressions import (
    leading_int, parse_long_date, split_list, years_before)
from quartet.operators.quality import constraint_report

DEFAULT_AS_OF = "2026-01-01"

# Declared maximum lengths (characters) of the typed catalog table.
MAX_LENGTHS = {
    "show_id": 6, "type": 10, "title": 150, "director": 208, "casts": 1000,
    "country": 150, "date_added": 50, "rating": 10, "duration": 15,
    "listed_in": 100, "description": 250,
}

CATALOG_SCHEMA = (
    "show_id string, type string, title string, director string, casts string, "
    "country string, date_added string, release_year int, rating string, "
    "duration string, listed_in string, description string")


def distinct_titles(titles: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return titles.dropDuplicates()


def top_k(df: DataFrame, k: int, order: list[Column], out: list[str]) -> DataFrame:
    """The first k rows of ``order`` with a 1-based rank.

    ``df`` is already aggregated to one row per group, and ``limit`` after
    ``orderBy`` plans as a bounded top-k (each task keeps k rows), so no single
    task sorts the whole input.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *out)


def _added_since(as_of: str, years: int) -> Column:
    return parse_long_date("date_added") >= years_before(as_of, years)


def top_directors(titles: DataFrame, k: int = 10) -> DataFrame:
    counts = (distinct_titles(titles).where(F.col("director").isNotNull())
              .groupBy("director").agg(F.count("*").alias("content_count")))
    return top_k(counts, k, [F.desc("content_count"), F.asc("director")],
                 ["director", "content_count"])


def recent_content_by_country(titles: DataFrame, as_of: str = DEFAULT_AS_OF,
                              years: int = 5) -> DataFrame:
    return (distinct_titles(titles).where(_added_since(as_of, years))
            .groupBy("country").agg(F.count("*").alias("content_count")))


def movie_duration_by_rating(titles: DataFrame) -> DataFrame:
    return (distinct_titles(titles)
            .where((F.col("type") == "Movie") & F.col("duration").rlike(r"^\d"))
            .groupBy("rating").agg(F.avg(leading_int("duration")).alias("avg_duration")))


def top_genre_combinations(titles: DataFrame, k: int = 10) -> DataFrame:
    counts = distinct_titles(titles).groupBy("listed_in").agg(F.count("*").alias("count"))
    return top_k(counts, k, [F.desc("count"), F.asc_nulls_last("listed_in")],
                 ["listed_in", "count"])


def titles_with_multiple_years(titles: DataFrame) -> DataFrame:
    return (distinct_titles(titles).groupBy("title")
            .agg(F.count_distinct("release_year").alias("versions"))
            .where(F.col("versions") > 1))


def director_genre_diversity(titles: DataFrame, k: int = 10) -> DataFrame:
    counts = (distinct_titles(titles).where(F.col("director").isNotNull())
              .groupBy("director").agg(F.count_distinct("listed_in").alias("genre_count")))
    return top_k(counts, k, [F.desc("genre_count"), F.asc("director")],
                 ["director", "genre_count"])


def countries_by_duration(titles: DataFrame, k: int = 5) -> DataFrame:
    avgs = (distinct_titles(titles).where(F.col("duration").rlike(r"^\d"))
            .groupBy("country").agg(F.avg(leading_int("duration")).alias("avg_duration")))
    return top_k(avgs, k, [F.desc("avg_duration"), F.asc_nulls_last("country")],
                 ["country", "avg_duration"])


def monthly_additions(titles: DataFrame, as_of: str = DEFAULT_AS_OF,
                      years: int = 2) -> DataFrame:
    return (distinct_titles(titles).where(_added_since(as_of, years))
            .groupBy(F.date_format(parse_long_date("date_added"), "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("content_count")))


def casts_in_both_formats(titles: DataFrame) -> DataFrame:
    """Whole cast strings seen on at least one movie and at least one show."""
    return (distinct_titles(titles).where(F.col("casts").isNotNull())
            .groupBy("casts")
            .agg(F.count_if(F.col("type") == "Movie").alias("m"),
                 F.count_if(F.col("type") == "TV Show").alias("s"))
            .where((F.col("m") > 0) & (F.col("s") > 0)).select("casts"))


def trending_genres(titles: DataFrame, country: str = "India", as_of: str = DEFAULT_AS_OF,
                    years: int = 5, k: int = 10) -> DataFrame:
    counts = (distinct_titles(titles)
              .where(F.col("country").ilike(f"%{_like_escape(country)}%")
                     & _added_since(as_of, years))
              .groupBy(F.col("listed_in").alias("genre"))
              .agg(F.count("*").alias("content_count")))
    return top_k(counts, k, [F.desc("content_count"), F.asc_nulls_last("genre")],
                 ["genre", "content_count"])


def _like_escape(s: str) -> str:
    return s.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def genre_title_counts(titles: DataFrame) -> DataFrame:
    """Titles per single genre: lists are split, trimmed and de-duplicated per row."""
    parts = distinct_titles(titles).select(
        "type", F.explode(F.array_distinct(split_list("listed_in"))).alias("genre"))
    return (parts.groupBy("genre")
            .agg(F.count("*").alias("titles"),
                 F.count_if(F.col("type") == "Movie").alias("movies"),
                 F.count_if(F.col("type") == "TV Show").alias("shows")))


def actors_in_both_formats(titles: DataFrame) -> DataFrame:
    """Single cast members credited on at least one movie and at least one show."""
    parts = distinct_titles(titles).select(
        "type", F.explode(F.array_distinct(split_list("casts"))).alias("actor"))
    return (parts.groupBy("actor")
            .agg(F.count_if(F.col("type") == "Movie").alias("movies"),
                 F.count_if(F.col("type") == "TV Show").alias("shows"))
            .where((F.col("movies") > 0) & (F.col("shows") > 0)))


def catalog_constraints(titles: DataFrame) -> DataFrame:
    """Primary-key, not-null and length violations of the typed catalog table."""
    return constraint_report(titles, "show_id", MAX_LENGTHS)


def load_catalog(spark, titles: DataFrame, path: str,
                 table: str = "catalog.titles") -> DataFrame:
    """Write the typed catalog table (replacing it) and report its violations.

    Violating rows are kept in the table and counted in the report instead of
    failing the load.
    """
    from quartet.sources.tables import write_table
    typed = titles.select(*[F.col(f.split()[0]).cast(f.split()[1])
                            for f in CATALOG_SCHEMA.split(", ")])
    written = write_table(typed, path, table, spark)
    return catalog_constraints(written)


def clean_catalog(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The typed catalog with one row per show_id, and the rows of conflicting ids.

    Exact repeats count once.  A duration that was entered as the rating is moved back.
    """
    rows = titles.distinct()
    shared = rows.groupBy("show_id").count().where("count > 1").select("show_id")
    misplaced = F.col("duration").isNull() & F.coalesce(
        F.col("rating").rlike(r"\A[0-9]+ min\z"), F.lit(False))
    duration = F.when(misplaced, F.col("rating")).otherwise(F.col("duration"))

    def number(pattern: str) -> Column:
        return F.regexp_extract(duration, pattern, 1).try_cast("int")

    typed = rows.join(shared, "show_id", "left_anti").select(
        "show_id", "type", "title", "director", split_list("casts").alias("cast_members"),
        split_list("country").alias("countries"), parse_long_date("date_added").alias("date_added"),
        "release_year", F.when(~misplaced, F.col("rating")).alias("rating"),
        number(r"\A([0-9]+) min\z").alias("minutes"),
        number(r"\A([0-9]+) Seasons?\z").alias("seasons"),
        split_list("listed_in").alias("genres"), "description")
    return typed, rows.join(shared, "show_id", "left_semi")
