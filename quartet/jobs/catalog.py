"""Catalog report jobs over the ``titles`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartet.jobs import publish_table, tables
from quartet.plans import catalog as C
from quartet.session import job_folder


def _titles(spark, base) -> DataFrame:
    return tables(spark, base, "titles")[0]


def top_directors(spark: SparkSession, base: str) -> DataFrame:
    return C.top_directors(_titles(spark, base))


def recent_content_by_country(spark: SparkSession, base: str) -> DataFrame:
    return C.recent_content_by_country(_titles(spark, base))


def movie_duration_by_rating(spark: SparkSession, base: str) -> DataFrame:
    return C.movie_duration_by_rating(_titles(spark, base))


def top_genre_combinations(spark: SparkSession, base: str) -> DataFrame:
    return C.top_genre_combinations(_titles(spark, base))


def titles_with_multiple_years(spark: SparkSession, base: str) -> DataFrame:
    return C.titles_with_multiple_years(_titles(spark, base))


def director_genre_diversity(spark: SparkSession, base: str) -> DataFrame:
    return C.director_genre_diversity(_titles(spark, base))


def countries_by_duration(spark: SparkSession, base: str) -> DataFrame:
    return C.countries_by_duration(_titles(spark, base))


def monthly_additions(spark: SparkSession, base: str) -> DataFrame:
    return C.monthly_additions(_titles(spark, base))


def casts_in_both_formats(spark: SparkSession, base: str) -> DataFrame:
    return C.casts_in_both_formats(_titles(spark, base))


def trending_genres_in_country(spark: SparkSession, base: str) -> DataFrame:
    return C.trending_genres(_titles(spark, base))


def genre_title_counts(spark: SparkSession, base: str) -> DataFrame:
    return C.genre_title_counts(_titles(spark, base))


def actors_in_both_formats(spark: SparkSession, base: str) -> DataFrame:
    return C.actors_in_both_formats(_titles(spark, base))


def catalog_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    folder = job_folder(spark, "catalog_constraint_report")
    return C.load_catalog(spark, _titles(spark, base), f"{folder}/titles")


def clean_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed catalog and, beside it, the titles whose show_id is not unique."""
    typed, conflicts = C.clean_catalog(_titles(spark, base))
    publish_table(spark, base, conflicts, "catalog_conflicts")
    return publish_table(spark, base, typed, "clean_catalog")
