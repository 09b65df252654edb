"""Energy jobs over the landed tables series_chunks, chunk_index and metric_catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.jobs import publish_table, tables
from quartet.plans import energy as E
from quartet.sources import landed
from quartet.sources.store import Store, job_store

LANDED = ("series_chunks", "chunk_index", "metric_catalog")


def _landed(spark, base):
    return tables(spark, base, *LANDED)


def _hourly(spark, base) -> DataFrame:
    chunks, index, catalog = _landed(spark, base)
    return E.hourly_from_chunks(chunks, index, catalog)


def prune_chunk_index(spark: SparkSession, base: str) -> DataFrame:
    (index,) = tables(spark, base, "chunk_index")
    return landed.prune_chunk_index(index)


def decode_series_chunks(spark: SparkSession, base: str) -> DataFrame:
    (chunks,) = tables(spark, base, "series_chunks")
    return landed.decode_series_chunks(chunks)


def stitch_metric_series(spark: SparkSession, base: str) -> DataFrame:
    chunks, index = tables(spark, base, "series_chunks", "chunk_index")
    return landed.stitch_metric_series(chunks, index)


def series_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """The hours that each published series lacks, to be fetched again."""
    return landed.series_gaps(*tables(spark, base, "series_chunks", "chunk_index"))


def _extract(spark, base, category) -> DataFrame:
    raw, export = f"raw_{category}", f"market_{category}_hour"
    return job_store(spark, f"extract_{raw}", base).publish(
        {raw: _raw(spark, base, category),
         export: lambda t: t[raw].orderBy("region", "timestamp_utc")}, formats={export: "csv"})[raw]


def extract_raw_generation(spark: SparkSession, base: str) -> DataFrame:
    return _extract(spark, base, "generation")


def extract_raw_consumption(spark: SparkSession, base: str) -> DataFrame:
    return _extract(spark, base, "consumption")


def extract_raw_price(spark: SparkSession, base: str) -> DataFrame:
    return _extract(spark, base, "price")


def _raw(spark, base, category) -> DataFrame:
    chunks, index, catalog = _landed(spark, base)
    return E.extract_raw(chunks, index, catalog, category)


def stage_generation(spark: SparkSession, base: str) -> DataFrame:
    return E.stage_generation(_raw(spark, base, "generation"))


def stage_consumption(spark: SparkSession, base: str) -> DataFrame:
    return E.stage_consumption(_raw(spark, base, "consumption"))


def stage_price(spark: SparkSession, base: str) -> DataFrame:
    return E.stage_price(_raw(spark, base, "price"))


def energy_hourly(spark: SparkSession, base: str) -> DataFrame:
    return _hourly(spark, base)


def daily_energy_mix(spark: SparkSession, base: str) -> DataFrame:
    """Publish the daily mart together with the outcome of its data tests."""
    return job_store(spark, "daily_energy_mix", base).publish(
        {"daily_energy_mix": E.daily_energy_mix(_hourly(spark, base)),
         "data_tests": E.data_tests})["daily_energy_mix"]


def price_by_hour_of_day(spark: SparkSession, base: str) -> DataFrame:
    return publish_table(spark, base, E.price_by_hour_of_day(_hourly(spark, base)),
                         "price_by_hour_of_day")


def negative_price_events(spark: SparkSession, base: str) -> DataFrame:
    written = publish_table(spark, base, E.negative_price_events(_hourly(spark, base)),
                            "negative_price_events")
    return written.orderBy("region", "timestamp_local", "timestamp_utc")


def energy_data_tests(spark: SparkSession, base: str) -> DataFrame:
    chunks, index, catalog = _landed(spark, base)
    return E.data_tests(E.with_marts(E.staged_from_chunks(chunks, index, catalog)))


def renewable_share_in_period(spark: SparkSession, base: str) -> DataFrame:
    return E.renewable_share_in_period(E.daily_energy_mix(_hourly(spark, base)))


def top_renewable_days(spark: SparkSession, base: str) -> DataFrame:
    return E.top_renewable_days(E.daily_energy_mix(_hourly(spark, base)))


def most_volatile_hour(spark: SparkSession, base: str) -> DataFrame:
    return E.most_volatile_hour(E.price_by_hour_of_day(_hourly(spark, base)))


def total_negative_hours(spark: SparkSession, base: str) -> DataFrame:
    return E.total_negative_hours(_hourly(spark, base))


def price_by_renewable_share(spark: SparkSession, base: str) -> DataFrame:
    return E.price_by_renewable_share(_hourly(spark, base))


DEFAULT_MART_SQL = (
    "SELECT region, season, count(*) AS days, avg(renewable_share) AS avg_share, "
    "sum(negative_price_hours) AS negative_hours FROM daily_energy_mix "
    "GROUP BY region, season")


def query_marts(spark: SparkSession, base: str, sql: str = DEFAULT_MART_SQL) -> DataFrame:
    """A caller's SELECT over the three marts; the default summarises seasons."""
    hourly = _hourly(spark, base)
    marts = {"daily_energy_mix": E.daily_energy_mix(hourly),
             "price_by_hour_of_day": E.price_by_hour_of_day(hourly),
             "negative_price_events": E.negative_price_events(hourly)}
    return E.query_marts(spark, sql, marts)


def _warehouse(spark: SparkSession, base: str) -> Store:
    return job_store(spark, "energy_warehouse", base)


def energy_warehouse_build(spark: SparkSession, base: str) -> DataFrame:
    return E.build_warehouse(_warehouse(spark, base), *_landed(spark, base))


def refresh_energy_marts(spark: SparkSession, base: str,
                         cutoff: str = "2026-01-07 00:00:00") -> DataFrame:
    """Build the warehouse from the chunks fetched before ``cutoff`` (UTC), let the others
    arrive, refresh the stored tables and report the days that were revised."""
    chunks, index, catalog = _landed(spark, base)
    store = _warehouse(spark, base)
    E.build_warehouse(store, chunks.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz")), index, catalog)
    return E.refresh_warehouse(store, chunks, index, catalog)


# ----------------------------------------------------------- landed CSV files

def load_landed_csv(spark: SparkSession, base: str) -> DataFrame:
    (lines,) = tables(spark, base, "landed_csv")
    names = {"generation": E.SOURCES, "consumption": [E.LOAD], "price": [E.PRICE]}
    # Lines are split and typed once; the rejects, the three raw tables and the
    # long rows are all read from that written table.
    done = job_store(spark, "load_landed_csv", base).publish(
        {"parsed": landed.parse_landed_csv(lines),
         "rejects": lambda t: landed.rejected_lines(t["parsed"], with_reason=True)}
        | {f"raw_{category}": lambda t, category=category: landed.typed_from_parsed(
            t["parsed"], category, names[category]) for category in names})
    return landed.long_rows(done["parsed"])


def csv_load_rejects(spark: SparkSession, base: str) -> DataFrame:
    (lines,) = tables(spark, base, "landed_csv")
    return landed.csv_load_rejects(lines)


def raw_load_row_counts(spark: SparkSession, base: str) -> DataFrame:
    (lines,) = tables(spark, base, "landed_csv")
    return landed.raw_load_row_counts(lines)
