"""Energy: landed chunks -> raw tables -> staging -> hourly join -> marts -> checks.

The layering follows a warehouse build: three raw tables (generation, consumption,
price), one staging model each, an hourly model joining them on UTC time, and
three marts (daily mix, price by hour of day, negative-price events).

Two ways to run it:

* ``hourly_from_chunks`` goes from chunk payloads to the hourly model in a single
  aggregation: every metric is stitched and aligned per (region, hour) at once,
  with a presence flag per category standing in for the three-way inner join.
* ``build_warehouse`` writes every layer as a table, the way a scheduled load
  does, and runs the declared data tests on what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.functions.expressions import (
    null_safe_sum, safe_ratio, season, to_local)
from quartet.operators.quality import not_null_failures, unique_failures
from quartet.sources import landed
from quartet.sources.store import Store

SOURCES = ["wind_onshore_mw", "photovoltaik_mw", "erdgas_mw", "kernenergie_mw",
           "steinkohle_mw", "braunkohle_mw", "biomasse_mw", "wasserkraft_mw"]
RENEWABLES = ["wind_onshore_mw", "photovoltaik_mw", "biomasse_mw", "wasserkraft_mw"]
LOAD = "netzlast_mw"
PRICE = "day_ahead_price_eur_mwh"

HOURLY_COLUMNS = (["region", "timestamp_utc", "timestamp_local"] + SOURCES
                  + ["total_generation_mw", "renewable_share", "total_load_mw", PRICE,
                     "is_negative_price", "residual_load_mw"])


# ---------------------------------------------------------------- extraction

def extract_raw(chunks: DataFrame, index: DataFrame, catalog: DataFrame,
                category: str) -> DataFrame:
    """The wide raw table of one category: one row per (region, hour) in the
    stitched series of at least one of its metrics."""
    ids = landed.CATEGORY_IDS[category]
    names = landed.metric_names(catalog, ids)
    return landed.wide_series(chunks, index, ids, names).select(
        "region", "timestamp_utc", *names)


def extract_raw_generation(chunks, index, catalog):
    return extract_raw(chunks, index, catalog, "generation")


def extract_raw_consumption(chunks, index, catalog):
    return extract_raw(chunks, index, catalog, "consumption")


def extract_raw_price(chunks, index, catalog):
    return extract_raw(chunks, index, catalog, "price")


# ------------------------------------------------------------------- staging

def stage_generation(raw: DataFrame) -> DataFrame:
    """Local time, total generation (null as 0) and the hourly renewable share."""
    total = null_safe_sum(SOURCES)
    return raw.select(
        "region", "timestamp_utc", to_local("timestamp_utc").alias("timestamp_local"),
        *SOURCES,
        total.alias("total_generation_mw"),
        safe_ratio(null_safe_sum(RENEWABLES), total).alias("renewable_share"))


def stage_consumption(raw: DataFrame) -> DataFrame:
    return raw.select(
        "region", "timestamp_utc", to_local("timestamp_utc").alias("timestamp_local"),
        F.col(LOAD).alias("total_load_mw"))


def stage_price(raw: DataFrame) -> DataFrame:
    """Local time and a flag that is true only for prices below zero."""
    return raw.select(
        "region", "timestamp_utc", to_local("timestamp_utc").alias("timestamp_local"),
        PRICE, F.coalesce(F.col(PRICE) < 0, F.lit(False)).alias("is_negative_price"))


def _residual_load() -> F.Column:
    return F.col("total_load_mw") - null_safe_sum(RENEWABLES)


def energy_hourly(generation: DataFrame, consumption: DataFrame,
                  price: DataFrame) -> DataFrame:
    """Inner join of the three staging models on (region, UTC hour) plus residual load.

    All three sides are partitioned on the same keys, so the joins share one
    exchange per side; Catalyst and adaptive execution pick the join algorithm.
    """
    c = consumption.select("region", "timestamp_utc", "total_load_mw")
    p = price.select("region", "timestamp_utc", PRICE, "is_negative_price")
    joined = generation.join(c, ["region", "timestamp_utc"]).join(p, ["region", "timestamp_utc"])
    return joined.withColumn("residual_load_mw", _residual_load()).select(*HOURLY_COLUMNS)


def all_metrics_wide(chunks: DataFrame, index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every energy metric stitched and aligned per (region, hour) in one aggregation,
    renamed to the raw-table column names, with a presence flag per category."""
    ids = landed.GENERATION_IDS + landed.CONSUMPTION_IDS + landed.PRICE_IDS
    names = landed.metric_names(catalog, ids)
    presence = {f"has_{k}": v for k, v in landed.CATEGORY_IDS.items()}
    wide = landed.wide_series(chunks, index, ids, names, presence=presence)
    return wide.select("region", "timestamp_utc",
                       *[F.col(n).alias(s) for n, s in zip(names, SOURCES + [LOAD, PRICE])],
                       *presence)


def staged_from_chunks(chunks: DataFrame, index: DataFrame,
                       catalog: DataFrame) -> dict[str, DataFrame]:
    """The three staging models and the hourly model from one shared aggregation.

    Within one query plan Spark reuses the shared exchange, so building every
    model (and every data test over them) stitches the chunks once.
    """
    wide = all_metrics_wide(chunks, index, catalog)
    return {
        "stg_generation": stage_generation(wide.where("has_generation")),
        "stg_consumption": stage_consumption(wide.where("has_consumption")),
        "stg_price": stage_price(wide.where("has_price")),
        "int_energy_hourly": _hourly_from_wide(wide),
    }


def hourly_from_chunks(chunks: DataFrame, index: DataFrame, catalog: DataFrame) -> DataFrame:
    """The hourly model straight from chunk payloads, in one aggregation.

    Equivalent to extract -> stage -> inner join: an hour is kept when each of the
    three categories has a stitched row for it.
    """
    return _hourly_from_wide(all_metrics_wide(chunks, index, catalog))


def _hourly_from_wide(wide: DataFrame) -> DataFrame:
    wide = wide.where(F.col("has_generation") & F.col("has_consumption") & F.col("has_price"))
    total = null_safe_sum(SOURCES)
    return (
        wide.withColumnRenamed(LOAD, "total_load_mw")
        .select("region", "timestamp_utc", to_local("timestamp_utc").alias("timestamp_local"),
                *SOURCES, total.alias("total_generation_mw"),
                safe_ratio(null_safe_sum(RENEWABLES), total).alias("renewable_share"),
                "total_load_mw", PRICE,
                F.coalesce(F.col(PRICE) < 0, F.lit(False)).alias("is_negative_price"),
                _residual_load().alias("residual_load_mw")))


# --------------------------------------------------------------------- marts

def daily_energy_mix(hourly: DataFrame) -> DataFrame:
    """One row per region and local calendar day (23, 24 or 25 hours).

    The share is a ratio of the day's sums; source means skip nulls.
    """
    renew = null_safe_sum(RENEWABLES)
    daily = (hourly.groupBy("region", F.to_date("timestamp_local").alias("report_date"))
             .agg(*[F.avg(s).alias(f"avg_{s}") for s in SOURCES],
                  F.avg("total_generation_mw").alias("avg_total_generation_mw"),
                  F.avg("total_load_mw").alias("avg_total_load_mw"),
                  F.avg("residual_load_mw").alias("avg_residual_load_mw"),
                  F.sum(renew).alias("_renew"),
                  F.sum("total_generation_mw").alias("_total"),
                  F.avg(PRICE).alias("avg_price_eur_mwh"),
                  F.min(PRICE).alias("min_price_eur_mwh"),
                  F.max(PRICE).alias("max_price_eur_mwh"),
                  F.count_if("is_negative_price").alias("negative_price_hours")))
    return daily.select(
        "region", "report_date", *[f"avg_{s}" for s in SOURCES],
        "avg_total_generation_mw", "avg_total_load_mw", "avg_residual_load_mw",
        safe_ratio("_renew", "_total").alias("renewable_share"),
        "avg_price_eur_mwh", "min_price_eur_mwh", "max_price_eur_mwh",
        F.col("negative_price_hours").cast("long").alias("negative_price_hours"),
        (F.col("avg_braunkohle_mw") + F.col("avg_steinkohle_mw")).alias("avg_coal_mw"),
        season("report_date").alias("season"))


def price_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    """Per region and local hour: price level and spread, mean hourly share, load."""
    return (hourly.groupBy("region", F.hour("timestamp_local").alias("hour_of_day"))
            .agg(F.avg(PRICE).alias("avg_price_eur_mwh"),
                 F.stddev_samp(PRICE).alias("price_stddev"),
                 F.avg("renewable_share").alias("avg_renewable_share"),
                 F.avg("total_load_mw").alias("avg_load_mw"),
                 F.count_if("is_negative_price").cast("long").alias("negative_price_hour_count")))


def negative_price_events(hourly: DataFrame) -> DataFrame:
    """Every negative-price hour, ordered by region and local time."""
    return (hourly.where("is_negative_price")
            .select("region", "timestamp_utc", "timestamp_local", PRICE, "total_load_mw",
                    "total_generation_mw", "renewable_share", "residual_load_mw")
            .orderBy("region", "timestamp_local", "timestamp_utc"))


# ------------------------------------------------------------------- answers

def renewable_share_in_period(daily: DataFrame, start: str = "2024-12-01",
                              end: str = "2025-01-01") -> DataFrame:
    """Unweighted mean of daily shares over the half-open range [start, end)."""
    return (daily.where((F.col("report_date") >= F.to_date(F.lit(start)))
                        & (F.col("report_date") < F.to_date(F.lit(end))))
            .groupBy("region")
            .agg(F.avg("renewable_share").alias("avg_renewable_share"),
                 F.count("*").alias("days")))


def top_renewable_days(daily: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the highest share per region (ties: earlier day).

    The window sees one row per day per region, a bounded group.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("region").orderBy(F.desc("renewable_share"), "report_date")
    return (daily.where(F.col("renewable_share").isNotNull())
            .select("region", "report_date", "renewable_share",
                    F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= k)
            .select("region", "rank", "report_date", "renewable_share"))


def most_volatile_hour(by_hour: DataFrame) -> DataFrame:
    """Per region, the hour with the largest price deviation (tie: smaller hour)."""
    best = F.max(F.struct(F.col("price_stddev"), (-F.col("hour_of_day")).alias("neg_hour")))
    return (by_hour.where(F.col("price_stddev").isNotNull())
            .groupBy("region").agg(best.alias("b"))
            .select("region", (-F.col("b.neg_hour")).cast("int").alias("hour_of_day"),
                    F.col("b.price_stddev").alias("price_stddev")))


def total_negative_hours(hourly: DataFrame) -> DataFrame:
    """Negative-price hours per region of the hourly model (0 when none)."""
    return (hourly.groupBy("region")
            .agg(F.count_if("is_negative_price").cast("long").alias("negative_hours")))


def price_by_renewable_share(hourly: DataFrame, bands: int = 10) -> DataFrame:
    """Mean price and negative hours per band of hourly renewable share.

    Band b holds shares in [(b-1)/n, b/n); shares of 1 or more fall in the top band
    and negative shares in the first.
    """
    share = F.col("renewable_share")
    band = F.least(F.greatest(F.floor(share * bands).cast("int") + 1, F.lit(1)), F.lit(bands))
    return (hourly.where(share.isNotNull())
            .groupBy("region", band.alias("band"))
            .agg(F.count("*").alias("hours"),
                 F.avg(PRICE).alias("avg_price_eur_mwh"),
                 F.count_if("is_negative_price").cast("long").alias("negative_price_hours")))


def query_marts(spark: SparkSession, sql: str, marts: dict[str, DataFrame]) -> DataFrame:
    """Run a caller's SELECT over the marts, registered as temporary views by name.

    The SQL is trusted input: this is a convenience for analysts, not a security
    boundary.
    """
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# --------------------------------------------------------------- data tests

def data_tests(models: dict[str, DataFrame]) -> DataFrame:
    """The 18 declared checks: not-null counts and repeated keys within a region.

    Only models that are present in ``models`` are checked.
    Each model is scanned once for all of its not-null checks; each unique check
    is one aggregation on (region, key).
    """
    spec = [
        ("stg_generation", ["timestamp_utc", "total_generation_mw"], ["timestamp_utc"]),
        ("stg_consumption", ["timestamp_utc", "total_load_mw"], ["timestamp_utc"]),
        ("stg_price", ["timestamp_utc", PRICE], ["timestamp_utc"]),
        ("int_energy_hourly", ["timestamp_utc"], ["timestamp_utc"]),
        ("daily_energy_mix", ["report_date", "renewable_share"], ["report_date"]),
        ("price_by_hour_of_day", ["hour_of_day"], ["hour_of_day"]),
        ("negative_price_events", ["timestamp_local"], ["timestamp_local"]),
    ]
    parts = []
    for model, not_null, unique in spec:
        if model not in models:
            continue
        df = models[model]
        parts.append(not_null_failures(df, not_null).select(
            F.lit(model).alias("model"), F.lit("not_null").alias("test"),
            "column_name", "failures"))
        for col in unique:
            parts.append(unique_failures(df, col, within=["region"]).select(
                F.lit(model).alias("model"), F.lit("unique").alias("test"),
                F.lit(col).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def with_marts(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Adds the three marts built from the hourly model."""
    hourly = models["int_energy_hourly"]
    return {**models,
            "daily_energy_mix": daily_energy_mix(hourly),
            "price_by_hour_of_day": price_by_hour_of_day(hourly),
            "negative_price_events": negative_price_events(hourly)}


# --------------------------------------------------------------- whole build

#: The months (of local time) by which stored tables are cut into parts.
MONTH = "month"
EVERY_METRIC = [i for ids in landed.CATEGORY_IDS.values() for i in ids]
BY_MONTH = ["aligned_metrics", "raw_generation", "raw_consumption", "raw_price", "stg_generation",
            "stg_consumption", "stg_price", "int_energy_hourly", "daily_energy_mix",
            "negative_price_events"]


def _local_day(df: DataFrame) -> Column:
    return F.col("report_date") if "report_date" in df.columns else F.to_date(to_local("timestamp_utc"))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(_local_day(df), "yyyy-MM"))


def _stored_by_month(aligned: DataFrame) -> dict[str, DataFrame | Callable]:
    """The tables that are stored by month: the aligned metrics, and what follows from them."""
    categories = {"generation": SOURCES, "consumption": [LOAD], "price": [PRICE]}
    stages = {"generation": stage_generation, "consumption": stage_consumption, "price": stage_price}
    tables = {"aligned_metrics": lambda t: aligned}
    tables |= {f"raw_{kind}": lambda t, kind=kind, columns=columns: t["aligned_metrics"].where(
        f"has_{kind}").select("region", "timestamp_utc", *columns) for kind, columns in categories.items()}
    tables |= {f"stg_{kind}": lambda t, kind=kind: stages[kind](t[f"raw_{kind}"]) for kind in stages}
    tables |= {
        "int_energy_hourly": lambda t: energy_hourly(*[t[f"stg_{kind}"] for kind in stages]),
        "daily_energy_mix": lambda t: daily_energy_mix(t["int_energy_hourly"]),
        "negative_price_events": lambda t: negative_price_events(t["int_energy_hourly"])}
    return {name: lambda t, build=build: _with_month(build(t)) for name, build in tables.items()}


def _used_chunks(chunks: DataFrame, index: DataFrame) -> DataFrame:
    return landed.chosen_chunks(chunks, index, metric_ids=EVERY_METRIC).select(
        "chunk_id", "metric_id", "region", "chunk_ts")


def build_warehouse(store: Store, chunks: DataFrame, index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Whole energy job: raw tables, staging, hourly model, marts and data tests.

    Each table is written once and read by the next.  All become current together under
    their fixed names, so a run that stops part way changes nothing that is read, and the
    next run starts afresh.  Returns the data tests.
    """
    tables = _stored_by_month(all_metrics_wide(chunks, index, catalog))
    exports = {f"market_{kind}_hour": lambda t, kind=kind: t[f"raw_{kind}"].drop(MONTH).orderBy("region", "timestamp_utc")
               for kind in landed.CATEGORY_IDS}
    done = store.publish(
        tables | exports | {
            "price_by_hour_of_day": lambda t: price_by_hour_of_day(t["int_energy_hourly"]),
            "used_chunks": _used_chunks(chunks, index), "data_tests": data_tests},
        formats=dict.fromkeys(exports, "csv"), parts=dict.fromkeys(BY_MONTH, MONTH))
    return done["data_tests"]


def refresh_warehouse(store: Store, chunks: DataFrame, index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Bring the stored tables up to date with chunks that were fetched since.

    A chunk counts as changed when another fetch of it is now the latest.  Series are only
    stitched again for the local days of a region that a changed chunk touches, before or
    after; the tables are then derived again for the months of these days, put in place of
    the stored months together, and tested.  Without changed chunks nothing is written.

    Returns one row per region and day with revised hours: ``revised_hours``, and
    ``renewable_share`` and ``avg_price`` ``_before`` and ``_after``.
    """
    key = ["metric_id", "region", "chunk_ts"]
    now = _used_chunks(chunks, index).persist()
    changed = store.table("used_chunks").withColumnRenamed("chunk_id", "old").join(now, key, "full").where(
        ~F.col("old").eqNullSafe(F.col("chunk_id"))).select(F.explode(F.array("old", "chunk_id")).alias("chunk_id"))
    hours = landed.explode_series(chunks.join(changed, "chunk_id", "left_semi"), ["region"])
    days = hours.select("region", F.to_date(to_local("timestamp_utc")).alias("day")).distinct().persist()
    months = [row[0] for row in days.select(F.date_format("day", "yyyy-MM")).distinct().collect()]
    before = {name: store.table(name, months.__contains__) for name in ("int_energy_hourly", "daily_energy_mix")}
    if not months:
        return _revisions(before, before)
    latest = chunks.join(now, "chunk_id", "left_semi")
    aligned = all_metrics_wide(_chunks_of_days(latest, days), index, catalog)
    stored = store.table("aligned_metrics", months.__contains__)
    aligned = _on_days(stored, days, "left_anti").unionByName(_on_days(aligned, days, "left_semi"))
    others = store.table("int_energy_hourly", lambda month: month not in months)
    after = store.publish(
        _stored_by_month(aligned) | {"used_chunks": now, "price_by_hour_of_day": lambda t: price_by_hour_of_day(
            others.unionByName(t["int_energy_hourly"].drop(MONTH)))},
        parts=dict.fromkeys(BY_MONTH, MONTH), replaced=dict.fromkeys(BY_MONTH, months))
    store.publish({"data_tests": data_tests(
        {name: store.table(name) for name in [*BY_MONTH[4:], "price_by_hour_of_day"]})})
    return _revisions(before, after)


def _on_days(rows: DataFrame, days: DataFrame, how: str) -> DataFrame:
    return rows.withColumn("day", _local_day(rows)).join(days, ["region", "day"], how).drop("day")


def _chunks_of_days(chunks: DataFrame, days: DataFrame) -> DataFrame:
    """Chunks of the regions and the span of time in which ``days`` lie."""
    span = days.agg(*[F.unix_seconds(pick("day").cast("timestamp")) for pick in (F.min, F.max)]).first()
    day_ms = 86_400_000
    start, end = 1000 * span[0] - 2 * day_ms, 1000 * span[1] + 3 * day_ms
    return chunks.join(days.select("region").distinct(), "region", "left_semi").where(
        F.exists("series", lambda pair: F.try_element_at(pair, F.lit(1)).between(start, end)))


def _revisions(old: dict, new: dict) -> DataFrame:
    """Days with hours that differ between two states of the stored tables."""
    values = [*SOURCES, "total_load_mw", PRICE]
    sides = [tables["int_energy_hourly"].select(
        "region", "timestamp_utc", F.struct(*values).alias(side))
        for side, tables in (("before", old), ("after", new))]
    revised = sides[0].join(sides[1], ["region", "timestamp_utc"], "full").where(
        ~F.col("before").eqNullSafe(F.col("after")))
    days = revised.groupBy("region", F.to_date(to_local("timestamp_utc")).alias("report_date")).agg(
        F.count("*").alias("revised_hours"))
    for side, tables in (("before", old), ("after", new)):
        days = days.join(tables["daily_energy_mix"].select(
            "region", "report_date", F.col("renewable_share").alias(f"renewable_share_{side}"),
            F.col("avg_price_eur_mwh").alias(f"avg_price_{side}")), ["region", "report_date"], "left")
    return days.select("region", "report_date", "revised_hours", "renewable_share_before",
                       "renewable_share_after", "avg_price_before", "avg_price_after")
