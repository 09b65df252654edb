"""Telemetry: clean network measurements, derive scores, flag anomalies, report.

Cleaning order: drop exact repeats -> parse the time -> fill numbers with medians
and text with modes -> date parts -> signal quality -> zero latency replaced by
the median -> efficiency score -> interquartile capping -> z-score and isolation
forest flags.  Reports read the cleaned (uncapped) measures.

Whole-column statistics (medians, modes, ranges, quartiles, moments) are computed
once per dependency level by a few Spark jobs over the de-duplicated rows, which
are persisted for those passes, and are then applied to every row as literals.
The plans that follow stay narrow projections and never self-join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from quartet.functions.expressions import (
    clip, nan_to_null, parse_measurement_time, round_half_even)
from quartet.sources.csv_lines import column_types, typed_columns
from quartet.operators.stats import (
    column_modes, exact_percentiles, grouped_exact_median, pairwise_pearson, pearson,
    welch_ttest)

MEASURES = ["signal_strength_dbm", "latency_ms", "throughput_mbps", "data_usage_gb",
            "call_drop_rate", "packet_loss_percent", "jitter_ms", "download_speed_mbps",
            "upload_speed_mbps", "num_connected_users", "network_availability_percent",
            "temperature_celsius"]
CAPPED = ["throughput_mbps", "latency_ms", "data_usage_gb", "download_speed_mbps",
          "upload_speed_mbps", "packet_loss_percent", "jitter_ms"]
ANOMALY_COLS = ["latency_ms", "packet_loss_percent", "call_drop_rate", "throughput_mbps"]


TEXTS = ["record_id", "date", "region", "network_type", "operator", "country",
         "weather_condition", "device_type"]
#: Texts that stand for a missing value in the exports.
NULL_TEXTS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan"]


def read_exports(lines: DataFrame) -> DataFrame:
    """Every line of the CSV exports as a typed measurement, with ``reason`` where it is bad."""
    return typed_columns(lines, TEXTS, MEASURES, NULL_TEXTS)


def export_column_types(lines: DataFrame) -> DataFrame:
    """The type that each column of each CSV export would need."""
    return column_types(lines, NULL_TEXTS)


def numeric_columns(df: DataFrame) -> list[str]:
    """Numeric columns present in the frame (booleans are not numeric)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ("date",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


# ------------------------------------------------------------------ cleaning

def dedupe_counts(raw: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out (distinct rows, nulls equal) and duplicates_dropped.

    One pass: rows are counted per distinct row (map-side combined), then the
    group sizes are summed.
    """
    groups = raw.groupBy(*raw.columns).agg(F.count("*").alias("_n"))
    totals = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_in"),
                        F.count("*").alias("rows_out"))
    return totals.select("rows_in", "rows_out",
                         (F.col("rows_in") - F.col("rows_out")).alias("duplicates_dropped"))


def impute_measurements(raw: DataFrame, persist: bool = True) -> DataFrame:
    """Drop exact repeats, parse ``date``, fill numbers with medians, text with modes.

    Medians (of non-null, non-NaN values) and modes are taken before any filling;
    a text column that is all null is filled with 'Unknown'.  Year, month and hour
    come from the parsed date and stay null when it is.  Dates are parsed before the rows
    are persisted, so that later passes over them do not parse again.
    """
    deduped = raw.dropDuplicates()
    dated = ()
    if "date" in raw.columns:
        dated = ("date", "year", "month", "hour")
        deduped = deduped.withColumn("date", parse_measurement_time("date")).withColumns(
            {"year": F.year("date"), "month": F.month("date"), "hour": F.hour("date")})
    if persist:
        deduped = deduped.persist(StorageLevel.MEMORY_AND_DISK)
    nums = [c for c in numeric_columns(deduped) if c not in dated]
    texts = text_columns(deduped, exclude=dated)
    med = exact_percentiles(deduped, {c: (nan_to_null(c), None) for c in nums},
                            {c: [0.5] for c in nums}) if nums else {}
    text_nulls = deduped.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in texts]).first() \
        if texts else {}
    modes = column_modes(deduped, [c for c in texts if text_nulls[c] > 0])
    cols = []
    for f in deduped.schema.fields:
        c = f.name
        if c in nums:
            m = med[(c, 0.5)]
            filled = nan_to_null(c) if m is None else F.coalesce(nan_to_null(c), F.lit(m))
            cols.append(filled.cast("double").alias(c))
        elif c in modes:
            fill = modes[c] if modes[c] is not None else "Unknown"
            cols.append(F.coalesce(F.col(c), F.lit(fill)).alias(c))
        else:
            cols.append(F.col(c))
    return deduped.select(*cols)


def replace_zero_latency(imputed: DataFrame) -> DataFrame:
    """Zero latency becomes the latency median taken with the zeros still in."""
    med = exact_percentiles(imputed, {"l": (F.col("latency_ms"), None)}, {"l": [0.5]})[("l", 0.5)]
    if med is None:
        return imputed
    return imputed.withColumn(
        "latency_ms", F.when(F.col("latency_ms") == 0, F.lit(med)).otherwise(F.col("latency_ms")))


def with_signal_quality(df: DataFrame) -> DataFrame:
    """signal_quality: signal strength min-max scaled to 0-100, 2 places half-even."""
    r = df.agg(F.min("signal_strength_dbm").alias("mn"),
               F.max("signal_strength_dbm").alias("mx")).first()
    mn, mx = r["mn"], r["mx"]
    if mn is None:
        q = F.lit(None).cast("double")
    elif mx == mn:
        q = F.when(F.col("signal_strength_dbm").isNotNull(), F.lit(50.0))
    else:
        q = round_half_even((F.col("signal_strength_dbm") - F.lit(mn)) / F.lit(mx - mn) * 100.0, 2)
    return df.withColumn("signal_quality", q)


def efficiency_score() -> F.Column:
    """(throughput / latency) x (availability / 100) x (1 - drop rate / 100), 4 places."""
    lat = F.col("latency_ms")
    raw = (F.when(lat != 0, F.col("throughput_mbps") / lat)
           * (F.col("network_availability_percent") / 100.0)
           * (1.0 - F.col("call_drop_rate") / 100.0))
    return round_half_even(raw, 4)


def with_efficiency(df: DataFrame) -> DataFrame:
    return df.withColumn("efficiency_score", efficiency_score())


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, tuple]:
    """(Q1 - k IQR, Q3 + k IQR) per column, quartiles interpolated exactly."""
    q = exact_percentiles(df, {c: (F.col(c), None) for c in cols},
                          {c: [0.25, 0.75] for c in cols})
    out = {}
    for c in cols:
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        out[c] = (None, None) if q1 is None else (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return out


def with_capped(df: DataFrame, cols: list[str] = CAPPED, k: float = 1.5) -> DataFrame:
    """Adds ``<col>_capped`` clipped to the interquartile fences; originals unchanged."""
    fences = iqr_fences(df, [c for c in cols if c in df.columns], k)
    return df.withColumns({
        f"{c}_capped": clip(c, F.lit(lo), F.lit(hi)) if lo is not None else F.col(c)
        for c, (lo, hi) in fences.items()})


def with_zscore_flag(df: DataFrame, cols: list[str] = ANOMALY_COLS,
                     threshold: float = 3.0) -> DataFrame:
    """anomaly_z_any: any |x - mean| / population deviation strictly over the threshold.

    Columns with zero deviation never flag; with fewer than two of the columns
    present nothing flags.
    """
    cols = [c for c in cols if c in df.columns]
    if len(cols) < 2:
        return df.withColumn("anomaly_z_any", F.lit(False))
    r = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
               *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    flags = []
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        if m is None or s is None or s == 0:
            continue
        flags.append(F.coalesce(F.abs((F.col(c) - F.lit(m)) / F.lit(s)) > threshold, F.lit(False)))
    flag = F.lit(False)
    for f_ in flags:
        flag = flag | f_
    return df.withColumn("anomaly_z_any", flag)


def scored(raw: DataFrame) -> DataFrame:
    """Imputed rows with zero latency replaced (the input of most reports)."""
    return replace_zero_latency(impute_measurements(raw))


def clean_telemetry(raw: DataFrame, with_forest: bool = False, seed: int = 42) -> DataFrame:
    """The cleaned table: imputed, dated, scored, capped and flagged."""
    df = with_efficiency(replace_zero_latency(with_signal_quality(impute_measurements(raw))))
    df = with_zscore_flag(with_capped(df))
    if with_forest:
        from quartet.operators.anomaly import isolation_forest_flags
        df = isolation_forest_flags(df, ANOMALY_COLS, seed=seed)
    return df


def cleaned_measurements(raw: DataFrame, seed: int = 42) -> DataFrame:
    """The cleaned table with both anomaly flags, in the column order of its exports."""
    return clean_telemetry(raw, with_forest=True, seed=seed).drop("anomaly_score")


CORRELATION_COLUMNS = (MEASURES + ["year", "month", "hour", "signal_quality", "efficiency_score"]
                       + [f"{c}_capped" for c in CAPPED])


def correlation_matrix(cleaned: DataFrame) -> DataFrame:
    """Pairwise-complete Pearson matrix over the cleaned numeric columns (long form)."""
    cols = [c for c in CORRELATION_COLUMNS if c in cleaned.columns]
    return pairwise_pearson(cleaned, cols)


def correlation_wide(long: DataFrame, cols: list[str]) -> DataFrame:
    """The matrix with row labels, columns in the given order, for export."""
    return (long.groupBy(F.col("col_a").alias("column"))
            .pivot("col_b", cols).agg(F.first("r"))
            .withColumn("_o", F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column")))
            .orderBy("_o").drop("_o"))


# ------------------------------------------------------------------- reports

def signal_by_region_network(df: DataFrame) -> DataFrame:
    return (df.groupBy("region", "network_type")
            .agg(F.avg("signal_strength_dbm").alias("avg_signal_strength_dbm"),
                 F.avg("signal_quality").alias("avg_signal_quality")))


def throughput_by_operator(df: DataFrame) -> DataFrame:
    return (df.groupBy("operator").agg(F.avg("throughput_mbps").alias("avg_throughput_mbps"))
            .orderBy(F.desc("avg_throughput_mbps"), "operator"))


def top_countries_by_usage(df: DataFrame, k: int = 5) -> DataFrame:
    from quartet.plans.catalog import top_k
    sums = df.groupBy("country").agg(F.sum("data_usage_gb").alias("total_data_usage_gb"))
    return top_k(sums, k, [F.desc("total_data_usage_gb"), F.asc("country")],
                 ["country", "total_data_usage_gb"])


def latency_by_network(df: DataFrame) -> DataFrame:
    """Mean, exact median, sample deviation and count of latency per network type."""
    moments = (df.groupBy("network_type")
               .agg(F.avg("latency_ms").alias("mean_latency_ms"),
                    F.stddev_samp("latency_ms").alias("std_latency_ms"),
                    F.count("latency_ms").alias("count")))
    med = grouped_exact_median(df.where(F.col("latency_ms").isNotNull()), "network_type",
                               "latency_ms")
    return (moments.join(med, moments["network_type"].eqNullSafe(med["network_type"]), "left")
            .select(moments["network_type"], "mean_latency_ms",
                    F.col("median").alias("median_latency_ms"), "std_latency_ms", "count"))


def latency_welch_ttest(df: DataFrame) -> DataFrame:
    return welch_ttest(df, "network_type", "latency_ms", "4G", "5G")


def usage_by_hour(df: DataFrame) -> DataFrame:
    return (df.where(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.avg("data_usage_gb").alias("avg_data_usage_gb"))
            .orderBy(F.desc("avg_data_usage_gb"), "hour"))


def call_drop_by_region(df: DataFrame) -> DataFrame:
    return (df.groupBy("region").agg(F.avg("call_drop_rate").alias("avg_call_drop_rate"))
            .orderBy("avg_call_drop_rate", "region"))


def throughput_by_weather(df: DataFrame) -> DataFrame:
    moments = (df.groupBy("weather_condition")
               .agg(F.avg("throughput_mbps").alias("mean_throughput_mbps"),
                    F.count("throughput_mbps").alias("count")))
    med = grouped_exact_median(df.where(F.col("throughput_mbps").isNotNull()),
                               "weather_condition", "throughput_mbps")
    return (moments.join(med, moments["weather_condition"].eqNullSafe(med["weather_condition"]),
                         "left")
            .select(moments["weather_condition"], "mean_throughput_mbps",
                    F.col("median").alias("median_throughput_mbps"), "count")
            .orderBy(F.desc("mean_throughput_mbps"), "weather_condition"))


def usage_by_device(df: DataFrame) -> DataFrame:
    return (df.groupBy("device_type").agg(F.avg("data_usage_gb").alias("avg_data_usage_gb"))
            .orderBy(F.desc("avg_data_usage_gb"), "device_type"))


def signal_throughput_corr(df: DataFrame) -> DataFrame:
    x = "signal_quality" if "signal_quality" in df.columns else "signal_strength_dbm"
    return pearson(df, x, "throughput_mbps")


def top_efficiency_records(df: DataFrame, k: int = 10) -> DataFrame:
    from quartet.plans.catalog import top_k
    return top_k(df.where(F.col("efficiency_score").isNotNull()), k,
                 [F.desc("efficiency_score"), F.asc("record_id")],
                 ["record_id", "region", "operator", "throughput_mbps", "latency_ms",
                  "network_availability_percent", "call_drop_rate", "efficiency_score"])


#: The reports that read the cleaned table, by the name of their output.
REPORTS = {
    "signal_by_region_network": signal_by_region_network,
    "throughput_by_operator": throughput_by_operator,
    "top_countries_by_usage": top_countries_by_usage,
    "latency_by_network": latency_by_network,
    "latency_welch_ttest": latency_welch_ttest,
    "usage_by_hour": usage_by_hour,
    "call_drop_by_region": call_drop_by_region,
    "throughput_by_weather": throughput_by_weather,
    "usage_by_device": usage_by_device,
    "signal_throughput_corr": signal_throughput_corr,
    "top_efficiency_records": top_efficiency_records,
}


def capacity_forecast(imputed: DataFrame, first: str = "2024-01-01", until: str = "2025-10-01",
                      months: int = 3) -> DataFrame:
    """Data usage per region for the ``months`` months from ``until``, beside what came.

    A region's mean month since ``first`` sets the level.  The season is shared by all
    regions, since each alone has seen the forecast months only once: it is a calendar
    month's part of the usage of the year before, against an even year.  Rows from
    ``until`` on are not used for the forecast.
    """
    month = F.trunc("date", "month")
    usage = imputed.where(F.col("date") >= F.lit(first)).groupBy("region", month.alias("month")).agg(
        F.sum("data_usage_gb").alias("usage"))
    past = usage.where(F.col("month") < F.lit(until))
    seen = F.months_between(F.lit(until), F.lit(first))
    level = past.groupBy("region").agg((F.sum("usage") / seen).alias("level"))
    year = past.where(F.col("month") >= F.add_months(F.lit(until).cast("date"), -12))
    ahead = F.sequence(F.lit(until).cast("date"), F.add_months(F.lit(until).cast("date"), months - 1),
                       F.expr("INTERVAL 1 MONTH"))
    season = year.groupBy(F.add_months("month", 12).alias("month")).agg(F.sum("usage").alias("part")).join(
        F.broadcast(year.agg((F.sum("usage") / 12).alias("even"))))
    forecast = level.select("region", "level", F.explode(ahead).alias("month")).join(season, "month", "left")
    return forecast.join(usage, ["region", "month"], "left").select(
        "region", "month", F.coalesce("usage", F.lit(0.0)).alias("actual_usage_gb"),
        F.greatest(F.lit(0.0), F.col("level") * F.coalesce(F.try_divide("part", "even"), F.lit(1.0))).alias(
            "forecast_usage_gb"))


def approx_latency_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Sketch-based quartiles per (country, network type) for large volumes.

    percentile_approx keeps a bounded, mergeable summary per group, so even a
    group holding a third of all rows costs bounded memory.  With accuracy 1000
    the rank error is at most 0.1% of the group's rows.
    """
    ps = [0.25, 0.5, 0.75]
    q = (df.groupBy("country", "network_type")
         .agg(F.count("*").alias("rows"),
              F.percentile_approx("latency_ms", ps, accuracy).alias("l"),
              F.percentile_approx("throughput_mbps", ps, accuracy).alias("t")))
    return q.select("country", "network_type", "rows",
                    *[F.col("l")[i].alias(f"latency_p{int(p * 100)}") for i, p in enumerate(ps)],
                    *[F.col("t")[i].alias(f"throughput_p{int(p * 100)}") for i, p in enumerate(ps)])


def null_profile(raw: DataFrame) -> DataFrame:
    """Null count per column of the raw rows (NaN counts as null in numbers)."""
    from quartet.operators.quality import null_counts
    return null_counts(raw, nan_as_null=True)
