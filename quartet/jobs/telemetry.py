"""Telemetry jobs over the ``measurements`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.jobs import publish_report, tables
from quartet.operators.quality import require_same_rows
from quartet.plans import telemetry as T
from quartet.session import job_folder
from quartet.sources.store import job_store
from quartet.sources.tables import write_table


def _raw(spark, base) -> DataFrame:
    return tables(spark, base, "measurements")[0]


def _scored(spark, base) -> DataFrame:
    """Imputed rows with zero latency replaced by the median."""
    return T.scored(_raw(spark, base))


def telemetry_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return T.null_profile(_raw(spark, base))


def dedupe_measurements(spark: SparkSession, base: str) -> DataFrame:
    return T.dedupe_counts(_raw(spark, base))


def impute_measurements(spark: SparkSession, base: str) -> DataFrame:
    return T.impute_measurements(_raw(spark, base))


def signal_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_signal_quality(T.impute_measurements(_raw(spark, base)))
    return df.select("record_id", "signal_strength_dbm", "signal_quality")


def efficiency_scores(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_efficiency(_scored(spark, base))
    return df.select("record_id", "latency_ms", "throughput_mbps",
                     "network_availability_percent", "call_drop_rate", "efficiency_score")


def cap_outliers_iqr(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_capped(_scored(spark, base))
    return df.select("record_id", *[f"{c}_capped" for c in T.CAPPED])


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_zscore_flag(_scored(spark, base))
    return df.select("record_id", *T.ANOMALY_COLS, "anomaly_z_any")


def isolation_forest_anomalies(spark: SparkSession, base: str) -> DataFrame:
    from quartet.operators.anomaly import isolation_forest_flags
    df = isolation_forest_flags(_scored(spark, base), T.ANOMALY_COLS, seed=42)
    return df.select("record_id", "anomaly_score", "anomaly_iforest")


def _publish_cleaned(spark: SparkSession, base: str, job: str, cleaned: DataFrame) -> dict[str, DataFrame]:
    """Publish the cleaned table and its correlation matrix, also as CSV."""
    return job_store(spark, job, base).publish(
        {"cleaned_measurements": cleaned, "cleaned_export": lambda t: t["cleaned_measurements"],
         "correlation_matrix": lambda t: T.correlation_matrix(t["cleaned_measurements"]),
         "correlation_export": lambda t: T.correlation_wide(t["correlation_matrix"], T.CORRELATION_COLUMNS)},
        formats={"cleaned_export": "csv", "correlation_export": "csv"})


def clean_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Whole job: clean, score, cap and flag; write the cleaned table and the
    correlation matrix as CSV; return the cleaned rows."""
    cleaned = T.clean_telemetry(_raw(spark, base), with_forest=True)
    return _publish_cleaned(spark, base, "clean_telemetry", cleaned)["cleaned_measurements"]


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    cleaned = T.clean_telemetry(_raw(spark, base))
    return _publish_cleaned(spark, base, "correlation_matrix", cleaned)["correlation_matrix"]


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned measurements as CSV and read them back, failing on any difference."""
    store = job_store(spark, "csv_round_trip", base)
    written = store.publish({"cleaned_measurements": T.cleaned_measurements(_raw(spark, base)),
                             "cleaned_export": lambda t: t["cleaned_measurements"]},
                            formats={"cleaned_export": "csv"})["cleaned_measurements"]
    found = store.exported("cleaned_export")
    require_same_rows(found, written, "cleaned measurements read back from CSV")
    return found


# ------------------------------------------------------------------ CSV exports

def import_telemetry_exports(spark: SparkSession, base: str) -> DataFrame:
    """Typed measurements of all CSV exports; bad lines are published apart, with reasons."""
    (lines,) = tables(spark, base, "telemetry_exports")
    parsed = job_store(spark, "import_telemetry_exports", base).publish(
        {"parsed_lines": T.read_exports(lines),
         "rejects": lambda t: t["parsed_lines"].where("reason IS NOT NULL").select(
             "file_name", "line_no", "reason", "line")})["parsed_lines"]
    return parsed.where("reason IS NULL").drop("reason", "line")


def csv_column_types(spark: SparkSession, base: str) -> DataFrame:
    return T.export_column_types(*tables(spark, base, "telemetry_exports"))


def telemetry_report_run(spark: SparkSession, base: str) -> DataFrame:
    """From raw CSV exports to the cleaned table, its correlations and every report.

    The cleaned table is computed once and shared.  All outputs become current together,
    so a run that stops part way leaves those of the run before.
    """
    raw = import_telemetry_exports(spark, base).drop("file_name", "line_no")
    shared = write_table(T.cleaned_measurements(raw), f"{job_folder(spark, 'telemetry_report_run')}/cleaned")
    matrix = T.correlation_matrix(shared).persist()
    reports = {name: report(shared).persist() for name, report in T.REPORTS.items()}
    outputs = {"cleaned_measurements": shared,
               "correlation_matrix": T.correlation_wide(matrix, T.CORRELATION_COLUMNS), **reports}
    objects = ("latency_welch_ttest", "signal_throughput_corr")
    job_store(spark, "telemetry_report_run", base).publish(
        outputs, formats={name: "json" if name in objects else "csv" for name in outputs})
    counts = {**outputs, "correlation_matrix": matrix}
    return spark.createDataFrame([(name, df.count()) for name, df in counts.items()],
                                 "output string, row_count long")


# ---------------------------------------------------------------------- reports

def signal_by_region_network(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_signal_quality(T.impute_measurements(_raw(spark, base)))
    return publish_report(spark, base, T.signal_by_region_network(df), "signal_by_region_network")


def throughput_by_operator(spark: SparkSession, base: str) -> DataFrame:
    df = T.impute_measurements(_raw(spark, base))
    return publish_report(spark, base, T.throughput_by_operator(df), "throughput_by_operator")


def top_countries_by_usage(spark: SparkSession, base: str) -> DataFrame:
    df = T.impute_measurements(_raw(spark, base))
    return publish_report(spark, base, T.top_countries_by_usage(df), "top_countries_by_usage")


def latency_by_network(spark: SparkSession, base: str) -> DataFrame:
    return publish_report(spark, base, T.latency_by_network(_scored(spark, base)), "latency_by_network")


def latency_welch_ttest(spark: SparkSession, base: str) -> DataFrame:
    return publish_report(spark, base, T.latency_welch_ttest(_scored(spark, base)), "latency_welch_ttest", "json")


def usage_by_hour(spark: SparkSession, base: str) -> DataFrame:
    df = T.impute_measurements(_raw(spark, base))
    return publish_report(spark, base, T.usage_by_hour(df), "usage_by_hour")


def call_drop_by_region(spark: SparkSession, base: str) -> DataFrame:
    df = T.impute_measurements(_raw(spark, base))
    return publish_report(spark, base, T.call_drop_by_region(df), "call_drop_by_region")


def throughput_by_weather(spark: SparkSession, base: str) -> DataFrame:
    df = T.impute_measurements(_raw(spark, base))
    return publish_report(spark, base, T.throughput_by_weather(df), "throughput_by_weather")


def usage_by_device(spark: SparkSession, base: str) -> DataFrame:
    df = T.impute_measurements(_raw(spark, base))
    return publish_report(spark, base, T.usage_by_device(df), "usage_by_device")


def signal_throughput_corr(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_signal_quality(T.impute_measurements(_raw(spark, base)))
    return publish_report(spark, base, T.signal_throughput_corr(df), "signal_throughput_corr", "json")


def top_efficiency_records(spark: SparkSession, base: str) -> DataFrame:
    df = T.with_efficiency(_scored(spark, base))
    return publish_report(spark, base, T.top_efficiency_records(df), "top_efficiency_records")


def capacity_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Monthly data usage per region for the last quarter of 2025, from the months before."""
    return T.capacity_forecast(T.impute_measurements(_raw(spark, base)).where("year <= 2025"))


def approx_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return T.approx_latency_quantiles(_scored(spark, base))


def anomaly_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of rows flagged by each detector, per network type."""
    from quartet.operators.anomaly import isolation_forest_flags
    df = isolation_forest_flags(T.with_zscore_flag(_scored(spark, base)), T.ANOMALY_COLS, seed=42)
    return (df.groupBy("network_type")
            .agg(F.count("*").alias("rows"),
                 F.avg(F.col("anomaly_z_any").cast("double")).alias("zscore_rate"),
                 F.avg(F.col("anomaly_iforest").cast("double")).alias("iforest_rate")))
