"""Reference SQL (DuckDB dialect) for telemetry cleaning and its reports.

The cleaned rows (exact repeats dropped, time parsed, medians and modes filled)
are a shared CTE chain; each report is a final SELECT over it.
"""

from __future__ import annotations

NUMERIC = ["signal_strength_dbm", "latency_ms", "throughput_mbps", "data_usage_gb",
           "call_drop_rate", "packet_loss_percent", "jitter_ms", "download_speed_mbps",
           "upload_speed_mbps", "num_connected_users", "network_availability_percent",
           "temperature_celsius"]
TEXT = ["region", "network_type", "operator", "country", "weather_condition", "device_type"]


def _clean_num(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _mode(c: str) -> str:
    return (f"coalesce((SELECT {c} FROM deduped WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} LIMIT 1), 'Unknown')")


_MEDIANS = ",\n         ".join(f"median({_clean_num(c)}) AS med_{c}" for c in NUMERIC)
_TEXT_FILLS = ",\n         ".join(f"coalesce({c}, {_mode(c)}) AS {c}" for c in TEXT)
_NUM_FILLS = ",\n         ".join(f"coalesce({_clean_num(c)}, med_{c}) AS {c}" for c in NUMERIC)
_DATE = ("CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') "
         "THEN try_strptime(replace(trim(date), 'T', ' '), '%Y-%m-%d %H:%M:%S') END")

CLEANED = f"""WITH deduped AS (SELECT DISTINCT * FROM measurements),
medians AS (
  SELECT {_MEDIANS}
  FROM deduped),
parsed AS (
  SELECT record_id, {_DATE} AS date,
         {_TEXT_FILLS},
         {_NUM_FILLS}
  FROM deduped, medians),
imputed AS (
  SELECT record_id, date, {", ".join(TEXT)}, {", ".join(NUMERIC)},
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(hour(date) AS INTEGER) AS hour
  FROM parsed),
latency AS (SELECT median(latency_ms) AS med FROM imputed),
scored AS (
  SELECT i.* REPLACE (CASE WHEN i.latency_ms = 0 THEN l.med ELSE i.latency_ms END AS latency_ms)
  FROM imputed i, latency l),
efficiency AS (
  SELECT *, round_even(CASE WHEN latency_ms <> 0 THEN throughput_mbps / latency_ms END
                       * (network_availability_percent / 100.0)
                       * (1.0 - call_drop_rate / 100.0) * 10000, 0) / 10000 AS efficiency_score
  FROM scored),
signal_range AS (SELECT min(signal_strength_dbm) AS mn, max(signal_strength_dbm) AS mx FROM imputed),
quality AS (
  SELECT i.*, CASE WHEN s.mx = s.mn THEN 50.0
                   ELSE round_even((i.signal_strength_dbm - s.mn) / (s.mx - s.mn) * 100.0 * 100, 0) / 100
              END AS signal_quality
  FROM imputed i, signal_range s)
"""

DEDUPE_MEASUREMENTS = """SELECT count(*) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM measurements)) AS rows_out,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM measurements)) AS duplicates_dropped
FROM measurements"""

IMPUTE_MEASUREMENTS = CLEANED + "SELECT * FROM imputed"

SIGNAL_QUALITY_SCORES = CLEANED + "SELECT record_id, signal_strength_dbm, signal_quality FROM quality"

EFFICIENCY_SCORES = CLEANED + """SELECT record_id, latency_ms, throughput_mbps, network_availability_percent,
       call_drop_rate, efficiency_score FROM efficiency"""

SIGNAL_BY_REGION_NETWORK = CLEANED + """SELECT region, network_type,
       avg(signal_strength_dbm) AS avg_signal_strength_dbm, avg(signal_quality) AS avg_signal_quality
FROM quality GROUP BY region, network_type"""

THROUGHPUT_BY_OPERATOR = CLEANED + """SELECT operator, avg(throughput_mbps) AS avg_throughput_mbps
FROM imputed GROUP BY operator"""

TOP_COUNTRIES_BY_USAGE = CLEANED + """SELECT CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS rank,
       country, total AS total_data_usage_gb
FROM (SELECT country, sum(data_usage_gb) AS total FROM imputed GROUP BY country)
ORDER BY total DESC, country LIMIT 5"""

LATENCY_BY_NETWORK = CLEANED + """SELECT network_type, avg(latency_ms) AS mean_latency_ms,
       median(latency_ms) AS median_latency_ms, stddev_samp(latency_ms) AS std_latency_ms,
       count(*) AS count
FROM scored GROUP BY network_type"""

USAGE_BY_HOUR = CLEANED + """SELECT hour, avg(data_usage_gb) AS avg_data_usage_gb
FROM imputed WHERE hour IS NOT NULL GROUP BY hour"""

CALL_DROP_BY_REGION = CLEANED + """SELECT region, avg(call_drop_rate) AS avg_call_drop_rate
FROM imputed GROUP BY region"""

THROUGHPUT_BY_WEATHER = CLEANED + """SELECT weather_condition, avg(throughput_mbps) AS mean_throughput_mbps,
       median(throughput_mbps) AS median_throughput_mbps, count(*) AS count
FROM imputed GROUP BY weather_condition"""

USAGE_BY_DEVICE = CLEANED + """SELECT device_type, avg(data_usage_gb) AS avg_data_usage_gb
FROM imputed GROUP BY device_type"""

TOP_EFFICIENCY_RECORDS = CLEANED + """SELECT CAST(row_number() OVER (ORDER BY efficiency_score DESC, record_id) AS INTEGER) AS rank,
       record_id, region, operator, throughput_mbps, latency_ms, network_availability_percent,
       call_drop_rate, efficiency_score
FROM efficiency WHERE efficiency_score IS NOT NULL
ORDER BY efficiency_score DESC, record_id LIMIT 10"""

CAPPED = ["throughput_mbps", "latency_ms", "data_usage_gb", "download_speed_mbps",
          "upload_speed_mbps", "packet_loss_percent", "jitter_ms"]
ANOMALY = ["latency_ms", "packet_loss_percent", "call_drop_rate", "throughput_mbps"]
CORRELATION = NUMERIC + ["year", "month", "hour", "signal_quality", "efficiency_score"] + [
    f"{c}_capped" for c in CAPPED]

_FENCES = ",\n         ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in CAPPED)
_CLIPS = ",\n         ".join(
    f"CASE WHEN {c} < q1_{c} - 1.5 * (q3_{c} - q1_{c}) THEN q1_{c} - 1.5 * (q3_{c} - q1_{c}) "
    f"WHEN {c} > q3_{c} + 1.5 * (q3_{c} - q1_{c}) THEN q3_{c} + 1.5 * (q3_{c} - q1_{c}) "
    f"ELSE {c} END AS {c}_capped" for c in CAPPED)
_MOMENTS = ",\n         ".join(
    f"avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}" for c in ANOMALY)
_ZFLAG = " OR ".join(
    f"coalesce(sd_{c} > 0 AND abs(({c} - mu_{c}) / sd_{c}) > 3, false)" for c in ANOMALY)

FULL = CLEANED + f""",
fences AS (SELECT {_FENCES} FROM scored),
moments AS (SELECT {_MOMENTS} FROM scored),
full_rows AS (
  SELECT e.*,
         CASE WHEN s.mx = s.mn THEN 50.0
              ELSE round_even((e.signal_strength_dbm - s.mn) / (s.mx - s.mn) * 100.0 * 100, 0) / 100
         END AS signal_quality,
         {_CLIPS},
         {_ZFLAG} AS anomaly_z_any
  FROM efficiency e, signal_range s, fences, moments)
"""

TELEMETRY_NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in NUMERIC else "") + ") AS nulls, count(*) AS rows FROM measurements"
    for c in ["record_id", "date", *TEXT, *NUMERIC])

CAP_OUTLIERS_IQR = FULL + "SELECT record_id, " + ", ".join(f"{c}_capped" for c in CAPPED) + " FROM full_rows"

ZSCORE_ANOMALIES = FULL + "SELECT record_id, " + ", ".join(ANOMALY) + ", anomaly_z_any FROM full_rows"

SIGNAL_THROUGHPUT_CORR = CLEANED + "SELECT corr(throughput_mbps, signal_quality) AS correlation FROM quality"

CORRELATION_MATRIX = FULL + "SELECT col_a, col_b, r FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {i} AS o, "
    f"CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
    f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
    f"THEN corr({a}, {b}) END AS r FROM full_rows"
    for i, (a, b) in enumerate((a, b) for a in CORRELATION for b in CORRELATION)) + ")"

QUERIES = {
    "dedupe_measurements": DEDUPE_MEASUREMENTS,
    "impute_measurements": IMPUTE_MEASUREMENTS,
    "signal_quality_scores": SIGNAL_QUALITY_SCORES,
    "efficiency_scores": EFFICIENCY_SCORES,
    "signal_by_region_network": SIGNAL_BY_REGION_NETWORK,
    "throughput_by_operator": THROUGHPUT_BY_OPERATOR,
    "top_countries_by_usage": TOP_COUNTRIES_BY_USAGE,
    "latency_by_network": LATENCY_BY_NETWORK,
    "usage_by_hour": USAGE_BY_HOUR,
    "call_drop_by_region": CALL_DROP_BY_REGION,
    "throughput_by_weather": THROUGHPUT_BY_WEATHER,
    "usage_by_device": USAGE_BY_DEVICE,
    "top_efficiency_records": TOP_EFFICIENCY_RECORDS,
    "telemetry_null_profile": TELEMETRY_NULL_PROFILE,
    "cap_outliers_iqr": CAP_OUTLIERS_IQR,
    "zscore_anomalies": ZSCORE_ANOMALIES,
    "signal_throughput_corr": SIGNAL_THROUGHPUT_CORR,
    "correlation_matrix": CORRELATION_MATRIX,
}
