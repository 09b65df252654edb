"""Reference SQL (DuckDB dialect) for the energy chain, from listed and landed
chunks to the daily mart.

Each stage is a CTE fragment; the SQL of a job is the chain of fragments up to
its stage followed by a final SELECT, so every statement reads only the input
tables.
"""

from __future__ import annotations

# Extraction window of the chunk listing, epoch milliseconds, both ends inclusive:
# 2024-01-01 00:00 UTC and 2025-12-31 00:00 UTC.
WINDOW_FROM_MS = 1704067200000
WINDOW_TO_MS = 1767139200000

# Generation columns in output order, the consumption and the price column.
GENERATION = ["wind_onshore_mw", "photovoltaik_mw", "erdgas_mw", "kernenergie_mw",
              "steinkohle_mw", "braunkohle_mw", "biomasse_mw", "wasserkraft_mw"]
CONSUMPTION = ["netzlast_mw"]
PRICE = ["day_ahead_price_eur_mwh"]
RENEWABLE = ["wind_onshore_mw", "photovoltaik_mw", "biomasse_mw", "wasserkraft_mw"]

PRUNED = f"""pruned AS (
  SELECT DISTINCT metric_id, region, chunk_ts, epoch_ms(chunk_ts) AS chunk_start
  FROM (SELECT metric_id, region, unnest(timestamps) AS chunk_ts FROM chunk_index
        WHERE resolution = 'hour' AND metric_id IS NOT NULL AND region IS NOT NULL
          AND timestamps IS NOT NULL)
  WHERE chunk_ts BETWEEN {WINDOW_FROM_MS} AND {WINDOW_TO_MS})"""

DECODED = """decoded AS (
  SELECT chunk_id, metric_id, region, chunk_ts, fetched_at, CAST(pos AS INTEGER) AS pos,
         epoch_ms(CAST(pair[1] AS BIGINT)) AS timestamp_utc, pair[2] AS value
  FROM (SELECT chunk_id, metric_id, region, chunk_ts, fetched_at,
               unnest(series) AS pair, unnest(generate_series(1, len(series))) AS pos
        FROM series_chunks
        WHERE resolution = 'hour' AND http_status = 200 AND series IS NOT NULL)
  WHERE pair IS NOT NULL AND len(pair) >= 2 AND pair[1] IS NOT NULL)"""

STITCHED = """latest AS (
  SELECT metric_id, region, chunk_ts, chunk_id FROM (
    SELECT metric_id, region, chunk_ts, chunk_id,
           row_number() OVER (PARTITION BY metric_id, region, chunk_ts
                              ORDER BY fetched_at DESC, chunk_id DESC) AS rn
    FROM series_chunks
    WHERE resolution = 'hour' AND http_status = 200 AND series IS NOT NULL)
  WHERE rn = 1),
stitched AS (
  SELECT metric_id, region, timestamp_utc, value FROM (
    SELECT d.metric_id, d.region, d.timestamp_utc, d.value,
           row_number() OVER (PARTITION BY d.metric_id, d.region, d.timestamp_utc
                              ORDER BY d.chunk_ts, d.pos) AS rn
    FROM decoded d
    JOIN latest l ON d.chunk_id = l.chunk_id
    JOIN pruned p ON d.metric_id = p.metric_id AND d.region = p.region AND d.chunk_ts = p.chunk_ts)
  WHERE rn = 1)"""


def _wide(name: str, cols: list[str]) -> str:
    pivots = ",\n         ".join(
        f"max(s.value) FILTER (WHERE c.column_name = '{c}') AS {c}" for c in cols)
    names = ", ".join(f"'{c}'" for c in cols)
    return f"""{name} AS (
  SELECT s.region, s.timestamp_utc,
         {pivots}
  FROM stitched s JOIN metric_catalog c ON s.metric_id = c.metric_id
  WHERE c.column_name IN ({names})
  GROUP BY s.region, s.timestamp_utc)"""


def _local(col: str = "timestamp_utc") -> str:
    return f"(({col} AT TIME ZONE 'UTC') AT TIME ZONE 'Europe/Berlin')"


def _sum0(cols: list[str], prefix: str = "") -> str:
    return " + ".join(f"coalesce({prefix}{c}, 0)" for c in cols)


RAW = ",\n".join([_wide("raw_generation", GENERATION), _wide("raw_consumption", CONSUMPTION),
                  _wide("raw_price", PRICE)])

STAGED = f"""stg_generation AS (
  SELECT region, timestamp_utc, {_local()} AS timestamp_local, {", ".join(GENERATION)},
         {_sum0(GENERATION)} AS total_generation_mw,
         CASE WHEN {_sum0(GENERATION)} = 0 THEN NULL
              ELSE ({_sum0(RENEWABLE)}) / ({_sum0(GENERATION)}) END AS renewable_share
  FROM raw_generation),
stg_consumption AS (
  SELECT region, timestamp_utc, {_local()} AS timestamp_local, netzlast_mw AS total_load_mw
  FROM raw_consumption),
stg_price AS (
  SELECT region, timestamp_utc, {_local()} AS timestamp_local, day_ahead_price_eur_mwh,
         coalesce(day_ahead_price_eur_mwh < 0, false) AS is_negative_price
  FROM raw_price)"""

HOURLY = f"""hourly AS (
  SELECT g.region, g.timestamp_utc, g.timestamp_local, {", ".join("g." + c for c in GENERATION)},
         g.total_generation_mw, g.renewable_share, c.total_load_mw, p.day_ahead_price_eur_mwh,
         p.is_negative_price,
         c.total_load_mw - ({_sum0(RENEWABLE, "g.")}) AS residual_load_mw
  FROM stg_generation g
  JOIN stg_consumption c ON g.region = c.region AND g.timestamp_utc = c.timestamp_utc
  JOIN stg_price p ON g.region = p.region AND g.timestamp_utc = p.timestamp_utc)"""

_DAILY_AVGS = ",\n       ".join(f"avg({c}) AS avg_{c}" for c in GENERATION)

DAILY = f"""daily AS (
  SELECT region, CAST(timestamp_local AS DATE) AS report_date,
         {_DAILY_AVGS},
         avg(total_generation_mw) AS avg_total_generation_mw,
         avg(total_load_mw) AS avg_total_load_mw,
         avg(residual_load_mw) AS avg_residual_load_mw,
         CASE WHEN sum(total_generation_mw) = 0 THEN NULL
              ELSE sum({_sum0(RENEWABLE)}) / sum(total_generation_mw) END AS renewable_share,
         avg(day_ahead_price_eur_mwh) AS avg_price_eur_mwh,
         min(day_ahead_price_eur_mwh) AS min_price_eur_mwh,
         max(day_ahead_price_eur_mwh) AS max_price_eur_mwh,
         CAST(count(*) FILTER (WHERE is_negative_price) AS BIGINT) AS negative_price_hours
  FROM hourly GROUP BY region, CAST(timestamp_local AS DATE))"""


def _chain(*fragments: str) -> str:
    return "WITH " + ",\n".join(fragments) + "\n"


BASE = (PRUNED, DECODED, STITCHED, RAW)

PRUNE_CHUNK_INDEX = _chain(PRUNED) + "SELECT * FROM pruned"

DECODE_SERIES_CHUNKS = _chain(DECODED) + "SELECT * FROM decoded"

STITCH_METRIC_SERIES = _chain(PRUNED, DECODED, STITCHED) + "SELECT * FROM stitched"

EXTRACT_RAW_GENERATION = _chain(*BASE) + "SELECT * FROM raw_generation"

EXTRACT_RAW_CONSUMPTION = _chain(*BASE) + "SELECT * FROM raw_consumption"

EXTRACT_RAW_PRICE = _chain(*BASE) + "SELECT * FROM raw_price"

STAGE_GENERATION = _chain(*BASE, STAGED) + "SELECT * FROM stg_generation"

STAGE_CONSUMPTION = _chain(*BASE, STAGED) + "SELECT * FROM stg_consumption"

STAGE_PRICE = _chain(*BASE, STAGED) + "SELECT * FROM stg_price"

ENERGY_HOURLY = _chain(*BASE, STAGED, HOURLY) + "SELECT * FROM hourly"

DAILY_ENERGY_MIX = _chain(*BASE, STAGED, HOURLY, DAILY) + """SELECT *,
       avg_braunkohle_mw + avg_steinkohle_mw AS avg_coal_mw,
       CASE WHEN month(report_date) IN (12, 1, 2) THEN 'Winter'
            WHEN month(report_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(report_date) IN (6, 7, 8) THEN 'Summer'
            ELSE 'Autumn' END AS season
FROM daily"""

_FULL = (*BASE, STAGED, HOURLY)

BY_HOUR = """by_hour AS (
  SELECT region, CAST(hour(timestamp_local) AS INTEGER) AS hour_of_day,
         avg(day_ahead_price_eur_mwh) AS avg_price_eur_mwh,
         stddev_samp(day_ahead_price_eur_mwh) AS price_stddev,
         avg(renewable_share) AS avg_renewable_share,
         avg(total_load_mw) AS avg_load_mw,
         CAST(count(*) FILTER (WHERE is_negative_price) AS BIGINT) AS negative_price_hour_count
  FROM hourly GROUP BY region, hour(timestamp_local))"""

PRICE_BY_HOUR_OF_DAY = _chain(*_FULL, BY_HOUR) + "SELECT * FROM by_hour"

NEGATIVE_PRICE_EVENTS = _chain(*_FULL) + """SELECT region, timestamp_utc, timestamp_local, day_ahead_price_eur_mwh,
       total_load_mw, total_generation_mw, renewable_share, residual_load_mw
FROM hourly WHERE is_negative_price"""

# December 2024, half-open.
RENEWABLE_SHARE_IN_PERIOD = _chain(*_FULL, DAILY) + """SELECT region, avg(renewable_share) AS avg_renewable_share,
       count(*) AS days
FROM daily WHERE report_date >= DATE '2024-12-01' AND report_date < DATE '2025-01-01'
GROUP BY region"""

TOP_RENEWABLE_DAYS = _chain(*_FULL, DAILY) + """SELECT region, CAST(rank AS INTEGER) AS rank, report_date, renewable_share FROM (
  SELECT region, report_date, renewable_share,
         row_number() OVER (PARTITION BY region ORDER BY renewable_share DESC, report_date) AS rank
  FROM daily WHERE renewable_share IS NOT NULL)
WHERE rank <= 5"""

MOST_VOLATILE_HOUR = _chain(*_FULL, BY_HOUR) + """SELECT region, hour_of_day, price_stddev FROM (
  SELECT region, hour_of_day, price_stddev,
         row_number() OVER (PARTITION BY region ORDER BY price_stddev DESC, hour_of_day) AS rn
  FROM by_hour WHERE price_stddev IS NOT NULL)
WHERE rn = 1"""

TOTAL_NEGATIVE_HOURS = _chain(*_FULL) + """SELECT region, CAST(count(*) FILTER (WHERE is_negative_price) AS BIGINT) AS negative_hours
FROM hourly GROUP BY region"""

PRICE_BY_RENEWABLE_SHARE = _chain(*_FULL) + """SELECT region, band, count(*) AS hours,
       avg(day_ahead_price_eur_mwh) AS avg_price_eur_mwh,
       CAST(count(*) FILTER (WHERE is_negative_price) AS BIGINT) AS negative_price_hours
FROM (SELECT *, CAST(least(10, greatest(1, floor(renewable_share * 10) + 1)) AS INTEGER) AS band
      FROM hourly WHERE renewable_share IS NOT NULL)
GROUP BY region, band"""

QUERIES = {
    "prune_chunk_index": PRUNE_CHUNK_INDEX,
    "decode_series_chunks": DECODE_SERIES_CHUNKS,
    "stitch_metric_series": STITCH_METRIC_SERIES,
    "extract_raw_generation": EXTRACT_RAW_GENERATION,
    "extract_raw_consumption": EXTRACT_RAW_CONSUMPTION,
    "extract_raw_price": EXTRACT_RAW_PRICE,
    "stage_generation": STAGE_GENERATION,
    "stage_consumption": STAGE_CONSUMPTION,
    "stage_price": STAGE_PRICE,
    "energy_hourly": ENERGY_HOURLY,
    "daily_energy_mix": DAILY_ENERGY_MIX,
    "price_by_hour_of_day": PRICE_BY_HOUR_OF_DAY,
    "negative_price_events": NEGATIVE_PRICE_EVENTS,
    "renewable_share_in_period": RENEWABLE_SHARE_IN_PERIOD,
    "top_renewable_days": TOP_RENEWABLE_DAYS,
    "most_volatile_hour": MOST_VOLATILE_HOUR,
    "total_negative_hours": TOTAL_NEGATIVE_HOURS,
    "price_by_renewable_share": PRICE_BY_RENEWABLE_SHARE,
}
