"""Landed energy data: the publisher's chunk index, fetched chunk payloads and the
extractor's CSV files kept as text lines.

All parsing is done with Spark expressions on the executors; the only values read
on the Spark driver are the few metric names of the metric dictionary.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartet.functions.expressions import from_epoch_ms
from quartet.sources.csv_lines import DECIMAL, read_headers, split_fields, with_headers

# Publisher metric ids per category, in the column order of the raw tables.
GENERATION_IDS = [4067, 4068, 4071, 1224, 4069, 1223, 4066, 1226]
CONSUMPTION_IDS = [410]
PRICE_IDS = [4169]
CATEGORY_IDS = {
    "generation": GENERATION_IDS,
    "consumption": CONSUMPTION_IDS,
    "price": PRICE_IDS,
}

DEFAULT_FROM = "2024-01-01 00:00:00"
DEFAULT_TO = "2025-12-31 00:00:00"


def _epoch_ms(ts: str) -> int:
    dt = datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)


def metric_names(catalog: DataFrame, ids: list[int]) -> list[str]:
    """Column names of ``ids`` from the metric dictionary, in the order of ``ids``.

    The dictionary holds one row per published metric; only the requested ids are
    read back.
    """
    rows = (catalog.where(F.col("metric_id").isin(ids))
            .select("metric_id", "column_name").collect())
    by_id = {r["metric_id"]: r["column_name"] for r in rows}
    missing = [i for i in ids if i not in by_id]
    if missing:
        raise ValueError(f"metric ids missing from the dictionary: {missing}")
    return [by_id[i] for i in ids]


def prune_chunk_index(index: DataFrame, date_from: str = DEFAULT_FROM,
                      date_to: str = DEFAULT_TO, resolution: str = "hour") -> DataFrame:
    """Chunks an extraction run needs: listed starts inside the closed UTC range.

    Only a chunk's own start is tested, so a chunk that starts just before
    ``date_from`` is left out whole and the last chunk may reach past ``date_to``.
    Repeated listings give one row.
    """
    lo, hi = _epoch_ms(date_from), _epoch_ms(date_to)
    return (
        index.where((F.col("resolution") == resolution)
                    & F.col("metric_id").isNotNull() & F.col("region").isNotNull()
                    & F.col("timestamps").isNotNull())
        .select("metric_id", "region", F.explode("timestamps").alias("chunk_ts"))
        .where(F.col("chunk_ts").between(lo, hi))
        .distinct()
        .withColumn("chunk_start", from_epoch_ms("chunk_ts"))
    )


def _valid_pair(p: Column) -> Column:
    return p.isNotNull() & (F.size(p) >= 2) & F.try_element_at(p, F.lit(1)).isNotNull()


def landed_chunks(chunks: DataFrame, resolution: str = "hour") -> DataFrame:
    """Chunks whose fetch succeeded: the right resolution, status 200, a payload."""
    return chunks.where((F.col("resolution") == resolution)
                        & (F.col("http_status") == 200) & F.col("series").isNotNull())


def explode_series(chunks: DataFrame, keep: list[str]) -> DataFrame:
    """One row per valid ``[epoch_ms, value]`` pair of each chunk, with its 1-based pos."""
    pairs = chunks.select(*keep, F.posexplode("series").alias("p0", "pair"))
    return (pairs.where(_valid_pair(F.col("pair")))
            .select(*keep,
                    (F.col("p0") + 1).cast("int").alias("pos"),
                    from_epoch_ms(F.try_element_at("pair", F.lit(1))).alias("timestamp_utc"),
                    F.try_element_at("pair", F.lit(2)).alias("value")))


def decode_series_chunks(chunks: DataFrame, resolution: str = "hour") -> DataFrame:
    """Every landed chunk payload as timestamped value rows; failed fetches add none."""
    keep = ["chunk_id", "metric_id", "region", "chunk_ts", "fetched_at"]
    return explode_series(landed_chunks(chunks, resolution), keep)


def chosen_chunks(chunks: DataFrame, index: DataFrame, date_from: str = DEFAULT_FROM,
                  date_to: str = DEFAULT_TO, metric_ids: list[int] | None = None) -> DataFrame:
    """The chunk payloads a stitch uses, still one row per chunk (not exploded).

    Keeps chunks listed by the pruned index and, among re-fetches of the same
    (metric, region, chunk start), only the latest fetch (tie: larger chunk_id).
    All of this works on whole chunks, so the joins move one row per chunk rather
    than one per hour.
    """
    landed = landed_chunks(chunks).where(F.exists("series", _valid_pair))
    if metric_ids is not None:
        landed = landed.where(F.col("metric_id").isin(metric_ids))
    pruned = prune_chunk_index(index, date_from, date_to).select(
        "metric_id", "region", "chunk_ts")
    listed = landed.join(pruned, ["metric_id", "region", "chunk_ts"], "left_semi")
    latest = (listed.groupBy("metric_id", "region", "chunk_ts")
              .agg(F.max(F.struct("fetched_at", "chunk_id"))["chunk_id"].alias("chunk_id")))
    return listed.join(latest.select("chunk_id"), "chunk_id", "left_semi")


def chunk_rows(chunks: DataFrame, index: DataFrame, date_from: str = DEFAULT_FROM,
               date_to: str = DEFAULT_TO, metric_ids: list[int] | None = None) -> DataFrame:
    """Exploded rows of the chosen chunks, with the order key used for stitching."""
    chosen = chosen_chunks(chunks, index, date_from, date_to, metric_ids)
    return explode_series(chosen, ["metric_id", "region", "chunk_ts"])


# Chunk order packed into one long, chunk start (epoch ms) then place in chunk, so
# the first-value aggregates keep a fixed-width buffer and run as hash aggregates
# with map-side combining.  Exact while a chunk holds fewer than 2^20 pairs and
# chunk starts lie before the year 2245.
POS_BITS = 20


def _first_in_chunk_order() -> Column:
    return F.col("chunk_ts") * F.lit(1 << POS_BITS) + F.col("pos")


def stitch_metric_series(chunks: DataFrame, index: DataFrame, date_from: str = DEFAULT_FROM,
                         date_to: str = DEFAULT_TO) -> DataFrame:
    """One value per (metric, region, hour): from the earliest chunk holding the hour,
    first pair within it, even when that value is null."""
    rows = chunk_rows(chunks, index, date_from, date_to)
    return (rows.groupBy("metric_id", "region", "timestamp_utc")
            .agg(F.min_by("value", _first_in_chunk_order()).alias("value")))


def series_gaps(chunks: DataFrame, index: DataFrame, date_from: str = DEFAULT_FROM,
                date_to: str = DEFAULT_TO) -> DataFrame:
    """Unbroken runs of hours that listed hourly series lack between two hours, both included.

    An hour is missing when the stitched series has no row at exactly that time, or a null
    value; ``null_hours`` counts the latter.  Runs are read off neighbouring hours that are
    present, so no grid of all hours is built; each series gets one such hour just outside
    either border.  A series that never landed is one run.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    start, end = (F.lit(at).cast("timestamp_ntz") for at in (date_from, date_to))
    series = index.where("resolution = 'hour'").select("metric_id", "region").distinct()
    rows = stitch_metric_series(chunks, index, date_from, date_to).where(
        F.col("timestamp_utc").between(start, end)
        & (F.date_trunc("hour", "timestamp_utc") == F.col("timestamp_utc")))
    borders = series.select("*", F.explode(F.array(start - hour, end + hour)).alias("at"), F.lit(True).alias("present"))
    hours = borders.unionByName(rows.select(
        "metric_id", "region", F.col("timestamp_utc").alias("at"), F.col("value").isNotNull().alias("present")))
    one_series = Window.partitionBy("metric_id", "region")
    runs = (hours.withColumn("run", F.count_if("present").over(one_series.orderBy("at")))
            .groupBy("metric_id", "region", "run")
            .agg(F.min("at").alias("at"), F.count_if(~F.col("present")).alias("null_hours"))
            .withColumn("next", F.lead("at").over(one_series.orderBy("run"))))
    length = F.timestamp_diff("HOUR", "at", "next") - 1
    return runs.where(length > 0).select(
        "metric_id", "region", (F.col("at") + hour).alias("gap_start"), (F.col("next") - hour).alias("gap_end"),
        length.alias("hours"), "null_hours")


def wide_series(chunks: DataFrame, index: DataFrame, ids: list[int], names: list[str],
                date_from: str = DEFAULT_FROM, date_to: str = DEFAULT_TO,
                presence: dict[str, list[int]] | None = None) -> DataFrame:
    """Stitch and align several metrics into one wide row per (region, hour).

    Stitching and the full outer alignment happen in one aggregation: for each
    metric, the value of its first row in chunk order, null when it has none.
    ``presence`` adds a boolean column per named id group telling whether any of
    those metrics has a row at the hour.
    """
    rows = chunk_rows(chunks, index, date_from, date_to, metric_ids=ids)
    order = _first_in_chunk_order()
    aggs = [F.min_by("value", F.when(F.col("metric_id") == i, order)).alias(n)
            for i, n in zip(ids, names)]
    for flag, group in (presence or {}).items():
        aggs.append((F.count_if(F.col("metric_id").isin(group)) > 0).alias(flag))
    return rows.groupBy("region", "timestamp_utc").agg(*aggs)


# ---------------------------------------------------------------------------
# The extractor's CSV files, landed as (file_name, line_no, line) text rows.

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00)?$"
NULL_TOKENS = ["", "NULL", "null"]


def parse_landed_csv(lines: DataFrame) -> DataFrame:
    """Parse every data line against its file's header.

    Returns one row per data line with ``header`` (value column names), ``ts``
    (the parsed UTC time), ``values`` (doubles, null for null tokens) and
    ``reason`` (null for an accepted line, else why the line is rejected).
    """
    parsed = with_headers(lines, read_headers(lines)).withColumn("fields", split_fields(F.col("line")))
    ts_text = F.try_element_at("fields", F.lit(1))
    ts = F.when(ts_text.rlike(_TIMESTAMP_TEXT),
                F.substring(ts_text, 1, 19).try_cast("timestamp_ntz"))
    raw_values = F.slice("fields", 2, 1 << 20)
    values = F.transform(raw_values, lambda v: F.when(~v.isin(NULL_TOKENS), v.try_cast("double")))
    bad_value = F.exists(raw_values, lambda v: ~v.isin(NULL_TOKENS) & ~v.rlike(DECIMAL))
    reason = (F.when(F.col("header").isNull(), "no header")
              .when(F.size("fields") != F.size("header"), "field count")
              .when(ts.isNull(), "timestamp")
              .when(bad_value, "value"))
    return parsed.select(
        "file_name", "line_no", "line",
        F.slice("header", 2, 1 << 20).alias("header"),
        ts.alias("ts"), values.alias("values"), reason.alias("reason"))


def load_landed_csv(lines: DataFrame) -> DataFrame:
    """Accepted data lines as long rows: one per line and value column."""
    return long_rows(parse_landed_csv(lines))


def long_rows(parsed: DataFrame) -> DataFrame:
    """Long rows of the accepted lines of ``parse_landed_csv`` output."""
    parsed = parsed.where(F.col("reason").isNull())
    return (parsed.select("file_name", "line_no", F.col("ts").alias("timestamp_utc"),
                          F.posexplode(F.arrays_zip("header", "values")).alias("i", "kv"))
            .select("file_name", "line_no", F.col("kv.header").alias("column_name"),
                    "timestamp_utc", F.col("kv.values").alias("value")))


def csv_load_rejects(lines: DataFrame, with_reason: bool = False) -> DataFrame:
    """Data lines the typed load rejects, unchanged, so they are kept for review."""
    return rejected_lines(parse_landed_csv(lines), with_reason)


def rejected_lines(parsed: DataFrame, with_reason: bool = False) -> DataFrame:
    """Rejected lines of ``parse_landed_csv`` output."""
    cols = ["file_name", "line_no", "line"] + (["reason"] if with_reason else [])
    return parsed.where(F.col("reason").isNotNull()).select(*cols)


def file_category(file_name: Column) -> Column:
    return (F.when(file_name.contains("generation"), "generation")
            .when(file_name.contains("consumption"), "consumption")
            .when(file_name.contains("price"), "price"))


def typed_raw_table(lines: DataFrame, category: str, names: list[str]) -> DataFrame:
    """The typed raw table of one category from its accepted CSV lines.

    Columns are found by header name, so files may order them differently.
    Repeated lines load repeatedly, as a bulk load does.
    """
    return typed_from_parsed(parse_landed_csv(lines), category, names)


def typed_from_parsed(parsed: DataFrame, category: str, names: list[str]) -> DataFrame:
    """The typed raw table of one category from ``parse_landed_csv`` output."""
    parsed = (parsed.where(F.col("reason").isNull())
              .where(file_category(F.col("file_name")) == category))
    cols = [F.try_element_at("values", F.array_position("header", n).cast("int")).alias(n)
            for n in names]
    return parsed.select(F.col("ts").alias("timestamp_utc"), *cols)


def raw_load_row_counts(lines: DataFrame) -> DataFrame:
    """Accepted data lines per raw table; a table with none reports 0."""
    spark = lines.sparkSession
    accepted = (parse_landed_csv(lines).where(F.col("reason").isNull())
                .select(F.concat(F.lit("raw_"), file_category(F.col("file_name")))
                        .alias("table_name"))
                .groupBy("table_name").agg(F.count("*").alias("row_count")))
    tables = spark.createDataFrame(
        [("raw_generation",), ("raw_consumption",), ("raw_price",)], "table_name string")
    return (tables.join(accepted, "table_name", "left")
            .select("table_name", F.coalesce("row_count", F.lit(0)).cast("long")
                    .alias("row_count")))
