"""CSV lines against Python's csv module, and tables that survive a trip through CSV.

Texts and lines that are not read from the tables are made up for the tests.
"""

from __future__ import annotations

import csv
import re

import pytest

from quartet.jobs import energy, telemetry, tables
from quartet.operators.quality import require_same_rows
from quartet.plans.telemetry import MEASURES, NULL_TEXTS, TEXTS, export_column_types, read_exports
from quartet.sources.store import Store, job_store

DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
LINES = "file_name string, line_no long, line string"


def _plain_import(lines):
    """Accepted rows, reasons of rejected lines and column types, file by file."""
    files, rows, rejects, types = {}, [], {}, {}
    for name, number, line in lines:
        files.setdefault(name, []).append((number, line))
    for name, own in files.items():
        own.sort()
        if own[0][0] != 1:
            continue
        header = [column.strip(" ") for column in next(csv.reader([own[0][1]]))]
        values = [[] for _ in header]
        for number, line in own[1:]:
            if not line.strip():
                continue
            fields = [None if f in NULL_TEXTS else f for f in next(csv.reader([line]))]
            if line.count('"') % 2 or len(fields) != len(header):
                rejects[name, number] = "open quote" if line.count('"') % 2 else "field count"
                continue
            for column, field in zip(values, fields):
                column.append(field)
            given = {column: fields[header.index(column)] for column in header}
            numbers = [given.get(column) for column in MEASURES]
            if any(n is not None and not DECIMAL.fullmatch(n.strip(" ")) for n in numbers):
                rejects[name, number] = "value"
            else:
                rows.append((name, number, *[given.get(column) for column in TEXTS],
                             *[None if n is None else float(n) for n in numbers]))
        for place, column in enumerate(values):
            found = [v.strip(" ") for v in column if v is not None]
            kind = (None if not found else "bigint" if all(
                re.fullmatch(r"[+-]?\d+", v) and abs(int(v)) < 2**63 for v in found)
                else "double" if all(map(DECIMAL.fullmatch, found)) else "string")
            types[name, place + 1] = header[place], kind, len(found), len(column) - len(found)
    return sorted(rows, key=lambda r: r[:2]), rejects, types


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_imported_exports(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows, rejects, types = _plain_import(tables(spark, base, "telemetry_exports")[0].collect())
    assert sorted(map(tuple, telemetry.import_telemetry_exports(spark, base).collect()), key=lambda r: r[:2]) == rows
    stored = job_store(spark, "import_telemetry_exports", base).table("rejects")
    assert {(r.file_name, r.line_no): r.reason for r in stored.collect()} == rejects
    found = telemetry.csv_column_types(spark, base).collect()
    assert {(r.file_name, r.position): tuple(r)[2:] for r in found} == types


def test_hard_lines(spark):
    lines = [("a", 1, ' latency_ms ,"region",other,region, date'), ("a", 2, '1.5,"x, ""y"" \x01",9,no, 2024 '),
             ("a", 3, " 7 ,NaN,+5,,"), ("a", 4, '"1,5",r,1,,'), ("a", 5, "1,r,2"), ("a", 6, '1,"r,2,,'),
             ("a", 7, " \t "), ("a", 8, '"-1e3","","99999999999999999999",,""'), ("a", 2 ** 40, "1.5,r,,,"),
             ("lost", 2, "1,2"), ("empty", 1, "region,date")]
    df = spark.createDataFrame(lines, LINES)
    found = {(r.file_name, r.line_no): r for r in read_exports(df).collect()}
    assert {key: r.reason for key, r in found.items()} == {
        ("a", 2): None, ("a", 3): None, ("a", 4): "value", ("a", 5): "field count", ("a", 6): "open quote",
        ("a", 8): None, ("a", 2 ** 40): None, ("lost", 2): "no header"}
    first = found["a", 2]
    assert (first.latency_ms, first.region, first.date, first.operator) == (1.5, 'x, "y" \x01', " 2024 ", None)
    assert found["a", 8].latency_ms == -1000.0 and found["a", 3].region is None
    types = {(r.file_name, r.column_name, r.position): r.inferred_type for r in export_column_types(df).collect()}
    assert types == {("a", "latency_ms", 1): "string", ("a", "region", 2): "string", ("a", "other", 3): "double",
                     ("a", "region", 4): "string", ("a", "date", 5): "bigint",
                     ("empty", "region", 1): None, ("empty", "date", 2): None}


def test_missing_exports_are_named(spark, tmp_path):
    with pytest.raises(Exception, match="telemetry_exports"):
        telemetry.import_telemetry_exports(spark, str(tmp_path))


def test_tables_survive_csv(spark, tmp_path):
    texts = ["", None, "NA", "null", "a,b", 'say "x"', '"', '""', "\\", 'a\\"b', "line\nbreak", "cr\rlf\r\n", " x ", "\t",
             "é漢🙂", "#", "'", "a\\", "1,\"2\"\n", "\\N", "  "]
    rows = [(text, i % 3 / 7 if i % 4 else None, i % 2 == 0, texts[-i]) for i, text in enumerate(texts)] * 2
    df = spark.createDataFrame(rows, "a string, b double, c boolean, d string")
    store = Store(spark, str(tmp_path / "store"))
    store.publish({"t": df}, formats={"t": "csv"})
    require_same_rows(store.exported("t"), df, "table")
    with pytest.raises(ValueError):
        require_same_rows(store.exported("t"), df.union(df.limit(1)), "table")


def test_cleaned_measurements_survive_csv(spark, odd_dir):
    found = telemetry.csv_round_trip(spark, odd_dir)
    assert found.count() == telemetry.impute_measurements(spark, odd_dir).count()
    assert len(found.columns) == 34


def test_report_run_replaces_every_output(spark, odd_dir):
    first, second = ({r.output: r.row_count for r in telemetry.telemetry_report_run(spark, odd_dir).collect()}
                     for _ in range(2))
    assert first == second and len(first) == 13 and first["correlation_matrix"] == 576
    store = job_store(spark, "telemetry_report_run", odd_dir)
    assert len({path.rsplit("/", 2)[1] for name in first for path in store.paths(name)}) == 1
    assert store.exported("usage_by_hour").count() == first["usage_by_hour"]
    assert store.exported("correlation_matrix").columns[:2] == ["column", "signal_strength_dbm"]


def test_landed_lines_are_loaded_or_rejected(spark, sf_small):
    lines, = tables(spark, sf_small, "landed_csv")
    loaded = energy.load_landed_csv(spark, sf_small).select("file_name", "line_no").distinct()
    rejected = energy.csv_load_rejects(spark, sf_small).select("file_name", "line_no")
    data = lines.where("line_no > 1").select("file_name", "line_no").distinct()
    assert loaded.intersect(rejected).isEmpty()
    assert loaded.union(rejected).distinct().count() == data.count()
    counts = {r.table_name: r.row_count for r in energy.raw_load_row_counts(spark, sf_small).collect()}
    store = job_store(spark, "load_landed_csv", sf_small)
    assert counts == {name: store.table(name).count() for name in counts}
    assert store.table("rejects").count() == rejected.count()
