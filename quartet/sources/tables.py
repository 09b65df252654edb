"""Reading input tables by name, and writing results (tables, CSV, JSON)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    if "://" in base:
        return f"{base.rstrip('/')}/{name}.parquet"
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from folder ``base``.

    Parquet keeps column pruning and filter pushdown at the scan.
    """
    return spark.read.parquet(table_path(base, name))


def write_table(df: DataFrame, path: str, name: str | None = None,
                spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what is there.

    The write is one job that commits atomically per folder, so a rerun after a stop
    replaces partial output instead of adding to it. When ``name`` is given the
    table is also registered in the session catalog under that name.
    """
    df.write.mode("overwrite").parquet(path)
    spark = spark or df.sparkSession
    out = spark.read.parquet(path)
    if name:
        db, _, tbl = name.rpartition(".")
        if db:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")
    return out


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header line, replacing what is there.

    With ``order_by`` the rows are range-partitioned and sorted so that the part
    files, read in name order, are globally ordered.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON objects (one object per line)."""
    df.coalesce(1).write.mode("overwrite").json(path)
