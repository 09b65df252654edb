"""Runnable jobs: each function takes (spark, folder of input tables) and returns a
DataFrame.  Jobs whose purpose includes publishing results (tables, CSV or JSON reports)
write them to a store of their own for these inputs, below the shared checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quartet.sources.store import job_store
from quartet.sources.tables import read_table


def tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def publish_table(spark: SparkSession, base: str, df: DataFrame, job: str) -> DataFrame:
    """Publish ``df`` as the table of ``job`` and return what was written."""
    return job_store(spark, job, base).publish({job: df})[job]


def publish_report(spark: SparkSession, base: str, df: DataFrame, job: str, kind: str = "csv") -> DataFrame:
    """Publish a small report as CSV with header, or as JSON, and return its rows.

    The rows are kept, so that returning them does not compute them again.
    """
    df = df.persist()
    job_store(spark, job, base).publish({job: df}, formats={job: kind})
    return df
