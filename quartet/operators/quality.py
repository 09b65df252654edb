"""Data-quality checks that report violations instead of failing a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_missing(df: DataFrame, c: str, nan_as_null: bool) -> F.Column:
    dtype = df.schema[c].dataType
    if nan_as_null and isinstance(dtype, (DoubleType, FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def null_counts(df: DataFrame, cols: list[str] | None = None,
                nan_as_null: bool = False) -> DataFrame:
    """(column_name, nulls, rows): one scan computes every column's null count."""
    cols = cols or df.columns
    aggs = [F.count_if(_is_missing(df, c, nan_as_null)).alias(f"n{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count("*").alias("rows"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                      for i, c in enumerate(cols)])
    return (wide.select(F.inline(pairs), "rows")
            .select("column_name", F.col("nulls").cast("long").alias("nulls"),
                    F.col("rows").cast("long").alias("rows")))


def not_null_failures(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, failures) with failures = rows where the column is null."""
    return null_counts(df, cols).select("column_name", F.col("nulls").alias("failures"))


def unique_failures(df: DataFrame, col: str, within: list[str] | None = None) -> DataFrame:
    """One row: the number of distinct non-null values that occur more than once.

    ``within`` scopes uniqueness (for example per region).  The count of repeated
    values is an aggregate of an aggregate, both with map-side combining.
    """
    keys = (within or []) + [col]
    repeated = (df.where(F.col(col).isNotNull()).groupBy(*keys).count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count("*").cast("long").alias("failures"))


def constraint_report(df: DataFrame, key: str, max_lengths: dict[str, int]) -> DataFrame:
    """Primary-key, not-null and length violations in one report.

    Rows: (rule, column_name, limit, violations); rules with no violation are
    listed too.  Lengths count characters of non-null values.
    """
    length_aggs = [F.count_if(F.length(c) > n).alias(f"len_{i}")
                   for i, (c, n) in enumerate(max_lengths.items())]
    scan = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"), *length_aggs)
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).count()
           .where(F.col("count") > 1).agg(F.sum("count").alias("dups")))
    rows = [F.struct(F.lit("not_null").alias("rule"), F.lit(key).alias("column_name"),
                     F.lit(None).cast("int").alias("limit"),
                     F.col("nulls").cast("long").alias("violations")),
            F.struct(F.lit("unique").alias("rule"), F.lit(key).alias("column_name"),
                     F.lit(None).cast("int").alias("limit"),
                     F.coalesce(F.col("dups"), F.lit(0)).cast("long").alias("violations"))]
    rows += [F.struct(F.lit("max_length").alias("rule"), F.lit(c).alias("column_name"),
                      F.lit(n).cast("int").alias("limit"),
                      F.col(f"len_{i}").cast("long").alias("violations"))
             for i, (c, n) in enumerate(max_lengths.items())]
    return scan.crossJoin(dup).select(F.inline(F.array(*rows)))


def row_digest(df: DataFrame) -> tuple:
    """Count and digest of all rows: equal for equal rows, equally often, in any order."""
    row = F.struct(*[F.struct(F.col(f"`{name}`").isNull(), F.col(f"`{name}`")) for name in df.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count("*"), *sums).first())


def require_same_rows(found: DataFrame, expected: DataFrame, what: str) -> None:
    """Fail unless both tables hold equal rows, equally often, with the same types."""
    types = [[(f.name, f.dataType) for f in df.schema.fields] for df in (found, expected)]
    if types[0] != types[1]:
        raise ValueError(f"{what}: columns or types differ")
    counts = row_digest(found), row_digest(expected)
    if counts[0] != counts[1]:
        raise ValueError(f"{what}: {counts[0][0]} rows found, {counts[1][0]} expected, or their values differ")
