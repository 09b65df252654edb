"""Shared pieces of the training-data operators: words, letter folding, written steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.session import job_folder

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Largest filter of ids: 2**29 bits are 64 MB in every executor.
MAX_ID_BITS = 1 << 29


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The runs of characters other than space, tab and line breaks, in order."""
    trimmed = F.btrim(whole_text(text), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE))


def written(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` in the shared folder and return what was written.

    Later stages then read files instead of repeating the work, also after an
    executor was lost.
    """
    spark = df.sparkSession
    path = f"{job_folder(spark, step)}/{step}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_arrow_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send Python tasks that are started inside fewer rows at once.

    A batch is held by both sides, so batches of whole texts cost an executor much memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def split_by_ids(docs: DataFrame, ids: DataFrame,
                 max_bits: int = MAX_ID_BITS) -> tuple[DataFrame, DataFrame]:
    """Documents that may have one of ``ids``, and those that certainly have none.

    A join with ``ids`` need then only shuffle the first part.  Null ids are in the
    second part.
    """
    rows = _mark_ids(docs.select(F.struct(*docs.columns).alias("doc")), ids, "marked", max_bits)
    marked = F.col("marked") & F.col("doc.doc_id").isNotNull()
    return rows.where(marked).select("doc.*"), rows.where(~marked).select("doc.*")


def repeat_documents(docs: DataFrame, copies: DataFrame,
                     max_bits: int = MAX_ID_BITS) -> DataFrame:
    """Every document as often as ``copies`` (``doc_id``, ``copies``) says, maybe never.

    ``copies`` holds few different numbers.  A document that only one number's bitmap
    of ids knows is settled where it is read; the others are joined.  Rows that share
    an id, null included, are repeated alike, by the largest of its numbers.
    """
    copies = written(copies.groupBy("doc_id").agg(F.max("copies").alias("copies")), "copies")
    numbers = sorted(r["copies"] for r in copies.select("copies").distinct().collect())
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    for n in numbers:
        rows = _mark_ids(rows, copies.where(F.col("copies") == n), f"may_{n}", max_bits)
    possible = F.array_compact(F.array(*[F.when(F.col(f"may_{n}"), n) for n in numbers]))
    rows = rows.select("doc", possible.cast("array<int>").alias("possible"))
    settled = rows.where(F.size("possible") == 1).select(
        "doc", F.get("possible", F.lit(0)).alias("copies"))
    open_ = rows.where(F.size("possible") != 1).join(
        copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))).select("doc", "copies")
    return settled.unionByName(open_).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def _mark_ids(rows: DataFrame, ids: DataFrame, mark: str, max_bits: int) -> DataFrame:
    """Add the column ``mark``: whether ``doc.doc_id`` may be one of ``ids``.

    A broadcast bitmap of hashed ids decides.  It has about 16 bits per id up to
    ``max_bits``; beyond that more documents are marked without need.
    """
    bits = 1 << 16
    while bits < min(16 * ids.count(), max_bits):
        bits *= 2

    def cell(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(bits)) + 1

    maps = (ids.select(cell(F.col("doc_id")).alias("cell"))
            .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("map")))
    own = cell(F.col("doc.doc_id"))
    position = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(F.col("map"), (position / 8).cast("int") + 1, F.lit(1))),
                  16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("bucket", F.bitmap_bucket_number(own)).join(
        F.broadcast(maps), "bucket", "left").select(*rows.columns, found.alias(mark))
