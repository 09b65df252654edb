"""Exact de-duplication by two passes over a Bloom filter of text hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartet.llm.common import fold_ascii, whole_text, written

#: Largest filter per hash function: 2**29 bits are 64 MB in every executor.
MAX_FILTER_BITS = 1 << 29


def mark_exact_duplicates(docs: DataFrame, hashes: int = 2,
                          max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Find documents whose texts are identical after lower-casing A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null counts
    as the empty text, so null and empty texts are copies of each other.  Of equal
    texts the row with the largest ``doc_id`` stays; rows that share that id stay
    together.  Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.  An empty table gives no rows.

    Pass one counts the texts per filter cell and keeps the cells hit more than
    once as a bitmap.  Pass two sends only rows whose cells are all marked through
    a shuffle; every other text is certainly unique and passes straight through.
    The filter has about 16 bits per row up to ``max_filter_bits``.  Beyond that it
    fills up and more unique rows shuffle, with the same result.
    """
    digests = written(docs.select(
        F.col("doc_id"),
        F.sha2(fold_ascii(whole_text(F.col("text"))), 256).alias("text_sha256"),
    ), "text_digests")
    bits = 1 << 16
    while bits < min(16 * digests.count(), max_filter_bits):
        bits *= 2

    probed = digests
    repeated = F.lit(True)
    for k in range(hashes):
        cell = F.pmod(F.xxhash64("text_sha256", F.lit(k)), F.lit(bits)) + 1
        cells = (digests.groupBy(cell.alias("cell")).count().where("count > 1")
                 .groupBy(F.bitmap_bucket_number("cell").alias(f"bucket_{k}"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias(f"map_{k}")))
        probed = (probed.withColumn(f"bucket_{k}", F.bitmap_bucket_number(cell))
                  .join(F.broadcast(cells), f"bucket_{k}", "left"))
        position = F.bitmap_bit_position(cell)
        byte = F.conv(F.hex(F.substring(F.col(f"map_{k}"), (position / 8).cast("int") + 1,
                                        F.lit(1))), 16, 10).cast("int")
        marked = F.getbit(byte, (position % 8).cast("int")) == 1
        repeated = repeated & F.coalesce(marked, F.lit(False))
    probed = written(probed.select("doc_id", "text_sha256", repeated.alias("repeated")),
                     "filtered_digests")

    alone = probed.where("NOT repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = probed.where("repeated")
    groups = maybe.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    shared = maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(shared)
