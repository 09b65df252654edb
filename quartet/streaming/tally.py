"""Streaming Borda standings that stay correct for late, repeated and restarted input.

Ballots are read as a file stream.  Structured Streaming keeps the state:

* ``dropDuplicates(["ballot_id"])`` without a watermark remembers every ballot
  id, so a ballot delivered twice - also across restarts - counts once, and no
  row is ever dropped for being late.  That state grows with the number of
  ballots, so a new query keeps it in the RocksDB state store, which spills to
  executor disk and is partitioned like the shuffle, instead of executor heap;
* a streaming ``groupBy(election_id, candidate)`` keeps running Borda points.

Each micro-batch emits the updated (election, candidate) totals.  A valid
ballot touches every candidate of its election, so an updated election always
arrives whole and its standings can be ranked inside the batch.  Batches are
written idempotently to ``standings/batch=<id>`` (a rerun of the same batch
after a failure replaces its own folder), and the current standings are the
latest row per (election, candidate).  A second stream counts late rows: rows
received before the latest time seen in earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartet.functions.expressions import is_valid_ranking


def ballot_points(ballots: DataFrame) -> DataFrame:
    """Borda points of every candidate of every valid ballot (no dedupe here)."""
    valid = ballots.where(is_valid_ranking("ranking", "candidates"))
    return (valid.select("election_id", "candidates", "voters",
                         F.posexplode("ranking").alias("pos", "candidate"))
            .select("election_id", "candidate",
                    (F.col("voters") * (F.col("candidates") - F.col("pos"))).alias("points")))


def _write_standings(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy("election_id").orderBy(F.desc("points"), "candidate")
        (batch.select("election_id", "candidate", "points",
                      F.row_number().over(w).cast("int").alias("standing"),
                      F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").parquet(f"{out}/standings/batch={batch_id}"))
    return write


def _write_lateness(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior = None
        try:
            prev = spark.read.parquet(f"{out}/lateness").where(F.col("batch") < batch_id)
            prior = prev.agg(F.max("max_received")).first()[0]
        except Exception:  # no earlier batch has been committed yet
            prior = None
        late = (F.col("received_at") < F.lit(prior)) if prior is not None else F.lit(False)
        (batch.agg(F.count("*").alias("rows"), F.count_if(late).alias("late_rows"),
                   F.max("received_at").alias("max_received"))
         .withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{out}/lateness/batch={batch_id}"))
    return write


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _has_checkpoint(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_tally(spark: SparkSession, source: str, schema, out: str,
              files_per_trigger: int | None = None, available_now: bool = True,
              max_batches: int | None = None) -> None:
    """Start (or resume) both streams over the files in ``source``.

    State and progress live in ``out``/checkpoints, so running this again after
    a stop resumes from the last committed batch.  ``max_batches`` stops early
    (for example to rehearse a restart).
    """
    if not _has_checkpoint(spark, f"{out}/checkpoints"):
        # The provider is fixed by a query's first run; a resumed query keeps its own.
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    totals = (ballot_points(stream.dropDuplicates(["ballot_id"]))
              .groupBy("election_id", "candidate").agg(F.sum("points").alias("points")))
    q1 = (totals.writeStream.outputMode("update")
          .foreachBatch(_write_standings(out))
          .option("checkpointLocation", f"{out}/checkpoints/standings"))
    q2 = (stream.select("received_at").writeStream
          .foreachBatch(_write_lateness(out))
          .option("checkpointLocation", f"{out}/checkpoints/lateness"))
    if available_now and not max_batches:
        q1, q2 = q1.trigger(availableNow=True), q2.trigger(availableNow=True)
    queries = [q1.start(), q2.start()]
    for q in queries:
        if max_batches:
            while q.isActive:
                progress = q.lastProgress
                if progress is not None and progress["batchId"] + 1 >= max_batches:
                    break
                q.awaitTermination(0.2)
            q.stop()
        else:
            q.awaitTermination()


def current_standings(spark: SparkSession, out: str) -> DataFrame:
    """The latest standing of every (election, candidate) written so far."""
    log = spark.read.parquet(f"{out}/standings")
    latest = F.max_by(F.struct("points", "standing"), "batch")
    return (log.groupBy("election_id", "candidate").agg(latest.alias("s"))
            .select("election_id", F.col("candidate").cast("int"),
                    F.col("s.points").cast("long").alias("points"),
                    F.col("s.standing").alias("standing")))


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/lateness").agg(
        F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))


def stage_as_stream_source(table: DataFrame, dest: str, files: int = 8) -> str:
    """Lay a table out as ``files`` Parquet files in its own row order, the way a
    landing folder fills up, so a file stream replays it in order."""
    ordered = table.withColumn("_row", F.monotonically_increasing_id())
    (ordered.repartitionByRange(files, "_row").sortWithinPartitions("_row").drop("_row")
     .write.mode("overwrite").parquet(dest))
    return dest


def streaming_election_tally(spark: SparkSession, base: str) -> DataFrame:
    """Replay ``election_ballots`` as a stream and return the final standings."""
    from quartet.session import job_folder
    from quartet.sources.tables import read_table
    folder = job_folder(spark, "streaming_election_tally")
    table = read_table(spark, base, "election_ballots")
    source = stage_as_stream_source(table, f"{folder}/landing")
    run_tally(spark, source, table.schema, f"{folder}/state", files_per_trigger=2)
    return current_standings(spark, f"{folder}/state")
