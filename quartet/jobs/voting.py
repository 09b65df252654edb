"""Voting jobs over the ``ballot_sheet`` and ``election_ballots`` tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.jobs import tables
from quartet.operators.metrics import confusion_matrix, label_metrics
from quartet.plans import voting as V
from quartet.session import job_folder
from quartet.sources.tables import write_table

SHEET_SEED = 0


def _sheet(spark, base) -> DataFrame:
    return tables(spark, base, "ballot_sheet")[0]


def _ballots(spark, base) -> DataFrame:
    return tables(spark, base, "election_ballots")[0]


def _summary(spark, base) -> DataFrame:
    return V.election_summary(_ballots(spark, base))


# ------------------------------------------------------------------- sheet

def complete_ballot_sheet(spark: SparkSession, base: str) -> DataFrame:
    sheet = _sheet(spark, base)
    folder = job_folder(spark, "complete_ballot_sheet")
    write_table(V.ballot_sheet_rejects(sheet), f"{folder}/rejects", spark=spark)
    return V.complete_ballot_sheet(sheet)


def ballot_sheet_rejects(spark: SparkSession, base: str) -> DataFrame:
    return V.ballot_sheet_rejects(_sheet(spark, base))


def reduce_to_seven_candidates(spark: SparkSession, base: str) -> DataFrame:
    return V.reduce_to_seven(V.complete_ballot_sheet(_sheet(spark, base)))


def merge_identical_ballots(spark: SparkSession, base: str) -> DataFrame:
    return V.merge_identical_ballots(V.reduce_to_seven(V.complete_ballot_sheet(_sheet(spark, base))))


def invert_ballots(spark: SparkSession, base: str) -> DataFrame:
    merged = merge_identical_ballots(spark, base)
    return V.invert_ballots(merged)


def chunk_into_elections(spark: SparkSession, base: str) -> DataFrame:
    return V.chunk_into_elections(invert_ballots(spark, base), seed=SHEET_SEED)


def build_sheet_training_set(spark: SparkSession, base: str) -> DataFrame:
    folder = job_folder(spark, "build_sheet_training_set")
    return write_table(V.build_sheet_training_set(_sheet(spark, base), seed=SHEET_SEED),
                       f"{folder}/training_set", spark=spark)


def ballot_sheet_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return V.sheet_null_profile(_sheet(spark, base))


# --------------------------------------------------------- election ballots

def validate_election_ballots(spark: SparkSession, base: str) -> DataFrame:
    status = V.validate_ballots(_ballots(spark, base))
    folder = job_folder(spark, "validate_election_ballots")
    write_table(status.where(F.col("status") != "valid"), f"{folder}/quarantine", spark=spark)
    return status


def election_vote_share(spark: SparkSession, base: str) -> DataFrame:
    return V.vote_share(_ballots(spark, base))


def pairwise_preferences(spark: SparkSession, base: str) -> DataFrame:
    return V.pairwise_preferences(_summary(spark, base))


def kemeny_order_scores(spark: SparkSession, base: str) -> DataFrame:
    return V.kemeny_order_scores(_summary(spark, base)).select("election_id", "ordering", "score")


def kemeny_consensus(spark: SparkSession, base: str) -> DataFrame:
    return V.kemeny_consensus(_summary(spark, base))


def mean_rank_features(spark: SparkSession, base: str) -> DataFrame:
    return V.mean_rank_features(_summary(spark, base))


def borda_count(spark: SparkSession, base: str) -> DataFrame:
    return V.borda_count(_summary(spark, base))


def borda_kemeny_agreement(spark: SparkSession, base: str) -> DataFrame:
    return V.borda_kemeny_agreement(_summary(spark, base))


def _winners(spark: SparkSession, base: str) -> DataFrame:
    """Kemeny and Borda winners, written once because the metrics read them repeatedly."""
    folder, summary = job_folder(spark, "winners"), _summary(spark, base)
    consensus = write_table(V.kemeny_consensus(summary), f"{folder}/consensus", spark=spark)
    return write_table(V.winners(summary, consensus), f"{folder}/winners", spark=spark)


def winner_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    w = _winners(spark, base)
    return confusion_matrix(w, "truth", "predicted").withColumnRenamed("count", "elections")


def winner_metrics(spark: SparkSession, base: str) -> DataFrame:
    w = _winners(spark, base)
    return label_metrics(w, "truth", "predicted").withColumnRenamed("rows", "elections")


def winner_distribution(spark: SparkSession, base: str) -> DataFrame:
    return V.winner_distribution(_summary(spark, base))


def build_election_training_set(spark: SparkSession, base: str) -> DataFrame:
    folder = job_folder(spark, "build_election_training_set")
    return write_table(V.build_election_training_set(_ballots(spark, base)),
                       f"{folder}/training_set", spark=spark)


def kemeny_runtime_per_election(spark: SparkSession, base: str) -> DataFrame:
    """How many elections per second exact consensus solves, by number of candidates.

    Each number of candidates is timed on its own, from reading the ballots to having
    every consensus.  ``total_score`` sums the scores found and repeats between runs;
    the times do not.
    """
    both = tables(spark, base, "election_ballots", "wide_ballots")
    counts = set()
    for ballots in both:
        valid = ballots.where(V.is_valid_ranking("ranking", "candidates"))
        counts |= {r["candidates"] for r in valid.select("candidates").distinct().collect()}
    rows = []
    for m in sorted(counts):
        start, elections, total = time.perf_counter(), 0, 0
        for ballots in both:
            summary = V.election_summary(ballots.where(F.col("candidates") == m))
            n, score = V.kemeny_consensus(summary).agg(F.count("*"), F.sum("score")).first()
            elections, total = elections + n, total + (score or 0)
        seconds = time.perf_counter() - start
        rows.append((m, elections, total, seconds, elections / seconds))
    return spark.createDataFrame(rows, "candidates int, elections long, total_score long, "
                                       "seconds double, elections_per_second double")
