"""Learning jobs: models that predict Kemeny winners and orders of elections."""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartet.jobs import publish_table, tables
from quartet.jobs.voting import merge_identical_ballots
from quartet.operators.quality import row_digest
from quartet.plans import learning as L
from quartet.plans import voting as V
from quartet.session import job_folder
from quartet.sources.store import Store, job_store

def _store(spark: SparkSession, base: str, candidates: int = 7) -> Store:
    """Training set, leaderboards and models for the present ballots.

    The ballots' digest is part of the address, so a later session finds what was fitted
    before, and changed ballots start afresh.
    """
    digest = row_digest(*tables(spark, base, "election_ballots"))
    return job_store(spark, f"order_models_m{candidates}", f"{base} {digest}")


def _training(spark: SparkSession, base: str, candidates: int = 7) -> DataFrame:
    """The labelled training set, written once as a table and read back."""
    store = _store(spark, base, candidates)
    if "training_set" not in store:
        store.publish({"training_set": V.build_election_training_set(
            *tables(spark, base, "election_ballots"), candidates)})
    return store.table("training_set")


def _leaderboard(spark, base, metric, candidates=7) -> tuple[DataFrame, DataFrame]:
    store, training = _store(spark, base, candidates), _training(spark, base, candidates)
    name = f"leaderboard_{metric}"
    if name not in store:
        store.publish({name: L.tune_logistic(training, metric=metric, m=candidates)})
    return training, store.table(name)


def _model(spark, base, metric, candidates=7) -> tuple[PipelineModel, list[int]]:
    """The saved model of the best setting, fitted first if there is none, and the
    candidates it has seen."""
    store, name = _store(spark, base, candidates), f"model_{metric}"
    if name not in store:
        store.publish_model(name, L.refit_best(*_leaderboard(spark, base, metric, candidates)))
    return store.model(name), L.seen_candidates(store.table("training_set"))


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return L.split_training_set(_training(spark, base)).select("election_id", "target", "split")


def compare_winner_models(spark: SparkSession, base: str) -> DataFrame:
    return L.compare_winner_models(_training(spark, base))


def compare_order_models(spark: SparkSession, base: str) -> DataFrame:
    return L.compare_order_models(_training(spark, base))


def tune_logistic_winner(spark: SparkSession, base: str) -> DataFrame:
    return _leaderboard(spark, base, "macro_precision")[1]


def tune_logistic_order(spark: SparkSession, base: str) -> DataFrame:
    return _leaderboard(spark, base, "order_accuracy")[1]


def _elections(spark: SparkSession, base: str, candidates: int = 7):
    (ballots,) = tables(spark, base, "election_ballots")
    summary = V.election_summary(ballots.where(F.col("candidates") == candidates))
    return L.features_for_prediction(V.mean_rank_features(summary))


def predict_election_order(spark: SparkSession, base: str) -> DataFrame:
    model, seen = _model(spark, base, "order_accuracy")
    accepted, rejected = _elections(spark, base)
    publish_table(spark, base, rejected, "rejected_elections")
    return L.predict_order(model, accepted, seen)


def predict_election_winner(spark: SparkSession, base: str) -> DataFrame:
    model, _ = _model(spark, base, "macro_precision")
    accepted, rejected = _elections(spark, base)
    publish_table(spark, base, rejected, "rejected_elections")
    return L.predict_winner(model, accepted)


def predict_sheet_election(spark: SparkSession, base: str) -> DataFrame:
    """Forecast the whole ballot sheet as one election, beside its exact consensus.

    The order model that earlier forecasts saved is loaded, not fitted again.  How long the
    forecast and the exact search took is published as ``timings``.
    """
    model, seen = _model(spark, base, "order_accuracy")
    ballots = merge_identical_ballots(spark, base).where(V.is_valid_ranking("ranking", F.lit(7))).select(
        F.lit(1).cast("long").alias("election_id"), F.lit(7).alias("candidates"), "voters", "ranking")
    summary = V.election_summary(ballots, valid=True).persist()
    summary.count()
    accepted, rejected = L.features_for_prediction(V.mean_rank_features(summary))
    store = job_store(spark, "predict_sheet_election", base)
    clock = [time.perf_counter()]
    steps = {"forecast": L.predict_order(model, accepted, seen),
             "exact_consensus": V.kemeny_consensus(summary), "rejected": rejected}
    done = {}
    for name, df in steps.items():
        done |= store.publish({name: df})
        clock.append(time.perf_counter())
    store.publish({"timings": spark.createDataFrame(
        [(name, end - start) for name, start, end in zip(list(steps)[:2], clock, clock[1:])],
        "step string, seconds double")})
    ranks = accepted.select(F.posexplode("mean_ranks").alias("i", "mean_rank")).select(
        (F.col("i") + 1).alias("candidate"), "mean_rank")
    consensus = done["exact_consensus"].select(F.posexplode("consensus").alias("i", "candidate")).select(
        "candidate", (F.col("i") + 1).alias("consensus_rank"))
    predicted = done["forecast"].select("candidate", F.col("rank").alias("predicted_rank"))
    return ranks.join(consensus, "candidate").join(predicted, "candidate")


def winner_model_confusion(spark: SparkSession, base: str) -> DataFrame:
    return L.winner_model_confusion(_training(spark, base))


def order_model_position_accuracy_by_candidate(spark: SparkSession, base: str) -> DataFrame:
    return L.position_accuracy_by_winner(*_leaderboard(spark, base, "order_accuracy"))


def order_regressor(spark: SparkSession, base: str) -> DataFrame:
    folder = job_folder(spark, "order_regressor")
    return L.fit_order_regressor(_training(spark, base), f"{folder}/model")


def any_m_election_workflow(spark: SparkSession, base: str, candidates: int = 5) -> DataFrame:
    """Whole flow for elections of ``candidates`` candidates: complete ballots only,
    label by Kemeny, split, tune, refit the best order model once and predict the
    order of every such election.  Returns the predictions with the true order."""
    model, seen = _model(spark, base, "order_accuracy", candidates)
    training = _training(spark, base, candidates)
    accepted, _ = _elections(spark, base, candidates)
    scored = model.transform(accepted.select(
        "election_id", L.array_to_vector("mean_ranks").alias("features")))
    pred = scored.select("election_id",
                         L.predicted_order(F.col("probability"), seen, candidates).alias("predicted"))
    truth = training.select("election_id", F.col("orders").alias("consensus"))
    return (pred.join(truth, "election_id", "left")
            .select("election_id", "predicted", "consensus",
                    F.when(F.col("consensus").isNotNull(),
                           L.position_accuracy("consensus", "predicted")).alias("order_accuracy")))
