"""Voting: ranked ballots -> exact Kemeny-Young and Borda consensus per election.

Ballots arrive in order form (the candidate at each position).  Everything an
election needs - pairwise weights, position sums for mean ranks and Borda points,
voter totals - is a sum over its ballots, so one ``groupBy(election_id)`` with
map-side partial aggregation builds a compact per-election summary.  A single
election holding a large share of all ballots therefore costs one partial row per
task, not one task holding all its ballots.

Kemeny-Young consensus is found from the m x m weights by a search over subsets of
candidates.  Listing the score of every order is a separate report.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartet.functions.expressions import (
    invert_ranking, is_valid_ranking, position_accuracy, split_int_list)
from quartet.operators.relational import consecutive_index, seeded_key
from quartet.session import ship_package

#: Elections up to this size have their pairs summed as columns.
MAX_CANDIDATES = 8
#: Largest election searched exactly: 20 candidates take about 200 MB in a task.
MAX_EXACT = 20
#: Subset sums that one search step holds at a time.
SEARCH_CELLS = 1 << 22
#: Orders that differ in this many last places only are listed together.
LISTED_TOGETHER = 7
#: Places of orders that one listing step holds at a time.
LISTED_CELLS = 1 << 20
SLOTS = [f"preference_{i}" for i in range(1, 9)]


# ---------------------------------------------------------------- the sheet

def _sheet_parts(sheet: DataFrame) -> DataFrame:
    slots = F.array(*[F.col(c).cast("int") for c in SLOTS])
    return sheet.select(
        "sheet_row", "voters", slots.alias("slots"),
        split_int_list("remaining_preferences").alias("rest"))


def _null_slots() -> Column:
    return F.size(F.filter("slots", lambda x: x.isNull()))


def _fillable() -> Column:
    need = _null_slots()
    return (need == 0) | (F.col("rest").isNotNull() & (F.size("rest") >= need))


def complete_ballot_sheet(sheet: DataFrame) -> DataFrame:
    """Fill the i-th empty slot with the i-th listed remaining preference.

    Rows that cannot be filled are left out (see ``ballot_sheet_rejects``).  Rows
    equal in voters and all eight slots are repeats; the earliest sheet row stays.
    """
    parts = _sheet_parts(sheet).where(_fillable())
    filled = F.transform(
        "slots",
        lambda x, i: F.when(
            x.isNull(),
            F.try_element_at(
                "rest", F.size(F.filter(F.slice("slots", 1, i + 1), lambda y: y.isNull()))))
        .otherwise(x))
    ballots = parts.select("sheet_row", "voters", filled.alias("ranking"))
    return (ballots.groupBy("voters", "ranking").agg(F.min("sheet_row").alias("sheet_row"))
            .select("sheet_row", "voters", "ranking"))


def ballot_sheet_rejects(sheet: DataFrame) -> DataFrame:
    """Rows with empty slots that the remaining-preferences text cannot fill."""
    parts = _sheet_parts(sheet)
    return (parts.where(~_fillable())
            .select("sheet_row", _null_slots().cast("int").alias("null_slots"),
                    F.coalesce(F.size("rest"), F.lit(0)).cast("int").alias("listed")))


def reduce_to_seven(ballots: DataFrame) -> DataFrame:
    """Remove the eighth slot's value v and lower every remaining value above v."""
    v = F.element_at("ranking", 8)
    seven = F.transform(F.slice("ranking", 1, 7), lambda x: F.when(x > v, x - 1).otherwise(x))
    return ballots.select("sheet_row", "voters", seven.alias("ranking"))


def merge_identical_ballots(ballots: DataFrame) -> DataFrame:
    return (ballots.groupBy("ranking")
            .agg(F.sum("voters").alias("voters"), F.count("*").alias("ballots")))


def invert_ballots(ballots: DataFrame) -> DataFrame:
    """Order form to rank form: ranks[c] is the 1-based position of candidate c."""
    return ballots.select("ranking", invert_ranking("ranking").alias("ranks"), "voters")


def chunk_into_elections(ballots: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Shuffle ballots in a seeded order and cut consecutive runs of ``size``.

    The last n mod size rows are dropped.  Ordering is a seeded hash of the
    ranking (distinct after merging), numbered without a global single-task sort.
    """
    total = ballots.count()
    keep = (total // size) * size
    indexed = consecutive_index(ballots, seeded_key(seed, "ranking"), ["ranking"],
                                index_col="_i", total=total)
    return (indexed.where(F.col("_i") < keep)
            .select((F.col("_i") / size).cast("long").alias("election_no"),
                    (F.col("_i") % size + 1).cast("int").alias("slot"),
                    "ranking", "ranks", "voters"))


def sheet_null_profile(sheet: DataFrame) -> DataFrame:
    from quartet.operators.quality import null_counts
    return null_counts(sheet).select("column_name", "nulls")


# ------------------------------------------------------------ election ballots

def distinct_ballots(ballots: DataFrame) -> DataFrame:
    """A ballot delivered more than once counts once.

    Rows sharing a ballot_id are identical copies, so a distinct over whole rows
    drops them with a hash aggregate (no sort).
    """
    return ballots.distinct()


def validate_ballots(ballots: DataFrame) -> DataFrame:
    """Status per ballot: 'valid', 'partial' (blanks only) or 'invalid'."""
    r, m = F.col("ranking"), F.col("candidates")
    present = F.filter(r, lambda x: x.isNotNull())
    partial = (r.isNotNull() & (F.size(r) == m)
               & (F.size(present) == F.size(F.array_distinct(present)))
               & F.forall(present, lambda x: (x >= 1) & (x <= m)))
    status = (F.when(is_valid_ranking(r, m), "valid")
              .when(F.coalesce(partial, F.lit(False)), "partial").otherwise("invalid"))
    return distinct_ballots(ballots).select("ballot_id", "election_id", status.alias("status"))


def valid_ballots(ballots: DataFrame) -> DataFrame:
    return distinct_ballots(ballots).where(is_valid_ranking("ranking", "candidates"))


def vote_share(ballots: DataFrame) -> DataFrame:
    """Each valid ballot's share of its election's voters.

    Totals come from an aggregate joined back on election_id rather than a window
    over the election, so one big election never sits in a single task.
    """
    valid = valid_ballots(ballots)
    totals = valid.groupBy("election_id").agg(F.sum("voters").alias("_total"))
    return (valid.join(totals, "election_id")
            .select("ballot_id", "election_id", "voters",
                    (F.col("voters") / F.col("_total")).alias("share")))


def election_summary(ballots: DataFrame, valid: bool = False) -> DataFrame:
    """One row per election with at least one valid ballot.

    Columns: election_id, candidates (m), total_voters, ballots, ``weights``
    (m x m longs, entry (a-1) x m + b = voters placing a before b) and
    ``rank_sums`` (m longs: sum of voters x position of candidate c).
    """
    fits = F.col("candidates") <= MAX_CANDIDATES
    small, large = (part if valid else valid_ballots(part)
                    for part in (ballots.where(fits), ballots.where(~fits)))
    return _summary_by_columns(small).unionByName(_summary_by_pairs(large))


def _summary_by_pairs(valid: DataFrame) -> DataFrame:
    """Election summaries for any number of candidates: one row per pair is summed."""
    m = F.col("candidates")
    cells = F.transform(F.sequence(F.lit(0), m * m - 1), lambda k: F.when(
        F.array_position("ranking", (k / m).cast("int") + 1)
        < F.array_position("ranking", (k % m + 1).cast("int")), F.col("voters")).otherwise(0))
    summed = (valid.select("election_id", "candidates", "voters", F.posexplode(cells).alias("k", "w"))
              .groupBy("election_id", "candidates", "k")
              .agg(F.sum("w").alias("w"), F.sum("voters").alias("all"), F.count("*").alias("n")))
    gathered = summed.groupBy("election_id", "candidates").agg(
        F.max("all").alias("total_voters"), F.max("n").alias("ballots"),
        F.array_sort(F.collect_list(F.struct("k", "w")))["w"].alias("weights"))
    rank_sums = F.transform(F.sequence(F.lit(0), m - 1), lambda c: F.aggregate(
        F.sequence(F.lit(0), m - 1), F.col("total_voters"),
        lambda total, b: total + F.get("weights", b * m + c)))
    return gathered.withColumn("rank_sums", rank_sums)


def _summary_by_columns(valid: DataFrame) -> DataFrame:
    """Election summaries for at most eight candidates, in a single aggregation."""
    v = valid.select("election_id", "candidates", "voters",
                     invert_ranking("ranking", MAX_CANDIDATES).alias("ranks"))
    ranks, voters = F.col("ranks"), F.col("voters")
    pair_aggs = []
    for a in range(1, MAX_CANDIDATES + 1):
        for b in range(1, MAX_CANDIDATES + 1):
            ra, rb = F.element_at(ranks, a), F.element_at(ranks, b)
            pair_aggs.append(F.sum(F.when(ra < rb, voters).otherwise(0)).alias(f"w_{a}_{b}"))
    pos_aggs = [F.sum(voters * F.coalesce(F.element_at(ranks, c), F.lit(0))).alias(f"r_{c}")
                for c in range(1, MAX_CANDIDATES + 1)]
    agg = (v.groupBy("election_id", "candidates")
           .agg(F.sum("voters").alias("total_voters"), F.count("*").alias("ballots"),
                *pair_aggs, *pos_aggs))
    m = F.col("candidates")
    full = F.array(*[F.col(f"w_{a}_{b}") for a in range(1, MAX_CANDIDATES + 1)
                     for b in range(1, MAX_CANDIDATES + 1)])
    weights = F.transform(
        F.sequence(F.lit(0), m * m - 1),
        lambda k: F.element_at(full, (k / m).cast("int") * MAX_CANDIDATES + k % m + 1))
    rank_sums = F.slice(F.array(*[F.col(f"r_{c}") for c in range(1, MAX_CANDIDATES + 1)]), 1, m)
    return agg.select("election_id", "candidates", "total_voters", "ballots",
                      weights.cast("array<bigint>").alias("weights"),
                      rank_sums.cast("array<bigint>").alias("rank_sums"))


def pairwise_preferences(summary: DataFrame) -> DataFrame:
    """Weight and share of voters ranking a before b, for every ordered pair a != b."""
    m = F.col("candidates")
    cells = summary.select("election_id", "candidates", "total_voters",
                           F.posexplode("weights").alias("k", "weight"))
    return (cells.select("election_id",
                         ((F.col("k") / m).cast("int") + 1).alias("a"),
                         (F.col("k") % m + 1).cast("int").alias("b"),
                         "weight", (F.col("weight") / F.col("total_voters")).alias("share"))
            .where(F.col("a") != F.col("b")))


def list_orders(weights: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One block of orders, with their scores, of each of some elections of equal size.

    ``weights`` is elections x m x m.  A block holds the orders that start alike and differ
    in the last ``LISTED_TOGETHER`` places; blocks are numbered from 0 by their start.
    """
    n, m, _ = weights.shape
    last = min(m, LISTED_TOGETHER)
    each = np.arange(n)
    left, start = np.tile(np.arange(m), (n, 1)), np.empty((n, m - last), dtype=np.int64)
    start_score = np.zeros(n, dtype=np.int64)
    for place in range(m - last):
        choice, block = np.divmod(block, math.factorial(m - 1 - place) // math.factorial(last))
        chosen = start[:, place] = left[each, choice]
        left = left[left != chosen[:, None]].reshape(n, -1)
        start_score += weights[each[:, None], chosen[:, None], left].sum(axis=1)
    ends = left[:, np.array(list(itertools.permutations(range(last))))]
    scores = np.repeat(start_score[:, None], ends.shape[1], axis=1)
    for i, j in itertools.combinations(range(last), 2):
        scores += weights[each[:, None], ends[:, :, i], ends[:, :, j]]
    starts = np.repeat(start[:, None], ends.shape[1], axis=1)
    return np.concatenate([starts, ends], axis=2) + 1, scores


def kemeny_order_scores(summary: DataFrame) -> DataFrame:
    """Every order of each election's candidates with its total pairwise agreement.

    An election of m candidates has m! rows.  They are listed in blocks of at most 5,040,
    which are spread over all tasks.  Above 20 candidates the rows cannot be numbered, and
    the job fails with a message.
    """
    ship_package(summary.sparkSession)
    m = F.col("candidates")
    n_blocks = F.when(m > 20, F.raise_error(F.concat(
        F.lit("too many orders to list in election "), F.col("election_id").cast("string"))).cast("long")
    ).otherwise(F.ceil(F.factorial(m) / math.factorial(LISTED_TOGETHER)))
    span = 10_000  # blocks are numbered in two steps, to keep the sequences short
    blocks = (summary.select("election_id", "candidates", "total_voters", "weights",
                             n_blocks.alias("n_blocks"))
              .withColumn("first", F.explode(F.expr(f"sequence(0L, n_blocks - 1, {span}L)")))
              .withColumn("block", F.explode(F.expr(
                  f"sequence(first, least(first + {span}L, n_blocks) - 1)")))
              .select("election_id", "candidates", "total_voters", "weights", "block")
              .repartition("election_id", "block"))

    def score(batches):
        for batch in batches:
            for m, same in batch.to_pandas().groupby("candidates"):
                step = max(1, LISTED_CELLS // (m * math.factorial(min(m, LISTED_TOGETHER))))
                for at in range(0, len(same), step):
                    part = same.iloc[at:at + step]
                    orders, scores = list_orders(np.stack(part["weights"]).reshape(-1, m, m),
                                                 part["block"].to_numpy())
                    rows = part.index.repeat(orders.shape[1])
                    ends = np.arange(0, orders.size + 1, m, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[name].loc[rows].to_numpy(), kind) for name, kind in (
                            ("election_id", pa.int64()), ("candidates", pa.int32()),
                            ("total_voters", pa.int64()))]
                        + [pa.ListArray.from_arrays(ends, orders.ravel().astype(np.int32)),
                           pa.array(scores.ravel())],
                        ["election_id", "candidates", "total_voters", "ordering", "score"])

    return blocks.mapInArrow(score, "election_id long, candidates int, total_voters long, "
                                    "ordering array<int>, score long")


def best_orders(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best order and its score for elections of equal size (elections x m x m weights).

    The best order of a subset puts some candidate first and the rest in their own best
    order.  The order is then read back from the full set; taking the smallest candidate
    among equals gives the lexicographically smallest order.
    """
    n, m, _ = weights.shape
    ahead = np.zeros((n, m, 1 << m), dtype=np.int64)  # voters placing one before a subset
    for d in range(m):
        ahead[:, :, 1 << d:2 << d] = ahead[:, :, :1 << d] + weights[:, :, d, None]
    best = np.zeros((n, 1 << m), dtype=np.int64)
    subsets = np.arange(1 << m)
    sizes = np.bitwise_count(subsets)
    for size in range(1, m + 1):
        for c in range(m):
            whole = subsets[(sizes == size) & (subsets >> c & 1 == 1)]
            rest = whole ^ (1 << c)
            best[:, whole] = np.maximum(best[:, whole], ahead[:, c, rest] + best[:, rest])
    each, candidates = np.arange(n)[:, None], np.arange(m)
    left, order = np.full((n, 1), (1 << m) - 1), []
    for _ in range(m):
        rest = left & ~(1 << candidates)
        value = np.where(rest != left, ahead[each, candidates, rest] + best[each, rest], -1)
        first = value.argmax(axis=1)
        order.append(first + 1)
        left = left ^ (1 << first)[:, None]
    return np.stack(order, axis=1), best[:, -1]


def kemeny_consensus(summary: DataFrame) -> DataFrame:
    """The order with the highest pairwise agreement, per election.

    Ties go to the lexicographically smallest order.  Elections of more than
    ``MAX_EXACT`` candidates keep their row, with null results.
    """
    ship_package(summary.sparkSession)

    def search(batches):
        for batch in batches:
            orders = pd.Series([None] * len(batch), index=batch.index, dtype=object)
            scores = pd.Series(pd.NA, index=batch.index, dtype="Int64")
            for m, same in batch[batch["candidates"] <= MAX_EXACT].groupby("candidates"):
                step = max(1, SEARCH_CELLS // (m << m))
                for start in range(0, len(same), step):
                    part = same.iloc[start:start + step]
                    found, score = best_orders(np.stack(part["weights"]).reshape(-1, m, m))
                    orders[part.index] = pd.Series(list(found), index=part.index)
                    scores[part.index] = score
            yield batch.drop(columns="weights").assign(consensus=orders, score=scores)

    found = summary.select("election_id", "candidates", "total_voters", "weights").mapInPandas(
        search, "election_id long, candidates int, total_voters long, "
                "consensus array<int>, score long")
    return found.select("election_id", "candidates", "consensus",
                        F.get("consensus", F.lit(0)).alias("winner"), "score",
                        (F.col("score") / F.col("total_voters")).alias("score_share"))


def mean_rank_features(summary: DataFrame) -> DataFrame:
    return summary.select(
        "election_id", "candidates",
        F.transform("rank_sums", lambda s: s / F.col("total_voters")).alias("mean_ranks"))


def borda_points(summary: DataFrame) -> DataFrame:
    """Per election, points per candidate (m + 1 - position, times voters) and the
    Borda order (points descending, ties to the smaller candidate)."""
    m = F.col("candidates")
    points = F.transform("rank_sums", lambda s: F.col("total_voters") * (m + 1) - s)
    order = F.transform(
        F.array_sort(F.transform(points, lambda p, i: F.struct((-p).alias("neg"),
                                                                (i + 1).alias("c")))),
        lambda x: x["c"])
    return summary.select("election_id", "candidates", points.alias("points"),
                          order.cast("array<int>").alias("borda_order"))


def borda_count(summary: DataFrame) -> DataFrame:
    """One row per election and candidate: points and standing 1..m."""
    b = borda_points(summary)
    return (b.select("election_id", F.posexplode("points").alias("i", "points"),
                     F.col("borda_order"))
            .select("election_id", (F.col("i") + 1).cast("int").alias("candidate"),
                    F.col("points").cast("long").alias("points"),
                    F.array_position("borda_order", F.col("i") + 1).cast("int").alias("standing")))


def borda_kemeny_agreement(summary: DataFrame) -> DataFrame:
    k = kemeny_consensus(summary).select("election_id", "consensus")
    b = borda_points(summary).select("election_id", "borda_order")
    return (b.join(k, "election_id")
            .select("election_id", "borda_order", "consensus",
                    position_accuracy("consensus", "borda_order").alias("order_accuracy"),
                    (F.element_at("borda_order", 1) == F.element_at("consensus", 1))
                    .alias("winner_match")))


def winners(summary: DataFrame, consensus: DataFrame) -> DataFrame:
    """(election_id, truth = Kemeny winner, predicted = Borda winner).

    ``consensus`` is best a written table, so that the search runs once.
    """
    k = consensus.select("election_id", F.col("winner").alias("truth"))
    b = borda_points(summary).select("election_id",
                                     F.element_at("borda_order", 1).alias("predicted"))
    return k.join(b, "election_id")


def winner_distribution(summary: DataFrame) -> DataFrame:
    return (kemeny_consensus(summary).groupBy("candidates", "winner")
            .agg(F.count("*").alias("elections")))


def label_training_set(summary: DataFrame) -> DataFrame:
    """Features (mean ranks) with the Kemeny winner and order as labels."""
    feats = mean_rank_features(summary).select("election_id", "mean_ranks")
    k = kemeny_consensus(summary).select("election_id", F.col("winner").alias("target"),
                                         F.col("consensus").alias("orders"))
    return feats.join(k, "election_id")


def build_election_training_set(ballots: DataFrame, candidates: int = 7) -> DataFrame:
    """One row per election of ``candidates`` candidates with a valid ballot."""
    summary = election_summary(ballots.where(F.col("candidates") == candidates))
    return label_training_set(summary).select(
        "election_id", F.col("mean_ranks").cast("array<double>"),
        F.col("target").cast("int"), F.col("orders").cast("array<int>"))


# ------------------------------------------------------------ sheet workflow

def sheet_elections_summary(elections: DataFrame) -> DataFrame:
    """Election summaries of chunked sheet ballots (``election_no`` groups)."""
    as_ballots = elections.select(
        F.col("election_no").alias("election_id"),
        F.size("ranking").cast("int").alias("candidates"), "voters", "ranking")
    return election_summary(as_ballots, valid=True)


def build_sheet_training_set(sheet: DataFrame, seed: int = 0, size: int = 5) -> DataFrame:
    """Sheet -> completed, reduced, merged, shuffled, inverted ballots -> five-ballot
    elections -> Kemeny labels and mean-rank features."""
    merged = merge_identical_ballots(reduce_to_seven(complete_ballot_sheet(sheet)))
    elections = chunk_into_elections(invert_ballots(merged), size=size, seed=seed)
    summary = sheet_elections_summary(elections)
    return label_training_set(summary).withColumnRenamed("election_id", "election_no")
