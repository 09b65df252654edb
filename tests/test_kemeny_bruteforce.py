"""Kemeny-Young consensus checked against a brute-force search in plain Python.

Pair weights come from the reference SQL in DuckDB; every permutation of every
election is scored here and the best (ties: lexicographically smallest) kept.
"""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from itertools import permutations

import pytest

from quartet.jobs import voting
from quartet.plans import voting as V
from quartet.plans.sql import all_sql

from helpers import duck


def _brute_force(pairs):
    weights = defaultdict(dict)
    sizes, totals = {}, defaultdict(int)
    for e, a, b, w in pairs:
        weights[e][(a, b)] = w
        sizes[e] = max(sizes.get(e, 0), a, b)
    out = {}
    for e, m in sizes.items():
        w = weights[e]
        total = w.get((1, 2), 0) + w.get((2, 1), 0)
        best, best_score = None, -1
        for order in permutations(range(1, m + 1)):
            score = sum(w[(order[i], order[j])] for i in range(m) for j in range(i + 1, m))
            if score > best_score:
                best, best_score = order, score
        out[e] = (m, list(best), best[0], best_score, best_score / total)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consensus_is_best_permutation(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    pairs = duck(base).execute(
        f"SELECT election_id, a, b, weight FROM ({all_sql()['pairwise_preferences']})").fetchall()
    expected = _brute_force(pairs)
    got = {r.election_id: (r.candidates, list(r.consensus), r.winner, r.score, r.score_share)
           for r in voting.kemeny_consensus(spark, base).collect()}
    assert set(got) == set(expected)
    for e, (m, order, winner, score, share) in expected.items():
        gm, gorder, gwinner, gscore, gshare = got[e]
        assert (gm, gorder, gwinner, gscore) == (m, order, winner, score), e
        assert gshare == pytest.approx(share)


def test_order_scores_cover_all_permutations(spark, data_root):
    base = f"{data_root}/sf0.001"
    scores = voting.kemeny_order_scores(spark, base)
    counts = {r.election_id: r.n for r in scores.groupBy("election_id").count()
              .withColumnRenamed("count", "n").collect()}
    sizes = {r.election_id: r.candidates for r in voting.mean_rank_features(spark, base).collect()}
    factorial = {3: 6, 4: 24, 5: 120, 6: 720, 7: 5040, 8: 40320}
    assert counts == {e: factorial[m] for e, m in sizes.items()}


def test_all_orders_of_elections_of_any_size(spark):
    rng = random.Random(4)
    elections = {1: 1, 2: 2, 3: 4, 4: 7, 5: 8, 6: 9}
    ballots = [(100 * e + i, e, m, rng.randint(1, 9), rng.sample(range(1, m + 1), m))
               for e, m in elections.items() for i in range(5)]
    schema = "ballot_id long, election_id long, candidates int, voters long, ranking array<int>"
    summary = V.election_summary(spark.createDataFrame(ballots, schema))
    found = defaultdict(dict)
    for batch in V.kemeny_order_scores(summary).toArrow().to_batches():
        for e, order, score in zip(*(batch.column(c).to_pylist()
                                     for c in ("election_id", "ordering", "score"))):
            found[e][tuple(order)] = score
    for e, m in elections.items():
        weight = [[sum(b[3] for b in ballots if b[1] == e and b[4].index(x) < b[4].index(y))
                   for y in range(1, m + 1)] for x in range(1, m + 1)]
        assert found[e] == {order: sum(weight[x - 1][y - 1] for x, y in itertools.combinations(order, 2))
                            for order in permutations(range(1, m + 1))}
    too_many = spark.createDataFrame([(1, 1, 21, 1, list(range(1, 22)))], schema)
    with pytest.raises(Exception, match="too many orders"):
        V.kemeny_order_scores(V.election_summary(too_many)).count()


def test_large_election_beside_small_ones(spark):
    rng = random.Random(3)
    elections = {1: 9, 2: 3, 3: 8, 4: 21}
    ballots = [(100 * e + i, e, m, rng.randint(1, 9), rng.sample(range(1, m + 1), m))
               for e, m in elections.items() for i in range(12)]
    summary = V.election_summary(spark.createDataFrame(
        ballots, "ballot_id long, election_id long, candidates int, voters long, ranking array<int>"))
    ranks = {r["election_id"]: r["rank_sums"] for r in summary.collect()}
    found = {r["election_id"]: r for r in V.kemeny_consensus(summary).collect()}
    assert set(found) == set(ranks) == set(elections)
    assert found[4]["consensus"] is None and found[4]["score"] is None
    for e, m in elections.items():
        own = [(b[3], b[4]) for b in ballots if b[1] == e]
        assert ranks[e] == [sum(v * (r.index(c) + 1) for v, r in own) for c in range(1, m + 1)]
    own = [(b[3], b[4]) for b in ballots if b[1] == 1]
    weight = [[sum(v for v, r in own if a != b and r.index(a) < r.index(b)) for b in range(1, 10)]
              for a in range(1, 10)]
    best = max(sum(weight[a][b] for a, b in itertools.combinations(order, 2))
               for order in itertools.permutations(range(9)))
    order = [c - 1 for c in found[1]["consensus"]]
    assert found[1]["score"] == best == sum(weight[a][b] for a, b in itertools.combinations(order, 2))
    assert V.kemeny_consensus(summary).where("winner = 1").count() == sum(
        r["winner"] == 1 for r in found.values())


def test_runtime_report_solves_every_election(spark, sf_small):
    report = {r["candidates"]: r for r in voting.kemeny_runtime_per_election(spark, sf_small).collect()}
    found = defaultdict(lambda: [0, 0])
    for name in ("election_ballots", "wide_ballots"):
        ballots = spark.read.parquet(f"{sf_small}/{name}.parquet")
        for r in V.kemeny_consensus(V.election_summary(ballots)).collect():
            found[r["candidates"]][0] += 1
            found[r["candidates"]][1] += r["score"]
    assert {m: [r["elections"], r["total_score"]] for m, r in report.items()} == found
    assert {8, 9, 10} <= set(report) and all(r["seconds"] > 0 for r in report.values())
