"""Invariants that hold whatever the data: inversion, pair weights, Borda and
mean ranks, negative-hour totals across marts, the stratified split and the
stability of results under a different shuffle partition count."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quartet.functions.expressions import invert_ranking
from quartet.jobs import energy, learning, voting


def test_inverting_twice_restores_permutations(spark):
    rows = [([3, 1, 2],), ([1, 2, 3, 4],), ([5, 4, 3, 2, 1],), ([2, 1],)]
    df = spark.createDataFrame(rows, "ranking array<int>")
    twice = df.select("ranking", invert_ranking(invert_ranking("ranking")).alias("back"))
    for r in twice.collect():
        assert r.back == r.ranking


def test_inversion_marks_absent_candidates_null(spark):
    df = spark.createDataFrame([([2, 4],)], "ranking array<int>")
    (r,) = df.select(invert_ranking("ranking", 4).alias("ranks")).collect()
    assert r.ranks == [None, 1, None, 2]


def test_pair_weights_sum_to_total(spark, odd_dir):
    pairs = voting.pairwise_preferences(spark, odd_dir).collect()
    w = {(r.election_id, r.a, r.b): r.weight for r in pairs}
    totals = {}
    for r in voting.election_vote_share(spark, odd_dir).collect():
        totals[r.election_id] = totals.get(r.election_id, 0) + r.voters
    for (e, a, b), x in w.items():
        assert x + w[(e, b, a)] == totals[e]


def test_borda_standing_follows_mean_rank(spark, odd_dir):
    ranks = {r.election_id: r.mean_ranks for r in voting.mean_rank_features(spark, odd_dir).collect()}
    standing = defaultdict(dict)
    for r in voting.borda_count(spark, odd_dir).collect():
        standing[r.election_id][r.standing] = r.candidate
    for e, mr in ranks.items():
        by_mean = sorted(range(1, len(mr) + 1), key=lambda c: (round(mr[c - 1], 9), c))
        assert [standing[e][s] for s in range(1, len(mr) + 1)] == by_mean


def test_negative_hours_agree_across_marts(spark, sf_small):
    total = {r.region: r.negative_hours for r in energy.total_negative_hours(spark, sf_small).collect()}
    daily = Counter()
    for r in energy.daily_energy_mix(spark, sf_small).collect():
        daily[r.region] += r.negative_price_hours
    hourly = Counter()
    for r in energy.price_by_hour_of_day(spark, sf_small).collect():
        hourly[r.region] += r.negative_price_hour_count
    events = Counter(r.region for r in energy.negative_price_events(spark, sf_small).collect())
    for region, n in total.items():
        assert n == daily[region] == hourly[region] == events[region]


def test_stratified_split_keeps_class_shares(spark, sf_mid):
    split = learning.stratified_split(spark, sf_mid).collect()
    per_class = defaultdict(lambda: [0, 0])
    for r in split:
        per_class[r.target][0] += 1
        per_class[r.target][1] += r.split == "test"
    for k, t in per_class.values():
        assert abs(t - 0.2 * k) < 1
    n, t = len(split), sum(v[1] for v in per_class.values())
    assert abs(t - 0.2 * n) <= len(per_class)
    again = {r.election_id: r.split for r in learning.stratified_split(spark, sf_mid).collect()}
    assert again == {r.election_id: r.split for r in split}


@pytest.mark.parametrize("job", [voting.kemeny_consensus, voting.borda_count])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, job):
    before = sorted(map(tuple, job(spark, odd_dir).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(map(tuple, job(spark, odd_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after


def test_ballot_sheet_rejects_and_completions_partition_the_rows(spark, odd_dir):
    sheet = spark.read.parquet(f"{odd_dir}/ballot_sheet.parquet")
    kept = voting.complete_ballot_sheet(spark, odd_dir)
    rejected = voting.ballot_sheet_rejects(spark, odd_dir)
    assert kept.join(rejected, "sheet_row").count() == 0
    fillable = sheet.count() - rejected.count()
    assert kept.count() <= fillable
    assert kept.where(F.exists("ranking", lambda x: x.isNull())).count() == 0
