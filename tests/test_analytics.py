"""Ratings, sketches and models checked against brute force and their quality bars."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from crease.operators import ratings
from crease.operators.models import innings_break_features, ten_over_features
from crease.operators.prepare import match_seasons
from crease.plans import analytics
from crease.sources.tables import deliveries, match_info


def brute_force_elo(games):
    r, n = {}, {}
    for g in sorted(games, key=lambda g: (g.match_date, g.match_id)):
        ra, rb = r.get(g.team_a, 1500.0), r.get(g.team_b, 1500.0)
        ea = 1 / (1 + 10 ** ((rb - ra) / 400))
        delta = 20 * ((1.0 if g.winner == g.team_a else 0.0) - ea)
        r[g.team_a], r[g.team_b] = ra + delta, rb - delta
        n[g.team_a] = n.get(g.team_a, 0) + 1
        n[g.team_b] = n.get(g.team_b, 0) + 1
    return {t: (r[t], n[t]) for t in r}


@pytest.mark.parametrize("chunk", [10_000_000, 37])
def test_elo_equals_sequential_replay(spark, sf001, chunk):
    games = ratings.rated_matches(match_info(spark, sf001), require_date=True).collect()
    expected = brute_force_elo(games)
    got = {r.team: (r.rating, r.matches) for r in
           analytics.team_elo_ratings(spark, sf001, matches_per_chunk=chunk).collect()}
    assert set(got) == set(expected)
    for t, (rating, matches) in expected.items():
        assert math.isclose(got[t][0], rating, rel_tol=1e-12) and got[t][1] == matches


def test_strengths_are_the_likelihood_maximiser(spark, sf001):
    got = {r.team: r for r in analytics.team_strength_ratings(spark, sf001).collect()}
    pairs = ratings.result_pairs(match_info(spark, sf001)).collect()
    teams = sorted(got)
    s = np.array([got[t].strength for t in teams])
    idx = {t: i for i, t in enumerate(teams)}
    # Gradient of the log-likelihood in log-strength coordinates vanishes at the maximum.
    grad = np.zeros(len(teams))
    for p in pairs:
        i, j = idx[p.winner], idx[p.loser]
        share = s[i] / (s[i] + s[j])
        grad[i] += p.n * (1 - share)
        grad[j] -= p.n * (1 - share)
    grad += 1 - 2 * s / (s + 1)   # one win and one loss against the virtual team of strength 1
    assert np.max(np.abs(grad)) < 1e-6
    wins = {t: 0 for t in teams}
    for p in pairs:
        wins[p.winner] += p.n
    assert all(got[t].wins == wins[t] for t in teams)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = analytics.approx_distinct_players_per_season(spark, sf001).collect()
    d = deliveries(spark, sf001)
    joined = d.join(match_seasons(match_info(spark, sf001)), "match_id")
    truth = {r.season: (r.p, r.b) for r in joined.select(
        "season", F.explode(F.array("batsman", "bowler")).alias("p"), "batsman").groupBy("season").agg(
        F.count_distinct("p").alias("p"), F.count_distinct("batsman").alias("b")).collect()}
    assert {r.season for r in got} == set(truth)
    for r in got:
        assert abs(r.players - truth[r.season][0]) <= 0.05 * truth[r.season][0]
        assert abs(r.batters - truth[r.season][1]) <= 0.05 * truth[r.season][1]


def test_quantiles_within_one_percent_rank(spark, sf001):
    totals = (deliveries(spark, sf001).groupBy("match_id", "innings")
              .agg(F.sum("total_runs").alias("t"))
              .join(match_seasons(match_info(spark, sf001)), "match_id"))
    by_season = {}
    for r in totals.collect():
        by_season.setdefault(r.season, []).append(r.t)
    got = analytics.approx_innings_total_quantiles(spark, sf001).collect()
    for r in got:
        vals = sorted(by_season[r.season])
        n = len(vals)
        assert r.innings == n
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (r.season, q, est)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_win_probability_beats_base_rate(spark, sf001):
    feats = innings_break_features(deliveries(spark, sf001), match_info(spark, sf001)).collect()
    train = [f.bat_first_won for f in feats if f.match_id % 5 != 0]
    base = sum(train) / len(train)
    held = analytics.win_probability_model(spark, sf001).collect()
    assert held and all(0.0 <= r.p_bat_first_win <= 1.0 for r in held)
    mse = np.mean([(r.p_bat_first_win - r.bat_first_won) ** 2 for r in held])
    mse_base = np.mean([(base - r.bat_first_won) ** 2 for r in held])
    assert mse < mse_base


def test_projection_beats_constant_gap(spark, sf001):
    feats = ten_over_features(deliveries(spark, sf001)).collect()
    gaps = [f.final_total - f.runs_at_10 for f in feats if f.match_id % 5 != 0]
    gap = sum(gaps) / len(gaps)
    held = analytics.innings_score_projection(spark, sf001).collect()
    mae = np.mean([abs(r.projected_total - r.final_total) for r in held])
    mae_base = np.mean([abs(r.runs_at_10 + gap - r.final_total) for r in held])
    assert mae < mae_base


def test_player_of_match_model_ranks_every_player(spark, sf001):
    held = analytics.player_of_match_model(spark, sf001).collect()
    matches = {r.match_id for r in held}
    assert matches and all(m % 5 == 0 for m in matches)
    firsts = [r for r in held if r.predicted_rank == 1]
    assert len(firsts) == len(matches)
    # Held-out accuracy of the top-ranked player beats picking one player at random.
    per_match = {}
    for r in held:
        per_match[r.match_id] = per_match.get(r.match_id, 0) + 1
    hits = sum(1 for r in firsts if r.awarded)
    assert hits / len(firsts) > np.mean([1 / n for n in per_match.values()])


@pytest.mark.parametrize("job", [analytics.player_of_match_model, analytics.win_probability_model],
                         ids=lambda job: job.__name__)
def test_models_score_after_an_observed_query(spark, sf001, job):
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()
    assert job(spark, sf001).collect()
