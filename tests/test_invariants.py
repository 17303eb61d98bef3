"""Relations that must hold between results, and independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import matches as mo
from crease.operators import players as po
from crease.operators import teams as to
from crease.sources.tables import deliveries, match_info


def test_seasons_sum_to_all_rows(spark, sf001):
    m = match_info(spark, sf001)
    total = mo.total_matches(m).first().total_matches
    assert mo.matches_per_season(m).agg(F.sum("matches")).first()[0] == total


def test_wins_sum_to_decided_rows(spark, sf001):
    m = match_info(spark, sf001)
    decided = m.where(F.col("winner").isNotNull()).count()
    assert mo.wins_by_team(m).agg(F.sum("wins")).first()[0] == decided


def test_head_to_head_totals(spark, sf001):
    m = match_info(spark, sf001)
    both_sides = m.where(F.col("team1").isNotNull() & F.col("team2").isNotNull()).count()
    assert to.head_to_head(m).agg(F.sum("total_matches")).first()[0] == both_sides


def test_results_do_not_depend_on_partitioning(spark, sf001):
    d = deliveries(spark, sf001)
    shuffled = d.repartition(7, "bowler")
    a = sorted(map(tuple, po.player_stats(d).collect()))
    b = sorted(map(tuple, po.player_stats(shuffled).collect()))
    assert a == b
    m = match_info(spark, sf001)
    assert sorted(map(tuple, mo.season_list(m).collect())) == \
        sorted(map(tuple, mo.season_list(m.repartition(5)).collect()))


def test_batting_runs_match_innings_scorecards(spark, sf001):
    d = deliveries(spark, sf001)
    a = po.batting_stats(d).agg(F.sum("total_runs")).first()[0]
    b = po.innings_scorecards(d).agg(F.sum("runs")).first()[0]
    assert a == b
