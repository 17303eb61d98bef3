"""Plan shapes: no Python evaluation in reports, pruned scans, group limits for top-k."""

from __future__ import annotations

import pytest

from crease.operators.completeness import missing_deliveries
from crease.operators.filters import filter_season
from crease.operators.matches import season_report
from crease.plans import leaderboard_reports as lr
from crease.plans import match_reports as mr
from crease.plans import player_reports as pr
from crease.plans import team_reports as tr
from crease.plans.loading import prepare_matches

REPORTS = [mr.season_report, mr.wins_by_team_per_season, mr.overall_summary, mr.season_list,
           tr.team_season_profile, tr.head_to_head, tr.team_win_streaks, tr.raw_team_list,
           pr.player_stats, pr.player_season_stats, pr.innings_scorecards, pr.player_list,
           lr.most_runs, lr.fastest_fifties, lr.most_runs_over]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_run_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("job", [lr.most_runs, lr.best_economy_innings, lr.most_runs_over],
                         ids=["most_runs", "best_economy_innings", "most_runs_over"])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(pr.batting_stats(spark, sf001))
    assert "commentary" not in plan and "bowled_at" not in plan
    plan = plan_text(tr.team_logo_lookup(spark, sf001))
    assert "home_city" not in plan and "venue" not in plan


def test_no_single_partition_window_over_players(spark, sf001):
    plan = plan_text(pr.player_list(spark, sf001))
    # The only unpartitioned window is over the table of range sizes.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(_range" in w for w in windows)


def test_report_of_one_season_reads_only_its_folder(spark, sf001):
    prepared = prepare_matches(spark, sf001)
    one = season_report(filter_season(prepared, "IPL-2017"))
    assert "PartitionFilters: [isnotnull(season" in plan_text(one)
    whole = mr.season_report(spark, sf001).where("season = 'IPL-2017'")
    assert sorted(one.collect()) == sorted(whole.collect()) != []


def test_missing_balls_are_counted_by_over(spark):
    """Groups per position would take many times the memory; high ball numbers count like others."""
    d = spark.createDataFrame([(1, 1, 0, ball) for ball in (1, 2, 2, 63, 64, 65, 130)],
                              "match_id long, innings int, over_no int, ball_no int")
    m = spark.createDataFrame([(1, None, 1)], "match_id long, winner string, updated_at long")
    report = missing_deliveries(d, m)
    keys = [line for line in plan_text(report).splitlines() if "HashAggregate(keys=[" in line]
    assert keys and not any("ball_no#" in line.partition("keys=[")[2].partition("functions=")[0].replace("shiftright(ball_no#", "")
                            for line in keys)
    assert [tuple(row) for row in report.collect()] == [(1, 1, 6, 0, 124, True)]
