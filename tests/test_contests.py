"""Venue, run-rate, matchup, form and chase reports against their DuckDB statements, ratings against a direct solution."""

import numpy as np
import pytest

from crease.operators.form import PRIOR_BALLS, opponent_adjusted_ratings
from crease.plans import contest_reports as reports
from tests.compare import assert_same_rows, rows_of_duck


@pytest.mark.parametrize("job, sql", [
    (reports.batter_bowler_matchups, reports.BATTER_BOWLER_MATCHUPS_SQL),
    (reports.venue_records, reports.VENUE_RECORDS_SQL),
    (reports.season_net_run_rate, reports.SEASON_NET_RUN_RATE_SQL),
    (reports.batting_form, reports.BATTING_FORM_SQL),
    (reports.chase_progress, reports.CHASE_PROGRESS_SQL)])
def test_report_matches_its_statement(spark, sf001, duck001, job, sql):
    assert_same_rows(job(spark, sf001), *rows_of_duck(duck001, sql))


def balls_of(spark, rows):
    """Legal deliveries of made-up players, one ball each."""
    return spark.createDataFrame([(1, 1, 0, i, batter, bowler, runs, 0, 0, i) for i, (batter, bowler, runs) in enumerate(rows)],
                                 "match_id long, innings int, over_no int, ball_no int, batsman string, bowler string, "
                                 "runs_off_bat int, wide_runs int, noball_runs int, recorded_at int")


def test_adjusted_ratings_solve_the_penalised_least_squares(spark):
    rng = np.random.default_rng(5)
    rows = [(f"p{min(rng.integers(9), rng.integers(9))}", f"p{rng.integers(4, 12)}", int(rng.choice([0, 1, 2, 4, 6]))) for _ in range(900)]
    rows.append(("once", "p4", 6))
    players = sorted({("batter", a) for a, _, _ in rows} | {("bowler", b) for _, b, _ in rows})
    place = {player: i for i, player in enumerate(players)}
    design = np.zeros((len(rows), len(players)))
    for i, (batter, bowler, _) in enumerate(rows):
        design[i, place["batter", batter]] = design[i, place["bowler", bowler]] = 1
    runs = np.array([row[2] for row in rows], float)
    effects = np.linalg.solve(design.T @ design + PRIOR_BALLS * np.eye(len(players)), design.T @ (runs - runs.mean()))
    got = {(r.role, r.player): r for r in opponent_adjusted_ratings(balls_of(spark, rows)).collect()}
    assert sorted(got) == players
    for player, effect in zip(players, effects):
        assert got[player].adjusted_runs_per_ball == pytest.approx(runs.mean() + effect, abs=1e-6)
        assert got[player].balls == design[:, place[player]].sum()


def test_adjusted_ratings_of_no_deliveries(spark):
    assert opponent_adjusted_ratings(balls_of(spark, [("a", "b", 1)]).where("false")).count() == 0
