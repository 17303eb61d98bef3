"""Player figures on a ten-ball feed whose answers are worked out by hand.

The balls are made up for the test: a wide, a six off a no-ball, leg-byes, a
no-ball with byes, a run-out of a non-striker, a null wide_runs, a stumping
off a wide and a bowler with no legal ball.
"""

from __future__ import annotations

import pytest

from crease.operators import players as po

COLUMNS = ("match_id long, innings int, over_no int, ball_no int, batsman string, bowler string, "
           "runs_off_bat int, wide_runs int, noball_runs int, bye_runs int, legbye_runs int, "
           "total_runs int, player_dismissed string, dismissal_kind string, batting_team string")

ROWS = [
    (1, 1, 0, 1, "Asha", "Bo", 4, 0, 0, 0, 0, 4, None, None, "A"),
    (1, 1, 0, 2, "Asha", "Bo", 0, 1, 0, 0, 0, 1, None, None, "A"),
    (1, 1, 0, 3, "Asha", "Bo", 6, 0, 1, 0, 0, 7, None, None, "A"),
    (1, 1, 0, 4, "Asha", "Bo", 0, 0, 0, 0, 2, 2, None, None, "A"),
    (1, 1, 0, 5, "Asha", "Bo", 0, 0, 1, 4, 0, 5, None, None, "A"),
    (1, 1, 0, 6, "Asha", "Bo", 1, 0, 0, 0, 0, 1, "Cy", "run out", "A"),
    (1, 1, 0, 7, "Dev", "Bo", 0, 0, 0, 0, 0, 0, "Dev", "bowled", "A"),
    (2, 1, 0, 1, "Asha", "Bo", 2, None, 0, 0, 0, 2, None, None, "A"),
    (2, 1, 0, 2, "Asha", "Bo", 0, 1, 0, 0, 0, 1, "Asha", "stumped", "A"),
    (2, 2, 0, 1, "Bo", "Eli", 4, 0, 1, 0, 0, 5, None, None, "B"),
]

EXPECTED = {
    "Asha": (13, 3, 433.33, 1, 1, 2, 0, 0, 0.0),
    "Bo": (4, 0, 0.0, 1, 0, 1, 2, 16, 24.0),
    "Dev": (0, 1, 0.0, 0, 0, 1, 0, 0, 0.0),
    "Eli": (0, 0, 0.0, 0, 0, 0, 0, 5, 0.0),
}


@pytest.fixture(scope="module")
def d(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_player_stats(d):
    got = {r.player: tuple(r)[1:] for r in po.player_stats(d).collect()}
    assert got == EXPECTED


def test_wickets_without_kind_credit_run_outs(d):
    got = {r.player: r.total_wickets for r in po.bowler_dismissals_without_kind(d).collect()}
    assert got["Bo"] == 3


def test_player_list_and_search(d):
    assert [r.player for r in po.player_list(d).collect()] == ["Asha", "Bo", "Dev", "Eli"]
    assert [r.player for r in po.search_players(d, "A").collect()] == ["Asha"]
    assert [r.player for r in po.search_players(d, "").collect()] == ["Asha", "Bo", "Dev", "Eli"]


def test_scorecard_dismissals(d):
    cards = {(r.match_id, r.innings, r.batter): r for r in po.innings_scorecards(d).collect()}
    assert cards[(1, 1, "Dev")].dismissal_kind == "bowled"
    assert cards[(1, 1, "Asha")].dismissed is False
    assert cards[(2, 1, "Asha")].dismissal_kind == "stumped"
    # Cy was run out as non-striker and never faced a ball: no scorecard row.
    assert (1, 1, "Cy") not in cards


def test_innings_totals(d):
    tot = {(r.match_id, r.innings): r for r in po.innings_totals(d).collect()}
    t = tot[(1, 1)]
    assert (t.runs, t.wickets, t.legal_balls, t.extras, t.overs) == (20, 2, 4, 9, "0.4")


def test_single_player_record_equals_all_players_row(d):
    from crease.operators.players import player_record
    for name, expected in EXPECTED.items():
        assert tuple(player_record(d, name).first())[1:] == expected
    assert tuple(player_record(d, "Cy").first())[1:] == (0, 0, 0.0, 0, 0, 0, 0, 0, 0.0)
