"""Match operators on a small hand-built table whose answers are worked out by hand.

The rows are made up for the test: a padded date, a no result, a month-first
date, two unreadable dates, a former franchise name and a null city.
"""

from __future__ import annotations

import datetime as dt

import pytest

from crease.operators import matches as mo
from crease.operators import prepare
from crease.operators import teams as to

COLUMNS = ("match_id long, date string, city string, team1 string, team2 string, "
           "toss_winner string, toss_decision string, winner string, player_of_match string")

ROWS = [
    (1, "2018-04-07", "Mumbai", "Mumbai Indians", "Kings XI Punjab", "Kings XI Punjab", "field",
     "Mumbai Indians", "Asha"),
    (2, "05/04/2018", "Mohali", "Kings XI Punjab", "Mumbai Indians", "Kings XI Punjab", "bat",
     "Kings XI Punjab", "Bo"),
    (3, " 13-05-2018 ", "Delhi", "Delhi Daredevils", "Mumbai Indians", "Mumbai Indians", "field",
     None, None),
    (4, "04/25/2021", "Mumbai", "Punjab Kings", "Mumbai Indians", "Mumbai Indians", "field",
     "Punjab Kings", "Bo"),
    (5, "2 May 2021", None, "Delhi Capitals", "Punjab Kings", "Delhi Capitals", "bat",
     "Delhi Capitals", "Cy"),
    (6, "TBD", "Delhi", "Mumbai Indians", "Delhi Capitals", "Delhi Capitals", "field",
     "Mumbai Indians", "Asha"),
    (7, "31/02/2021", "Mumbai", "Mumbai Indians", "Punjab Kings", None, None, None, None),
]


@pytest.fixture(scope="module")
def m(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_dates_and_seasons(m):
    got = {r.match_id: (r.match_date, r.season) for r in prepare.with_match_date(m).collect()}
    assert got == {
        1: (dt.date(2018, 4, 7), "IPL-2018"), 2: (dt.date(2018, 4, 5), "IPL-2018"),
        3: (dt.date(2018, 5, 13), "IPL-2018"), 4: (dt.date(2021, 4, 25), "IPL-2021"),
        5: (dt.date(2021, 5, 2), "IPL-2021"), 6: (None, "IPL-UnknownDate"),
        7: (None, "IPL-UnknownDate")}
    assert mo.unparsed_date_count(m).first().unparsed_dates == 2


def test_overview(m):
    row = mo.overall_summary(m).first()
    assert (row.total_matches, row.distinct_winners, row.top_player) == (7, 4, "Asha")


def test_counts(m):
    assert as_dict(mo.matches_per_season(m), "season", "matches") == {
        "IPL-2018": 3, "IPL-2021": 2, "IPL-UnknownDate": 2}
    assert as_dict(mo.wins_by_team(m), "team", "wins") == {
        "Mumbai Indians": 2, "Punjab Kings": 2, "Delhi Capitals": 1}
    assert as_dict(mo.player_awards(m), "player", "awards") == {"Asha": 2, "Bo": 2, "Cy": 1}
    assert as_dict(mo.toss_decision_share(m), "decision", "pct") == {"field": 66.7, "bat": 33.3}
    assert as_dict(mo.toss_wins_by_team(m), "team", "toss_wins") == {
        "Delhi Capitals": 2, "Mumbai Indians": 2, "Punjab Kings": 2}
    assert as_dict(mo.matches_by_city(m), "city", "matches_hosted") == {
        "Mumbai": 3, "Delhi": 2, "Mohali": 1}


def test_season_list_newest_first(m):
    assert [r.season for r in mo.season_list(m).collect()] == [
        "IPL-UnknownDate", "IPL-2021", "IPL-2018"]


def test_team_lists(m):
    assert [r.team for r in to.raw_team_list(m).collect()] == [
        "Delhi Capitals", "Delhi Daredevils", "Kings XI Punjab", "Mumbai Indians", "Punjab Kings"]
    assert [r.team for r in to.team_list(m).collect()] == [
        "Delhi Capitals", "Mumbai Indians", "Punjab Kings"]
    assert [r.position for r in to.team_list(m).collect()] == [1, 2, 3]


def test_team_profile_uses_raw_names(spark, m):
    teams = spark.createDataFrame(
        [(1, "MUMBAI INDIANS", "mi.png"), (2, "Mumbai Indians", "mi_old.png"), (3, "Punjab Kings", "pk.png")],
        "row_order int, team_name string, logo_filename string")
    prof = {(r.team, r.season): r for r in to.team_season_profile(m, teams).collect()}
    mi = prof[("Mumbai Indians", "IPL-2018")]
    assert (mi.played, mi.wins, mi.win_pct, mi.toss_wins, mi.logo_filename) == (3, 1, 33.3, 1, "mi.png")
    # The 2018 rows name the old franchise name, so Punjab Kings has no 2018 row.
    assert ("Punjab Kings", "IPL-2018") not in prof
    assert prof[("Kings XI Punjab", "IPL-2018")].logo_filename is None


def test_head_to_head_is_symmetric(m):
    h2h = {(r.team_a, r.team_b): r for r in to.head_to_head(m).collect()}
    r = h2h[("Mumbai Indians", "Punjab Kings")]
    assert (r.team_a_wins, r.team_b_wins, r.total_matches) == (1, 2, 4)
    opp = {(r.team, r.opponent): r for r in to.wins_by_opponent(m).collect()}
    assert opp[("Mumbai Indians", "Punjab Kings")].wins == opp[("Punjab Kings", "Mumbai Indians")].losses


def test_canonical_names_idempotent(m):
    once = prepare.canonical_team_names(m)
    twice = prepare.canonical_team_names(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_no_rows_gives_na(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert mo.top_player(empty).first().top_player == "N/A"
    assert mo.total_matches(empty).first().total_matches == 0


def test_single_pair_and_team_forms(m):
    r = to.head_to_head_pair(m, "Kings XI Punjab", "Mumbai Indians").first()
    assert (r.team1, r.team2, r.team1_wins, r.team2_wins, r.total_matches) == (
        "Punjab Kings", "Mumbai Indians", 2, 1, 4)
    swapped = to.head_to_head_pair(m, "Mumbai Indians", "Kings XI Punjab").first()
    assert (swapped.team1_wins, swapped.team2_wins) == (1, 2)
    none = to.head_to_head_pair(m, "Mumbai Indians", "Nobody").first()
    assert (none.team1_wins, none.team2_wins, none.total_matches) == (0, 0, 0)
    rec = to.team_record(m, "Mumbai Indians", "IPL-2018").first()
    assert (rec.played, rec.wins, rec.win_pct, rec.toss_wins) == (3, 1, 33.3, 1)
    zero = to.team_record(m, "Punjab Kings", "IPL-2018").first()
    assert (zero.played, zero.wins, zero.win_pct) == (0, 0, 0.0)


def test_filters(m):
    from crease.operators import filters
    assert filters.filter_team(m, "Kings XI Punjab").count() == 2
    assert filters.filter_pair(m, "Punjab Kings", "Mumbai Indians").count() == 4
