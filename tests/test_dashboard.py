"""Dashboard figures on small tables made up for the test."""

import datetime as dt

from crease.operators.completeness import published_total_differences
from crease.operators.dashboard import match_changes
from crease.operators.players import name_register
from crease.plans.dashboard_reports import match_file_reports


def test_files_report_what_they_hold_and_lack(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    files = [("a.csv", b"match_id,date,Season,winner\n1,2017-04-05,S9,Delhi Daredevils\n1,2017-04-05,,Delhi Daredevils\n2,short\n", at),
             ("b.csv", b"match_id,winner\n1,X\n", at), ("c.csv", b"Date,winner,toss_winner,toss_decision,player_of_match,city\n", at)]
    spark.createDataFrame(files, "file_path string, content binary, modified_at timestamp").write.parquet(f"{tmp_path}/match_files.parquet")
    got = {tuple(row) for row in match_file_reports(spark, str(tmp_path)).collect()}
    lacking = {("toss_winner", "toss_wins"), ("toss_decision", "toss_decisions"), ("player_of_match", "awards"), ("city", "matches_hosted")}
    assert got == {("a.csv", "seasons", "S9", 1, None), ("a.csv", "wins", "Delhi Capitals", 2, None),
                   ("b.csv", "file", None, None, "date")} | {("a.csv", report, None, None, column) for column, report in lacking}


def test_changes_rebuild_the_newest_version(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "2017-01-01", "A", 5, day(1)), (1, "2017-01-01", "A", 5, day(1)), (1, "2018-01-01", None, 5, day(3)),
            (1, "2017-01-01", "a", 5, day(2)), (1, "2018-01-01", None, 5, day(4)), (2, None, None, None, day(1))]
    table = spark.createDataFrame(rows, "match_id long, date string, winner string, win_by_runs int, updated_at timestamp")
    assert sorted(map(tuple, match_changes(table).collect()), key=repr) == sorted([
        (1, day(2), "winner", "A", "a"), (1, day(3), "winner", "a", None), (1, day(3), "date", "2017-01-01", "2018-01-01"),
        (1, day(3), "season", "IPL-2017", "IPL-2018")], key=repr)


def test_spellings_of_a_name_meet(spark):
    d = spark.createDataFrame([("NÉ Li", "né li ", "B", None), ("né li ", "X", "b", None), ("Ne Li", "X", "\u00a0b", "X")],
                              "batsman string, non_striker string, bowler string, player_dismissed string")
    m = spark.createDataFrame([("NÉ Li",), ("NÉ Li",), (None,)], "player_of_match string")
    got = {r.spelling: (r.player, r.occurrences) for r in name_register(d, m).collect()}
    assert got == {"NÉ Li": ("NÉ Li", 3), "né li ": ("NÉ Li", 2), "Ne Li": ("Ne Li", 1), "X": ("X", 3),
                   "B": ("B", 1), "b": ("B", 1), "\u00a0b": ("B", 1)}


def test_published_totals_are_held_against_deliveries(spark):
    ball = lambda i, batter, runs: (1, 1, 0, i, batter, "bowler", runs, runs, 0, 0, 0, 0, None, None, dt.datetime(2017, 4, 5))
    d = spark.createDataFrame([ball(1, "a", 4), ball(2, "b", 6), ball(3, "c", 1), ball(4, "d", 3)],
                              "match_id long, innings int, over_no int, ball_no int, batsman string, bowler string, runs_off_bat int, "
                              "total_runs int, wide_runs int, noball_runs int, bye_runs int, legbye_runs int, player_dismissed string, "
                              "dismissal_kind string, recorded_at timestamp")
    m = spark.createDataFrame([(1, "2017-04-05", dt.datetime(2017, 4, 6))], "match_id long, date string, updated_at timestamp")
    published = [("a", "4"), ("d", "2"), ("", "9"), ("e", "3*")]
    cells = [("Most Runs", 2017, i, column, value) for i, entry in enumerate(published, 1) for column, value in zip(("Player", "Runs"), entry)]
    entries = spark.createDataFrame(cells, "stat string, year int, row_no int, column string, value string")
    got = {tuple(row)[2:] for row in published_total_differences(entries, d, m).collect()}
    assert got == {(2, "d", 2, 3), (4, "e", None, 0), (None, "b", None, 6)}
