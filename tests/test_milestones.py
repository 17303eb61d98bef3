"""Balls to a milestone with many identical copies, against a ball-by-ball replay.

The deliveries are made up for the test: a run of copies that crosses the
target part-way, a no-ball, a dirty row of -1 runs and later corrections.
"""

from __future__ import annotations

import datetime as dt

from crease.operators.leaderboards import batting_innings

T0 = dt.datetime(2020, 1, 1)
COLUMNS = ("match_id long, innings int, over_no int, ball_no int, batsman string, runs_off_bat int, "
           "wide_runs int, noball_runs int, recorded_at timestamp")


def rows():
    out = []
    out += [(1, 1, 0, 1, "A", 4, 0, 0, T0)] * 30                      # 30 copies of a four
    out += [(1, 1, 0, 2, "A", 6, 0, 1, T0)]                           # six off a no-ball
    out += [(1, 1, 1, 1, "A", -1, 0, 0, T0)] * 3                      # dirty rows
    out += [(1, 1, 1, 2, "A", 2, 0, 0, T0), (1, 1, 1, 2, "A", 3, 0, 0, T0 + dt.timedelta(1))]
    out += [(1, 1, 2, 1, "B", 1, 0, 0, T0)] * 7
    return out


def replay(data, target):
    found = {}
    for key in {(r[0], r[1], r[4]) for r in data}:
        balls = runs = 0
        for r in sorted((r for r in data if (r[0], r[1], r[4]) == key), key=lambda r: (r[2], r[3], r[8])):
            runs += r[5]
            balls += 1 if (r[6] == 0 and r[7] == 0) else 0
            if runs >= target:
                found[key] = balls
                break
    return found


def test_milestones_match_replay(spark):
    data = rows()
    df = spark.createDataFrame(data, COLUMNS).repartition(4)
    got = {(r.match_id, r.innings, r.player): (r.balls_50, r.balls_100, r.runs)
           for r in batting_innings(df, (50, 100)).collect()}
    for t, idx in ((50, 0), (100, 1)):
        expected = replay(data, t)
        for key, value in got.items():
            assert value[idx] == expected.get(key), (t, key)
    assert got[(1, 1, "A")][2] == 30 * 4 + 6 - 3 + 2 + 3
    assert got[(1, 1, "A")][:2] == (13, 25)
