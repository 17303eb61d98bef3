"""The match-day reading rule on made-up date texts, odd ones included."""

from __future__ import annotations

import datetime as dt

from crease.functions.dates import parse_match_date, season_label

CASES = {
    "2017-04-05": dt.date(2017, 4, 5),
    "2017-4-5": dt.date(2017, 4, 5),
    "05/04/2017": dt.date(2017, 4, 5),
    "04/25/2017": dt.date(2017, 4, 25),
    " 5-4-2017 ": dt.date(2017, 4, 5),
    "5 Apr 2017": dt.date(2017, 4, 5),
    "5 April 2017": dt.date(2017, 4, 5),
    "29/02/2016": dt.date(2016, 2, 29),
    "2017-04-05\t": dt.date(2017, 4, 5),
    "31/02/2017": None,
    "2017-13-01": None,
    "29/02/2017": None,
    "13/13/2017": None,
    "4-25-2017": None,
    "TBD": None,
    "": None,
    "??": None,
    "postponed": None,
    "5 Foo 2017": None,
    "05/04/17": None,
}


def test_date_rule(spark):
    df = spark.createDataFrame([(k,) for k in CASES] + [(None,)], "date string")
    got = {r.date: (r.d, r.s) for r in df.select(
        "date", parse_match_date("date").alias("d"),
        season_label(parse_match_date("date")).alias("s")).collect()}
    for text, expected in CASES.items():
        assert got[text][0] == expected, text
        assert got[text][1] == ("IPL-UnknownDate" if expected is None else f"IPL-{expected.year}")
    assert got[None] == (None, "IPL-UnknownDate")
