"""Season pages under corrections, late records, replays and restarts. All matches are made up for the test."""

import os
from collections import Counter

from crease.streaming.feeds import FeedLocation
from crease.streaming.season_pages import read_pages, run_season_pages

SCHEMA = ("match_id long, updated_at timestamp, date string, team1 string, team2 string, winner string, "
          "toss_winner string, city string")


def record(match, version, date, winner, city="X", teams=("A", "B")):
    return f"{match}, timestamp'2024-01-{version:02d}', {date!r}, {teams[0]!r}, {teams[1]!r}, {winner}, 'B', {city!r}"


ARRIVALS = [
    [record(1, 1, "2010-04-01", "'A'"), record(2, 1, "2010-04-02", "'B'"), record(3, 1, "2011-04-02", "cast(null as string)")],
    [record(1, 3, "2011-04-01", "'B'", "Y"), record(1, 3, "2011-04-01", "'B'", "Y")],  # moves to another season, sent twice
    [record(1, 2, "2012-04-01", "'A'", "Z"), record(4, 1, "?", "'Delhi Daredevils'", teams=("Delhi Daredevils", "Delhi Capitals"))],
    [record(2, 5, "2010-04-02", "cast(null as string)", "X")],
]
FINAL = {("IPL-2010", "played", "A"): 1, ("IPL-2010", "played", "B"): 1, ("IPL-2010", "toss_wins", "B"): 1,
         ("IPL-2010", "matches_hosted", "X"): 1, ("IPL-2011", "played", "A"): 2, ("IPL-2011", "played", "B"): 2,
         ("IPL-2011", "wins", "B"): 1, ("IPL-2011", "toss_wins", "B"): 2, ("IPL-2011", "matches_hosted", "X"): 1,
         ("IPL-2011", "matches_hosted", "Y"): 1, ("IPL-UnknownDate", "played", "Delhi Capitals"): 1,
         ("IPL-UnknownDate", "wins", "Delhi Capitals"): 1, ("IPL-UnknownDate", "toss_wins", "B"): 1,
         ("IPL-UnknownDate", "matches_hosted", "X"): 1}


def counts(pages):
    rows = [((row.season, row.metric, row.name), row.n) for row in pages.collect()]
    assert max(Counter(key for key, _ in rows).values(), default=1) == 1
    return dict(rows)


def arrive(spark, folder, rows):
    selects = " union all ".join(f"select {row}" for row in rows)
    columns = ", ".join(part.split()[0] for part in SCHEMA.split(", "))
    spark.sql(f"select * from ({selects}) as t({columns})").coalesce(1).write.mode("append").parquet(folder)


def test_any_batching_and_a_restart_give_the_same_pages(spark, tmp_path):
    once, feed = str(tmp_path / "once"), FeedLocation(str(tmp_path / "feed"), "*.parquet")
    for rows in ARRIVALS:
        arrive(spark, feed.folder, rows)
        pages = run_season_pages(spark, feed, str(tmp_path / "steps"))
    assert counts(pages) == FINAL
    assert counts(run_season_pages(spark, feed, once)) == FINAL
    # The commit of the last batch is lost: it runs again.
    last = str(len(ARRIVALS) - 1)
    for name in (last, f".{last}.crc"):
        os.remove(tmp_path / "steps" / "_checkpoint" / "commits" / name)
    assert counts(run_season_pages(spark, feed, str(tmp_path / "steps"))) == FINAL


def test_one_season_reads_its_own_folder(spark, tmp_path):
    feed = FeedLocation(str(tmp_path / "feed"), "*.parquet")
    arrive(spark, feed.folder, ARRIVALS[0])
    run_season_pages(spark, feed, str(tmp_path / "out"))
    page = read_pages(spark, str(tmp_path / "out" / "pages"), "IPL-2011")
    assert {key[0] for key in counts(page)} == {"IPL-2011"}
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "(season#" in plan.partition("PartitionFilters: [")[2].partition("]")[0] and "= IPL-2011)" in plan
