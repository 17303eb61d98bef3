"""Streaming feed jobs: several micro-batches, and a stop and restart on one checkpoint.

The feed folder is built from the sf0.001 tables, split into files that arrive
in two waves; the final tables must equal a one-shot computation over all rows.
"""

from __future__ import annotations

import tempfile

import pytest

from crease.sources import match_files as mf
from crease.sources.tables import read_table
from crease.plans.loading import MATCH_FILES_INCREMENTAL_LOAD_SQL
from crease.streaming import feeds, season_pages
from tests.compare import assert_same_rows, rows_of_duck
from tests.conftest import duck_for, scale_dir


@pytest.fixture(scope="module")
def waves(spark):
    """A feed folder with a first wave of delivery files written, and a writer for the second."""
    src = read_table(spark, scale_dir("sf0.001"), "deliveries")
    first, second = src.randomSplit([0.5, 0.5], seed=7)
    folder = tempfile.mkdtemp(prefix="crease-feed-")
    first.repartition(3).write.mode("append").parquet(folder)

    def second_wave():
        second.repartition(2).write.mode("append").parquet(folder)
    return folder, second_wave


def duck_over_feed(folder):
    con = duck_for(tempfile.mkdtemp(prefix="crease-empty-"))
    con.execute(f"CREATE VIEW deliveries AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    return con


def test_restart_resumes_without_loss_or_doubles(spark, waves):
    folder, second_wave = waves
    feed = feeds.FeedLocation(folder, "*.parquet")
    outs = {name: tempfile.mkdtemp(prefix=f"crease-{name}-") for name in
            ["dedupe", "scores", "batting", "windows", "late"]}
    runners = {
        "dedupe": (feeds.run_dedupe_deliveries, feeds.DEDUPE_DELIVERY_FEED_STREAM_SQL,
                   lambda df: df.select(*feeds.DEDUPED_COLUMNS)),
        "scores": (feeds.run_live_innings_scores, feeds.LIVE_INNINGS_SCORES_STREAM_SQL, lambda df: df),
        "batting": (feeds.run_batting_totals, feeds.STREAMING_BATTING_TOTALS_SQL, lambda df: df),
        "windows": (feeds.run_delivery_windows, feeds.DELIVERY_WINDOWS_STREAM_SQL, lambda df: df),
        "late": (feeds.run_late_deliveries, feeds.LATE_DELIVERY_MONITOR_SQL, lambda df: df),
    }
    for name, (run, _, _) in runners.items():
        run(spark, feed, outs[name], max_files=1)
    second_wave()
    con = duck_over_feed(folder)
    for name, (run, sql, shape) in runners.items():
        result = shape(run(spark, feed, outs[name], max_files=1))
        names, rows = rows_of_duck(con, sql)
        assert_same_rows(result, names, rows)
        # Running again with nothing new changes nothing.
        again = shape(run(spark, feed, outs[name], max_files=1))
        assert_same_rows(again, names, rows)


def test_match_files_load_each_file_once(spark):
    files = read_table(spark, scale_dir("sf0.1"), "match_files")
    folder = tempfile.mkdtemp(prefix="crease-files-")
    paths = sorted(r.file_path for r in files.select("file_path").collect())
    half = paths[: len(paths) // 2]
    files.where(files.file_path.isin(half)).write.mode("append").parquet(folder)
    out = tempfile.mkdtemp(prefix="crease-files-out-")
    feed = feeds.FeedLocation(folder, "*.parquet")
    feeds.run_match_files_load(spark, feed, out, max_files=1)
    files.where(~files.file_path.isin(half)).write.mode("append").parquet(folder)
    # The first wave arrives again under new file names: it must not load twice.
    files.where(files.file_path.isin(half)).write.mode("append").parquet(folder)
    got = feeds.run_match_files_load(spark, feed, out, max_files=1)
    expected = mf.load_match_files(files).matches.select(*feeds.INCREMENTAL_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("job,table,statement", [
    (feeds.dedupe_delivery_feed_stream, "deliveries", feeds.DEDUPE_DELIVERY_FEED_STREAM_SQL),
    (feeds.delivery_windows_stream, "deliveries", feeds.DELIVERY_WINDOWS_STREAM_SQL),
    (feeds.late_delivery_monitor, "deliveries", feeds.LATE_DELIVERY_MONITOR_SQL),
    (feeds.live_innings_scores_stream, "deliveries", feeds.LIVE_INNINGS_SCORES_STREAM_SQL),
    (feeds.match_files_incremental_load, "match_files", MATCH_FILES_INCREMENTAL_LOAD_SQL),
    (season_pages.season_pages_stream, "match_info", season_pages.SEASON_PAGES_SQL),
    (feeds.streaming_batting_totals, "deliveries", feeds.STREAMING_BATTING_TOTALS_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_tables_stored_as_folders_are_read(spark, tmp_path, job, table, statement):
    """A large table is a folder of files, not one file."""
    stored = tmp_path / f"{table}.parquet"
    read_table(spark, scale_dir("sf0.001"), table).repartition(3).write.parquet(str(stored))
    con = duck_for(str(tmp_path / "none"))
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{stored}/*.parquet')")
    assert_same_rows(job(spark, str(tmp_path)), *rows_of_duck(con, statement))
