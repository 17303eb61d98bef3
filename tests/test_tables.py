"""Tables that lack columns, and CSV output as other tools see it. All rows are made up for the test."""

import csv
import datetime as dt
import glob

from crease.plans import match_reports, player_reports
from crease.plans.tables import CSV_READ_OPTIONS, write_csv


def test_reports_over_tables_without_optional_columns(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "2017-04-05", "A", "B", "A"), (2, "x", "B", "C", None)],
                          "match_id long, Date string, team1 string, team2 string, winner string"
                          ).write.parquet(f"{folder}/match_info.parquet")
    assert match_reports.matches_by_city(spark, folder).count() == 0
    assert match_reports.player_awards(spark, folder).count() == 0
    assert [tuple(row) for row in match_reports.matches_per_season(spark, folder).orderBy("season").collect()] == [
        ("IPL-2017", 1), ("IPL-UnknownDate", 1)]


def test_wickets_of_a_feed_without_dismissal_kinds(spark, tmp_path):
    spark.createDataFrame([(1, "Bo", "Ash", "Cy"), (1, "Bo", "Ash", None), (1, "Di", "Ash", None)],
                          "match_id long, bowler string, batsman string, player_dismissed string"
                          ).write.parquet(f"{tmp_path}/deliveries.parquet")
    rows = player_reports.bowling_stats(spark, str(tmp_path)).collect()
    assert {row.player: row.total_wickets for row in rows} == {"Bo": 1, "Di": 0}


def test_csv_files_quote_what_other_tools_would_change(spark, tmp_path):
    texts = ["plain", " padded", "padded\t", 'a "b", c', "two\nlines", "end\r\n", "", None, "\xa0"]
    rows = [(i, text, dt.date(2024, 1, 2), "x" if i % 2 else "y") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "n int, text string, day date, season string")
    write_csv(table, f"{tmp_path}/out", "season")
    found = {}
    for path in glob.glob(f"{tmp_path}/out/season=*/part=*/*.txt"):
        with open(path, encoding="utf-8", newline="") as file:
            raw = file.read()
        for text in texts:
            assert text is None or text.strip() == text or f'"{text}"' in raw or text not in raw
        header, *records = csv.reader(raw.splitlines(keepends=True))
        assert header == ["n", "text", "day"]
        found |= {int(n): (text, day) for n, text, day in records}
    assert found == {i: (text or "", "2024-01-02") for i, text in enumerate(texts)}
    back = spark.read.options(**CSV_READ_OPTIONS).option("nullValue", "\0").csv(f"{tmp_path}/out")
    assert {int(row.n): row.text for row in back.collect()} == dict(enumerate(texts))
