"""Published per-season leaderboard files.

Files are stored one per statistic and year at ``<stat>/<stat> - <year>.csv``.
Their columns differ by statistic and sometimes by year, so entries are read
into a long table (statistic, year, entry, column name, text): columns line
up by name whatever their order in a given file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.leaderboards import STAT_NAMES
from crease.sources.csv_text import csv_fields, split_lines
from crease.sources.match_files import read_raw_files

PUBLISHED_STATS = list(STAT_NAMES.values())
PUBLISHED_YEARS = list(range(2022, 2007, -1))  # newest first, 2022 down to 2008

_PATH = r"^([^/]+)/\1 - (\d{4})\.csv$"


def leaderboard_path(stat, year) -> F.Column:
    return F.concat(stat, F.lit("/"), stat, F.lit(" - "), year.cast("string"), F.lit(".csv"))


def leaderboard_catalog(files: DataFrame, stats=None, years=None) -> DataFrame:
    """Every (statistic, year) on offer, in menu order, and whether its file exists.

    The menu is generated from two literal arrays on one row (no join of data
    against data); existence is a left join to the distinct file paths.
    """
    stats = PUBLISHED_STATS if stats is None else stats
    years = PUBLISHED_YEARS if years is None else years
    menu = (files.sparkSession.range(1)
            .select(F.posexplode(F.array(*[F.lit(s) for s in stats])).alias("si", "stat"))
            .select("si", "stat", F.posexplode(F.array(*[F.lit(y) for y in years])).alias("yi", "year"))
            .withColumn("position", (F.col("si") * len(years) + F.col("yi") + 1).cast("int"))
            .withColumn("path", leaderboard_path(F.col("stat"), F.col("year"))))
    have = files.select(F.col("file_path").alias("path")).distinct().withColumn("available", F.lit(True))
    return (menu.join(have, "path", "left")
                .select("position", "stat", F.col("year").cast("int").alias("year"),
                        F.coalesce(F.col("available"), F.lit(False)).alias("available"))
                .orderBy("position"))


def read_leaderboard_files(files: DataFrame) -> DataFrame:
    """Long table (stat, year, row_no, column, value) of all well-named leaderboard files."""
    named = (files.withColumn("stat", F.regexp_extract("file_path", _PATH, 1))
                  .withColumn("year", F.regexp_extract("file_path", _PATH, 2))
                  .where(F.col("stat") != ""))
    lines = split_lines(F.decode(F.col("content"), "UTF-8"))
    parsed = named.select(
        "stat", F.col("year").cast("int").alias("year"),
        csv_fields(F.element_at(lines, 1)).alias("header"),
        F.filter(lines, lambda line, i: (i > 0) & (F.length(line) > 0)).alias("entries"))
    entries = parsed.select("stat", "year", "header",
                            F.posexplode("entries").alias("entry_pos", "line"))
    cells = entries.select(
        "stat", "year", (F.col("entry_pos") + 1).cast("int").alias("row_no"), "header",
        F.posexplode(csv_fields(F.col("line"))).alias("field_pos", "value"))
    return (cells.select("stat", "year", "row_no",
                         F.get(F.col("header"), F.col("field_pos")).alias("column"), "value")
                 .where(F.col("column").isNotNull()))


def read_published_leaderboards(spark, root: str) -> DataFrame:
    """Every leaderboard CSV under ``root`` (``<stat>/<stat> - <year>.csv``) as the long table."""
    return read_leaderboard_files(read_raw_files(spark, root).select("file_path", "content"))


def read_published_leaderboard(spark, root: str, stat: str, year: int) -> DataFrame:
    """One leaderboard under ``root`` as the long table, reading its file alone; no rows if the year has none."""
    file = read_raw_files(spark, f"{root.rstrip('/')}/{stat}", pattern=f"{stat} - {year}.csv", recursive=False)
    return read_leaderboard_files(file.select(
        F.concat(F.lit(f"{stat}/"), "file_path").alias("file_path"), "content"))
