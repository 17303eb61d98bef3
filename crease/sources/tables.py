"""The league's tables as stored in a data folder, one Parquet dataset each.

``read_table(spark, folder, name)`` reads ``<folder>/<name>.parquet``; only
the columns a plan uses are read, and filters reach the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scoring import UNRECORDED_KIND

log = logging.getLogger("crease")

MATCH_COLUMNS = [
    "match_id", "date", "city", "venue", "team1", "team2", "toss_winner", "toss_decision",
    "result", "winner", "win_by_runs", "win_by_wickets", "player_of_match", "umpire1",
    "umpire2", "updated_at",
]

DELIVERY_COLUMNS = [
    "match_id", "innings", "over_no", "ball_no", "batting_team", "bowling_team", "batsman",
    "non_striker", "bowler", "runs_off_bat", "wide_runs", "noball_runs", "bye_runs",
    "legbye_runs", "total_runs", "player_dismissed", "dismissal_kind", "bowled_at",
    "recorded_at", "commentary",
]

# Types of the columns that are not text.
DELIVERY_TYPES = {"match_id": "bigint", "bowled_at": "timestamp", "recorded_at": "timestamp"} | dict.fromkeys(
    ["innings", "over_no", "ball_no", "runs_off_bat", "wide_runs", "noball_runs", "bye_runs", "legbye_runs",
     "total_runs"], "int")
MATCH_TYPES = {"match_id": "bigint", "win_by_runs": "int", "win_by_wickets": "int", "updated_at": "timestamp"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def with_missing_columns(table: DataFrame, columns: list[str], types: dict[str, str], name: str) -> DataFrame:
    """``table`` with every one of ``columns`` that it lacks as nulls, and a warning that names them.

    Reports over such a table then give zeros or no rows instead of failing.
    """
    missing = [column for column in columns if column not in table.columns]
    if not missing:
        return table
    log.warning("the table %s lacks %s; figures that need them are empty", name, ", ".join(missing))
    return table.withColumns({column: F.lit(None).cast(types.get(column, "string")) for column in missing})


def match_info(spark: SparkSession, folder: str) -> DataFrame:
    """The match table. Its match day may be called ``Date``."""
    table = read_table(spark, folder, "match_info")
    if "date" not in table.columns and "Date" in table.columns:
        table = table.withColumnsRenamed({"Date": "date"})
    return with_missing_columns(table, MATCH_COLUMNS, MATCH_TYPES, "match_info")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The ball-by-ball feed. If it records no dismissal kinds, every dismissal counts for the bowler."""
    table = read_table(spark, folder, "deliveries")
    no_kinds = "dismissal_kind" not in table.columns
    table = with_missing_columns(table, DELIVERY_COLUMNS, DELIVERY_TYPES, "deliveries")
    if no_kinds:
        table = table.withColumn("dismissal_kind", F.when(F.col("player_dismissed").isNotNull(), UNRECORDED_KIND))
    return table
