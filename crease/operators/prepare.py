"""Preparing match and delivery records.

* ``with_match_date`` adds the parsed ``match_date`` and the ``season`` label.
* ``with_season_label`` does so for a report, or takes both from a prepared table.
* ``latest_match_records`` keeps the newest version of every match.
* ``latest_deliveries`` keeps the newest version of every delivery.
* ``match_seasons`` maps each match_id to the season of its newest record,
  the lookup that attaches seasons to deliveries.
* ``with_season`` attaches that season to any table keyed by match_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import parse_match_date, season_label
from crease.functions.teams import canonical_team
from crease.operators.common import latest_by

TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")
DELIVERY_KEY = ["match_id", "innings", "over_no", "ball_no"]


def with_match_date(matches: DataFrame, date_col: str = "date") -> DataFrame:
    """All columns unchanged, plus ``match_date`` (DATE) and ``season``."""
    return (matches.withColumn("match_date", parse_match_date(date_col))
                   .withColumn("season", season_label("match_date")))


def with_season_label(matches: DataFrame, *columns: str) -> DataFrame:
    """``columns`` with ``match_date`` and ``season``.

    A prepared table has both already, so a filter on one season reads that season's
    folder only; for other tables they are read from ``date``, which ``columns`` must hold.
    """
    if {"match_date", "season"} <= set(matches.columns):
        return matches.select(*columns, "match_date", "season")
    return with_match_date(matches.select(*columns))


def canonical_team_names(matches: DataFrame, columns=TEAM_COLUMNS) -> DataFrame:
    """Replace former franchise names by current ones in ``columns``."""
    return matches.withColumns({c: canonical_team(c) for c in columns if c in matches.columns})


def latest_match_records(matches: DataFrame) -> DataFrame:
    """One row per match_id: the record with the greatest updated_at."""
    return latest_by(matches, ["match_id"], "updated_at")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery position: the version with the greatest recorded_at."""
    return latest_by(deliveries, DELIVERY_KEY, "recorded_at")


def match_seasons(matches: DataFrame) -> DataFrame:
    """(match_id, season) from the newest record of each match."""
    newest = (matches.select("match_id", "date", "updated_at")
                     .groupBy("match_id")
                     .agg(F.max_by("date", "updated_at").alias("date")))
    return newest.select("match_id", season_label(parse_match_date("date")).alias("season"))


def with_season(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach the season of each row's match; rows of unknown matches drop out.

    The join is left to the planner: the season lookup has one row per match,
    so adaptive execution broadcasts it while it is small and shuffles both
    sides by match_id once it is not.
    """
    return df.join(match_seasons(matches), "match_id", "inner")


def derive_season(matches: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``match_date`` and ``season``, trusting a ``Season`` column when the table has one.

    A lower-case ``season`` column that is already present is kept as
    ``season_raw`` (Spark resolves column names without regard to case).
    """
    cols = matches.columns
    if "Season" in cols:
        renamed = matches.toDF(*["season" if c == "Season" else c for c in cols])
        return renamed.withColumn("match_date", parse_match_date(date_col))
    if "season" in cols:
        matches = matches.toDF(*["season_raw" if c == "season" else c for c in cols])
    return with_match_date(matches, date_col)
