"""Row filters of the dashboard's views, as predicates on match and delivery rows.

They are plain ``where`` conditions on input columns, so Spark pushes them to
the Parquet scan (and below any later ``explode``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scoring import bowler_wicket, charged_ball, legal_ball
from crease.functions.teams import canonical_team


def filter_season(m: DataFrame, season: str, season_col: str = "season") -> DataFrame:
    """Matches of one season label."""
    return m.where(F.col(season_col) == season)


def filter_team(m: DataFrame, team: str) -> DataFrame:
    """Matches with the team on either side, by the name as recorded (no renaming)."""
    return m.where(F.lit(team).isin(F.col("team1"), F.col("team2")))


def filter_pair(m: DataFrame, a: str, b: str) -> DataFrame:
    """Matches between two franchises in either order, comparing canonical names."""
    ca, cb = canonical_team(F.lit(a)), canonical_team(F.lit(b))
    t1, t2 = canonical_team("team1"), canonical_team("team2")
    return m.where(((t1 == ca) & (t2 == cb)) | ((t1 == cb) & (t2 == ca)))


def filter_player(d: DataFrame, player: str, role: str = "batsman") -> DataFrame:
    """Deliveries where the player is the striker (``role='batsman'``) or the bowler."""
    if role not in ("batsman", "bowler"):
        raise ValueError("role must be 'batsman' or 'bowler'")
    return d.where(F.col(role) == player)


def legal_balls(d: DataFrame) -> DataFrame:
    return d.where(legal_ball())


def bowler_wickets(d: DataFrame) -> DataFrame:
    return d.where(bowler_wicket())


def bowler_charged_balls(d: DataFrame) -> DataFrame:
    return d.where(charged_ball())
