"""Per-season leaderboards computed from deliveries and match seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import leaderboards as lo
from crease.sources.tables import deliveries, match_info
from crease.plans.duckdb_sql import CHARGED, LEGAL, MATCH_SEASONS, WICKET, top_k


def _board(fn, spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return fn(deliveries(spark, data_dir), match_info(spark, data_dir), k=k).orderBy("season", "rank")


def most_runs(spark, data_dir):
    return _board(lo.most_runs, spark, data_dir)


def most_wickets(spark, data_dir):
    return _board(lo.most_wickets, spark, data_dir)


def fastest_fifties(spark, data_dir):
    return _board(lo.fastest_fifties, spark, data_dir)


def fastest_centuries(spark, data_dir):
    return _board(lo.fastest_centuries, spark, data_dir)


def best_economy_innings(spark, data_dir):
    return _board(lo.best_economy_innings, spark, data_dir)


def best_strike_rate_innings(spark, data_dir):
    return _board(lo.best_strike_rate_innings, spark, data_dir)


def most_dot_balls_innings(spark, data_dir):
    return _board(lo.most_dot_balls_innings, spark, data_dir)


def most_fours_innings(spark, data_dir):
    return _board(lo.most_fours_innings, spark, data_dir)


def most_sixes_innings(spark, data_dir):
    return _board(lo.most_sixes_innings, spark, data_dir)


def most_runs_conceded_innings(spark, data_dir):
    return _board(lo.most_runs_conceded_innings, spark, data_dir)


def most_runs_over(spark, data_dir):
    return _board(lo.most_runs_over, spark, data_dir)


# Check SQL (DuckDB) stating each board over the raw tables.
_D = f"(SELECT * FROM deliveries JOIN {MATCH_SEASONS} s USING (match_id))"
_GRAIN = "match_id, innings, player"


def _bowling_innings(extra: str = "") -> str:
    legal_n = f"count(*) FILTER (WHERE {LEGAL})"
    runs = f"CAST(coalesce(sum(total_runs) FILTER (WHERE {CHARGED}), 0) AS BIGINT)"
    return f"""(SELECT season, match_id, innings, bowler AS player, {legal_n} AS legal_balls,
    {runs} AS runs_conceded, count(*) FILTER (WHERE {WICKET}) AS wickets,
    count(*) FILTER (WHERE {LEGAL} AND total_runs = 0) AS dot_balls
    FROM {_D} WHERE bowler IS NOT NULL GROUP BY ALL)"""


_BATTING_INNINGS = f"""(SELECT season, match_id, innings, batsman AS player,
    count(*) FILTER (WHERE runs_off_bat = 4) AS fours, count(*) FILTER (WHERE runs_off_bat = 6) AS sixes
    FROM {_D} WHERE batsman IS NOT NULL GROUP BY ALL)"""

MOST_RUNS_SQL = f"""SELECT season, rank, player, runs FROM {top_k(
    f"(SELECT season, batsman AS player, CAST(sum(runs_off_bat) AS BIGINT) AS runs FROM {_D} WHERE batsman IS NOT NULL GROUP BY ALL)",
    "runs DESC, player")}"""

MOST_WICKETS_SQL = f"""SELECT season, rank, player, wickets FROM {top_k(
    f"(SELECT season, bowler AS player, count(*) FILTER (WHERE {WICKET}) AS wickets FROM {_D} WHERE bowler IS NOT NULL GROUP BY ALL)",
    "wickets DESC, player")}"""


def _fastest_sql(target: int) -> str:
    running = f"""(SELECT season, match_id, innings, batsman AS player,
      sum(runs_off_bat) OVER w AS run_runs, sum(CASE WHEN {LEGAL} THEN 1 ELSE 0 END) OVER w AS run_balls
      FROM {_D} WHERE batsman IS NOT NULL
      WINDOW w AS (PARTITION BY match_id, innings, batsman ORDER BY over_no, ball_no, recorded_at
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""
    reached = f"""(SELECT season, match_id, innings, player, CAST(min(run_balls) AS BIGINT) AS balls
      FROM {running} WHERE run_runs >= {target} GROUP BY ALL)"""
    return f"SELECT season, rank, match_id, innings, player, balls FROM {top_k(reached, f'balls, {_GRAIN}')}"


FASTEST_FIFTIES_SQL = _fastest_sql(50)
FASTEST_CENTURIES_SQL = _fastest_sql(100)

BEST_ECONOMY_INNINGS_SQL = f"""SELECT season, rank, match_id, innings, player, legal_balls, runs_conceded, economy
  FROM {top_k(f"(SELECT *, round_even(runs_conceded / (legal_balls / 6), 2) AS economy FROM {_bowling_innings()} WHERE legal_balls >= 12)",
              f"economy, {_GRAIN}")}"""

BEST_STRIKE_RATE_INNINGS_SQL = f"""SELECT season, rank, match_id, innings, player, wickets, legal_balls, strike_rate
  FROM {top_k(f"(SELECT *, round_even(legal_balls / wickets, 2) AS strike_rate FROM {_bowling_innings()} WHERE wickets >= 1)",
              f"strike_rate, {_GRAIN}")}"""

MOST_DOT_BALLS_INNINGS_SQL = f"""SELECT season, rank, match_id, innings, player, dot_balls
  FROM {top_k(_bowling_innings(), f"dot_balls DESC, {_GRAIN}")}"""

MOST_RUNS_CONCEDED_INNINGS_SQL = f"""SELECT season, rank, match_id, innings, player, runs_conceded
  FROM {top_k(_bowling_innings(), f"runs_conceded DESC, {_GRAIN}")}"""

MOST_FOURS_INNINGS_SQL = f"""SELECT season, rank, match_id, innings, player, fours
  FROM {top_k(_BATTING_INNINGS, f"fours DESC, {_GRAIN}")}"""

MOST_SIXES_INNINGS_SQL = f"""SELECT season, rank, match_id, innings, player, sixes
  FROM {top_k(_BATTING_INNINGS, f"sixes DESC, {_GRAIN}")}"""

_OVERS = f"""(SELECT season, match_id, innings, over_no, CAST(sum(total_runs) AS BIGINT) AS runs
    FROM {_D} GROUP BY ALL)"""
_OVER_BOWLER = f"""(SELECT match_id, innings, over_no, bowler FROM (
    SELECT match_id, innings, over_no, bowler, count(*) AS c FROM deliveries WHERE bowler IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_no ORDER BY c DESC, bowler) = 1)"""

MOST_RUNS_OVER_SQL = f"""SELECT season, rank, o.match_id, o.innings, o.over_no, b.bowler, runs
  FROM {top_k(_OVERS, "runs DESC, match_id, innings, over_no")} o
  LEFT JOIN {_OVER_BOWLER} b ON o.match_id = b.match_id AND o.innings = b.innings AND o.over_no = b.over_no"""


def _long(sql: str, stat: str, name: str, value: str, innings_grain: bool) -> str:
    mid = "match_id" if innings_grain else "CAST(NULL AS BIGINT)"
    inn = "innings" if innings_grain else "CAST(NULL AS INTEGER)"
    return (f"SELECT '{stat}' AS stat, season, rank, {name} AS name, {mid} AS match_id, {inn} AS innings, "
            f"CAST({value} AS DOUBLE) AS value FROM ({sql})")


ALL_SEASON_LEADERBOARDS_SQL = "\nUNION ALL\n".join([
    _long(MOST_RUNS_SQL, "Most Runs", "player", "runs", False),
    _long(MOST_WICKETS_SQL, "Most Wickets", "player", "wickets", False),
    _long(FASTEST_FIFTIES_SQL, "Fastest Fifties", "player", "balls", True),
    _long(FASTEST_CENTURIES_SQL, "Fastest Centuries", "player", "balls", True),
    _long(BEST_ECONOMY_INNINGS_SQL, "Best Bowling Economy Innings", "player", "economy", True),
    _long(BEST_STRIKE_RATE_INNINGS_SQL, "Best Bowling Strike Rate Innings", "player", "strike_rate", True),
    _long(MOST_DOT_BALLS_INNINGS_SQL, "Most Dot Balls Innings", "player", "dot_balls", True),
    _long(MOST_FOURS_INNINGS_SQL, "Most Fours Innings", "player", "fours", True),
    _long(MOST_SIXES_INNINGS_SQL, "Most Sixes Innings", "player", "sixes", True),
    _long(MOST_RUNS_CONCEDED_INNINGS_SQL, "Most Runs Conceded Innings", "player", "runs_conceded", True),
    _long(MOST_RUNS_OVER_SQL, "Most Runs Over", "bowler", "runs", True),
])
