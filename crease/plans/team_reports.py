"""Team reports: lists, records, head-to-head, streaks and logos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import teams as to
from crease.sources.tables import match_info, read_table
from crease.plans.duckdb_sql import LATEST_MATCHES as _LATEST, canon as _canon, dated as _dated


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_info(spark, data_dir)


def _teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams_info")


def raw_team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.raw_team_list(_m(spark, data_dir))


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.team_list(_m(spark, data_dir))


def total_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.total_teams(_m(spark, data_dir))


def winningest_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.winningest_team(_m(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.head_to_head(_m(spark, data_dir))


def wins_by_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.wins_by_opponent(_m(spark, data_dir))


def team_logo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.team_logo_lookup(_m(spark, data_dir), _teams(spark, data_dir))


def team_metadata_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.team_metadata_first_rows(_teams(spark, data_dir)).orderBy("name_key")


def team_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.team_season_profile(_m(spark, data_dir), _teams(spark, data_dir))


def team_season_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.team_season_matches(_m(spark, data_dir))


def franchise_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.franchise_season_history(_m(spark, data_dir))


def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return to.team_win_streaks(_m(spark, data_dir))


# Check SQL (DuckDB) stating each report's result over the raw tables.

_SIDES_RAW = """(SELECT DISTINCT team FROM (SELECT team1 AS team FROM match_info UNION ALL
  SELECT team2 FROM match_info) WHERE team IS NOT NULL)"""
_SIDES_CANON = f"""(SELECT DISTINCT team FROM (SELECT {_canon('team1')} AS team FROM match_info UNION ALL
  SELECT {_canon('team2')} FROM match_info) WHERE team IS NOT NULL)"""
_FIRST_ROWS = """(SELECT lower(team_name) AS name_key, * FROM teams_info WHERE team_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(team_name) ORDER BY row_order) = 1)"""

RAW_TEAM_LIST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS position, team
  FROM {_SIDES_RAW}"""

TEAM_LIST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY team) AS INTEGER) AS position, team
  FROM {_SIDES_CANON}"""

TOTAL_TEAMS_SQL = f"SELECT count(*) AS total_teams FROM {_SIDES_CANON}"

WINNINGEST_TEAM_SQL = f"""SELECT {_canon('winner')} AS team, count(*) AS wins FROM match_info
  WHERE winner IS NOT NULL GROUP BY 1 ORDER BY wins DESC, team LIMIT 1"""

HEAD_TO_HEAD_SQL = f"""SELECT least(t1, t2) AS team_a, greatest(t1, t2) AS team_b,
  count(*) FILTER (WHERE w = least(t1, t2)) AS team_a_wins,
  count(*) FILTER (WHERE w = greatest(t1, t2)) AS team_b_wins, count(*) AS total_matches
  FROM (SELECT {_canon('team1')} AS t1, {_canon('team2')} AS t2, {_canon('winner')} AS w FROM match_info)
  WHERE t1 IS NOT NULL AND t2 IS NOT NULL GROUP BY 1, 2"""

WINS_BY_OPPONENT_SQL = f"""WITH c AS (SELECT {_canon('team1')} AS t1, {_canon('team2')} AS t2, {_canon('winner')} AS w
    FROM match_info),
  p AS (SELECT t1 AS team, t2 AS opponent, w FROM c WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND t1 <> t2
        UNION ALL
        SELECT t2, t1, w FROM c WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND t1 <> t2)
  SELECT team, opponent, count(*) AS played, count(*) FILTER (WHERE w = team) AS wins,
    count(*) FILTER (WHERE w = opponent) AS losses, count(*) FILTER (WHERE w IS NULL) AS no_result
  FROM p GROUP BY 1, 2"""

TEAM_METADATA_FIRST_ROWS_SQL = f"""SELECT name_key, row_order, team_name, logo_filename, short_name,
  home_city, first_season FROM {_FIRST_ROWS}"""

TEAM_LOGO_LOOKUP_SQL = f"""SELECT s.team, f.logo_filename FROM {_SIDES_RAW} s
  LEFT JOIN {_FIRST_ROWS} f ON lower(s.team) = f.name_key"""


TEAM_SEASON_PROFILE_SQL = f"""WITH m AS (SELECT *, row_number() OVER () AS rid FROM {_dated('match_info')}),
  s AS (SELECT DISTINCT rid, team, season, winner, toss_winner FROM (
          SELECT rid, team1 AS team, season, winner, toss_winner FROM m UNION ALL
          SELECT rid, team2, season, winner, toss_winner FROM m) WHERE team IS NOT NULL),
  r AS (SELECT team, season, count(*) AS played, count(*) FILTER (WHERE winner = team) AS wins,
          count(*) FILTER (WHERE toss_winner = team) AS toss_wins FROM s GROUP BY 1, 2)
  SELECT r.team, r.season, played, wins, round_even(wins / played * 100, 1) AS win_pct, toss_wins,
    f.logo_filename
  FROM r LEFT JOIN {_FIRST_ROWS} f ON lower(r.team) = f.name_key"""

TEAM_SEASON_MATCHES_SQL = f"""WITH m AS (SELECT * FROM {_dated('match_info')})
  SELECT team1 AS team, season, match_id, team2 AS opponent, coalesce(winner = team1, false) AS won,
    coalesce(toss_winner = team1, false) AS toss_won FROM m WHERE team1 IS NOT NULL
  UNION ALL
  SELECT team2, season, match_id, team1, coalesce(winner = team2, false), coalesce(toss_winner = team2, false)
  FROM m WHERE team2 IS NOT NULL AND team1 IS DISTINCT FROM team2"""

FRANCHISE_SEASON_HISTORY_SQL = f"""WITH m AS (SELECT row_number() OVER () AS rid, season,
    {_canon('team1')} AS t1, {_canon('team2')} AS t2, {_canon('winner')} AS w,
    {_canon('toss_winner')} AS tw FROM {_dated('match_info')}),
  s AS (SELECT DISTINCT rid, team, season, w, tw FROM (
          SELECT rid, t1 AS team, season, w, tw FROM m UNION ALL SELECT rid, t2, season, w, tw FROM m)
        WHERE team IS NOT NULL)
  SELECT season, team, count(*) AS played, count(*) FILTER (WHERE w = team) AS wins,
    count(*) FILTER (WHERE tw = team) AS toss_wins, count(*) FILTER (WHERE w IS NULL) AS no_results,
    round_even(count(*) FILTER (WHERE w = team) / count(*) * 100, 1) AS win_pct
  FROM s GROUP BY 1, 2"""

TEAM_WIN_STREAKS_SQL = f"""WITH cur AS (SELECT * FROM {_dated(_LATEST)} WHERE match_date IS NOT NULL),
  c AS (SELECT match_id, match_date, {_canon('team1')} AS t1, {_canon('team2')} AS t2,
          {_canon('winner')} AS w FROM cur),
  s AS (SELECT DISTINCT match_id, match_date, team, w FROM (
          SELECT match_id, match_date, t1 AS team, w FROM c UNION ALL
          SELECT match_id, match_date, t2, w FROM c) WHERE team IS NOT NULL),
  o AS (SELECT *, coalesce(w = team, false) AS won,
          row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS n FROM s),
  g AS (SELECT *, n - row_number() OVER (PARTITION BY team, won ORDER BY match_date, match_id) AS grp FROM o),
  runs AS (SELECT team, count(*) AS len, arg_min(match_id, n) AS st, arg_max(match_id, n) AS en,
             min(n) AS first_n FROM g WHERE won GROUP BY team, grp),
  best AS (SELECT team, len, st, en FROM runs
           QUALIFY row_number() OVER (PARTITION BY team ORDER BY len DESC, first_n) = 1)
  SELECT t.team, CAST(coalesce(best.len, 0) AS INTEGER) AS longest_streak, best.st AS streak_start,
    best.en AS streak_end
  FROM (SELECT DISTINCT team FROM s) t LEFT JOIN best USING (team)"""


def season_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table per season: played, won, lost, no result, points and position."""
    return to.season_points_table(_m(spark, data_dir))


SEASON_POINTS_TABLE_SQL = f"""WITH c AS (SELECT season, {_canon('team1')} AS t1, {_canon('team2')} AS t2,
    {_canon('winner')} AS w FROM {_dated(_LATEST)}),
  s AS (SELECT season, t1 AS team, t2 AS opponent, w FROM c WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND t1 <> t2
        UNION ALL
        SELECT season, t2, t1, w FROM c WHERE t1 IS NOT NULL AND t2 IS NOT NULL AND t1 <> t2),
  r AS (SELECT season, team, count(*) AS played, count(*) FILTER (WHERE w = team) AS won,
          count(*) FILTER (WHERE w = opponent) AS lost, count(*) FILTER (WHERE w IS NULL) AS no_result
        FROM s GROUP BY 1, 2)
  SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY 2 * won + no_result DESC, won DESC, team)
    AS INTEGER) AS position, team, played, won, lost, no_result, 2 * won + no_result AS points FROM r"""
