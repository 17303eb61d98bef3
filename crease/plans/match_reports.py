"""Match-table reports: the overview, season and toss pages as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import matches as mo
from crease.operators import prepare
from crease.sources.tables import match_info
from crease.plans.duckdb_sql import canon as _canon, dated as _dated


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_info(spark, data_dir)


def total_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of match rows, no results and unreadable dates included."""
    return mo.total_matches(_m(spark, data_dir))


def distinct_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct raw winner names."""
    return mo.distinct_winners(_m(spark, data_dir))


def top_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-awarded player of the match, or 'N/A'."""
    return mo.top_player(_m(spark, data_dir))


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the overview page."""
    return mo.overall_summary(_m(spark, data_dir))


def unparsed_date_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rows whose date text cannot be read."""
    return mo.unparsed_date_count(_m(spark, data_dir))


def parse_match_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match row's date text with the date read and its season label."""
    return prepare.with_match_date(_m(spark, data_dir).select("match_id", "date")) \
        .select("match_id", "date", "match_date", "season")


def canonical_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match row with team columns rewritten to current franchise names."""
    m = _m(spark, data_dir).select("match_id", "team1", "team2", "toss_winner", "winner")
    return prepare.canonical_team_names(m)


def matches_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.matches_per_season(_m(spark, data_dir))


def wins_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.wins_by_team(_m(spark, data_dir))


def wins_by_team_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.wins_by_team_per_season(_m(spark, data_dir))


def player_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.player_awards(_m(spark, data_dir))


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.top_players(_m(spark, data_dir), 15)


def toss_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.toss_decisions(_m(spark, data_dir))


def toss_decision_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.toss_decision_share(_m(spark, data_dir))


def toss_wins_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.toss_wins_by_team(_m(spark, data_dir))


def matches_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.matches_by_city(_m(spark, data_dir))


def matches_by_city_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.matches_by_city_per_season(_m(spark, data_dir))


def season_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.season_report(_m(spark, data_dir))


def season_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.season_list(_m(spark, data_dir))


def toss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return mo.toss_impact(_m(spark, data_dir))


# Check SQL (DuckDB) stating each report's result over the raw tables.

_DATED = _dated("match_info")

TOTAL_MATCHES_SQL = "SELECT count(*) AS total_matches FROM match_info"

DISTINCT_WINNERS_SQL = "SELECT count(DISTINCT winner) AS distinct_winners FROM match_info"

UNPARSED_DATE_COUNT_SQL = f"SELECT count(*) FILTER (WHERE match_date IS NULL) AS unparsed_dates FROM {_DATED}"

PARSE_MATCH_DATES_SQL = f"SELECT match_id, date, match_date, season FROM {_DATED}"

CANONICAL_TEAM_NAMES_SQL = f"""SELECT match_id, {_canon('team1')} AS team1, {_canon('team2')} AS team2,
  {_canon('toss_winner')} AS toss_winner, {_canon('winner')} AS winner FROM match_info"""

MATCHES_PER_SEASON_SQL = f"SELECT season, count(*) AS matches FROM {_DATED} GROUP BY season"

WINS_BY_TEAM_SQL = f"""SELECT {_canon('winner')} AS team, count(*) AS wins FROM match_info
  WHERE winner IS NOT NULL GROUP BY 1"""

WINS_BY_TEAM_PER_SEASON_SQL = f"""SELECT season, {_canon('winner')} AS team, count(*) AS wins FROM {_DATED}
  WHERE winner IS NOT NULL GROUP BY 1, 2"""

PLAYER_AWARDS_SQL = """SELECT player_of_match AS player, count(*) AS awards FROM match_info
  WHERE player_of_match IS NOT NULL GROUP BY 1"""

TOSS_DECISIONS_SQL = """SELECT toss_decision AS decision, count(*) AS n FROM match_info
  WHERE toss_decision IS NOT NULL GROUP BY 1"""

TOSS_DECISION_SHARE_SQL = """SELECT decision, n, round(n / sum(n) OVER () * 100, 1) AS pct FROM (
  SELECT toss_decision AS decision, count(*) AS n FROM match_info
  WHERE toss_decision IS NOT NULL GROUP BY 1)"""

TOSS_WINS_BY_TEAM_SQL = f"""SELECT {_canon('toss_winner')} AS team, count(*) AS toss_wins FROM match_info
  WHERE toss_winner IS NOT NULL GROUP BY 1"""

MATCHES_BY_CITY_SQL = """SELECT city, count(*) AS matches_hosted FROM match_info
  WHERE city IS NOT NULL GROUP BY 1"""

MATCHES_BY_CITY_PER_SEASON_SQL = f"""SELECT season, city, count(*) AS matches_hosted FROM {_DATED}
  WHERE city IS NOT NULL GROUP BY 1, 2"""

TOP_PLAYER_SQL = """SELECT coalesce((SELECT player_of_match FROM match_info WHERE player_of_match IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, player_of_match LIMIT 1), 'N/A') AS top_player"""

TOP_PLAYERS_SQL = """SELECT CAST(row_number() OVER (ORDER BY awards DESC, player) AS INTEGER) AS rank, player, awards
  FROM (SELECT player_of_match AS player, count(*) AS awards FROM match_info
        WHERE player_of_match IS NOT NULL GROUP BY 1 ORDER BY awards DESC, player LIMIT 15)"""

OVERALL_SUMMARY_SQL = f"""SELECT count(*) AS total_matches, count(DISTINCT winner) AS distinct_winners,
  ({TOP_PLAYER_SQL}) AS top_player FROM match_info"""

SEASON_REPORT_SQL = f"""SELECT season, 'wins' AS metric, {_canon('winner')} AS name, count(*) AS n FROM {_DATED}
  WHERE winner IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT season, 'matches_hosted', city, count(*) FROM {_DATED} WHERE city IS NOT NULL GROUP BY 1, 2, 3"""

SEASON_LIST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY season DESC) AS INTEGER) AS position, season
  FROM (SELECT DISTINCT season FROM {_DATED})"""

TOSS_IMPACT_SQL = f"""SELECT season, toss_decision, count(*) AS matches,
  count(*) FILTER (WHERE {_canon('toss_winner')} = {_canon('winner')}) AS toss_winner_won,
  round_even(count(*) FILTER (WHERE {_canon('toss_winner')} = {_canon('winner')}) / count(*), 4) AS share
  FROM {_DATED} WHERE toss_winner IS NOT NULL AND winner IS NOT NULL GROUP BY 1, 2"""
