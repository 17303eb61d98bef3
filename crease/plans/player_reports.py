"""Player and innings reports from the ball-by-ball feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import players as po
from crease.sources.tables import deliveries, match_info
from crease.plans.duckdb_sql import CHARGED, LATEST_MATCHES, LEGAL, MATCH_SEASONS, WICKET, rate


def batting_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.batting_stats(deliveries(spark, data_dir))


def bowling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.bowling_stats(deliveries(spark, data_dir))


def player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.player_stats(deliveries(spark, data_dir))


def bowler_dismissals_without_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.bowler_dismissals_without_kind(deliveries(spark, data_dir))


def player_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.player_list(deliveries(spark, data_dir))


def search_players(spark: SparkSession, data_dir: str, text: str = "var") -> DataFrame:
    return po.search_players(deliveries(spark, data_dir), text)


def innings_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.innings_scorecards(deliveries(spark, data_dir))


def innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.innings_totals(deliveries(spark, data_dir))


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return po.player_season_stats(deliveries(spark, data_dir), match_info(spark, data_dir))


def match_result_check(spark: SparkSession, data_dir: str) -> DataFrame:
    from crease.operators.quality import match_result_check as check
    return check(deliveries(spark, data_dir), match_info(spark, data_dir))


def player_name_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a player name and the one name that it stands for."""
    return po.name_register(deliveries(spark, data_dir), match_info(spark, data_dir))


# Check SQL (DuckDB) stating each report's result over the raw tables.
def _batting_sql(keys: str, source: str) -> str:
    legal_n = f"count(*) FILTER (WHERE {LEGAL})"
    return f"""SELECT {keys}, batsman AS player, CAST(sum(runs_off_bat) AS BIGINT) AS total_runs,
  {legal_n} AS balls_faced, {rate('sum(runs_off_bat)', legal_n, ' * 100')} AS strike_rate,
  count(*) FILTER (WHERE runs_off_bat = 4) AS fours, count(*) FILTER (WHERE runs_off_bat = 6) AS sixes,
  count(DISTINCT match_id) AS matches
  FROM {source} WHERE batsman IS NOT NULL GROUP BY ALL"""


def _bowling_sql(keys: str, source: str) -> str:
    legal_n = f"count(*) FILTER (WHERE {LEGAL})"
    runs = f"coalesce(sum(total_runs) FILTER (WHERE {CHARGED}), 0)"
    return f"""SELECT {keys}, bowler AS player, count(*) FILTER (WHERE {WICKET}) AS total_wickets,
  CAST({runs} AS BIGINT) AS runs_conceded, {rate(runs, f'({legal_n} / 6)')} AS economy_rate
  FROM {source} WHERE bowler IS NOT NULL GROUP BY ALL"""


BATTING_STATS_SQL = _batting_sql("'all' AS _k", "deliveries").replace("SELECT 'all' AS _k, ", "SELECT ")
BOWLING_STATS_SQL = _bowling_sql("'all' AS _k", "deliveries").replace("SELECT 'all' AS _k, ", "SELECT ")

PLAYER_STATS_SQL = f"""SELECT coalesce(b.player, w.player) AS player,
  coalesce(total_runs, 0) AS total_runs, coalesce(balls_faced, 0) AS balls_faced,
  coalesce(strike_rate, 0.0) AS strike_rate, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
  coalesce(matches, 0) AS matches, coalesce(total_wickets, 0) AS total_wickets,
  coalesce(runs_conceded, 0) AS runs_conceded, coalesce(economy_rate, 0.0) AS economy_rate
  FROM ({BATTING_STATS_SQL}) b FULL OUTER JOIN ({BOWLING_STATS_SQL}) w ON b.player = w.player"""

PLAYER_SEASON_STATS_SQL = f"""WITH d AS (SELECT * FROM deliveries JOIN {MATCH_SEASONS} s USING (match_id))
  SELECT coalesce(b.season, w.season) AS season, coalesce(b.player, w.player) AS player,
  coalesce(total_runs, 0) AS total_runs, coalesce(balls_faced, 0) AS balls_faced,
  coalesce(strike_rate, 0.0) AS strike_rate, coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
  coalesce(total_wickets, 0) AS total_wickets, coalesce(runs_conceded, 0) AS runs_conceded,
  coalesce(economy_rate, 0.0) AS economy_rate
  FROM ({_batting_sql('season', 'd')}) b
  FULL OUTER JOIN ({_bowling_sql('season', 'd')}) w ON b.player = w.player AND b.season = w.season"""

BOWLER_DISMISSALS_WITHOUT_KIND_SQL = """SELECT bowler AS player, count(player_dismissed) AS total_wickets
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1"""

_PLAYERS = """(SELECT DISTINCT player FROM (SELECT batsman AS player FROM deliveries UNION ALL
  SELECT bowler FROM deliveries) WHERE player IS NOT NULL)"""

PLAYER_LIST_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY player) AS INTEGER) AS position, player
  FROM {_PLAYERS}"""

SEARCH_PLAYERS_SQL = f"SELECT player FROM {_PLAYERS} WHERE contains(lower(player), lower('var'))"

INNINGS_TOTALS_SQL = f"""WITH t AS (SELECT match_id, innings, batting_team FROM (
    SELECT match_id, innings, batting_team, count(*) AS c FROM deliveries GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY match_id, innings ORDER BY c DESC, batting_team) = 1),
  a AS (SELECT match_id, innings, CAST(sum(total_runs) AS BIGINT) AS runs,
    count(player_dismissed) AS wickets, count(*) FILTER (WHERE {LEGAL}) AS legal_balls,
    CAST(sum(coalesce(wide_runs, 0) + coalesce(noball_runs, 0) + coalesce(bye_runs, 0)
             + coalesce(legbye_runs, 0)) AS BIGINT) AS extras
    FROM deliveries GROUP BY ALL)
  SELECT a.match_id, a.innings, t.batting_team, runs, wickets, legal_balls, extras,
    CAST(legal_balls // 6 AS VARCHAR) || '.' || CAST(legal_balls % 6 AS VARCHAR) AS overs
  FROM a JOIN t USING (match_id, innings)"""

INNINGS_SCORECARDS_SQL = f"""WITH b AS (SELECT match_id, innings, batsman AS batter,
    CAST(sum(runs_off_bat) AS BIGINT) AS runs, count(*) FILTER (WHERE {LEGAL}) AS balls,
    count(*) FILTER (WHERE runs_off_bat = 4) AS fours, count(*) FILTER (WHERE runs_off_bat = 6) AS sixes
    FROM deliveries WHERE batsman IS NOT NULL GROUP BY ALL),
  o AS (SELECT match_id, innings, player_dismissed AS batter, dismissal_kind FROM deliveries
    WHERE player_dismissed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, player_dismissed ORDER BY over_no, ball_no) = 1)
  SELECT b.*, o.batter IS NOT NULL AS dismissed, o.dismissal_kind
  FROM b LEFT JOIN o ON b.match_id = o.match_id AND b.innings = o.innings AND b.batter = o.batter"""

MATCH_RESULT_CHECK_SQL = f"""WITH inn AS (SELECT match_id, innings, batting_team AS team FROM (
    SELECT match_id, innings, batting_team, count(*) AS c FROM deliveries GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY match_id, innings ORDER BY c DESC, batting_team) = 1),
  r AS (SELECT match_id, innings, sum(total_runs) AS runs FROM deliveries GROUP BY ALL),
  sides AS (SELECT match_id, team, CAST(sum(runs) AS BIGINT) AS runs FROM inn JOIN r USING (match_id, innings)
    GROUP BY ALL),
  pm AS (SELECT match_id, count(*) AS n, arg_max(team, runs) AS top_team, max(runs) AS top_runs,
    min(runs) AS other_runs FROM sides GROUP BY 1),
  cur AS (SELECT match_id, winner FROM {LATEST_MATCHES} WHERE winner IS NOT NULL AND result = 'normal')
  SELECT match_id, winner, top_team, top_runs, other_runs FROM cur JOIN pm USING (match_id)
  WHERE n = 2 AND top_runs <> other_runs AND (top_team IS NULL OR top_team <> winner)"""


def bowler_phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy of every bowler in the powerplay, middle and death overs of every season."""
    return po.bowler_phase_economy(deliveries(spark, data_dir), match_info(spark, data_dir))


def partnership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest partnership for each wicket in each season."""
    return po.partnership_records(deliveries(spark, data_dir), match_info(spark, data_dir))


BOWLER_PHASE_ECONOMY_SQL = f"""WITH d AS (SELECT *, CASE WHEN over_no BETWEEN 0 AND 5 THEN 'powerplay'
    WHEN over_no BETWEEN 6 AND 14 THEN 'middle' WHEN over_no BETWEEN 15 AND 19 THEN 'death' END AS phase
    FROM deliveries JOIN {MATCH_SEASONS} s USING (match_id) WHERE bowler IS NOT NULL),
  a AS (SELECT season, bowler AS player, phase, count(*) FILTER (WHERE {LEGAL}) AS legal_balls,
    CAST(coalesce(sum(total_runs) FILTER (WHERE {CHARGED}), 0) AS BIGINT) AS runs_conceded
    FROM d WHERE phase IS NOT NULL GROUP BY ALL)
  SELECT *, {rate('runs_conceded', '(legal_balls / 6)')} AS economy FROM a"""

PARTNERSHIP_RECORDS_SQL = f"""WITH cur AS (SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_no, ball_no ORDER BY recorded_at DESC) = 1),
  seq AS (SELECT *, 1 + coalesce(sum(CASE WHEN player_dismissed IS NOT NULL THEN 1 ELSE 0 END) OVER (
      PARTITION BY match_id, innings ORDER BY over_no, ball_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS wicket_no FROM cur),
  p AS (SELECT match_id, innings, CAST(wicket_no AS INTEGER) AS wicket_no,
      arg_min(least(batsman, non_striker), over_no * 1000 + ball_no) AS batter_a,
      arg_min(greatest(batsman, non_striker), over_no * 1000 + ball_no) AS batter_b,
      CAST(sum(total_runs) AS BIGINT) AS runs, count(*) FILTER (WHERE {LEGAL}) AS balls
      FROM seq GROUP BY ALL)
  SELECT season, wicket_no, match_id, innings, batter_a, batter_b, runs, balls
  FROM p JOIN {MATCH_SEASONS} s USING (match_id)
  QUALIFY row_number() OVER (PARTITION BY season, wicket_no ORDER BY runs DESC, match_id, innings) = 1"""

PLAYER_NAME_REGISTER_SQL = r"""WITH n AS (SELECT unnest([batsman, non_striker, bowler, player_dismissed]) AS spelling FROM deliveries
    UNION ALL SELECT player_of_match FROM match_info),
  c AS (SELECT spelling, count(*) AS occurrences, lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS same
    FROM n WHERE spelling IS NOT NULL GROUP BY 1)
  SELECT a.spelling, b.spelling AS player, a.occurrences
  FROM c a JOIN (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY same ORDER BY occurrences DESC, spelling) = 1) b USING (same)"""
