"""Venue, run-rate, matchup, form and chase reports, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import contests, form
from crease.plans.duckdb_sql import LATEST_MATCHES, LEGAL, WICKET, canon, dated, rate
from crease.sources.tables import deliveries, match_info


def batter_bowler_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    return contests.batter_bowler_matchups(deliveries(spark, data_dir))


def venue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return contests.venue_records(deliveries(spark, data_dir), match_info(spark, data_dir))


def season_net_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return contests.season_net_run_rate(deliveries(spark, data_dir), match_info(spark, data_dir))


def batting_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and strike rate of every batter over their latest ten innings, after each innings."""
    return form.batting_form(deliveries(spark, data_dir))


def chase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, runs needed and required rate of every chase after each over."""
    return form.chase_progress(deliveries(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per ball of batters and bowlers, allowing for the opponents they faced."""
    return form.opponent_adjusted_ratings(deliveries(spark, data_dir))


_LEGAL_BALLS = f"count(*) FILTER (WHERE {LEGAL})"
_LATEST_DELIVERIES = """(SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_no, ball_no ORDER BY recorded_at DESC) = 1)"""

BATTER_BOWLER_MATCHUPS_SQL = f"""SELECT batsman AS batter, bowler, CAST(sum(runs_off_bat) AS BIGINT) AS runs,
  {_LEGAL_BALLS} AS balls, count(*) FILTER (WHERE runs_off_bat = 4) AS fours,
  count(*) FILTER (WHERE runs_off_bat = 6) AS sixes, count(*) FILTER (WHERE {WICKET}) AS dismissals,
  {rate('sum(runs_off_bat)', _LEGAL_BALLS, ' * 100')} AS strike_rate
  FROM deliveries GROUP BY ALL"""

VENUE_RECORDS_SQL = f"""SELECT season, venue, count(*) AS matches,
  count(*) FILTER (WHERE win_by_runs > 0 OR win_by_wickets > 0) AS decided,
  count(*) FILTER (WHERE win_by_runs > 0) AS bat_first_wins,
  coalesce(count(*) FILTER (WHERE win_by_runs > 0) / nullif(count(*) FILTER (WHERE win_by_runs > 0 OR win_by_wickets > 0), 0), 0.0)
    AS bat_first_share,
  count(total) AS first_innings, coalesce(CAST(sum(total) AS DOUBLE) / nullif(count(total), 0), 0.0) AS avg_first_innings_total
  FROM {dated(LATEST_MATCHES)} m LEFT JOIN (
    SELECT match_id, sum(total_runs) AS total FROM {_LATEST_DELIVERIES} WHERE innings = 1 GROUP BY 1) USING (match_id)
  WHERE venue IS NOT NULL GROUP BY 1, 2"""

SEASON_NET_RUN_RATE_SQL = f"""WITH i AS (
    SELECT match_id, innings, {canon('batting_team')} AS a, {canon('bowling_team')} AS b, sum(total_runs) AS runs,
      CASE WHEN count(player_dismissed) >= 10 THEN 120 ELSE {_LEGAL_BALLS} END AS balls
    FROM {_LATEST_DELIVERIES} WHERE innings IN (1, 2) GROUP BY ALL),
  p AS (SELECT season, i.* FROM i JOIN {dated(LATEST_MATCHES)} m USING (match_id) WHERE m.winner IS NOT NULL),
  s AS (SELECT season, a AS team, runs AS rf, balls AS bf, 0 AS ra, 0 AS ba FROM p
    UNION ALL SELECT season, b, 0, 0, runs, balls FROM p),
  t AS (SELECT season, team, CAST(sum(rf) AS BIGINT) AS runs_for, CAST(sum(bf) AS BIGINT) AS balls_for,
    CAST(sum(ra) AS BIGINT) AS runs_against, CAST(sum(ba) AS BIGINT) AS balls_against FROM s GROUP BY 1, 2)
  SELECT *, round_even(coalesce(runs_for / nullif(balls_for / 6, 0), 0) - coalesce(runs_against / nullif(balls_against / 6, 0), 0), 3)
    AS net_run_rate FROM t"""

BATTING_FORM_SQL = f"""WITH i AS (SELECT match_id, innings, batsman AS batter, sum(runs_off_bat) AS runs, {_LEGAL_BALLS} AS balls
    FROM {_LATEST_DELIVERIES} GROUP BY ALL),
  o AS (SELECT i.*, row_number() OVER (PARTITION BY batter ORDER BY start, match_id, innings) AS at
    FROM i JOIN (SELECT match_id, min(bowled_at) AS start FROM {_LATEST_DELIVERIES} GROUP BY 1) USING (match_id))
  SELECT a.match_id, a.innings, a.batter, CAST(a.runs AS BIGINT) AS runs, a.balls, count(*) AS form_innings,
    CAST(sum(b.runs) AS BIGINT) AS form_runs, {rate('sum(b.runs)', 'sum(b.balls)', ' * 100')} AS form_strike_rate
  FROM o a JOIN o b ON a.batter = b.batter AND b.at BETWEEN a.at - 9 AND a.at GROUP BY ALL"""

CHASE_PROGRESS_SQL = f"""WITH d AS (SELECT * FROM {_LATEST_DELIVERIES}),
  t AS (SELECT match_id, sum(total_runs) + 1 AS target FROM d WHERE innings = 1 GROUP BY 1),
  o AS (SELECT DISTINCT match_id, over_no FROM d WHERE innings = 2),
  s AS (SELECT o.match_id, o.over_no, any_value(target) AS target, sum(total_runs) AS runs, count(player_dismissed) AS wickets,
      {_LEGAL_BALLS} AS balls
    FROM o JOIN t USING (match_id) JOIN d ON d.match_id = o.match_id AND d.innings = 2 AND d.over_no <= o.over_no GROUP BY 1, 2)
  SELECT match_id, over_no, CAST(target AS BIGINT) AS target, CAST(runs AS BIGINT) AS runs, wickets, balls,
    CAST(greatest(target - runs, 0) AS BIGINT) AS runs_needed, greatest(120 - balls, 0) AS balls_left,
    CASE WHEN target <= runs THEN 0.0 WHEN balls < 120 THEN (q + CAST(2 * r > left_ OR (2 * r = left_ AND q % 2 = 1) AS INTEGER)) / 100 END
      AS required_rate
  FROM (SELECT *, 120 - balls AS left_, (target - runs) * 600 // nullif(120 - balls, 0) AS q,
      (target - runs) * 600 % nullif(120 - balls, 0) AS r FROM s)"""
