"""Reports on missing deliveries and on sources that disagree, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import completeness
from crease.plans.duckdb_sql import LATEST_MATCHES, dated
from crease.plans.loading import INGEST_MATCH_JSON_SQL, READ_LEADERBOARD_FILES_SQL
from crease.plans.player_reports import PLAYER_SEASON_STATS_SQL
from crease.sources.json_docs import ingest_match_json
from crease.sources.leaderboard_files import read_leaderboard_files
from crease.sources.tables import deliveries, match_info, read_table


def missing_deliveries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Innings whose deliveries are incomplete or belong to no match record."""
    return completeness.missing_deliveries(deliveries(spark, data_dir), match_info(spark, data_dir))


def reconcile_match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field in which the match table and the match documents disagree."""
    documents = ingest_match_json(read_table(spark, data_dir, "match_json_docs"), keep=["received_at"]).rows
    return completeness.source_differences(match_info(spark, data_dir), documents)


def published_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published run and wicket totals that the ball-by-ball feed does not bear out."""
    entries = read_leaderboard_files(read_table(spark, data_dir, "leaderboard_files"))
    return completeness.published_total_differences(entries, deliveries(spark, data_dir), match_info(spark, data_dir))


MISSING_DELIVERIES_SQL = f"""WITH p AS (SELECT DISTINCT match_id, innings, over_no, ball_no FROM deliveries
    WHERE innings IN (1, 2) AND over_no >= 0 AND ball_no >= 1),
  i AS (SELECT match_id, innings, count(*) AS positions,
      max(over_no) + 1 - count(DISTINCT over_no) AS missing_overs FROM p GROUP BY ALL),
  b AS (SELECT match_id, innings, sum(gap) AS missing_balls FROM (
      SELECT match_id, innings, max(ball_no) - count(*) AS gap FROM p GROUP BY match_id, innings, over_no) GROUP BY ALL)
  SELECT match_id, innings, positions, CAST(missing_overs AS BIGINT) AS missing_overs,
    CAST(missing_balls AS BIGINT) AS missing_balls, match_id IN (SELECT match_id FROM match_info) AS has_record
  FROM i JOIN b USING (match_id, innings)
  WHERE missing_overs > 0 OR missing_balls > 0 OR match_id NOT IN (SELECT match_id FROM match_info)
  UNION ALL
  SELECT match_id, n, 0, NULL, NULL, true FROM {LATEST_MATCHES}, (VALUES (1), (2)) t(n)
  WHERE winner IS NOT NULL AND (match_id, n) NOT IN (SELECT (match_id, innings) FROM i)"""

_FIELDS = ", ".join(f"('{field}', CAST({{0}}.{field} AS VARCHAR))" if field not in completeness.MARGINS
                    else f"('{field}', CAST(coalesce({{0}}.{field}, 0) AS VARCHAR))" for field in completeness.COMPARED_FIELDS)

RECONCILE_MATCH_SOURCES_SQL = f"""WITH d AS (SELECT j.*, received_at FROM ({INGEST_MATCH_JSON_SQL}) j
      JOIN match_json_docs USING (file_path) WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id
      ORDER BY revision DESC NULLS LAST, received_at DESC, file_path DESC) = 1),
  m AS (SELECT * FROM {dated(LATEST_MATCHES)}),
  a AS (SELECT m.match_id, v.field, v.value FROM m, LATERAL (VALUES {_FIELDS.format('m')}) v(field, value)),
  b AS (SELECT d.match_id, d.file_path, v.field, v.value FROM d, LATERAL (VALUES {_FIELDS.format('d')}) v(field, value))
  SELECT b.match_id, b.field, a.value AS table_value, b.value AS document_value, file_path
  FROM b JOIN a USING (match_id, field) WHERE a.value IS DISTINCT FROM b.value
  UNION ALL
  SELECT match_id, 'match_id', NULL, CAST(match_id AS VARCHAR), file_path FROM d
  WHERE match_id NOT IN (SELECT match_id FROM match_info)"""

PUBLISHED_TOTALS_CHECK_SQL = f"""WITH f AS ({READ_LEADERBOARD_FILES_SQL}),
  p AS (SELECT a.stat, a.year, a.row_no, a.value AS player,
      CASE WHEN regexp_full_match(b.value, '[0-9]+') THEN TRY_CAST(b.value AS BIGINT) END AS published
    FROM f a LEFT JOIN f b ON a.stat = b.stat AND a.year = b.year AND a.row_no = b.row_no
      AND b."column" = CASE a.stat WHEN 'Most Runs' THEN 'Runs' ELSE 'Wkts' END
    WHERE a.stat IN ('Most Runs', 'Most Wickets') AND a."column" = 'Player' AND a.value <> ''),
  s AS ({PLAYER_SEASON_STATS_SQL}),
  c AS (SELECT 'Most Runs' AS stat, season, player, total_runs AS computed FROM s
    UNION ALL SELECT 'Most Wickets', season, player, total_wickets FROM s)
  SELECT p.*, CAST(coalesce(computed, 0) AS BIGINT) AS computed
  FROM p LEFT JOIN c ON c.stat = p.stat AND c.player = p.player AND c.season = 'IPL-' || p.year
  WHERE published IS NULL OR published <> coalesce(computed, 0)
  UNION ALL
  SELECT stat, year, NULL, player, NULL, CAST(computed AS BIGINT)
  FROM (SELECT stat, year, min(published) AS lowest FROM p GROUP BY ALL) l JOIN c USING (stat)
  WHERE season = 'IPL-' || year AND computed > lowest AND (stat, year, player) NOT IN (SELECT (stat, year, player) FROM p)"""
