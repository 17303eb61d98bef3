"""Dashboard tables from all match sources, previews of single files and the log of corrections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import dashboard
from crease.plans.duckdb_sql import canon, dated
from crease.plans.loading import BOUND_FILE_ROWS, FILE_HEADERS, INGEST_MATCH_JSON_SQL, match_candidates
from crease.plans.tables import write_counted, write_parquet
from crease.session import run_folder
from crease.sources import match_files as mf
from crease.sources.csv_text import field_by_name, null_if_token
from crease.sources.json_docs import ingest_match_json
from crease.sources.tables import match_info, read_table

log = logging.getLogger("crease")


def refresh_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard figure per season, from the match table, raw files and match documents.

    Writes the merged match table, the figures by season, and what was set aside: invalid
    documents, lines of the wrong length and files without a date column.
    """
    out = run_folder(spark, "refresh_dashboard_tables")
    files = read_table(spark, data_dir, "match_files")
    # Files are decoded and split once, for the clean rows and the lines set aside.
    write_parquet(mf.file_lines(files), f"{out}/work/lines")
    loaded = mf.load_match_files(files, lines=spark.read.parquet(f"{out}/work/lines"))
    documents = ingest_match_json(read_table(spark, data_dir, "match_json_docs"), keep=["received_at"])
    for name, rows in [("lines", loaded.bad_lines), ("files", loaded.rejected_files), ("documents", documents.quarantine)]:
        aside = write_counted(rows, f"{out}/quarantine/{name}", {"rows": F.count("*")})["rows"]
        if aside:
            log.warning("%s match %s set aside in %s/quarantine/%s", aside, name, out, name)
    matches = dashboard.newest_from_all_sources(match_candidates(spark, data_dir, loaded), documents.rows)
    counts = write_counted(matches, f"{out}/matches", {"rows": F.count("*"), "unread": F.count_if(F.col("match_date").isNull())})
    log.warning("dashboard refreshed from %s matches, %s with unreadable dates", counts["rows"], counts["unread"])
    figures = dashboard.season_figures(spark.read.parquet(f"{out}/matches"))
    write_parquet(figures.repartition("season"), f"{out}/figures", ["season"])
    return spark.read.parquet(f"{out}/figures").select("season", "metric", "name", "n")


def match_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures that each landed match file would give, and the columns it lacks for others."""
    files = read_table(spark, data_dir, "match_files")
    own_season = null_if_token(field_by_name(F.col("header"), F.col("fields"), "Season"))
    rows = mf.load_match_files(files).matches.withColumn("own_season", own_season)
    return dashboard.file_figures(rows, mf.file_headers(files))


def match_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every correction of a match record, field by field."""
    return dashboard.match_changes(match_info(spark, data_dir))


_FIGURE_ROWS = ", ".join(f"('{figure}', {canon(column) if column in ('winner', 'toss_winner') else column})"
                         for figure, column in dashboard.FIGURES.items())

REFRESH_DASHBOARD_TABLES_SQL = f"""WITH t AS (
    SELECT match_id, updated_at AS version_time, 1 AS place, NULL AS revision, NULL AS file_path, NULL AS line_no,
      season, winner, toss_winner, toss_decision, player_of_match, city FROM {dated('match_info')}
    UNION ALL SELECT match_id, modified_at, 2, NULL, file_path, line_no,
      season, winner, toss_winner, toss_decision, player_of_match, city FROM {dated(BOUND_FILE_ROWS)}
    UNION ALL SELECT match_id, received_at, 0, revision, file_path, NULL,
      coalesce('IPL-' || year(match_date), 'IPL-UnknownDate'), winner, toss_winner, toss_decision, player_of_match, city
    FROM ({INGEST_MATCH_JSON_SQL}) JOIN match_json_docs USING (file_path)),
  m AS (SELECT * FROM t WHERE match_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY version_time DESC,
    place DESC, revision DESC NULLS LAST, file_path DESC NULLS LAST, line_no DESC NULLS LAST) = 1)
  SELECT season, metric, name, count(*) AS n
  FROM m, LATERAL (VALUES ('matches', 'all'), {_FIGURE_ROWS}) v(metric, name) WHERE name IS NOT NULL GROUP BY ALL"""

_REPORT_COLUMNS = ", ".join(f"('{figure}', '{column}')" for figure, column in dashboard.FIGURES.items())

MATCH_FILE_REPORTS_SQL = f"""SELECT file_path, report, name, count(*) AS n, NULL AS missing_column
  FROM {dated(BOUND_FILE_ROWS)} m,
    LATERAL (VALUES ('seasons', CASE WHEN has_season THEN own_season ELSE season END), {_FIGURE_ROWS}) v(report, name)
  WHERE name IS NOT NULL GROUP BY ALL
  UNION ALL SELECT file_path, report, NULL, NULL, missing FROM {FILE_HEADERS} f, (VALUES {_REPORT_COLUMNS}) v(report, missing)
  WHERE date_column AND NOT list_contains(header, missing)
  UNION ALL SELECT file_path, 'file', NULL, NULL, 'date' FROM {FILE_HEADERS} f WHERE NOT date_column"""

_CHANGED_FIELDS = ["date", "city", "venue", "team1", "team2", "toss_winner", "toss_decision", "result", "winner",
                   "win_by_runs", "win_by_wickets", "player_of_match", "umpire1", "umpire2", "season"]

# One self-join per pair of neighbouring versions instead of a comparison within a window.
MATCH_CHANGE_LOG_SQL = f"""WITH v AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at) AS i
    FROM (SELECT DISTINCT * FROM {dated('match_info')}))
  SELECT b.match_id, b.updated_at AS changed_at, field, old_value, new_value
  FROM v a JOIN v b ON a.match_id = b.match_id AND b.i = a.i + 1,
    LATERAL (VALUES {', '.join(f"('{f}', CAST(a.{f} AS VARCHAR), CAST(b.{f} AS VARCHAR))" for f in _CHANGED_FIELDS)})
      c(field, old_value, new_value)
  WHERE old_value IS DISTINCT FROM new_value"""
