"""Loading, cleaning and persisting jobs.

Each job reads raw tables from a data folder, runs the loading operators and
writes its outputs (clean tables, quarantines) into a fresh folder under the
session's shared checkpoint folder; it returns the main output as read back
from storage. Unreadable dates are counted while the rows are written.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import prepare
from crease.operators import quality
from crease.operators import leaderboards as lb
from crease.plans.duckdb_sql import LATEST_MATCHES, dated
from crease.plans.tables import CSV_READ_OPTIONS, upsert_latest, write_counted, write_csv, write_parquet
from crease.session import run_folder
from crease.sources import json_docs, leaderboard_files as lbf, match_files as mf
from crease.sources.delivery_files import read_delivery_files
from crease.sources.tables import deliveries, match_info, read_table

log = logging.getLogger("crease")


def load_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw match CSV files -> typed, cleaned match rows; bad lines and files set aside."""
    out = run_folder(spark, "load_match_files")
    files = read_table(spark, data_dir, "match_files")
    # Decode and split every file once for the clean rows and the quarantined lines.
    lines = mf.file_lines(files).persist(StorageLevel.MEMORY_AND_DISK)
    loaded = mf.load_match_files(files, lines=lines)
    stats = write_counted(loaded.matches.select(*mf.LOADED_COLUMNS, "date"), f"{out}/matches",
                          {"rows": F.count("*"), "unread": F.count_if(F.col("match_date").isNull())})
    write_parquet(loaded.bad_lines, f"{out}/quarantine_lines")
    lines.unpersist()
    write_parquet(loaded.rejected_files, f"{out}/rejected_files")
    log.warning("match files loaded: %s rows, %s with unreadable dates", stats["rows"], stats["unread"])
    rejected = spark.read.parquet(f"{out}/rejected_files").count()
    if rejected:
        log.warning("%s match files without a date column rejected; listed in %s/rejected_files",
                    rejected, out)
    return spark.read.parquet(f"{out}/matches").select(*mf.LOADED_COLUMNS)


def file_encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw match file: encoding, byte-order mark, CRLF, date column, line counts."""
    return mf.file_encoding_report(read_table(spark, data_dir, "match_files"))


def prepare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match table with parsed dates and seasons, written partitioned by season."""
    out = run_folder(spark, "prepare_matches")
    prepared = prepare.with_match_date(match_info(spark, data_dir))
    unread = {"unread": F.count_if(F.col("match_date").isNull())}
    counts = write_counted(prepared, f"{out}/matches", unread, ["season"])
    log.warning("prepared matches: %s rows with unreadable dates", counts["unread"])
    return spark.read.parquet(f"{out}/matches")


def current_match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the match feed into a table holding the newest record of each match."""
    table = run_folder(spark, "current_match_records") + "/matches"
    return upsert_latest(spark, table, match_info(spark, data_dir), ["match_id"], "updated_at")


MERGED_COLUMNS = ["match_id", "source", "version_time", "date", "city", "team1", "team2",
                  "toss_winner", "toss_decision", "winner", "player_of_match"]


def match_candidates(spark: SparkSession, data_dir: str, loaded: mf.LoadedMatchFiles | None = None) -> DataFrame:
    """Match versions from the match table and from raw files, which may be passed as ``loaded`` already."""
    table_rows = match_info(spark, data_dir).select(
        "match_id", F.lit("table").alias("source"), F.col("updated_at").alias("version_time"),
        "date", "city", "team1", "team2", "toss_winner", "toss_decision", "winner",
        "player_of_match", F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("line_no"))
    loaded = loaded or mf.load_match_files(read_table(spark, data_dir, "match_files"))
    file_rows = loaded.matches.select(
        "match_id", F.lit("file").alias("source"), F.col("modified_at").alias("version_time"),
        "date", "city", "team1", "team2", "toss_winner", "toss_decision", "winner",
        "player_of_match", "file_path", "line_no")
    return table_rows.unionByName(file_rows).where(F.col("match_id").isNotNull())


def _candidate_order() -> F.Column:
    # Newest version first; on equal time a file row beats a table row, then the
    # greater file path, then the greater line number.
    return F.struct(F.col("version_time"), (F.col("source") == "file").cast("int"),
                    F.col("file_path"), F.col("line_no"))


def merge_match_files_into_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw-file match rows into the current match table, newest version winning."""
    table = run_folder(spark, "merge_match_files_into_matches") + "/matches"
    merged = upsert_latest(spark, table, match_candidates(spark, data_dir), ["match_id"],
                           _candidate_order())
    return merged.select(*MERGED_COLUMNS)


def ingest_match_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One match row per valid JSON document; invalid documents quarantined with their path."""
    out = run_folder(spark, "ingest_match_json")
    parsed = json_docs.ingest_match_json(read_table(spark, data_dir, "match_json_docs"))
    write_parquet(parsed.rows, f"{out}/matches")
    write_parquet(parsed.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/matches")


def ingest_team_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per team entry of the team metadata documents."""
    out = run_folder(spark, "ingest_team_json")
    parsed = json_docs.ingest_team_json(read_table(spark, data_dir, "team_info_docs"))
    write_parquet(parsed.rows, f"{out}/teams")
    write_parquet(parsed.quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/teams")


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the ball-by-ball feed into a clean typed table and a quarantine with reasons.

    Every row is written under ``status=clean`` or ``status=<problem>``, so the clean table
    is the ``status=clean`` folder and the quarantine is every other folder. Clean rows have
    a write of their own: a write by status sorts the rows of each task, which for the bulk
    of the feed takes much memory. The returned quarantine is read back.
    """
    out = run_folder(spark, "validate_deliveries") + "/deliveries"
    checked = quality.with_delivery_problem(deliveries(spark, data_dir))
    write_parquet(checked.where("problem is null").drop("problem"), f"{out}/status={CLEAN_STATUS}")
    (checked.where("problem is not null").withColumnRenamed("problem", "status")
            .write.mode("append").partitionBy("status").parquet(out))
    written = spark.read.parquet(out)
    quarantine = (written.where(F.col("status") != CLEAN_STATUS)
                         .withColumn("problem", F.col("status"))
                         .select(*quality.QUARANTINE_COLUMNS))
    for row in quarantine.groupBy("problem").count().orderBy("problem").collect():
        log.warning("deliveries quarantined for %s: %s", row.problem, row["count"])
    return quarantine


def clean_deliveries(spark: SparkSession, validated_folder: str) -> DataFrame:
    """The clean deliveries table written by ``validate_deliveries``."""
    return spark.read.parquet(f"{validated_folder}/status={CLEAN_STATUS}")


CLEAN_STATUS = "clean"


EXPORT_COLUMNS = ["match_id", "date", "match_date", "season", "city", "venue", "team1", "team2",
                  "winner", "player_of_match"]


def export_match_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared match table as headered UTF-8 CSV, one folder per season; returns it read back."""
    out = run_folder(spark, "export_match_table_csv") + "/matches_csv"
    write_csv(prepare.with_match_date(match_info(spark, data_dir)), out, "season")
    # Nulls are written as empty fields and empty strings as "". Reading with a
    # null token that never occurs keeps the two apart, so the round trip is exact.
    back = spark.read.options(**CSV_READ_OPTIONS).option("nullValue", "\u0000").csv(out)
    return back.select(*[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])


def load_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ball-by-ball CSV files under ``folder`` -> typed deliveries; bad records set aside."""
    out = run_folder(spark, "load_delivery_files")
    loaded = read_delivery_files(spark, folder)
    write_parquet(loaded.deliveries, f"{out}/deliveries")
    write_parquet(loaded.bad_records, f"{out}/quarantine")
    bad = spark.read.parquet(f"{out}/quarantine").count()
    if bad:
        log.warning("%s delivery records set aside in %s/quarantine", bad, out)
    return spark.read.parquet(f"{out}/deliveries")


def all_season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven computed leaderboards, written partitioned by statistic and season."""
    out = run_folder(spark, "all_season_leaderboards") + "/leaderboards"
    # Write the two shared aggregates once to shared storage (this also cuts
    # their lineage); the eleven boards are then small top-k reads of them.
    shared = []
    for name, agg in zip(["batting", "over_bowler"], lb.season_aggregates(
            deliveries(spark, data_dir), match_info(spark, data_dir))):
        write_parquet(agg, f"{out}_work/{name}")
        shared.append(spark.read.parquet(f"{out}_work/{name}"))
    boards = lb.boards_from_aggregates(*shared)
    # Hashing on (stat, season) gives each folder one file; an explicit task count
    # (which adaptive execution keeps) writes the folders in parallel.
    tasks = spark.sparkContext.defaultParallelism
    write_parquet(boards.repartition(tasks, "stat", "season"), out, ["stat", "season"])
    back = spark.read.parquet(out)
    return back.select("stat", "season", "rank", "name", "match_id", "innings", "value")


def leaderboard_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published statistic and year on offer, and whether its file exists."""
    return lbf.leaderboard_catalog(read_table(spark, data_dir, "leaderboard_files"))


def read_leaderboard_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All published leaderboard files as one long table aligned by column name."""
    files = read_table(spark, data_dir, "leaderboard_files")
    missing = lbf.leaderboard_catalog(files).where(~F.col("available"))
    # The catalogue has one row per statistic and year on offer (165), so this is bounded.
    for row in missing.collect():
        log.warning("no published leaderboard file for %s %s", row.stat, row.year)
    return lbf.read_leaderboard_files(files)


# Check SQL (DuckDB) stating the results of jobs whose output is fully determined.
CURRENT_MATCH_RECORDS_SQL = f"SELECT * FROM {LATEST_MATCHES}"

VALIDATE_DELIVERIES_SQL = """SELECT match_id, innings, over_no, ball_no, recorded_at, problem FROM (
  SELECT *, CASE
    WHEN innings IS NULL OR innings NOT IN (1, 2) THEN 'bad_innings'
    WHEN over_no < 0 OR ball_no < 1 THEN 'bad_position'
    WHEN runs_off_bat < 0 OR wide_runs < 0 OR noball_runs < 0 OR bye_runs < 0 OR legbye_runs < 0
         OR total_runs < 0 THEN 'negative_runs'
    WHEN runs_off_bat IS NULL OR wide_runs IS NULL OR noball_runs IS NULL OR bye_runs IS NULL
         OR legbye_runs IS NULL OR total_runs IS NULL THEN 'missing_runs'
    WHEN total_runs <> runs_off_bat + wide_runs + noball_runs + bye_runs + legbye_runs THEN 'total_mismatch'
  END AS problem FROM deliveries) WHERE problem IS NOT NULL"""

_STATS = ", ".join("'" + s + "'" for s in lbf.PUBLISHED_STATS)

LEADERBOARD_CATALOG_SQL = f"""WITH s AS (SELECT unnest([{_STATS}]) AS stat, generate_subscripts([{_STATS}], 1) AS si),
  y AS (SELECT unnest(range(2022, 2007, -1)) AS year, generate_subscripts(range(2022, 2007, -1), 1) AS yi)
  SELECT CAST((si - 1) * 15 + yi AS INTEGER) AS position, stat, CAST(year AS INTEGER) AS year,
    EXISTS (SELECT 1 FROM leaderboard_files f
            WHERE f.file_path = stat || '/' || stat || ' - ' || CAST(year AS VARCHAR) || '.csv') AS available
  FROM s, y"""

_DATED_MATCHES = dated("match_info")

PREPARE_MATCHES_SQL = f"SELECT * FROM {_DATED_MATCHES}"

EXPORT_MATCH_TABLE_CSV_SQL = f"""SELECT CAST(match_id AS VARCHAR) AS match_id, date,
  strftime(match_date, '%Y-%m-%d') AS match_date, season, city, venue, team1, team2, winner, player_of_match
  FROM {_DATED_MATCHES}"""

INGEST_MATCH_JSON_SQL = """SELECT file_path,
  TRY_CAST(json_extract(body, '$.meta.match_id') AS BIGINT) AS match_id,
  TRY_CAST(json_extract(body, '$.meta.revision') AS INTEGER) AS revision,
  TRY_CAST(json_extract_string(body, '$.info.dates[0]') AS DATE) AS match_date,
  json_extract_string(body, '$.info.season') AS season_label,
  json_extract_string(body, '$.info.city') AS city,
  json_extract_string(body, '$.info.venue') AS venue,
  json_extract_string(body, '$.info.teams[0]') AS team1,
  json_extract_string(body, '$.info.teams[1]') AS team2,
  json_extract_string(body, '$.info.toss.winner') AS toss_winner,
  json_extract_string(body, '$.info.toss.decision') AS toss_decision,
  json_extract_string(body, '$.info.outcome.winner') AS winner,
  json_extract_string(body, '$.info.outcome.result') AS result,
  TRY_CAST(json_extract(body, '$.info.outcome.by.runs') AS INTEGER) AS win_by_runs,
  TRY_CAST(json_extract(body, '$.info.outcome.by.wickets') AS INTEGER) AS win_by_wickets,
  json_extract_string(body, '$.info.player_of_match[0]') AS player_of_match,
  CAST(coalesce(json_array_length(body, '$.info.player_of_match'), 0) AS INTEGER) AS award_count,
  json_extract_string(body, '$.info.officials.umpires[0]') AS umpire1,
  json_extract_string(body, '$.info.officials.umpires[1]') AS umpire2
  FROM match_json_docs WHERE json_valid(body) AND json_type(body) = 'OBJECT'"""

INGEST_TEAM_JSON_SQL = """WITH d AS (SELECT file_path, body FROM team_info_docs
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
  t AS (SELECT file_path, body, json_extract_string(body, '$.version') AS version,
    unnest(range(CAST(coalesce(json_array_length(body, '$.teams'), 0) AS BIGINT))) AS i FROM d)
  SELECT file_path, CAST(i + 1 AS INTEGER) AS position, version,
    json_extract_string(body, '$.teams[' || i || '].name') AS team_name,
    json_extract_string(body, '$.teams[' || i || '].logo') AS logo_filename,
    json_extract_string(body, '$.teams[' || i || '].home.city') AS home_city,
    coalesce(from_json(json_extract(body, '$.teams[' || i || '].former_names'), '["VARCHAR"]'),
             CAST([] AS VARCHAR[])) AS former_names
  FROM t"""

_FIELDS_RE = ',("(?:[^"]|"")*"|[^,]*)'
_UNQUOTE = ("CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
            "THEN replace(x[2:-2], '\"\"', '\"') ELSE x END")

READ_LEADERBOARD_FILES_SQL = f"""WITH f AS (
    SELECT regexp_extract(file_path, '^([^/]+)/([^/]+) - ([0-9]{{4}})[.]csv$', 1) AS stat,
      regexp_extract(file_path, '^([^/]+)/([^/]+) - ([0-9]{{4}})[.]csv$', 2) AS stat_again,
      CAST(regexp_extract(file_path, '^([^/]+)/([^/]+) - ([0-9]{{4}})[.]csv$', 3) AS INTEGER) AS year,
      string_split_regex(decode(content), '\\r?\\n') AS lines
    FROM leaderboard_files
    WHERE regexp_full_match(file_path, '[^/]+/[^/]+ - [0-9]{{4}}[.]csv')),
  g AS (SELECT stat, year,
      list_transform(regexp_extract_all(',' || lines[1], '{_FIELDS_RE}', 1), lambda x: {_UNQUOTE}) AS header,
      list_filter(lines[2:], lambda l: length(l) > 0) AS entries
    FROM f WHERE stat = stat_again),
  e AS (SELECT stat, year, header, unnest(entries) AS line, generate_subscripts(entries, 1) AS row_no FROM g),
  c AS (SELECT stat, year, CAST(row_no AS INTEGER) AS row_no, header,
      list_transform(regexp_extract_all(',' || line, '{_FIELDS_RE}', 1), lambda x: {_UNQUOTE}) AS fields FROM e),
  v AS (SELECT stat, year, row_no, header, unnest(fields) AS value, generate_subscripts(fields, 1) AS i FROM c)
  SELECT stat, year, row_no, header[i] AS "column", value FROM v WHERE header[i] IS NOT NULL"""

# Raw match files in DuckDB: UTF-8 when decode() succeeds, else Latin-1 rebuilt byte by byte.
_LATIN1 = ("array_to_string(list_transform(range(octet_length(content)), lambda i: "
           "chr(CAST(('0x' || substr(hex(content), CAST(2 * i + 1 AS INTEGER), 2)) AS INTEGER))), '')")
_DECODED_FILES = f"""(SELECT file_path, modified_at, content,
    try(decode(content)) IS NOT NULL AS utf8,
    starts_with(hex(content), 'EFBBBF') AS bom,
    regexp_matches(hex(content), '^(..)*0D0A') AS crlf,
    string_split_regex(CASE WHEN try(decode(content)) IS NULL THEN {_LATIN1}
                            WHEN starts_with(hex(content), 'EFBBBF') THEN substr(try(decode(content)), 2)
                            ELSE try(decode(content)) END, '\\r?\\n') AS lines
  FROM match_files)"""
FILE_HEADERS = f"""(SELECT *, list_contains(header, 'date') OR list_contains(header, 'Date') AS date_column
  FROM (SELECT file_path, modified_at, CASE WHEN utf8 THEN 'utf-8' ELSE 'latin-1' END AS encoding, bom, crlf,
          list_transform(regexp_extract_all(',' || lines[1], '{_FIELDS_RE}', 1), lambda x: {_UNQUOTE}) AS header,
          lines FROM {_DECODED_FILES}))"""


def _field(name: str) -> str:
    v = f"fields[list_position(header, '{name}')]"
    return f"(CASE WHEN {v} IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE {v} END)"


_DATE_FIELD = ("(CASE WHEN coalesce(list_position(header, 'date'), list_position(header, 'Date')) IS NULL "
               "THEN NULL ELSE fields[coalesce(list_position(header, 'date'), list_position(header, 'Date'))] END)")

FILE_ENCODING_REPORT_SQL = f"""SELECT file_path, encoding, bom, crlf, date_column,
    CAST(len(list_filter(lines[2:], lambda l: length(l) > 0)) AS BIGINT) AS data_lines,
    CAST(len(list_filter(lines[2:], lambda l: length(l) > 0
         AND len(regexp_extract_all(',' || l, '{_FIELDS_RE}', 1)) < len(header))) AS BIGINT) AS short_lines
  FROM {FILE_HEADERS}"""

BOUND_FILE_ROWS = f"""(WITH l AS (
    SELECT file_path, modified_at, encoding, header, unnest(lines) AS line,
      generate_subscripts(lines, 1) AS line_no
    FROM {FILE_HEADERS} WHERE date_column),
  f AS (SELECT file_path, modified_at, encoding, header, CAST(line_no AS INTEGER) AS line_no,
      list_transform(regexp_extract_all(',' || line, '{_FIELDS_RE}', 1), lambda x: {_UNQUOTE}) AS fields
    FROM l WHERE line_no > 1 AND length(line) > 0)
  SELECT file_path, line_no, modified_at, encoding,
      list_contains(header, 'Season') AS has_season, {_field('Season')} AS own_season,
      TRY_CAST({_field('match_id')} AS BIGINT) AS match_id,
      (CASE WHEN {_DATE_FIELD} IN ('', 'NA', 'N/A', 'null', 'NaN', 'nan') THEN NULL ELSE {_DATE_FIELD} END) AS date,
      {_field('city')} AS city, {_field('venue')} AS venue, {_field('team1')} AS team1,
      {_field('team2')} AS team2, {_field('toss_winner')} AS toss_winner,
      {_field('toss_decision')} AS toss_decision, {_field('result')} AS result, {_field('winner')} AS winner,
      TRY_CAST({_field('win_by_runs')} AS INTEGER) AS win_by_runs,
      TRY_CAST({_field('win_by_wickets')} AS INTEGER) AS win_by_wickets,
      {_field('player_of_match')} AS player_of_match, {_field('umpire1')} AS umpire1,
      {_field('umpire2')} AS umpire2
    FROM f WHERE len(fields) = len(header))"""

LOAD_MATCH_FILES_SQL = f"""SELECT file_path, line_no, encoding, match_id, match_date, season, city, venue, team1,
    team2, toss_winner, toss_decision, result, winner, win_by_runs, win_by_wickets, player_of_match,
    umpire1, umpire2
  FROM {dated(BOUND_FILE_ROWS)}"""

MATCH_FILES_INCREMENTAL_LOAD_SQL = f"""SELECT file_path, line_no, match_id, match_date, season, team1, team2, winner
  FROM {dated(BOUND_FILE_ROWS)}"""

MERGE_MATCH_FILES_INTO_MATCHES_SQL = f"""WITH c AS (
    SELECT match_id, 'table' AS source, updated_at AS version_time, date, city, team1, team2, toss_winner,
      toss_decision, winner, player_of_match, 0 AS is_file, CAST(NULL AS VARCHAR) AS file_path,
      CAST(NULL AS INTEGER) AS line_no
    FROM match_info
    UNION ALL
    SELECT match_id, 'file', modified_at, date, city, team1, team2, toss_winner, toss_decision, winner,
      player_of_match, 1, file_path, line_no
    FROM {BOUND_FILE_ROWS})
  SELECT match_id, source, version_time, date, city, team1, team2, toss_winner, toss_decision, winner,
    player_of_match
  FROM c WHERE match_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id
    ORDER BY version_time DESC, is_file DESC, file_path DESC NULLS LAST, line_no DESC NULLS LAST) = 1"""
