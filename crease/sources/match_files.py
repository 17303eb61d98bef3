"""Loading raw match CSV files.

Input: a table of files, one row per file (``file_path``, ``content`` bytes,
``modified_at``). Each file is decoded as UTF-8 when all of its bytes are
valid UTF-8 (a leading byte-order mark dropped), else as Latin-1. The first
line names the columns, in any order; ``Date`` is accepted for ``date``.
Every later line is a match record bound to the header by name.

Bad input is set aside rather than failing the load:

* files without a date column are rejected whole;
* lines whose field count differs from the header's are quarantined.

All of it runs as column expressions on the file rows and one ``explode``
into lines, so files are spread over tasks and never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.dates import parse_match_date, season_label
from crease.sources.csv_text import csv_fields, field_by_name, null_if_token, split_lines

BOM = bytes([0xEF, 0xBB, 0xBF])

TEXT_COLUMNS = ["city", "venue", "team1", "team2", "toss_winner", "toss_decision", "result",
                "winner", "player_of_match", "umpire1", "umpire2"]
INT_COLUMNS = ["win_by_runs", "win_by_wickets"]
DATE_NAMES = ["date", "Date"]

LOADED_COLUMNS = ["file_path", "line_no", "encoding", "match_id", "match_date", "season", "city",
                  "venue", "team1", "team2", "toss_winner", "toss_decision", "result", "winner",
                  "win_by_runs", "win_by_wickets", "player_of_match", "umpire1", "umpire2"]


@dataclass
class LoadedMatchFiles:
    """Result of a load: clean rows, quarantined lines and rejected files."""
    matches: DataFrame
    bad_lines: DataFrame
    rejected_files: DataFrame


def _has_bom() -> Column:
    return F.substring(F.col("content"), 1, 3) == F.lit(BOM)


def _is_utf8() -> Column:
    return F.is_valid_utf8(F.col("content").cast("string"))


def decoded_files(files: DataFrame) -> DataFrame:
    """File rows with ``encoding``, ``bom``, decoded ``text`` and parsed ``header``."""
    utf8 = _is_utf8()
    body = F.when(_has_bom(), F.expr("substring(content, 4)")).otherwise(F.col("content"))
    text = F.when(utf8, F.decode(body, "UTF-8")).otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    out = files.select(
        "file_path", "modified_at",
        F.when(utf8, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        _has_bom().alias("bom"),
        F.col("content").contains(F.lit(b"\r\n")).alias("crlf"),
        split_lines(text).alias("lines"))
    header = csv_fields(F.element_at("lines", 1))
    return out.withColumn("header", header).withColumn(
        "date_column", F.exists("header", lambda h: h.isin(*DATE_NAMES)))


def file_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty line after the header, with its fields and line number."""
    dec = decoded_files(files)
    lines = dec.select("file_path", "modified_at", "encoding", "header", "date_column",
                       F.posexplode("lines").alias("pos", "line"))
    return (lines.where((F.col("pos") > 0) & (F.length("line") > 0))
                 .withColumn("line_no", (F.col("pos") + 1).cast("int"))
                 .withColumn("fields", csv_fields(F.col("line")))
                 .drop("pos"))


def bind_match_fields(lines: DataFrame) -> DataFrame:
    """Typed match columns from header-bound fields; null tokens become null."""
    def field(name):
        return null_if_token(field_by_name(F.col("header"), F.col("fields"), name))

    date_text = field(DATE_NAMES)
    cols = {
        "match_id": field("match_id").try_cast("bigint"),
        "date": date_text,
        **{c: field(c) for c in TEXT_COLUMNS},
        **{c: field(c).try_cast("int") for c in INT_COLUMNS},
    }
    bound = lines.withColumns(cols)
    return (bound.withColumn("match_date", parse_match_date("date"))
                 .withColumn("season", season_label("match_date")))


def file_headers(files: DataFrame) -> DataFrame:
    """Per file: encoding, parsed header and whether it names a date column.

    Only the first line is split into fields.
    """
    utf8 = _is_utf8()
    body = F.when(_has_bom(), F.expr("substring(content, 4)")).otherwise(F.col("content"))
    text = F.when(utf8, F.decode(body, "UTF-8")).otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    first = F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")
    out = files.select("file_path", F.when(utf8, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
                       csv_fields(first).alias("header"))
    return out.withColumn("date_column", F.exists("header", lambda h: h.isin(*DATE_NAMES)))


def load_match_files(files: DataFrame, lines: DataFrame | None = None) -> LoadedMatchFiles:
    """Clean match rows of all files, plus what was set aside and why.

    ``lines`` may pass ``file_lines(files)`` already computed (for example
    persisted by a job that writes all three outputs), so files are decoded once.
    """
    lines = file_lines(files) if lines is None else lines
    width_ok = F.size("fields") == F.size("header")
    good = bind_match_fields(lines.where(F.col("date_column") & width_ok))
    bad_lines = (lines.where(F.col("date_column") & ~width_ok)
                      .select("file_path", "line_no", "line",
                              F.size("fields").alias("fields"), F.size("header").alias("expected"),
                              F.lit("field_count").alias("problem")))
    rejected = (file_headers(files).where(~F.col("date_column"))
                .select("file_path", "encoding", F.lit("no_date_column").alias("problem")))
    return LoadedMatchFiles(good, bad_lines, rejected)


def file_encoding_report(files: DataFrame) -> DataFrame:
    """Per file: encoding, byte-order mark, CRLF, date column, data and short line counts.

    Line counts are computed on each file's own row with array functions, so the
    report needs no shuffle.
    """
    dec = decoded_files(files)
    data = F.filter("lines", lambda line, i: (i > 0) & (F.length(line) > 0))
    short = F.filter(data, lambda line: F.size(csv_fields(line)) < F.size(F.col("header")))
    return (dec.select("file_path", "encoding", "bom", "crlf", "date_column",
                       F.size(data).cast("long").alias("data_lines"),
                       F.size(short).cast("long").alias("short_lines"))
               .orderBy("file_path"))


def qualified(spark, path: str) -> str:
    """``path`` as the file system writes it in file listings (scheme included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def read_raw_files(spark, path: str, pattern: str = "*.csv", recursive: bool = True) -> DataFrame:
    """Files under ``path`` as rows (``file_path``, ``content``, ``modified_at``).

    Uses Spark's ``binaryFile`` source, so raw files on storage feed the same
    loaders as the file tables. ``file_path`` is relative to ``path``.
    """
    raw = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                .option("recursiveFileLookup", str(recursive).lower()).load(path))
    prefix = qualified(spark, path) + "/"
    # Listed paths percent-encode characters such as spaces; a literal "+" stays
    # as it is, so protect it from form-style decoding (which reads "+" as a space).
    full = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    rel = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 30)).otherwise(full)
    return raw.select(rel.alias("file_path"), "content", F.col("modificationTime").alias("modified_at"))


def read_match_files_from(spark, path: str) -> LoadedMatchFiles:
    """Load every raw match CSV file under ``path`` on storage."""
    return load_match_files(read_raw_files(spark, path))


TEAM_METADATA_COLUMNS = ["team_name", "logo_filename", "short_name", "home_city", "first_season"]
TEAM_METADATA_SCHEMA = ("row_order int, team_name string, logo_filename string, short_name string, "
                        "home_city string, first_season int")


def read_team_metadata(spark, path: str) -> DataFrame:
    """A team metadata CSV file, keeping file order as ``row_order`` (1 for the first team).

    A missing path gives an empty table, so a logo lookup against it finds
    nothing instead of failing. Columns bind by header name; absent ones are null.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], TEAM_METADATA_SCHEMA)
    lines = file_lines(read_raw_files(spark, path))
    cols = {c: null_if_token(field_by_name(F.col("header"), F.col("fields"), c))
            for c in TEAM_METADATA_COLUMNS}
    cols["first_season"] = cols["first_season"].try_cast("int")
    return (lines.where(F.size("fields") == F.size("header")).withColumns(cols)
                 .select((F.col("line_no") - 1).cast("int").alias("row_order"), *TEAM_METADATA_COLUMNS))
