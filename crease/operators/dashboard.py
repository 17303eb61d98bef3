"""Dashboard figures counted from match rows, and what changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.dates import parse_match_date, season_label
from crease.functions.teams import canonical_team
from crease.operators.common import latest_by
from crease.operators.prepare import canonical_team_names, with_match_date

# Each figure counts matches by the values of one column.
FIGURES = {"wins": "winner", "toss_wins": "toss_winner", "toss_decisions": "toss_decision",
           "awards": "player_of_match", "matches_hosted": "city"}
# Of versions as new as each other a row of a raw file counts, then the match table, then a document.
PRECEDENCE = ("document", "table", "file")


def counted_names(rows: DataFrame, keys: list[str], label: str, names: dict[str, Column]) -> DataFrame:
    """(keys, ``label``, name, n): rows per non-null value of each of ``names``.

    All figures come from one pass, and each task adds up its own rows before the shuffle.
    """
    entries = F.array(*(F.struct(F.lit(figure).alias(label), name.alias("name")) for figure, name in names.items()))
    return (rows.select(*keys, F.explode(entries).alias("entry")).select(*keys, "entry.*")
                .where("name is not null").groupBy(*keys, label, "name").agg(F.count("*").alias("n")))


def newest_from_all_sources(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """The newest version of each match, whole, with ``match_date`` and ``season``.

    ``candidates`` are versions from the match table and raw files, ``documents`` parsed match
    documents with ``received_at``. Documents of the same time go by revision, then by path.
    """
    given = (documents.where("match_id is not null")
                      .withColumns({"source": F.lit("document"), "version_time": F.col("received_at")})
                      .withColumnRenamed("match_date", "document_date"))
    shared = [name for name in candidates.columns if name in given.columns]
    versions = candidates.unionByName(given.select(*shared, "revision", "document_date"), allowMissingColumns=True)
    order = F.struct("version_time", F.array_position(F.lit(list(PRECEDENCE)), F.col("source")), "revision", "file_path", "line_no")
    newest = latest_by(versions, ["match_id"], order)
    date = F.when(F.col("source") == "document", F.col("document_date")).otherwise(parse_match_date("date"))
    return newest.withColumn("match_date", date).withColumn("season", season_label("match_date")).drop("document_date")


def season_figures(matches: DataFrame) -> DataFrame:
    """(season, metric, name, n) of every dashboard figure; franchises count under their current names."""
    names = {"matches": F.lit("all")} | {figure: F.col(column) for figure, column in FIGURES.items()}
    return counted_names(canonical_team_names(matches), ["season"], "metric", names)


def file_figures(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """(file_path, report, name, n, missing_column): the figures that each raw match file gives by itself.

    ``rows`` are the loaded lines with ``own_season``, null unless the file has a Season column,
    ``headers`` one row per file. A figure whose column the header lacks is one row that names
    the column; a file without a date column has that row alone.
    """
    season = F.when(F.array_contains("header", "Season"), F.col("own_season")).otherwise(F.col("season"))
    names = {"seasons": season} | {figure: canonical_team(column) if column in ("winner", "toss_winner") else F.col(column)
                                   for figure, column in FIGURES.items()}
    counted = counted_names(rows, ["file_path"], "report", names).withColumn("missing_column", F.lit(None).cast("string"))
    lacking = lambda report, column: F.struct(F.lit(report).alias("report"), F.lit(column).alias("missing_column"))
    absent = F.filter(F.array(*(lacking(*figure) for figure in FIGURES.items())),
                      lambda figure: ~F.array_contains("header", figure["missing_column"]))
    warnings = headers.select("file_path", F.explode(F.when(F.col("date_column"), absent)
                                                      .otherwise(F.array(lacking("file", "date")))).alias("warning"))
    return counted.unionByName(warnings.select("file_path", "warning.*"), allowMissingColumns=True)


def match_changes(m: DataFrame) -> DataFrame:
    """(match_id, changed_at, field, old_value, new_value): every correction of a match record.

    Each version is compared with the one before it. The derived season is a field too, as it
    decides which season's figures count the match. Copies of a version are reduced to one
    before they are sorted, so a record repeated in the feed costs no more than others.
    """
    versions = with_match_date(latest_by(m, ["match_id", "updated_at"], "updated_at")).drop("match_date")
    fields = [name for name in versions.columns if name not in ("match_id", "updated_at")]
    values = F.array(*(F.col(name).cast("string") for name in fields))
    before = F.lag("values").over(Window.partitionBy("match_id").orderBy("updated_at"))
    rows = versions.select("match_id", "updated_at", values.alias("values")).withColumn("before", before)
    pairs = F.arrays_zip(F.lit(fields).alias("field"), F.col("before").alias("old_value"), F.col("values").alias("new_value"))
    changed = F.filter(pairs, lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"]))
    return (rows.where("before is not null")
                .select("match_id", F.col("updated_at").alias("changed_at"), F.explode(changed).alias("change"))
                .select("match_id", "changed_at", "change.*"))
