"""Flattening JSON documents held in table columns.

Match documents nest the record under ``meta`` and ``info``; team documents
hold an array of team entries. A body is valid if it is one JSON object, whatever
types its fields have; a field of an unexpected type is read as null. Bodies that
are not valid are quarantined. If an object repeats a key, its last value counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class ParsedDocs:
    rows: DataFrame
    quarantine: DataFrame


@contextmanager
def _repeated_keys_allowed(spark: SparkSession):
    """Expressions built inside read JSON objects that repeat a key, the last value counting."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _is_object(body: Column) -> Column:
    """Whether ``body`` is one JSON object and nothing else.

    Parsers stop behind a first value. What follows it can close a bracket or a brace put
    around the body, but not both.
    """
    in_list = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))) == F.array(F.lit("body"))
    return F.coalesce(in_list & in_object & body.rlike(r"^\s*\{"), F.lit(False))


def _parse(docs: DataFrame) -> DataFrame:
    """``docs`` with the parsed body as ``_doc``, null if it is not a single JSON object."""
    with _repeated_keys_allowed(docs.sparkSession):
        parsed = docs.withColumn("_doc", F.when(_is_object(F.col("body")), F.try_parse_json("body")))
        parsed.schema  # resolves the expression while the setting holds
    return parsed


def _quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_doc").isNull()).select("file_path", "body", F.lit("invalid_json").alias("problem"))


def _field(path: str, kind: str = "string", doc: str = "_doc") -> Column:
    return F.try_variant_get(doc, f"$.{path}", kind)


def ingest_match_json(docs: DataFrame, keep: Sequence[str] = ()) -> ParsedDocs:
    """One match row per valid document; invalid bodies go to the quarantine with their path.

    ``keep`` names further columns of ``docs`` to carry along.
    """
    parsed = _parse(docs)
    awards = F.coalesce(F.size(_field("info.player_of_match", "array<string>")), F.lit(0))
    rows = parsed.where(F.col("_doc").isNotNull()).select(
        "file_path",
        _field("meta.match_id", "bigint").alias("match_id"),
        _field("meta.revision", "int").alias("revision"),
        F.try_to_date(_field("info.dates[0]"), "yyyy-MM-dd").alias("match_date"),
        _field("info.season").alias("season_label"),
        _field("info.city").alias("city"),
        _field("info.venue").alias("venue"),
        _field("info.teams[0]").alias("team1"),
        _field("info.teams[1]").alias("team2"),
        _field("info.toss.winner").alias("toss_winner"),
        _field("info.toss.decision").alias("toss_decision"),
        _field("info.outcome.winner").alias("winner"),
        _field("info.outcome.result").alias("result"),
        _field("info.outcome.by.runs", "int").alias("win_by_runs"),
        _field("info.outcome.by.wickets", "int").alias("win_by_wickets"),
        _field("info.player_of_match[0]").alias("player_of_match"),
        F.greatest(awards, F.lit(0)).cast("int").alias("award_count"),
        _field("info.officials.umpires[0]").alias("umpire1"),
        _field("info.officials.umpires[1]").alias("umpire2"), *keep)
    return ParsedDocs(rows, _quarantined(parsed))


def ingest_team_json(docs: DataFrame) -> ParsedDocs:
    """One row per team entry of every valid team document, numbered from 1 within it."""
    parsed = _parse(docs)
    entries = parsed.where(F.col("_doc").isNotNull()).select(
        "file_path", _field("version").alias("version"), F.posexplode(_field("teams", "array<variant>")).alias("pos", "t"))
    rows = entries.select(
        "file_path", (F.col("pos") + 1).cast("int").alias("position"), "version",
        _field("name", doc="t").alias("team_name"), _field("logo", doc="t").alias("logo_filename"),
        _field("home.city", doc="t").alias("home_city"),
        F.coalesce(_field("former_names", "array<string>", "t"), F.array().cast("array<string>")).alias("former_names"))
    return ParsedDocs(rows, _quarantined(parsed))
