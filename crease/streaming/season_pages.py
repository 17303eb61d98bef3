"""Season pages that follow match records as they arrive and are corrected.

A page lists, for one season, the matches played, won and tossed for by every franchise and
those hosted by every city. Each batch stores only what it changes: a match counts once in
its new figures, and a correction takes it out of the old ones, whatever season they belong
to. Changes are stored by season, so opening a season reads its folder alone.

A batch works out its changes from the records of earlier batches and replaces its own output
when it is replayed, so a restart neither loses nor doubles matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.common import latest_by
from crease.operators.prepare import canonical_team_names, derive_season
from crease.plans.duckdb_sql import LATEST_MATCHES, canon, dated
from crease.plans.tables import read_current, upsert_latest
from crease.session import run_folder
from crease.streaming.feeds import FeedLocation, read_feed, run_available, table_feed

RECORD_COLUMNS = ["match_id", "updated_at", "season", "team1", "team2", "winner", "toss_winner", "city"]
CHANGE_SCHEMA = "metric string, name string, n bigint, season string, batch bigint"


def page_entries(records: DataFrame, counted: int) -> DataFrame:
    """(season, metric, name, n): the entries of every match, each counted ``counted`` times."""
    played = F.transform(F.array_distinct(F.array("team1", "team2")), lambda team: F.struct(F.lit("played").alias("metric"), team.alias("name")))
    single = {"wins": "winner", "toss_wins": "toss_winner", "matches_hosted": "city"}
    others = F.array(*(F.struct(F.lit(metric).alias("metric"), F.col(name).alias("name")) for metric, name in single.items()))
    entries = records.select("season", F.explode(F.concat(played, others)).alias("entry")).select("season", "entry.*")
    return entries.where("name is not null").withColumn("n", F.lit(counted).cast("bigint"))


def read_pages(spark: SparkSession, pages: str, season: str | None = None) -> DataFrame:
    """(season, metric, name, n) of all seasons, or of one, which reads that season's folder only."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(pages)
    if season is not None:
        changes = changes.where(F.col("season") == season)
    return changes.groupBy("season", "metric", "name").agg(F.sum("n").alias("n")).where("n > 0")


def run_season_pages(spark: SparkSession, feed: FeedLocation, out: str, season: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Bring the pages under ``out`` up to date with ``feed`` and read them.

    A ``Season`` column of the feed is taken as it is; without one, seasons come from the date.
    """
    records, pages = f"{out}/records", f"{out}/pages"

    def merge(batch: DataFrame, batch_id: int) -> None:
        named = canonical_team_names(derive_season(batch)).select(*RECORD_COLUMNS)
        newest = latest_by(named, ["match_id"], "updated_at")
        before = read_current(spark, records, ["match_id"], "updated_at", before_batch=batch_id)
        if before is None:
            changes = page_entries(newest, 1)
        else:
            of_match = before.join(newest.select("match_id", F.col("updated_at").alias("now")), "match_id")
            late = of_match.where("now <= updated_at").select("match_id")
            changes = page_entries(newest.join(late, "match_id", "left_anti"), 1).unionByName(
                page_entries(of_match.where("now > updated_at"), -1))
        summed = changes.groupBy("season", "metric", "name").agg(F.sum("n").alias("n")).where("n <> 0")
        (summed.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
               .option("partitionOverwriteMode", "dynamic").partitionBy("season", "batch").parquet(pages))
        upsert_latest(spark, records, named, ["match_id"], "updated_at", batch_id)

    run_available(read_feed(spark, feed, max_files).writeStream.foreachBatch(merge), f"{out}/_checkpoint")
    return read_pages(spark, pages, season)


def season_pages_stream(spark: SparkSession, data_dir: str, season: str | None = None) -> DataFrame:
    """Matches played, won, tossed for and hosted per season, kept current as records arrive."""
    return run_season_pages(spark, table_feed(spark, data_dir, "match_info"), run_folder(spark, "season_pages_stream"), season)


# DuckDB statement of the pages once every record has arrived.
SEASON_PAGES_SQL = f"""WITH m AS (SELECT season, {canon('team1')} AS team1, {canon('team2')} AS team2,
    {canon('winner')} AS winner, {canon('toss_winner')} AS toss_winner, city FROM {dated(LATEST_MATCHES)}),
  e AS (SELECT season, 'played' AS metric, team1 AS name FROM m
    UNION ALL SELECT season, 'played', team2 FROM m WHERE team2 IS DISTINCT FROM team1
    UNION ALL SELECT season, 'wins', winner FROM m UNION ALL SELECT season, 'toss_wins', toss_winner FROM m
    UNION ALL SELECT season, 'matches_hosted', city FROM m)
  SELECT season, metric, name, count(*) AS n FROM e WHERE name IS NOT NULL GROUP BY ALL"""
