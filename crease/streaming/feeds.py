"""Streaming jobs over the ball-by-ball feed and the raw match-file feed.

Every job reads its source with ``readStream`` (a folder of Parquet files;
each new file is new input), keeps progress in a checkpoint folder and
writes each micro-batch with ``foreachBatch`` so that a replayed batch after a
failure gives the same table:

* upserts keep, per key, the row with the greatest version, so merging a
  batch twice changes nothing; a batch writes only its own rows, and many
  batches are folded into one as the table grows;
* appends go to a folder named by the batch id and overwrite it on replay.

A stopped job restarted on the same checkpoint resumes after the last
committed batch, neither losing nor repeating input.

Without a watermark, aggregations keep one state row per key (per innings,
batter, window or match) and accept rows however late; this is what the
reports need, and the state is bounded by the number of keys, not rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scoring import legal_ball
from crease.operators.prepare import DELIVERY_KEY
from crease.plans.tables import TableWriter, finished_folders, write_parquet
from crease.session import run_folder
from crease.sources import match_files as mf
from crease.sources.tables import table_path

DEDUPED_COLUMNS = ["match_id", "innings", "over_no", "ball_no", "batsman", "bowler",
                   "runs_off_bat", "wide_runs", "noball_runs", "bye_runs", "legbye_runs",
                   "total_runs", "player_dismissed", "dismissal_kind", "bowled_at", "recorded_at"]


@dataclass
class FeedLocation:
    """Where a feed's files arrive: a folder and a file-name pattern within it."""
    folder: str
    pattern: str = "*.parquet"


def table_feed(spark: SparkSession, data_dir: str, table: str) -> FeedLocation:
    """The feed of one table of a data folder, which is a Parquet file or a folder of them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return FeedLocation(table_path(data_dir, table), "*")
    return FeedLocation(data_dir, path.getName())


def read_feed(spark: SparkSession, feed: FeedLocation, max_files: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame, schema taken from the files already there."""
    path_schema = spark.read.option("pathGlobFilter", feed.pattern).parquet(feed.folder).schema
    r = spark.readStream.schema(path_schema).option("pathGlobFilter", feed.pattern)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(feed.folder)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process what has arrived since the last run on ``checkpoint``, then stop."""
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def run_dedupe_deliveries(spark: SparkSession, feed: FeedLocation, out: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep one current row per delivery position, the one recorded last."""
    table = TableWriter(spark, f"{out}/deliveries", DELIVERY_KEY, "recorded_at")
    run_available(read_feed(spark, feed, max_files).writeStream.foreachBatch(table.upsert), f"{out}/_checkpoint")
    return table.read(few_repeats=True)  # most deliveries are recorded once


def dedupe_delivery_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of the ball-by-ball feed: one current row per delivery."""
    out = run_folder(spark, "dedupe_delivery_feed_stream")
    return run_dedupe_deliveries(spark, table_feed(spark, data_dir, "deliveries"), out).select(*DEDUPED_COLUMNS)


def innings_scores(current: DataFrame) -> DataFrame:
    return current.groupBy("match_id", "innings").agg(
        F.sum("total_runs").cast("long").alias("runs"),
        F.count("player_dismissed").alias("wickets"),
        F.count_if(legal_ball()).alias("legal_balls"),
        F.max("bowled_at").alias("last_bowled_at"))


def run_live_innings_scores(spark: SparkSession, feed: FeedLocation, out: str,
                            max_files: int | None = None) -> DataFrame:
    """Running score per innings over de-duplicated deliveries.

    The stream keeps the current deliveries, with only the columns a score needs; scores are
    summed from them when read, so a correction never has to be taken out of a stored sum.
    """
    table = TableWriter(spark, f"{out}/deliveries", DELIVERY_KEY, "recorded_at")
    needed = [*DELIVERY_KEY, "total_runs", "player_dismissed", "wide_runs", "noball_runs",
              "bowled_at", "recorded_at"]
    stream = read_feed(spark, feed, max_files).select(*needed)
    run_available(stream.writeStream.foreachBatch(table.upsert), f"{out}/_checkpoint")
    return innings_scores(table.read())


def live_innings_scores_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running score of every innings from the live feed, after de-duplicating deliveries."""
    out = run_folder(spark, "live_innings_scores_stream")
    return run_live_innings_scores(spark, table_feed(spark, data_dir, "deliveries"), out)


def _run_keyed_aggregate(spark: SparkSession, aggregated: DataFrame, keys: list[str],
                         out: str) -> DataFrame:
    """Run a streaming aggregation in update mode, upserting changed keys per batch."""
    table = TableWriter(spark, f"{out}/result", keys, "_batch")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.withColumn("_batch", F.lit(batch_id)), batch_id)

    run_available(aggregated.writeStream.outputMode("update").foreachBatch(merge), f"{out}/_checkpoint")
    return table.read().drop("_batch")


def run_batting_totals(spark: SparkSession, feed: FeedLocation, out: str,
                       max_files: int | None = None) -> DataFrame:
    d = read_feed(spark, feed, max_files).where(F.col("batsman").isNotNull())
    agg = d.groupBy(F.col("batsman").alias("player")).agg(
        F.sum("runs_off_bat").cast("long").alias("total_runs"),
        F.count_if(legal_ball()).alias("balls_faced"),
        F.count_if(F.col("runs_off_bat") == 4).alias("fours"),
        F.count_if(F.col("runs_off_bat") == 6).alias("sixes"))
    return _run_keyed_aggregate(spark, agg, ["player"], out)


def streaming_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting totals per batter, maintained as the feed arrives."""
    out = run_folder(spark, "streaming_batting_totals")
    return run_batting_totals(spark, table_feed(spark, data_dir, "deliveries"), out)


def run_delivery_windows(spark: SparkSession, feed: FeedLocation, out: str,
                         max_files: int | None = None, minutes: int = 10) -> DataFrame:
    d = read_feed(spark, feed, max_files)
    agg = (d.groupBy(F.window("bowled_at", f"{minutes} minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.sum("total_runs").cast("long").alias("runs"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "deliveries", "runs"))
    return _run_keyed_aggregate(spark, agg, ["window_start"], out)


def delivery_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and runs per ten-minute tumbling window of bowling time."""
    out = run_folder(spark, "delivery_windows_stream")
    return run_delivery_windows(spark, table_feed(spark, data_dir, "deliveries"), out)


def run_late_deliveries(spark: SparkSession, feed: FeedLocation, out: str,
                        max_files: int | None = None, allowance_seconds: int = 3600) -> DataFrame:
    d = read_feed(spark, feed, max_files)
    delay_us = F.unix_micros("recorded_at") - F.unix_micros("bowled_at")
    late = d.where(delay_us > allowance_seconds * 1_000_000)
    agg = late.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.floor(F.max(delay_us) / 1_000_000).cast("long").alias("max_delay_seconds"))
    return _run_keyed_aggregate(spark, agg, ["match_id"], out)


def late_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per match, rows recorded more than an hour after they were bowled."""
    out = run_folder(spark, "late_delivery_monitor")
    return run_late_deliveries(spark, table_feed(spark, data_dir, "deliveries"), out)


INCREMENTAL_COLUMNS = ["file_path", "line_no", "match_id", "match_date", "season", "team1",
                       "team2", "winner"]


def run_match_files_load(spark: SparkSession, feed: FeedLocation, out: str,
                         max_files: int | None = None) -> DataFrame:
    """Load each arriving match file once: clean rows appended, bad lines and files set aside.

    The processed-file log holds every file path loaded so far; a batch loads
    only files absent from it. Outputs of batch ``n`` are written to folders
    named ``batch=n`` with overwrite, so a replayed batch replaces its own
    output instead of adding to it.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        seen_path = f"{out}/processed_files"
        seen = None
        finished = [f"{seen_path}/{name}" for name in finished_folders(spark, seen_path)]
        if finished:
            logged = spark.read.option("basePath", seen_path).parquet(*finished)
            seen = logged.where(F.col("batch") < batch_id).select("file_path")
        files = batch if seen is None else batch.join(seen, "file_path", "left_anti")
        files = files.dropDuplicates(["file_path"]).persist()
        loaded = mf.load_match_files(files)
        write_parquet(loaded.matches.select(*mf.LOADED_COLUMNS), f"{out}/matches/batch={batch_id}")
        write_parquet(loaded.bad_lines, f"{out}/quarantine_lines/batch={batch_id}")
        write_parquet(loaded.rejected_files, f"{out}/rejected_files/batch={batch_id}")
        write_parquet(files.select("file_path", "modified_at"), f"{seen_path}/batch={batch_id}")
        files.unpersist()

    run_available(read_feed(spark, feed, max_files).writeStream.foreachBatch(load), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/matches").select(*INCREMENTAL_COLUMNS)


def match_files_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental, restartable load of arriving raw match files, each exactly once."""
    out = run_folder(spark, "match_files_incremental_load")
    return run_match_files_load(spark, table_feed(spark, data_dir, "match_files"), out)


def table_content(current: DataFrame) -> DataFrame:
    """(match_id, deliveries, total_runs, last_recorded_at): what a stored delivery table holds of each match."""
    return current.groupBy("match_id").agg(F.count("*").alias("deliveries"), F.sum("total_runs").cast("long").alias("total_runs"),
                                           F.max("recorded_at").alias("last_recorded_at"))


# Check SQL (DuckDB) stating each feed job's final result once every row has arrived.
_LATEST_DELIVERIES = """(SELECT * FROM deliveries
  QUALIFY row_number() OVER (PARTITION BY match_id, innings, over_no, ball_no ORDER BY recorded_at DESC) = 1)"""

DEDUPE_DELIVERY_FEED_STREAM_SQL = f"SELECT {', '.join(DEDUPED_COLUMNS)} FROM {_LATEST_DELIVERIES}"

LIVE_INNINGS_SCORES_STREAM_SQL = f"""SELECT match_id, innings, CAST(sum(total_runs) AS BIGINT) AS runs,
  count(player_dismissed) AS wickets,
  count(*) FILTER (WHERE coalesce(wide_runs = 0 AND noball_runs = 0, false)) AS legal_balls,
  max(bowled_at) AS last_bowled_at
  FROM {_LATEST_DELIVERIES} GROUP BY ALL"""

STREAMING_BATTING_TOTALS_SQL = """SELECT batsman AS player, CAST(sum(runs_off_bat) AS BIGINT) AS total_runs,
  count(*) FILTER (WHERE coalesce(wide_runs = 0 AND noball_runs = 0, false)) AS balls_faced,
  count(*) FILTER (WHERE runs_off_bat = 4) AS fours, count(*) FILTER (WHERE runs_off_bat = 6) AS sixes
  FROM deliveries WHERE batsman IS NOT NULL GROUP BY 1"""

DELIVERY_WINDOWS_STREAM_SQL = """SELECT to_timestamp(b * 600) AS window_start, to_timestamp(b * 600 + 600) AS window_end,
  count(*) AS deliveries, CAST(sum(total_runs) AS BIGINT) AS runs
  FROM (SELECT *, CAST(floor(epoch(bowled_at) / 600) AS BIGINT) AS b FROM deliveries) GROUP BY b"""

LATE_DELIVERY_MONITOR_SQL = """SELECT match_id, count(*) AS late_rows,
  CAST(max(delay_us) // 1000000 AS BIGINT) AS max_delay_seconds FROM (
  SELECT match_id, epoch_us(recorded_at) - epoch_us(bowled_at) AS delay_us FROM deliveries)
  WHERE delay_us > CAST(3600 AS BIGINT) * 1000000 GROUP BY 1"""

DELIVERY_TABLE_CONTENT_SQL = f"""SELECT match_id, count(*) AS deliveries, CAST(sum(total_runs) AS BIGINT) AS total_runs,
  max(recorded_at) AS last_recorded_at FROM {_LATEST_DELIVERIES} GROUP BY 1"""
