"""Data checks on the ball-by-ball feed and match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.common import most_frequent
from crease.operators.prepare import latest_match_records

RUN_COLUMNS = ["runs_off_bat", "wide_runs", "noball_runs", "bye_runs", "legbye_runs", "total_runs"]
QUARANTINE_COLUMNS = ["match_id", "innings", "over_no", "ball_no", "recorded_at", "problem"]


def delivery_problem() -> F.Column:
    """The first rule a delivery breaks, in this order, or null for a clean row."""
    negative = F.lit(False)
    missing = F.lit(False)
    for c in RUN_COLUMNS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
        missing = missing | F.col(c).isNull()
    parts = F.col("runs_off_bat") + F.col("wide_runs") + F.col("noball_runs") + \
        F.col("bye_runs") + F.col("legbye_runs")
    return (F.when(~F.coalesce(F.col("innings").isin(1, 2), F.lit(False)), F.lit("bad_innings"))
             .when(F.coalesce((F.col("over_no") < 0) | (F.col("ball_no") < 1), F.lit(False)),
                   F.lit("bad_position"))
             .when(negative, F.lit("negative_runs"))
             .when(missing, F.lit("missing_runs"))
             .when(F.col("total_runs") != parts, F.lit("total_mismatch")))


def with_delivery_problem(d: DataFrame) -> DataFrame:
    return d.withColumn("problem", delivery_problem())


def match_result_check(d: DataFrame, m: DataFrame) -> DataFrame:
    """Matches whose recorded winner is not the side that scored more runs.

    Newest record per match with a winner and a normal result. Each innings'
    batting side is its most frequent batting_team; runs are summed per match
    and side. Only matches with exactly two sides and unequal runs are judged.
    """
    innings = most_frequent(d, ["match_id", "innings"], "batting_team", "team",
                            sums={"runs": "total_runs"})
    sides = innings.groupBy("match_id", "team").agg(F.sum("runs").cast("long").alias("runs"))
    per_match = sides.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_sides"),
        F.max_by(F.struct("team", "runs"), "runs").alias("top"),
        F.min("runs").alias("other_runs"),
        F.max("runs").alias("top_runs"))
    judged = per_match.where((F.col("n_sides") == 2) & (F.col("top_runs") != F.col("other_runs")))
    cur = (latest_match_records(m.select("match_id", "winner", "result", "updated_at"))
           .where(F.col("winner").isNotNull() & (F.col("result") == "normal")))
    return (cur.join(judged, "match_id")
               .where(F.col("top.team").isNull() | (F.col("top.team") != F.col("winner")))
               .select("match_id", "winner", F.col("top.team").alias("top_team"),
                       "top_runs", "other_runs"))
