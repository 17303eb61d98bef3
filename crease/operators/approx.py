"""Approximate per-season figures for dashboards over very large feeds.

Both use mergeable sketches: Apache DataSketches HLL sketches
(``hll_sketch_agg``, 4-bit registers) for distinct counts and the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles. Each
task builds a partial sketch of its rows and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.prepare import match_seasons


def approx_distinct_players_per_season(d: DataFrame, m: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct players (batsman or bowler) and batters per season.

    Deliveries are first reduced to distinct (match, player, role) so the season
    join sees a small fraction of the feed. ``lg_k = 14`` gives 2^14 buckets,
    a relative standard error of about 0.8%, so a 5% error is about six
    standard errors away; small seasons are counted exactly by the sketch.
    """
    roles = (d.select("match_id", F.explode(F.array(
                 F.struct(F.col("batsman").alias("player"), F.lit(True).alias("batting")),
                 F.struct(F.col("bowler").alias("player"), F.lit(False).alias("batting")))).alias("r"))
              .select("match_id", "r.player", "r.batting")
              .where(F.col("player").isNotNull())
              .distinct())
    seasons = match_seasons(m)
    return (roles.join(seasons, "match_id")
                 .groupBy("season")
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("player", lg_k)).alias("players"),
                      F.hll_sketch_estimate(F.hll_sketch_agg(
                          F.when(F.col("batting"), F.col("player")), lg_k)).alias("batters"))
                 .orderBy("season"))


def approx_innings_total_quantiles(d: DataFrame, m: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact innings count and estimated 50th, 90th and 99th percentile innings total per season."""
    totals = d.groupBy("match_id", "innings").agg(F.sum("total_runs").cast("long").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (totals.join(match_seasons(m), "match_id")
                  .groupBy("season")
                  .agg(F.count(F.lit(1)).alias("innings"), q.alias("q"))
                  .select("season", "innings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                          F.col("q")[2].alias("p99"))
                  .orderBy("season"))
