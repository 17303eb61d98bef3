"""Records of venues, of franchises by run rate, and of batters against bowlers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scoring import bowler_wicket, legal_ball
from crease.functions.teams import canonical_team
from crease.operators.prepare import latest_deliveries, latest_match_records, with_match_date

INNINGS_BALLS = 120
ALL_OUT = 10


def batter_bowler_matchups(d: DataFrame) -> DataFrame:
    """Runs, legal balls, boundaries and dismissals of every batter against every bowler."""
    rows = d.where("batsman is not null and bowler is not null")
    sums = rows.groupBy(F.col("batsman").alias("batter"), "bowler").agg(
        F.sum("runs_off_bat").cast("long").alias("runs"), F.count_if(legal_ball()).alias("balls"),
        F.count_if(F.col("runs_off_bat") == 4).alias("fours"), F.count_if(F.col("runs_off_bat") == 6).alias("sixes"),
        F.count_if(bowler_wicket()).alias("dismissals"))
    rate = F.coalesce(F.try_divide(F.col("runs"), F.col("balls")) * 100, F.lit(0.0))
    return sums.withColumn("strike_rate", F.bround(rate, 2))


def venue_records(d: DataFrame, m: DataFrame) -> DataFrame:
    """Per season and venue: matches, share won by the side batting first, average first innings."""
    columns = ["match_id", "date", "venue", "win_by_runs", "win_by_wickets", "updated_at"]
    matches = with_match_date(latest_match_records(m.select(*columns))).where("venue is not null")
    needed = ["match_id", "innings", "over_no", "ball_no", "recorded_at", "total_runs"]
    first = latest_deliveries(d.where("innings = 1").select(*needed)).groupBy("match_id").agg(F.sum("total_runs").alias("total"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return (matches.join(first, "match_id", "left").groupBy("season", "venue")
                   .agg(F.count("*").alias("matches"),
                        F.count_if((F.col("win_by_runs") > 0) | (F.col("win_by_wickets") > 0)).alias("decided"),
                        F.count_if(F.col("win_by_runs") > 0).alias("bat_first_wins"),
                        F.count("total").alias("first_innings"), F.sum("total").alias("runs"))
                   .select("season", "venue", "matches", "decided", "bat_first_wins",
                           share("bat_first_wins", "decided").alias("bat_first_share"), "first_innings",
                           share("runs", "first_innings").alias("avg_first_innings_total")))


def season_net_run_rate(d: DataFrame, m: DataFrame) -> DataFrame:
    """Net run rate of every franchise per season; a side bowled out is charged all its overs."""
    matches = with_match_date(latest_match_records(m.select("match_id", "date", "winner", "updated_at")))
    needed = ["match_id", "innings", "over_no", "ball_no", "recorded_at", "batting_team", "bowling_team", "total_runs",
              "wide_runs", "noball_runs", "player_dismissed"]
    innings = (latest_deliveries(d.where("innings in (1, 2)").select(*needed))
               .groupBy("match_id", "innings", canonical_team("batting_team").alias("batting"),
                        canonical_team("bowling_team").alias("bowling"))
               .agg(F.sum("total_runs").cast("long").alias("runs"),
                    F.when(F.count("player_dismissed") >= ALL_OUT, INNINGS_BALLS)
                     .otherwise(F.count_if(legal_ball())).cast("long").alias("balls")))
    played = innings.join(matches.where("winner is not null").select("match_id", "season"), "match_id")
    none = F.lit(0).cast("long")
    batting = played.select("season", F.col("batting").alias("team"), F.col("runs").alias("runs_for"),
                            F.col("balls").alias("balls_for"), none.alias("runs_against"), none.alias("balls_against"))
    bowling = played.select("season", F.col("bowling").alias("team"), none, none, "runs", "balls")
    sides = batting.union(bowling)
    totals = ["runs_for", "balls_for", "runs_against", "balls_against"]
    rate = lambda runs, balls: F.coalesce(F.try_divide(F.col(runs), F.col(balls) / 6), F.lit(0.0))
    return (sides.groupBy("season", "team").agg(*[F.sum(c).alias(c) for c in totals])
                 .withColumn("net_run_rate", F.bround(rate("runs_for", "balls_for") - rate("runs_against", "balls_against"), 3)))
