"""How batters and run chases develop: batting form, the course of a chase, ratings allowing for opponents."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import legal_ball, rate
from crease.operators.models import MAX_ITERATIONS, check_converged
from crease.operators.prepare import DELIVERY_KEY, latest_deliveries
from crease.session import run_folder

INNINGS_BALLS = 120
# Balls at the mean that every player is taken to have had besides their own.
PRIOR_BALLS = 60


def batting_form(d: DataFrame, latest: int = 10) -> DataFrame:
    """Runs and balls of every batting innings, with those of the batter's ``latest`` innings up to it.

    Innings go by the start of their match. Deliveries are reduced to one row per innings
    first, so a batter's window holds a row for each innings and not for each ball.
    """
    needed = [*DELIVERY_KEY, "recorded_at", "bowled_at", "batsman", "runs_off_bat", "wide_runs", "noball_runs"]
    innings = latest_deliveries(d.select(*needed)).groupBy("match_id", "innings", F.col("batsman").alias("batter")).agg(
        F.sum("runs_off_bat").cast("long").alias("runs"), F.count_if(legal_ball()).alias("balls"), F.min("bowled_at").alias("start"))
    started = innings.withColumn("start", F.min("start").over(Window.partitionBy("match_id"))).where("batter is not null")
    recent = Window.partitionBy("batter").orderBy("start", "match_id", "innings").rowsBetween(1 - latest, 0)
    return started.select("match_id", "innings", "batter", "runs", "balls", F.count("*").over(recent).alias("form_innings"),
                          F.sum("runs").over(recent).alias("form_runs"),
                          rate(F.sum("runs").over(recent), F.sum("balls").over(recent), 100).alias("form_strike_rate"))


def chase_progress(d: DataFrame) -> DataFrame:
    """Score, runs needed and required rate after every over of a second innings.

    Matches without a first innings have no target and are left out.
    """
    needed = [*DELIVERY_KEY, "recorded_at", "total_runs", "player_dismissed", "wide_runs", "noball_runs"]
    overs = latest_deliveries(d.where("innings in (1, 2)").select(*needed)).groupBy("match_id", "innings", "over_no").agg(
        F.sum("total_runs").alias("runs"), F.count("player_dismissed").alias("wickets"), F.count_if(legal_ball()).alias("balls"))
    match = Window.partitionBy("match_id")
    so_far = Window.partitionBy("match_id", "innings").orderBy("over_no")
    target = F.sum(F.when(F.col("innings") == 1, F.col("runs"))).over(match) + 1
    course = overs.select("match_id", "innings", "over_no", target.alias("target"),
                          *(F.sum(name).over(so_far).alias(name) for name in ("runs", "wickets", "balls")))
    left = course.where("innings = 2 and target is not null").withColumns({
        "runs_needed": F.greatest(F.col("target") - F.col("runs"), F.lit(0)),
        "balls_left": F.greatest(INNINGS_BALLS - F.col("balls"), F.lit(0))})
    # Multiplied before it is divided, a rate that lies between two decimals is exactly that.
    required = F.when(F.col("runs_needed") == 0, 0.0).otherwise(
        F.bround(F.try_divide(F.col("runs_needed") * 6, F.col("balls_left")), 2))
    return left.drop("innings").withColumn("required_rate", required)


def opponent_adjusted_ratings(d: DataFrame, prior_balls: float = PRIOR_BALLS) -> DataFrame:
    """(role, player, balls, runs_per_ball, adjusted_runs_per_ball) of every batter and bowler.

    Runs off a ball are the mean plus an effect of the batter and one of the bowler, fitted by
    least squares. ``prior_balls`` balls at the mean are added for each player, which draws
    those with few balls towards it and makes the fit unique. The fit reads one row per pair
    of players, however many balls they had.
    """
    needed = [*DELIVERY_KEY, "recorded_at", "batsman", "bowler", "runs_off_bat", "wide_runs", "noball_runs"]
    balls = latest_deliveries(d.select(*needed)).where(legal_ball() & F.expr("batsman is not null and bowler is not null"))
    folder = run_folder(d.sparkSession, "opponent_adjusted_ratings")
    pairs = balls.groupBy(F.col("batsman").alias("batter"), "bowler").agg(
        F.sum("runs_off_bat").alias("runs"), F.count("*").alias("balls"))
    # Written out, as every step of the fit reads these rows.
    pairs.write.parquet(folder)
    pairs = d.sparkSession.read.parquet(folder)
    mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0]
    nobody = F.lit(None).cast("string")
    players = [pairs.groupBy(role).agg(F.sum("balls").alias("balls"), (F.sum("runs") / F.sum("balls")).alias("runs_per_ball"))
                    .withColumns({"role": F.lit(role), "player": F.col(role), other: nobody})
               for role, other in (("batter", "bowler"), ("bowler", "batter"))]
    players = players[0].unionByName(players[1])
    if mean is None:
        return players.select("role", "player", "balls", "runs_per_ball", F.col("runs_per_ball").alias("adjusted_runs_per_ball"))
    # A missing player has the last category, which is encoded as no effect.
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=["batter", "bowler"], outputCols=["batter_index", "bowler_index"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["batter_index", "bowler_index"], outputCols=["batter_effect", "bowler_effect"]),
        VectorAssembler(inputCols=["batter_effect", "bowler_effect"], outputCol="features")]).fit(pairs)
    prior = players.select("batter", "bowler", F.lit(0.0).alias("label"), F.lit(float(prior_balls)).alias("weight"))
    faced = pairs.select("batter", "bowler", (F.col("runs") / F.col("balls") - mean).alias("label"), F.col("balls").cast("double").alias("weight"))
    model = LinearRegression(solver="l-bfgs", fitIntercept=False, regParam=0.0, tol=1e-12, maxIter=MAX_ITERATIONS,
                             weightCol="weight").fit(encoder.transform(faced.union(prior)).select("features", "label", "weight"))
    check_converged(model)
    return model.transform(encoder.transform(players)).select(
        "role", "player", "balls", "runs_per_ball", (F.col("prediction") + mean).alias("adjusted_runs_per_ball"))
