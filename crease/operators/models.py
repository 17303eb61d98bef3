"""Learned models on match and delivery data, trained with Spark ML.

Features are built with DataFrame aggregations; models are fitted with
``pyspark.ml`` estimators, which train from partitioned data (per-partition
gradient sums combined by tree aggregation), so no step gathers the training
set in one place. Matches with ``match_id % 5 = 0`` are held out for scoring;
the rest train the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import bowler_wicket, charged_ball, legal_ball
from crease.operators.common import most_frequent
from crease.operators.prepare import latest_match_records
from crease.session import run_folder

HOLDOUT_MODULUS = 5


# Fits end when they converge, usually after some dozens of iterations.
MAX_ITERATIONS = 10_000


def check_converged(model) -> None:
    """Fail if an iterative fit ended without converging."""
    if isinstance(model, (LogisticRegressionModel, LinearRegressionModel)) and model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the fit did not converge in {MAX_ITERATIONS} iterations")


def stored(model: PipelineModel, df: DataFrame) -> PipelineModel:
    """``model`` written to the run folder and read back, which leaves out its training summary.

    The summary of a classifier refers to the session. Once a query of the session was observed,
    that can't be sent to tasks, so a model that holds its summary can't score rows.
    """
    path = f"{run_folder(df.sparkSession, 'models')}/fitted"
    model.save(path)
    return PipelineModel.load(path)


def _held_out() -> F.Column:
    return (F.col("match_id") % HOLDOUT_MODULUS) == 0


def innings_break_features(d: DataFrame, m: DataFrame) -> DataFrame:
    """State at the innings break of every decided match, with the label.

    Features: first-innings runs, wickets and legal balls; whether the side
    batting first won the toss; the toss decision. Label: that side won.
    """
    parts = d.select("match_id", "innings", "batting_team", "total_runs",
                     F.col("player_dismissed").isNotNull().cast("long").alias("_out"),
                     legal_ball().cast("long").alias("_legal"))
    inns = (most_frequent(parts, ["match_id", "innings"], "batting_team",
                          sums={"runs": "total_runs", "wickets": "_out", "legal_balls": "_legal"})
            .withColumns({c: F.col(c).cast("double") for c in ["runs", "wickets", "legal_balls"]}))
    first = inns.where(F.col("innings") == 1).drop("innings")
    has_second = inns.where(F.col("innings") == 2).select("match_id")
    cur = (latest_match_records(m.select("match_id", "winner", "result", "toss_winner",
                                         "toss_decision", "updated_at"))
           .where(F.col("winner").isNotNull() & (F.col("result") == "normal")))
    decision = F.lower(F.col("toss_decision"))
    return (cur.join(first, "match_id").join(has_second, "match_id", "left_semi")
               .select("match_id", "runs", "wickets", "legal_balls",
                       F.coalesce(F.col("toss_winner") == F.col("batting_team"), F.lit(False))
                        .cast("double").alias("won_toss"),
                       F.coalesce(decision == "bat", F.lit(False)).cast("double").alias("chose_bat"),
                       F.coalesce(decision == "field", F.lit(False)).cast("double").alias("chose_field"),
                       (F.col("winner") == F.col("batting_team")).alias("bat_first_won")))


def win_probability_model(d: DataFrame, m: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Chance that the side batting first wins, learned from the innings-break state.

    ``features`` may hold ``innings_break_features`` already materialised, so
    the fit and the scoring read them instead of deriving them twice.
    """
    feats = innings_break_features(d, m) if features is None else features
    feats = feats.withColumn("label", F.col("bat_first_won").cast("double"))
    cols = ["runs", "wickets", "legal_balls", "won_toss", "chose_bat", "chose_field"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(maxIter=MAX_ITERATIONS, regParam=0.01, standardization=True)])
    model = pipe.fit(feats.where(~_held_out()))
    check_converged(model.stages[-1])
    scored = stored(model, feats).transform(feats.where(_held_out()))
    return scored.select("match_id", "bat_first_won",
                         vector_to_array("probability")[1].alias("p_bat_first_win"))


def ten_over_features(d: DataFrame, overs: int = 10) -> DataFrame:
    """Per innings reaching the given over: runs and wickets before it, and the final total."""
    early = F.col("over_no") < overs
    return (d.groupBy("match_id", "innings").agg(
                F.sum(F.when(early, F.col("total_runs")).otherwise(0)).cast("long").alias("runs_at_10"),
                F.count(F.when(early, F.col("player_dismissed"))).alias("wickets_at_10"),
                F.sum("total_runs").cast("long").alias("final_total"),
                F.max("over_no").alias("_last_over"))
             .where(F.col("_last_over") >= overs).drop("_last_over"))


def innings_score_projection(d: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Projected final innings total from the score after ten overs."""
    feats = ((ten_over_features(d) if features is None else features)
             .withColumn("runs10", F.col("runs_at_10").cast("double"))
             .withColumn("wkts10", F.col("wickets_at_10").cast("double"))
             .withColumn("wkts10_sq", F.col("wkts10") * F.col("wkts10"))
             .withColumn("label", F.col("final_total").cast("double")))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["runs10", "wkts10", "wkts10_sq"], outputCol="features"),
        LinearRegression(solver="normal", regParam=0.0)])
    model = pipe.fit(feats.where(~_held_out()))
    check_converged(model.stages[-1])
    scored = model.transform(feats.where(_held_out()))
    return scored.select("match_id", "innings", "runs_at_10", "final_total",
                         F.col("prediction").alias("projected_total"))


def player_match_features(d: DataFrame, m: DataFrame) -> DataFrame:
    """One row per player and match: batting and bowling figures, side result, award label."""
    bat = (d.where(F.col("batsman").isNotNull())
            .groupBy("match_id", F.col("batsman").alias("player"))
            .agg(F.sum("runs_off_bat").cast("double").alias("runs"),
                 F.count_if(legal_ball()).cast("double").alias("balls"),
                 F.count_if(F.col("runs_off_bat") == 4).cast("double").alias("fours"),
                 F.count_if(F.col("runs_off_bat") == 6).cast("double").alias("sixes"),
                 F.first("batting_team", ignorenulls=True).alias("bat_team")))
    bowl = (d.where(F.col("bowler").isNotNull())
             .groupBy("match_id", F.col("bowler").alias("player"))
             .agg(F.count_if(bowler_wicket()).cast("double").alias("wickets"),
                  F.coalesce(F.sum(F.when(charged_ball(), F.col("total_runs"))), F.lit(0))
                   .cast("double").alias("conceded"),
                  F.count_if(legal_ball()).cast("double").alias("balls_bowled"),
                  F.first("bowling_team", ignorenulls=True).alias("bowl_team")))
    both = bat.join(bowl, ["match_id", "player"], "full_outer").fillna(0.0)
    cur = latest_match_records(m.select("match_id", "winner", "player_of_match", "updated_at"))
    team = F.coalesce(F.col("bat_team"), F.col("bowl_team"))
    return (both.join(cur, "match_id")
                .withColumn("on_winning_side",
                            F.coalesce(team == F.col("winner"), F.lit(False)).cast("double"))
                .withColumn("awarded", F.coalesce(F.col("player") == F.col("player_of_match"),
                                                  F.lit(False)))
                .drop("bat_team", "bowl_team", "winner", "player_of_match", "updated_at"))


def player_of_match_model(d: DataFrame, m: DataFrame, features: DataFrame | None = None) -> DataFrame:
    """Score every player of a held-out match for the award; rank 1 is the predicted winner.

    A logistic model on per-player match figures is trained on the other
    matches; within each held-out match players are ranked by its score.
    """
    feats = player_match_features(d, m) if features is None else features
    feats = feats.withColumn("label", F.col("awarded").cast("double"))
    cols = ["runs", "balls", "fours", "sixes", "wickets", "conceded", "balls_bowled",
            "on_winning_side"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features"),
        LogisticRegression(maxIter=MAX_ITERATIONS, regParam=0.01)])
    model = pipe.fit(feats.where(~_held_out()))
    check_converged(model.stages[-1])
    scored = stored(model, feats).transform(feats.where(_held_out())).withColumn(
        "score", vector_to_array("probability")[1])
    w = Window.partitionBy("match_id").orderBy(F.desc("score"), F.asc("player"))
    return (scored.withColumn("predicted_rank", F.row_number().over(w).cast("int"))
                  .select("match_id", "player", "score", "predicted_rank", "awarded"))
