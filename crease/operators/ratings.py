"""Team ratings: Elo replayed in match order, and paired-comparison strengths.

Both use the newest record of each match with canonical franchise names,
skipping matches with a missing side, equal sides or no winner.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.teams import canonical_team
from crease.operators.models import MAX_ITERATIONS, check_converged
from crease.operators.prepare import latest_match_records, with_match_date

# Functions of this module run inside Python workers (mapInPandas, applyInPandas);
# shipping them by value means executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0


def rated_matches(m: DataFrame, require_date: bool = False) -> DataFrame:
    """Newest record per match, canonical sides and winner, decided matches between two clubs.

    With ``require_date`` only matches whose date is readable are kept (a replay
    in date order needs one).
    """
    cur = latest_match_records(m.select("match_id", "date", "team1", "team2", "winner", "updated_at"))
    c = with_match_date(cur).select(
        "match_id", "match_date", canonical_team("team1").alias("team_a"),
        canonical_team("team2").alias("team_b"), canonical_team("winner").alias("winner"))
    keep = (F.col("team_a").isNotNull() & F.col("team_b").isNotNull()
            & (F.col("team_a") != F.col("team_b")) & F.col("winner").isNotNull())
    if require_date:
        keep = keep & F.col("match_date").isNotNull()
    return c.where(keep)


ELO_STATE_SCHEMA = "team string, rating double, matches long"


def elo_replay(ratings: dict[str, tuple[float, int]]):
    """A ``mapInPandas`` function replaying ordered matches from the given ratings.

    It consumes Arrow batches one at a time (memory is bounded by the batch and
    the per-team state) and emits the state after its partition's matches.
    """
    def run(batches):
        state = {t: [r, n] for t, (r, n) in ratings.items()}
        for pdf in batches:
            for a, b, w in zip(pdf["team_a"], pdf["team_b"], pdf["winner"]):
                ra = state.setdefault(a, [ELO_START, 0])
                rb = state.setdefault(b, [ELO_START, 0])
                expected_a = 1.0 / (1.0 + math.pow(10.0, (rb[0] - ra[0]) / ELO_SCALE))
                delta = ELO_K * ((1.0 if w == a else 0.0) - expected_a)
                ra[0] += delta
                rb[0] -= delta
                ra[1] += 1
                rb[1] += 1
        yield pd.DataFrame({"team": list(state), "rating": [v[0] for v in state.values()],
                            "matches": [v[1] for v in state.values()]})
    return run


def paired_strengths(pairs: DataFrame) -> DataFrame:
    """(team, strength, wins, losses) that maximise the likelihood of ``pairs`` (winner, loser, n).

    The chance of a win is ``s_i / (s_i + s_j)``, a logistic regression on the difference of
    log strengths: every result is a row with +1 for the winner and -1 for the loser. Each
    team also has one win and one loss against a virtual team of strength 1, which makes
    the maximiser exist and be unique.
    """
    results = pairs.select("winner", "loser", "n", F.explode(F.array("winner", "loser")).alias("team"))
    teams = (results.groupBy("team").agg(F.sum(F.when(F.col("team") == F.col("winner"), F.col("n")).otherwise(0)).alias("wins"),
                                         F.sum(F.when(F.col("team") == F.col("loser"), F.col("n")).otherwise(0)).alias("losses"))
                    .withColumn("i", F.row_number().over(Window.orderBy("team")) - 1)).persist()
    count = teams.count()
    if not count:
        return teams.select("team", F.lit(1.0).alias("strength"), "wins", "losses")

    @F.udf(VectorUDT())
    def difference(winner: int, loser: int | None):
        return Vectors.sparse(count, {winner: 1.0} if loser is None else {winner: 1.0, loser: -1.0})

    index = teams.select("team", "i")
    played = (pairs.join(index.toDF("winner", "w"), "winner").join(index.toDF("loser", "l"), "loser")
                   .select(difference("w", "l").alias("features"), F.lit(1.0).alias("label"), F.col("n").cast("double").alias("weight")))
    virtual = index.select(difference("i", F.lit(None).cast("int")).alias("features"),
                           F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"), F.lit(1.0).alias("weight"))
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=0.0, tol=1e-12, weightCol="weight",
                               maxIter=MAX_ITERATIONS).fit(played.union(virtual))
    check_converged(model)
    strengths = teams.sparkSession.createDataFrame(
        [(i, float(np.exp(c))) for i, c in enumerate(model.coefficients.toArray())], "i int, strength double")
    return teams.join(strengths, "i").select("team", "strength", "wins", "losses")


def result_pairs(m: DataFrame) -> DataFrame:
    """(winner, loser, n): how often each franchise beat each other one."""
    r = rated_matches(m)
    loser = F.when(F.col("winner") == F.col("team_a"), F.col("team_b")).otherwise(F.col("team_a"))
    # Only results whose winner is one of the two sides name a loser.
    decided = r.where((F.col("winner") == F.col("team_a")) | (F.col("winner") == F.col("team_b")))
    return decided.groupBy("winner", loser.alias("loser")).agg(F.count(F.lit(1)).alias("n"))
