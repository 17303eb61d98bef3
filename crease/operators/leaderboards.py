"""Per-season leaderboards computed from the ball-by-ball feed.

Each board reduces deliveries to its grain (a player's season, a batting or
bowling innings, an over), attaches the season of the match (newest match
record; deliveries of unknown matches drop out) and keeps the top ``k`` rows
per season. The ranking is ``row_number`` over a window partitioned by
season with a ``rank <= k`` filter, which Spark executes as a group limit on
both sides of the shuffle, so only ``k`` candidates per season and input
partition are exchanged.

Reductions happen before the season join: innings and over aggregates are a
small fraction of the deliveries they come from. Season-grain boards are sums
of innings aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import bowler_wicket, charged_ball, legal_ball
from crease.operators.common import most_frequent
from crease.operators.prepare import match_seasons

# Published statistic names, in catalogue order.
STAT_NAMES = {
    "most_runs": "Most Runs",
    "most_wickets": "Most Wickets",
    "fastest_fifties": "Fastest Fifties",
    "fastest_centuries": "Fastest Centuries",
    "best_economy_innings": "Best Bowling Economy Innings",
    "best_strike_rate_innings": "Best Bowling Strike Rate Innings",
    "most_dot_balls_innings": "Most Dot Balls Innings",
    "most_fours_innings": "Most Fours Innings",
    "most_sixes_innings": "Most Sixes Innings",
    "most_runs_conceded_innings": "Most Runs Conceded Innings",
    "most_runs_over": "Most Runs Over",
}


def top_k_per_season(df: DataFrame, order: list, k: int = 10) -> DataFrame:
    """Rows ranked 1..k within each season by ``order``; ties at the cut are not extended."""
    w = Window.partitionBy("season").orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))


def batting_innings(d: DataFrame, milestones: tuple[int, ...] = ()) -> DataFrame:
    """(match_id, innings, player) with runs, fours and sixes.

    For each target in ``milestones`` a column ``balls_<target>`` holds the
    legal balls the batter needed to first reach that many runs (null if never),
    deliveries taken in (over, ball, arrival) order, repeats included.

    Identical rows are first collapsed into one row with a count, an aggregate
    that combines map-side, so any number of copies costs one row. A window per
    batting innings then gives each distinct delivery the runs and legal balls
    before it. The target is first reached on a delivery that scores (runs > 0)
    and takes the running runs from below the target to at least it; among its
    copies, the one that crosses is copy ceil((target - runs before) / runs),
    which fixes the legal balls at that point. Running legal balls never
    decrease, so the smallest such count is the first crossing.
    """
    bat = d.where(F.col("batsman").isNotNull())
    totals = bat.groupBy("match_id", "innings", F.col("batsman").alias("player")).agg(
        F.sum("runs_off_bat").cast("long").alias("runs"),
        F.count_if(F.col("runs_off_bat") == 4).alias("fours"),
        F.count_if(F.col("runs_off_bat") == 6).alias("sixes"),
        F.sum(F.greatest("runs_off_bat", F.lit(0))).alias("_scored"))
    if not milestones:
        return totals.drop("_scored")
    # Only innings that score enough can reach a target; few do, so few deliveries enter the window.
    reached = totals.where(F.col("_scored") >= min(milestones)).select(
        "match_id", "innings", F.col("player").alias("batsman"))
    rows = (bat.join(reached, ["match_id", "innings", "batsman"], "left_semi").groupBy("match_id", "innings", F.col("batsman").alias("player"), "over_no", "ball_no",
                        "recorded_at", "runs_off_bat", legal_ball().cast("long").alias("legal"))
               .agg(F.count(F.lit(1)).alias("copies")))
    w = (Window.partitionBy("match_id", "innings", "player")
               .orderBy("over_no", "ball_no", "recorded_at", "runs_off_bat", "legal")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs_here = F.col("runs_off_bat") * F.col("copies")
    legal_here = F.col("legal") * F.col("copies")
    rows = (rows.withColumn("_runs_after", F.sum(runs_here).over(w))
                .withColumn("_legal_after", F.sum(legal_here).over(w))
                .withColumn("_runs_before", F.col("_runs_after") - runs_here)
                .withColumn("_legal_before", F.col("_legal_after") - legal_here))
    aggs = []
    for t in milestones:
        crosses = ((F.col("runs_off_bat") > 0) & (F.col("_runs_before") < t) & (F.col("_runs_after") >= t))
        copy_no = F.ceil((F.lit(t) - F.col("_runs_before")) / F.col("runs_off_bat"))
        balls = F.col("_legal_before") + copy_no * F.col("legal")
        aggs.append(F.min(F.when(crosses, balls)).cast("long").alias(f"balls_{t}"))
    crossings = rows.groupBy("match_id", "innings", "player").agg(*aggs)
    return totals.drop("_scored").join(crossings, ["match_id", "innings", "player"], "left")


def bowling_innings(d: DataFrame) -> DataFrame:
    """(match_id, innings, player) with legal balls, runs conceded, wickets and dot balls."""
    legal = legal_ball()
    return (d.where(F.col("bowler").isNotNull())
             .groupBy("match_id", "innings", F.col("bowler").alias("player"))
             .agg(F.count_if(legal).alias("legal_balls"),
                  F.coalesce(F.sum(F.when(charged_ball(), F.col("total_runs"))), F.lit(0))
                   .cast("long").alias("runs_conceded"),
                  F.count_if(bowler_wicket()).alias("wickets"),
                  F.count_if(legal & (F.col("total_runs") == 0)).alias("dot_balls")))


def over_totals(d: DataFrame) -> DataFrame:
    """(match_id, innings, over_no) with runs and the over's most frequent bowler."""
    out = most_frequent(d, ["match_id", "innings", "over_no"], "bowler", sums={"runs": "total_runs"})
    return out.withColumn("runs", F.col("runs").cast("long"))


def _asc_grain():
    return [F.col("match_id").asc(), F.col("innings").asc(), F.col("player").asc()]


# Boards from season-tagged aggregates. ``bat`` and ``bowl`` are innings
# aggregates with a season column; ``overs`` is over totals with a season column.

def _most_runs(bat: DataFrame, k: int) -> DataFrame:
    season = bat.groupBy("season", "player").agg(F.sum("runs").cast("long").alias("runs"))
    return (top_k_per_season(season, [F.desc("runs"), F.asc("player")], k)
            .select("season", "rank", "player", "runs"))


def _most_wickets(bowl: DataFrame, k: int) -> DataFrame:
    season = bowl.groupBy("season", "player").agg(F.sum("wickets").cast("long").alias("wickets"))
    return (top_k_per_season(season, [F.desc("wickets"), F.asc("player")], k)
            .select("season", "rank", "player", "wickets"))


def _fastest(bat: DataFrame, target: int, k: int) -> DataFrame:
    reached = bat.where(F.col(f"balls_{target}").isNotNull()).withColumn("balls", F.col(f"balls_{target}"))
    return (top_k_per_season(reached, [F.asc("balls"), *_asc_grain()], k)
            .select("season", "rank", "match_id", "innings", "player", "balls"))


def _best_economy(bowl: DataFrame, k: int, min_balls: int) -> DataFrame:
    inn = bowl.where(F.col("legal_balls") >= min_balls).withColumn("economy", F.bround(
        F.col("runs_conceded").cast("double") / (F.col("legal_balls") / F.lit(6.0)), 2))
    return (top_k_per_season(inn, [F.asc("economy"), *_asc_grain()], k)
            .select("season", "rank", "match_id", "innings", "player", "legal_balls",
                    "runs_conceded", "economy"))


def _best_strike_rate(bowl: DataFrame, k: int) -> DataFrame:
    inn = bowl.where(F.col("wickets") >= 1).withColumn("strike_rate", F.bround(
        F.col("legal_balls").cast("double") / F.col("wickets"), 2))
    return (top_k_per_season(inn, [F.asc("strike_rate"), *_asc_grain()], k)
            .select("season", "rank", "match_id", "innings", "player", "wickets",
                    "legal_balls", "strike_rate"))


def _innings_board(inn: DataFrame, metric: str, k: int) -> DataFrame:
    ranked = top_k_per_season(inn, [F.desc(metric), *_asc_grain()], k)
    return ranked.select("season", "rank", "match_id", "innings", "player", metric)


def _most_runs_over(overs: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_season(overs, [F.desc("runs"), F.asc("match_id"), F.asc("innings"),
                                      F.asc("over_no")], k)
    return ranked.select("season", "rank", "match_id", "innings", "over_no", "bowler", "runs")


def _with_seasons(df: DataFrame, m: DataFrame) -> DataFrame:
    return df.join(match_seasons(m), "match_id")


def most_runs(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _most_runs(_with_seasons(batting_innings(d), m), k)


def most_wickets(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _most_wickets(_with_seasons(bowling_innings(d), m), k)


def fastest_fifties(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _fastest(_with_seasons(batting_innings(d, (50,)), m), 50, k)


def fastest_centuries(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _fastest(_with_seasons(batting_innings(d, (100,)), m), 100, k)


def best_economy_innings(d: DataFrame, m: DataFrame, k: int = 10, min_balls: int = 12) -> DataFrame:
    return _best_economy(_with_seasons(bowling_innings(d), m), k, min_balls)


def best_strike_rate_innings(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _best_strike_rate(_with_seasons(bowling_innings(d), m), k)


def most_dot_balls_innings(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _innings_board(_with_seasons(bowling_innings(d), m), "dot_balls", k)


def most_fours_innings(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _innings_board(_with_seasons(batting_innings(d), m), "fours", k)


def most_sixes_innings(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _innings_board(_with_seasons(batting_innings(d), m), "sixes", k)


def most_runs_conceded_innings(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _innings_board(_with_seasons(bowling_innings(d), m), "runs_conceded", k)


def most_runs_over(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    return _most_runs_over(_with_seasons(over_totals(d), m), k)


def all_season_leaderboards(d: DataFrame, m: DataFrame, k: int = 10) -> DataFrame:
    """All eleven boards in one long table (stat, season, rank, name, match_id, innings, value)."""
    return boards_from_aggregates(*season_aggregates(d, m), k=k)


def over_bowler_totals(d: DataFrame) -> DataFrame:
    """(match_id, innings, over_no, bowler) with the counts bowling innings and overs need.

    Both coarser grains are sums of this one (plus the most frequent bowler of
    an over), so one shuffle of the deliveries serves both.
    """
    legal = legal_ball()
    return d.groupBy("match_id", "innings", "over_no", "bowler").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.count_if(legal).alias("legal_balls"),
        F.coalesce(F.sum(F.when(charged_ball(), F.col("total_runs"))), F.lit(0)).cast("long")
         .alias("runs_conceded"),
        F.count_if(bowler_wicket()).alias("wickets"),
        F.count_if(legal & (F.col("total_runs") == 0)).alias("dot_balls"))


def bowling_from_overs(ob: DataFrame) -> DataFrame:
    keys = [c for c in ("season", "match_id", "innings") if c in ob.columns]
    return (ob.where(F.col("bowler").isNotNull())
              .groupBy(*keys, F.col("bowler").alias("player"))
              .agg(*[F.sum(c).cast("long").alias(c)
                     for c in ("legal_balls", "runs_conceded", "wickets", "dot_balls")]))


def overs_from_over_bowlers(ob: DataFrame) -> DataFrame:
    keys = [c for c in ("season", "match_id", "innings", "over_no") if c in ob.columns]
    order = F.when(F.col("bowler").isNotNull(), F.struct(-F.col("n"), F.col("bowler")))
    return ob.groupBy(*keys).agg(F.sum("runs").cast("long").alias("runs"),
                                 F.min_by("bowler", order).alias("bowler"))


def season_aggregates(d: DataFrame, m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two season-tagged aggregates every board is computed from.

    Batting innings (with balls to 50 and 100) and (over, bowler) totals. A job
    computing all boards materialises these once instead of letting each board
    re-derive them from the deliveries.
    """
    bat = _with_seasons(batting_innings(d, (50, 100)), m)
    over_bowler = _with_seasons(over_bowler_totals(d), m)
    return bat, over_bowler


def boards_from_aggregates(bat: DataFrame, over_bowler: DataFrame, k: int = 10) -> DataFrame:
    """All eleven boards in one long table, from the season-tagged aggregates.

    Every board contributes its candidate rows to one union with a common sort
    key: the ranking value (negated for boards ranked descending), then
    match_id, innings, over_no and name. One window partitioned by (stat,
    season) ranks them all, so the eleven boards cost one shuffle, and the group
    limit keeps only ``k`` rows per (stat, season) on each side of it.
    """
    bowl = bowling_from_overs(over_bowler)
    overs = overs_from_over_bowlers(over_bowler)
    season_bat = bat.groupBy("season", "player").agg(F.sum("runs").cast("long").alias("runs"))
    season_bowl = bowl.groupBy("season", "player").agg(F.sum("wickets").cast("long").alias("wickets"))
    economy = bowl.where(F.col("legal_balls") >= 12).withColumn("economy", F.bround(
        F.col("runs_conceded").cast("double") / (F.col("legal_balls") / F.lit(6.0)), 2))
    strike = bowl.where(F.col("wickets") >= 1).withColumn("strike_rate", F.bround(
        F.col("legal_balls").cast("double") / F.col("wickets"), 2))

    def cand(df: DataFrame, stat: str, name: str, value: str, descending: bool,
             innings_grain: bool, over_grain: bool = False) -> DataFrame:
        v = F.col(value).cast("double")
        return df.select(
            F.lit(STAT_NAMES[stat]).alias("stat"), "season",
            F.col(name).alias("name"),
            (F.col("match_id") if innings_grain else F.lit(None).cast("long")).alias("match_id"),
            (F.col("innings") if innings_grain else F.lit(None).cast("int")).alias("innings"),
            (F.col("over_no") if over_grain else F.lit(None).cast("int")).alias("_over"),
            v.alias("value"), (-v if descending else v).alias("_key"))

    parts = [
        cand(season_bat, "most_runs", "player", "runs", True, False),
        cand(season_bowl, "most_wickets", "player", "wickets", True, False),
        cand(bat.where(F.col("balls_50").isNotNull()), "fastest_fifties", "player", "balls_50",
             False, True),
        cand(bat.where(F.col("balls_100").isNotNull()), "fastest_centuries", "player", "balls_100",
             False, True),
        cand(economy, "best_economy_innings", "player", "economy", False, True),
        cand(strike, "best_strike_rate_innings", "player", "strike_rate", False, True),
        cand(bowl, "most_dot_balls_innings", "player", "dot_balls", True, True),
        cand(bat, "most_fours_innings", "player", "fours", True, True),
        cand(bat, "most_sixes_innings", "player", "sixes", True, True),
        cand(bowl, "most_runs_conceded_innings", "player", "runs_conceded", True, True),
        cand(overs, "most_runs_over", "bowler", "runs", True, True, over_grain=True),
    ]
    every = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("stat", "season").orderBy(
        F.col("_key").asc(), F.col("match_id").asc(), F.col("innings").asc(),
        F.col("_over").asc(), F.col("name").asc())
    return (every.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= k)
                 .select("stat", "season", "rank", "name", "match_id", "innings", "value"))
