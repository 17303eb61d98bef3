"""Player records from the ball-by-ball feed.

Batting: runs off the bat, legal balls faced (no-balls and wides are not
faced, their runs still count), strike rate, fours, sixes and matches batted
in. Bowling: wickets of the six bowler's kinds, runs conceded on deliveries
without byes or leg-byes, economy per six legal balls.

Every aggregation is a ``groupBy`` whose partial aggregation runs before the
shuffle; a batter who faces a large share of all deliveries is combined
map-side and never concentrates raw rows in one task. Season figures first
reduce deliveries to one row per match and player, then attach the season
(a join on aggregated rows, not on raw deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import bowler_wicket, charged_ball, legal_ball, rate
from crease.operators.common import most_frequent, with_position
from crease.operators.prepare import latest_deliveries, match_seasons

BATTING_COLUMNS = ["total_runs", "balls_faced", "strike_rate", "fours", "sixes", "matches"]
BOWLING_COLUMNS = ["total_wickets", "runs_conceded", "economy_rate"]


def _batting_parts(d: DataFrame, keys: list[str]) -> DataFrame:
    return (d.where(F.col("batsman").isNotNull())
             .groupBy(*keys, F.col("batsman").alias("player"))
             .agg(F.sum("runs_off_bat").alias("total_runs"),
                  F.count_if(legal_ball()).alias("balls_faced"),
                  F.count_if(F.col("runs_off_bat") == 4).alias("fours"),
                  F.count_if(F.col("runs_off_bat") == 6).alias("sixes")))


def _bowling_parts(d: DataFrame, keys: list[str]) -> DataFrame:
    return (d.where(F.col("bowler").isNotNull())
             .groupBy(*keys, F.col("bowler").alias("player"))
             .agg(F.count_if(bowler_wicket()).alias("total_wickets"),
                  F.coalesce(F.sum(F.when(charged_ball(), F.col("total_runs"))), F.lit(0))
                   .alias("runs_conceded"),
                  F.count_if(legal_ball()).alias("legal_balls")))


def _finish_batting(parts: DataFrame, keys: list[str], matches: F.Column) -> DataFrame:
    out = parts.groupBy(*keys, "player").agg(
        F.sum("total_runs").cast("long").alias("total_runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("fours").alias("fours"), F.sum("sixes").alias("sixes"),
        matches.alias("matches"))
    return out.withColumn("strike_rate", rate(F.col("total_runs"), F.col("balls_faced"), 100.0))


def _finish_bowling(parts: DataFrame, keys: list[str]) -> DataFrame:
    out = parts.groupBy(*keys, "player").agg(
        F.sum("total_wickets").alias("total_wickets"),
        F.sum("runs_conceded").cast("long").alias("runs_conceded"),
        F.sum("legal_balls").alias("legal_balls"))
    return out.withColumn("economy_rate",
                          rate(F.col("runs_conceded"), F.col("legal_balls") / F.lit(6.0)))


def batting_stats(d: DataFrame) -> DataFrame:
    """Batting record of every batter (exact names)."""
    per_match = _batting_parts(d, ["match_id"])
    out = _finish_batting(per_match, [], F.count(F.lit(1)))
    return out.select("player", *BATTING_COLUMNS)


def bowling_stats(d: DataFrame) -> DataFrame:
    """Bowling record of every bowler (exact names)."""
    out = _finish_bowling(_bowling_parts(d, []), [])
    return out.select("player", *BOWLING_COLUMNS)


def bowler_dismissals_without_kind(d: DataFrame) -> DataFrame:
    """Wickets per bowler for feeds without a dismissal kind: every recorded dismissal."""
    return (d.where(F.col("bowler").isNotNull())
             .groupBy(F.col("bowler").alias("player"))
             .agg(F.count("player_dismissed").alias("total_wickets")))


def _combine(bat: DataFrame, bowl: DataFrame, keys: list[str]) -> DataFrame:
    """Batting and bowling side by side; an unplayed role gives zeros."""
    joined = bat.join(bowl, [*keys, "player"], "full_outer")
    zeros = {c: 0 for c in ["total_runs", "balls_faced", "fours", "sixes", "matches",
                            "total_wickets", "runs_conceded"]}
    zeros.update({"strike_rate": 0.0, "economy_rate": 0.0})
    return joined.fillna(zeros)


def player_stats(d: DataFrame) -> DataFrame:
    """Batting and bowling record of every player who batted or bowled."""
    bat = _finish_batting(_batting_parts(d, ["match_id"]), [], F.count(F.lit(1)))
    bowl = _finish_bowling(_bowling_parts(d, []), [])
    cols = ["player", *BATTING_COLUMNS, *BOWLING_COLUMNS]
    return _combine(bat.select("player", *BATTING_COLUMNS), bowl.select("player", *BOWLING_COLUMNS),
                    []).select(*cols)


def player_season_stats(d: DataFrame, m: DataFrame) -> DataFrame:
    """Player records per season: deliveries reduced per match, then given their season."""
    seasons = match_seasons(m)
    bat = _batting_parts(d, ["match_id"]).join(seasons, "match_id")
    bowl = _bowling_parts(d, ["match_id"]).join(seasons, "match_id")
    bat = _finish_batting(bat, ["season"], F.count(F.lit(1))).select(
        "season", "player", *BATTING_COLUMNS)
    bowl = _finish_bowling(bowl, ["season"]).select("season", "player", *BOWLING_COLUMNS)
    cols = ["season", "player", "total_runs", "balls_faced", "strike_rate", "fours", "sixes",
            "total_wickets", "runs_conceded", "economy_rate"]
    return _combine(bat, bowl, ["season"]).select(*cols)


def _players(d: DataFrame) -> DataFrame:
    return (d.select(F.explode(F.array("batsman", "bowler")).alias("player"))
             .where(F.col("player").isNotNull()).distinct())


def player_list(d: DataFrame) -> DataFrame:
    """Distinct batsman and bowler names, numbered in binary string order."""
    return with_position(_players(d), "player").select("position", "player").orderBy("position")


def search_players(d: DataFrame, text: str = "var") -> DataFrame:
    """Players whose lower-cased name contains the lower-cased text."""
    needle = F.lower(F.lit(text))
    return (_players(d).where(F.lower("player").contains(needle))
                       .select("player").orderBy("player"))


def innings_scorecards(d: DataFrame) -> DataFrame:
    """Batting scorecard of every batter in every innings.

    Batting figures and dismissals are aggregated apart, since few deliveries dismiss
    anyone and the player out may be the non-striker.
    """
    keys = ["match_id", "innings", "batter"]
    batting = (d.where(F.col("batsman").isNotNull())
                .groupBy("match_id", "innings", F.col("batsman").alias("batter"))
                .agg(F.sum("runs_off_bat").cast("long").alias("runs"),
                     F.count_if(legal_ball()).alias("balls"),
                     F.count_if(F.col("runs_off_bat") == 4).alias("fours"),
                     F.count_if(F.col("runs_off_bat") == 6).alias("sixes")))
    outs = (d.where(F.col("player_dismissed").isNotNull())
             .groupBy("match_id", "innings", F.col("player_dismissed").alias("batter"))
             .agg(F.min_by("dismissal_kind", F.struct("over_no", "ball_no")).alias("dismissal_kind"),
                  F.lit(True).alias("dismissed")))
    same = [F.col(f"bat.{k}").eqNullSafe(F.col(f"out.{k}")) for k in keys]
    return (batting.alias("bat").join(outs.alias("out"), same, "left")
                   .select(*[f"bat.{k}" for k in keys], "runs", "balls", "fours", "sixes",
                           F.coalesce("dismissed", F.lit(False)).alias("dismissed"), "dismissal_kind"))


def overs_text(legal_balls: F.Column) -> F.Column:
    """Overs bowled written 'o.b': whole overs, a dot, balls of the unfinished over."""
    return F.concat(F.floor(legal_balls / 6).cast("long").cast("string"), F.lit("."),
                    (legal_balls % 6).cast("string"))


def innings_totals(d: DataFrame) -> DataFrame:
    """Team total, wickets, legal balls, extras and overs of every innings."""
    extras = (F.coalesce("wide_runs", F.lit(0)) + F.coalesce("noball_runs", F.lit(0))
              + F.coalesce("bye_runs", F.lit(0)) + F.coalesce("legbye_runs", F.lit(0)))
    keys = ["match_id", "innings"]
    parts = d.select(*keys, "batting_team", "total_runs",
                     F.col("player_dismissed").isNotNull().cast("long").alias("_out"),
                     legal_ball().cast("long").alias("_legal"), extras.alias("_extras"))
    out = most_frequent(parts, keys, "batting_team",
                        sums={"runs": "total_runs", "wickets": "_out", "legal_balls": "_legal",
                              "extras": "_extras"})
    out = out.select(*keys, "batting_team", F.col("runs").cast("long").alias("runs"),
                     F.col("wickets").cast("long").alias("wickets"),
                     F.col("legal_balls").cast("long").alias("legal_balls"),
                     F.col("extras").cast("long").alias("extras"))
    return out.withColumn("overs", overs_text(F.col("legal_balls")))



PHASES = (("powerplay", 0, 5), ("middle", 6, 14), ("death", 15, 19))


def bowler_phase_economy(d: DataFrame, m: DataFrame, phases=PHASES) -> DataFrame:
    """Per season, bowler and phase of the innings: legal balls, runs conceded, economy.

    Phases are ranges of over numbers (powerplay 0-5, middle 6-14, death 15-19
    by default); deliveries outside every range are left out. Deliveries are
    reduced per match, bowler and phase before the season join.
    """
    phase = None
    for name, lo, hi in phases:
        cond = F.col("over_no").between(lo, hi)
        phase = F.when(cond, F.lit(name)) if phase is None else phase.when(cond, F.lit(name))
    per_match = (d.where(F.col("bowler").isNotNull())
                  .withColumn("phase", phase)
                  .where(F.col("phase").isNotNull())
                  .groupBy("match_id", F.col("bowler").alias("player"), "phase")
                  .agg(F.count_if(legal_ball()).alias("legal_balls"),
                       F.coalesce(F.sum(F.when(charged_ball(), F.col("total_runs"))), F.lit(0))
                        .alias("runs_conceded")))
    season = (per_match.join(match_seasons(m), "match_id")
                       .groupBy("season", "player", "phase")
                       .agg(F.sum("legal_balls").alias("legal_balls"),
                            F.sum("runs_conceded").cast("long").alias("runs_conceded")))
    return season.withColumn("economy", rate(F.col("runs_conceded"), F.col("legal_balls") / F.lit(6.0)))


def partnerships(d: DataFrame) -> DataFrame:
    """Every partnership of every innings, from the newest version of each delivery.

    Within an innings deliveries are ordered by over and ball; the wicket a
    partnership is for is one plus the dismissals on earlier deliveries, so
    the delivery on which a wicket falls still belongs to the partnership it
    ends. The pair is named by the striker and non-striker of its first
    delivery, in binary string order. Windows are partitioned by innings.
    """
    cur = latest_deliveries(d.select("match_id", "innings", "over_no", "ball_no", "batsman",
                                     "non_striker", "total_runs", "wide_runs", "noball_runs",
                                     "player_dismissed", "recorded_at"))
    w = (Window.partitionBy("match_id", "innings").orderBy("over_no", "ball_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    out_before = F.coalesce(F.sum(F.col("player_dismissed").isNotNull().cast("int")).over(w), F.lit(0))
    seq = cur.withColumn("wicket_no", (out_before + 1).cast("int"))
    pair = F.struct(F.least("batsman", "non_striker").alias("a"),
                    F.greatest("batsman", "non_striker").alias("b"))
    return seq.groupBy("match_id", "innings", "wicket_no").agg(
        F.min_by(pair, F.struct("over_no", "ball_no")).alias("pair"),
        F.sum("total_runs").cast("long").alias("runs"),
        F.count_if(legal_ball()).alias("balls"))


def partnership_records(d: DataFrame, m: DataFrame) -> DataFrame:
    """Highest partnership for each wicket in each season (ties: earlier match, innings)."""
    parts = partnerships(d).join(match_seasons(m), "match_id")
    w = Window.partitionBy("season", "wicket_no").orderBy(F.desc("runs"), F.asc("match_id"),
                                                          F.asc("innings"))
    best = parts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return (best.select("season", "wicket_no", "match_id", "innings",
                        F.col("pair.a").alias("batter_a"), F.col("pair.b").alias("batter_b"),
                        "runs", "balls")
                .orderBy("season", "wicket_no"))


def player_record(d: DataFrame, player: str) -> DataFrame:
    """One player's batting and bowling record in one row; zeros for an unknown player.

    A single pass over the deliveries where the player batted or bowled, with
    conditional aggregates for each role; being ungrouped, it always returns a row.
    """
    bat = F.col("batsman") == player
    bowl = F.col("bowler") == player
    rows = d.where(bat | bowl)
    rec = rows.agg(
        F.coalesce(F.sum(F.when(bat, F.col("runs_off_bat"))), F.lit(0)).cast("long").alias("total_runs"),
        F.count_if(bat & legal_ball()).alias("balls_faced"),
        F.count_if(bat & (F.col("runs_off_bat") == 4)).alias("fours"),
        F.count_if(bat & (F.col("runs_off_bat") == 6)).alias("sixes"),
        F.count_distinct(F.when(bat, F.col("match_id"))).alias("matches"),
        F.count_if(bowl & bowler_wicket()).alias("total_wickets"),
        F.coalesce(F.sum(F.when(bowl & charged_ball(), F.col("total_runs"))), F.lit(0))
         .cast("long").alias("runs_conceded"),
        F.count_if(bowl & legal_ball()).alias("_legal_bowled"))
    return rec.select(
        F.lit(player).alias("player"), "total_runs", "balls_faced",
        rate(F.col("total_runs"), F.col("balls_faced"), 100.0).alias("strike_rate"),
        "fours", "sixes", "matches", "total_wickets", "runs_conceded",
        rate(F.col("runs_conceded"), F.col("_legal_bowled") / F.lit(6.0)).alias("economy_rate"))


def name_register(d: DataFrame, m: DataFrame) -> DataFrame:
    """(spelling, player, occurrences): every spelling of a player name and the name it stands for.

    Spellings that differ in case or outer white space only are one player, called by the most
    frequent of them. Names are counted before they are compared, so only distinct spellings meet.
    """
    columns = ["batsman", "non_striker", "bowler", "player_dismissed"]
    named = d.select(F.explode(F.array(*columns)).alias("spelling")).union(m.select("player_of_match"))
    counted = named.where("spelling is not null").groupBy("spelling").agg(F.count("*").alias("occurrences"))
    same_player = F.lower(F.regexp_replace("spelling", r"(?U)\A\s+|\s+\z", ""))
    usual = Window.partitionBy(same_player).orderBy(F.desc("occurrences"), "spelling")
    return counted.select("spelling", F.first("spelling").over(usual).alias("player"), "occurrences")
