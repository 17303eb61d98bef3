"""Match-level figures: counts, seasons, toss and host-city statistics.

Every operator takes the match table as loaded (repeats and corrections count
as rows, as on the dashboard) and returns a small aggregate. All grouping is
plain ``groupBy`` with partial aggregation, so a hot key (one team, one city)
is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.teams import canonical_team
from crease.operators.common import count_by, with_position
from crease.operators.prepare import with_season_label


def total_matches(m: DataFrame) -> DataFrame:
    return m.agg(F.count(F.lit(1)).alias("total_matches"))


def distinct_winners(m: DataFrame) -> DataFrame:
    """Distinct non-null raw winner names (no renaming: case and spaces count)."""
    return m.agg(F.count_distinct("winner").alias("distinct_winners"))


def unparsed_date_count(m: DataFrame) -> DataFrame:
    dated = with_season_label(m, "date")
    return dated.agg(F.count_if(F.col("match_date").isNull()).alias("unparsed_dates"))


def player_awards(m: DataFrame) -> DataFrame:
    return count_by(m, [F.col("player_of_match").alias("player")], "awards")


def top_player(m: DataFrame) -> DataFrame:
    """Most-awarded player; ties to the smallest name; 'N/A' when there is none."""
    awards = player_awards(m)
    best = awards.agg(F.min_by("player", F.struct(-F.col("awards"), F.col("player"))).alias("p"))
    return best.select(F.coalesce(F.col("p"), F.lit("N/A")).alias("top_player"))


def top_players(m: DataFrame, k: int = 15) -> DataFrame:
    """The k most-awarded players, ties broken by name; rank 1..k."""
    top = player_awards(m).orderBy(F.desc("awards"), F.asc("player")).limit(k)
    return (top.withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("awards"), F.asc("player"))).cast("int"))
               .select("rank", "player", "awards"))


def overall_summary(m: DataFrame) -> DataFrame:
    """Headline figures: matches, distinct raw winners and the top player."""
    counts = m.agg(F.count(F.lit(1)).alias("total_matches"),
                   F.count_distinct("winner").alias("distinct_winners"))
    # The top player is a one-row aggregate of its own, attached as a scalar subquery.
    return counts.select("total_matches", "distinct_winners",
                         top_player(m).select("top_player").scalar().alias("top_player"))


def matches_per_season(m: DataFrame) -> DataFrame:
    dated = with_season_label(m, "date")
    return count_by(dated, ["season"], "matches").orderBy("season")


def wins_by_team(m: DataFrame) -> DataFrame:
    out = count_by(m, [canonical_team("winner").alias("team")], "wins")
    return out.orderBy(F.desc("wins"), "team")


def wins_by_team_per_season(m: DataFrame) -> DataFrame:
    dated = with_season_label(m, "date", "winner")
    out = count_by(dated, ["season", canonical_team("winner").alias("team")], "wins")
    return out.orderBy("season", F.desc("wins"), "team")


def toss_decisions(m: DataFrame) -> DataFrame:
    out = count_by(m, [F.col("toss_decision").alias("decision")], "n")
    return out.orderBy(F.desc("n"), "decision")


def toss_decision_share(m: DataFrame) -> DataFrame:
    """Each decision's count and share of all decided tosses (one decimal, halves up).

    The total of decided tosses is a scalar subquery over the per-decision counts.
    """
    counts = toss_decisions(m)
    total = counts.agg(F.sum("n")).scalar()
    return counts.withColumn("pct", F.round(F.col("n") / total * 100, 1))


def toss_wins_by_team(m: DataFrame) -> DataFrame:
    out = count_by(m, [canonical_team("toss_winner").alias("team")], "toss_wins")
    return out.orderBy(F.desc("toss_wins"), "team")


def matches_by_city(m: DataFrame) -> DataFrame:
    out = count_by(m, ["city"], "matches_hosted")
    return out.orderBy(F.desc("matches_hosted"), "city")


def matches_by_city_per_season(m: DataFrame) -> DataFrame:
    dated = with_season_label(m, "date", "city")
    out = count_by(dated, ["season", "city"], "matches_hosted")
    return out.orderBy("season", F.desc("matches_hosted"), "city")


def season_report(m: DataFrame) -> DataFrame:
    """Wins per canonical team and matches hosted per city, for every season.

    One scan feeds both measures: each row is expanded into its (metric, name)
    pairs, then a single aggregation counts them.
    """
    dated = with_season_label(m, "date", "winner", "city")
    pairs = dated.select(
        "season",
        F.explode(F.array(
            F.struct(F.lit("wins").alias("metric"), canonical_team("winner").alias("name")),
            F.struct(F.lit("matches_hosted").alias("metric"), F.col("city").alias("name")),
        )).alias("p"))
    flat = pairs.select("season", "p.metric", "p.name").where(F.col("name").isNotNull())
    return (flat.groupBy("season", "metric", "name").agg(F.count(F.lit(1)).alias("n"))
                .orderBy("season", "metric", F.desc("n"), "name"))


def season_list(m: DataFrame) -> DataFrame:
    """Distinct seasons, newest first ('IPL-UnknownDate' sorts first)."""
    seasons = with_season_label(m, "date").select("season").distinct()
    return with_position(seasons, "season", descending=True).select("position", "season").orderBy("position")


def toss_impact(m: DataFrame) -> DataFrame:
    """How often the toss winner also wins, by season and toss decision."""
    dated = with_season_label(m, "date", "toss_winner", "winner", "toss_decision")
    decided = dated.where(F.col("toss_winner").isNotNull() & F.col("winner").isNotNull())
    same = canonical_team("toss_winner") == canonical_team("winner")
    out = decided.groupBy("season", "toss_decision").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(same).alias("toss_winner_won"))
    return (out.withColumn("share", F.bround(F.col("toss_winner_won") / F.col("matches"), 4))
               .orderBy("season", "toss_decision"))
