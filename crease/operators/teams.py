"""Team records: season profiles, head-to-head, opponents, streaks and logos.

Raw-name operators (``team_season_profile``, ``team_season_matches``,
``raw_team_list``, ``team_logo_lookup``) keep names exactly as recorded, as the
team page does; canonical operators first apply the franchise renames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scoring import rate
from crease.functions.teams import canonical_team
from crease.operators.common import with_position
from crease.operators.prepare import latest_match_records, with_match_date, with_season_label


def _sides(m: DataFrame, canonical: bool) -> DataFrame:
    """One row per match row and distinct non-null side (a side named twice counts once)."""
    t1 = canonical_team("team1") if canonical else F.col("team1")
    t2 = canonical_team("team2") if canonical else F.col("team2")
    return (m.withColumn("team", F.explode(F.array_distinct(F.array(t1, t2))))
             .where(F.col("team").isNotNull()))


def team_metadata_first_rows(teams: DataFrame) -> DataFrame:
    """One metadata row per lower-cased team name, the smallest row_order winning."""
    named = teams.where(F.col("team_name").isNotNull()).withColumn("name_key", F.lower("team_name"))
    cols = [c for c in teams.columns]
    first = (named.groupBy("name_key")
                  .agg(F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("row_order")).alias("_r")))
    return first.select("name_key", *[F.col("_r")[c].alias(c) for c in cols])


def with_team_logo(df: DataFrame, teams: DataFrame, team_col: str = "team") -> DataFrame:
    """Attach ``logo_filename`` by lower-cased raw name; a miss gives null, never a new row.

    The metadata side is reduced to one row per name first, so the left join
    cannot multiply rows. Its size is one row per franchise name; adaptive
    execution broadcasts it on its measured size.
    """
    slim = teams.select("row_order", "team_name", "logo_filename")
    first = team_metadata_first_rows(slim).select("name_key", "logo_filename")
    return (df.withColumn("_key", F.lower(F.col(team_col)))
              .join(first, F.col("_key") == F.col("name_key"), "left")
              .drop("_key", "name_key"))


def raw_team_list(m: DataFrame) -> DataFrame:
    teams = _sides(m.select("team1", "team2"), canonical=False).select("team").distinct()
    return with_position(teams, "team").select("position", "team").orderBy("position")


def team_list(m: DataFrame) -> DataFrame:
    teams = _sides(m.select("team1", "team2"), canonical=True).select("team").distinct()
    return with_position(teams, "team").select("position", "team").orderBy("position")


def total_teams(m: DataFrame) -> DataFrame:
    teams = _sides(m.select("team1", "team2"), canonical=True)
    return teams.agg(F.count_distinct("team").alias("total_teams"))


def winningest_team(m: DataFrame) -> DataFrame:
    wins = (m.select(canonical_team("winner").alias("team")).where(F.col("team").isNotNull())
             .groupBy("team").agg(F.count(F.lit(1)).alias("wins")))
    return wins.orderBy(F.desc("wins"), F.asc("team")).limit(1)


def team_logo_lookup(m: DataFrame, teams: DataFrame) -> DataFrame:
    names = _sides(m.select("team1", "team2"), canonical=False).select("team").distinct()
    return with_team_logo(names, teams).select("team", "logo_filename").orderBy("team")


def team_season_profile(m: DataFrame, teams: DataFrame) -> DataFrame:
    """Each raw team name's record per season: played, wins, win %, toss wins, logo.

    No-results count as played. Filters on team or season given by a caller
    are pushed below the explode by writing them on team1/team2 and date.
    """
    dated = with_season_label(m, "date", "team1", "team2", "winner", "toss_winner")
    sides = _sides(dated, canonical=False)
    rec = sides.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("team")).alias("wins"),
        F.count_if(F.col("toss_winner") == F.col("team")).alias("toss_wins"))
    rec = rec.withColumn("win_pct", rate(F.col("wins"), F.col("played"), 100.0, 1))
    return (with_team_logo(rec, teams)
            .select("team", "season", "played", "wins", "win_pct", "toss_wins", "logo_filename")
            .orderBy("team", "season"))


def team_season_matches(m: DataFrame) -> DataFrame:
    """The matches each raw team name played in each season, with result flags."""
    dated = with_season_label(m, "match_id", "date", "team1", "team2", "winner", "toss_winner")
    sides = _sides(dated, canonical=False)
    opponent = F.when(F.col("team1") == F.col("team"), F.col("team2")).otherwise(F.col("team1"))
    return sides.select(
        "team", "season", "match_id", opponent.alias("opponent"),
        F.coalesce(F.col("winner") == F.col("team"), F.lit(False)).alias("won"),
        F.coalesce(F.col("toss_winner") == F.col("team"), F.lit(False)).alias("toss_won"))


def franchise_season_history(m: DataFrame) -> DataFrame:
    """Canonical franchise record per season, joining former and current names."""
    dated = with_season_label(m, "date", "team1", "team2", "winner", "toss_winner")
    canon = dated.withColumns({"winner": canonical_team("winner"),
                               "toss_winner": canonical_team("toss_winner")})
    sides = _sides(canon, canonical=True)
    rec = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("winner") == F.col("team")).alias("wins"),
        F.count_if(F.col("toss_winner") == F.col("team")).alias("toss_wins"),
        F.count_if(F.col("winner").isNull()).alias("no_results"))
    return (rec.withColumn("win_pct", rate(F.col("wins"), F.col("played"), 100.0, 1))
               .orderBy("season", "team"))


def head_to_head(m: DataFrame) -> DataFrame:
    """Meetings and wins for every unordered pair of canonical franchises."""
    c = m.select(canonical_team("team1").alias("t1"), canonical_team("team2").alias("t2"),
                 canonical_team("winner").alias("w"))
    c = c.where(F.col("t1").isNotNull() & F.col("t2").isNotNull())
    pairs = c.select(F.least("t1", "t2").alias("team_a"), F.greatest("t1", "t2").alias("team_b"), "w")
    return (pairs.groupBy("team_a", "team_b").agg(
                F.count_if(F.col("w") == F.col("team_a")).alias("team_a_wins"),
                F.count_if(F.col("w") == F.col("team_b")).alias("team_b_wins"),
                F.count(F.lit(1)).alias("total_matches"))
            .orderBy("team_a", "team_b"))


def wins_by_opponent(m: DataFrame) -> DataFrame:
    """Each canonical franchise's record against each opponent (both directions)."""
    c = m.select(canonical_team("team1").alias("t1"), canonical_team("team2").alias("t2"),
                 canonical_team("winner").alias("w"))
    c = c.where(F.col("t1").isNotNull() & F.col("t2").isNotNull() & (F.col("t1") != F.col("t2")))
    both = c.select(F.explode(F.array(
        F.struct(F.col("t1").alias("team"), F.col("t2").alias("opponent")),
        F.struct(F.col("t2").alias("team"), F.col("t1").alias("opponent")))).alias("p"), "w")
    flat = both.select("p.team", "p.opponent", "w")
    return (flat.groupBy("team", "opponent").agg(
                F.count(F.lit(1)).alias("played"),
                F.count_if(F.col("w") == F.col("team")).alias("wins"),
                F.count_if(F.col("w") == F.col("opponent")).alias("losses"),
                F.count_if(F.col("w").isNull()).alias("no_result"))
            .orderBy("team", "opponent"))


def team_win_streaks(m: DataFrame) -> DataFrame:
    """Longest run of consecutive wins of every canonical franchise.

    Newest record per match, readable dates only. A team's matches are put in
    (date, match_id) order; runs of wins are islands: the number of non-wins
    up to a match is constant along a run. That running count is computed
    without one window over a team's whole history: matches are split into
    (team, year) blocks, a small table of block sizes and non-win counts gives
    each block its offsets (a window over one team's years), and a window per
    block adds the running count inside it. A block holds one team's matches of
    one year, so no task sees more than that.
    """
    cur = with_match_date(latest_match_records(
        m.select("match_id", "date", "team1", "team2", "winner", "updated_at")))
    cur = cur.where(F.col("match_date").isNotNull()).withColumn("winner", canonical_team("winner"))
    sides = (_sides(cur, canonical=True)
             .select("team", "match_date", "match_id",
                     F.coalesce(F.col("winner") == F.col("team"), F.lit(False)).alias("won"))
             .withColumn("block", F.year("match_date")))
    blocks = sides.groupBy("team", "block").agg(F.count(F.lit(1)).alias("_n"),
                                                F.count_if(~F.col("won")).alias("_lost"))
    before = Window.partitionBy("team").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("team", "block",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("n_before"),
                            F.coalesce(F.sum("_lost").over(before), F.lit(0)).alias("lost_before"))
    w = Window.partitionBy("team", "block").orderBy("match_date", "match_id")
    seq = (sides.join(offsets, ["team", "block"])
                .withColumn("n_all", F.col("n_before") + F.row_number().over(w))
                .withColumn("n_lost", F.col("lost_before")
                            + F.sum(F.when(F.col("won"), 0).otherwise(1)).over(w)))
    runs = (seq.where("won")
               .groupBy("team", "n_lost")
               .agg(F.count(F.lit(1)).alias("length"),
                    F.min_by("match_id", "n_all").alias("start"),
                    F.max_by("match_id", "n_all").alias("end"),
                    F.min("n_all").alias("first_n")))
    best = runs.groupBy("team").agg(
        F.max_by(F.struct("length", "start", "end"),
                 F.struct(F.col("length"), -F.col("first_n"))).alias("b"))
    teams = sides.select("team").distinct()
    return (teams.join(best, "team", "left")
                 .select("team",
                         F.coalesce(F.col("b.length"), F.lit(0)).cast("int").alias("longest_streak"),
                         F.col("b.start").alias("streak_start"),
                         F.col("b.end").alias("streak_end"))
                 .orderBy("team"))


def season_points_table(m: DataFrame, win_points: int = 2, no_result_points: int = 1) -> DataFrame:
    """League table per season from the newest record of each match.

    Canonical names; a match with a missing side or one club on both sides is
    left out. Each match gives a row for both sides: won when the canonical
    winner is the side, lost when it is the opponent, no result when there is
    no winner. Points: ``win_points`` per win and ``no_result_points`` per no
    result. ``position`` ranks a season's teams by points, then wins, then name;
    the window holds one season's teams.
    """
    cur = with_match_date(latest_match_records(
        m.select("match_id", "date", "team1", "team2", "winner", "updated_at")))
    c = cur.select("season", canonical_team("team1").alias("t1"), canonical_team("team2").alias("t2"),
                   canonical_team("winner").alias("w"))
    c = c.where(F.col("t1").isNotNull() & F.col("t2").isNotNull() & (F.col("t1") != F.col("t2")))
    sides = c.select("season", "w", F.explode(F.array(
        F.struct(F.col("t1").alias("team"), F.col("t2").alias("opponent")),
        F.struct(F.col("t2").alias("team"), F.col("t1").alias("opponent")))).alias("s"))
    rec = (sides.select("season", "w", "s.team", "s.opponent")
                .groupBy("season", "team")
                .agg(F.count(F.lit(1)).alias("played"),
                     F.count_if(F.col("w") == F.col("team")).alias("won"),
                     F.count_if(F.col("w") == F.col("opponent")).alias("lost"),
                     F.count_if(F.col("w").isNull()).alias("no_result")))
    rec = rec.withColumn("points", F.col("won") * win_points + F.col("no_result") * no_result_points)
    w = Window.partitionBy("season").orderBy(F.desc("points"), F.desc("won"), F.asc("team"))
    return (rec.withColumn("position", F.row_number().over(w).cast("int"))
               .select("season", "position", "team", "played", "won", "lost", "no_result", "points")
               .orderBy("season", "position"))


def head_to_head_pair(m: DataFrame, a: str, b: str) -> DataFrame:
    """One row for two given franchises (canonicalised): wins of each and meetings.

    An ungrouped aggregate, so a pair that never met still gives one row of zeros.
    Swapping the arguments swaps the wins.
    """
    ca, cb = canonical_team(F.lit(a)), canonical_team(F.lit(b))
    t1, t2, w = canonical_team("team1"), canonical_team("team2"), canonical_team("winner")
    pair = ((t1 == ca) & (t2 == cb)) | ((t1 == cb) & (t2 == ca))
    return (m.where(pair)
             .agg(F.count_if(w == ca).alias("team1_wins"), F.count_if(w == cb).alias("team2_wins"),
                  F.count(F.lit(1)).alias("total_matches"))
             .select(ca.alias("team1"), cb.alias("team2"), "team1_wins", "team2_wins", "total_matches"))


def team_record(m: DataFrame, team: str, season: str | None = None) -> DataFrame:
    """One raw team name's record (optionally in one season); zeros when it never played."""
    rows = m.where(F.lit(team).isin(F.col("team1"), F.col("team2")))
    if season is not None:
        rows = with_match_date(rows).where(F.col("season") == season)
    rec = rows.agg(F.count(F.lit(1)).alias("played"),
                   F.count_if(F.col("winner") == team).alias("wins"),
                   F.count_if(F.col("toss_winner") == team).alias("toss_wins"))
    return (rec.withColumn("win_pct", rate(F.col("wins"), F.col("played"), 100.0, 1))
               .select(F.lit(team).alias("team"), F.lit(season).cast("string").alias("season"),
                       "played", "wins", "win_pct", "toss_wins"))
