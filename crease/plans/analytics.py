"""Ratings, approximate figures and learned models as jobs over a data folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import approx, models, ratings
from crease.plans.duckdb_sql import LATEST_MATCHES, canon, dated
from crease.plans.tables import write_parquet
from crease.session import run_folder
from crease.sources.tables import deliveries, match_info

ELO_MATCHES_PER_CHUNK = 2_000_000


def team_elo_ratings(spark: SparkSession, data_dir: str,
                     matches_per_chunk: int = ELO_MATCHES_PER_CHUNK) -> DataFrame:
    """Elo rating of every canonical franchise after replaying all matches in date order.

    Elo is a fold: each result moves ratings that the next match reads, so the
    replay is sequential by definition. The ordered matches are written once
    to shared storage in contiguous chunks (range partitioning on date and
    match_id); chunks are then replayed in order, one task each, each starting
    from the ratings the previous chunk ended with. Only the rating state (one
    row per team) passes between chunks; a lost task re-runs one chunk.
    """
    games = ratings.rated_matches(match_info(spark, data_dir), require_date=True)
    n = games.count()
    chunks = max(1, math.ceil(n / matches_per_chunk))
    path = run_folder(spark, "team_elo_ratings") + "/ordered_matches"
    ordered = (games.repartitionByRange(chunks, "match_date", "match_id")
                    .withColumn("chunk", F.spark_partition_id()))
    write_parquet(ordered, path, ["chunk"])
    stored = spark.read.parquet(path)
    state: dict[str, tuple[float, int]] = {}
    chunk_ids = [r.chunk for r in stored.select("chunk").distinct().orderBy("chunk").collect()]
    for c in chunk_ids:
        part = (stored.where(F.col("chunk") == c)
                      .coalesce(1).sortWithinPartitions("match_date", "match_id")
                      .select("team_a", "team_b", "winner"))
        rows = part.mapInPandas(ratings.elo_replay(state), ratings.ELO_STATE_SCHEMA).collect()
        state = {r.team: (r.rating, r.matches) for r in rows}
    out = [(t, float(r), int(k)) for t, (r, k) in sorted(state.items())]
    return spark.createDataFrame(out, ratings.ELO_STATE_SCHEMA)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired-comparison (Bradley-Terry) strength of every franchise, fitted to convergence."""
    return ratings.paired_strengths(ratings.result_pairs(match_info(spark, data_dir)))


def approx_distinct_players_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_players_per_season(deliveries(spark, data_dir),
                                                     match_info(spark, data_dir))


def approx_innings_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_innings_total_quantiles(deliveries(spark, data_dir),
                                                 match_info(spark, data_dir))


def _materialised(spark: SparkSession, job: str, df: DataFrame) -> DataFrame:
    """Write a feature table once to the run folder and read it back.

    Fitting and scoring then read stored features instead of recomputing the
    joins and aggregations behind them, and a lost executor re-reads files
    instead of replaying that lineage.
    """
    path = run_folder(spark, job) + "/features"
    write_parquet(df, path)
    return spark.read.parquet(path)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out matches with the learned chance that the side batting first wins."""
    d, m = deliveries(spark, data_dir), match_info(spark, data_dir)
    feats = _materialised(spark, "win_probability_model", models.innings_break_features(d, m))
    return models.win_probability_model(d, m, features=feats)


def innings_score_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out innings with the final total projected from the ten-over score."""
    d = deliveries(spark, data_dir)
    feats = _materialised(spark, "innings_score_projection", models.ten_over_features(d))
    return models.innings_score_projection(d, features=feats)


def player_of_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of held-out matches ranked by the learned chance of the award."""
    d, m = deliveries(spark, data_dir), match_info(spark, data_dir)
    feats = _materialised(spark, "player_of_match_model", models.player_match_features(d, m))
    return models.player_of_match_model(d, m, features=feats)


# Check SQL (DuckDB): the Elo replay as a recursive query carrying a team -> (rating, matches) map.
_ELO_GAMES = f"""(SELECT CAST(row_number() OVER (ORDER BY match_date, match_id) AS BIGINT) AS n,
    {canon('team1')} AS a, {canon('team2')} AS b, {canon('winner')} AS w
  FROM {dated(LATEST_MATCHES)}
  WHERE match_date IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL AND winner IS NOT NULL
    AND {canon('team1')} <> {canon('team2')})"""

TEAM_ELO_RATINGS_SQL = f"""WITH RECURSIVE g AS {_ELO_GAMES},
  r(n, state) AS (
    SELECT CAST(0 AS BIGINT), MAP {{}}::MAP(VARCHAR, STRUCT(rating DOUBLE, matches BIGINT))
    UNION ALL
    SELECT r.n + 1, map_from_entries(list_concat(
        list_filter(map_entries(r.state), lambda e: e.key <> g.a AND e.key <> g.b),
        [{{'key': g.a, 'value': {{'rating': x.ra + x.delta, 'matches': x.na + 1}}}},
         {{'key': g.b, 'value': {{'rating': x.rb - x.delta, 'matches': x.nb + 1}}}}]))
    FROM r JOIN g ON g.n = r.n + 1,
    LATERAL (SELECT ra, rb, na, nb,
               20 * ((CASE WHEN g.w = g.a THEN 1.0 ELSE 0.0 END) - 1 / (1 + pow(10, (rb - ra) / 400))) AS delta
             FROM (SELECT coalesce(r.state[g.a].rating, 1500.0) AS ra, coalesce(r.state[g.b].rating, 1500.0) AS rb,
                          coalesce(r.state[g.a].matches, 0) AS na, coalesce(r.state[g.b].matches, 0) AS nb)) x)
  SELECT e.key AS team, e.value.rating AS rating, e.value.matches AS matches
  FROM (SELECT unnest(map_entries(state)) AS e FROM r WHERE n = (SELECT max(n) FROM r))"""
