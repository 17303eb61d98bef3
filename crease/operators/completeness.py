"""Whether the sources of match figures agree and are complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.operators.common import latest_by
from crease.operators.players import player_season_stats
from crease.operators.prepare import latest_match_records, with_match_date

COMPARED_FIELDS = ["match_date", "city", "venue", "team1", "team2", "toss_winner", "toss_decision", "winner",
                   "win_by_runs", "win_by_wickets", "player_of_match", "umpire1", "umpire2"]
MARGINS = ("win_by_runs", "win_by_wickets")
# Published lists of season totals and their column with the total.
PUBLISHED_TOTALS = {"Most Runs": "Runs", "Most Wickets": "Wkts"}


def missing_deliveries(d: DataFrame, m: DataFrame) -> DataFrame:
    """(match_id, innings, positions, missing_overs, missing_balls, has_record) of incomplete innings.

    A position is an over and ball that has any delivery. Missing are the overs without a
    position before an innings' last, and the balls without one before an over's last. Innings
    of matches without a match record are listed as well, and so are innings 1 and 2 without
    any position of matches that have a winner; their missing counts are null.
    """
    # The balls of an over are marked as bits of a number, so there is a group per over, not per position.
    # Ball numbers from 64 on go to further numbers.
    played = d.where("innings in (1, 2) and over_no >= 0 and ball_no >= 1").groupBy(
        "match_id", "innings", "over_no", F.shiftright("ball_no", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, ball_no & 63)")).alias("bits"), F.max("ball_no").alias("last"))
    overs = played.groupBy("match_id", "innings", "over_no").agg(F.sum(F.bit_count("bits")).alias("balls"), F.max("last").alias("last"))
    innings = overs.groupBy("match_id", "innings").agg(
        F.sum("balls").alias("positions"), (F.max("over_no") + 1 - F.count("*")).cast("bigint").alias("missing_overs"),
        F.sum(F.col("last") - F.col("balls")).cast("bigint").alias("missing_balls"))
    records = m.groupBy("match_id").agg(F.max_by("winner", "updated_at").alias("winner"))
    expected = records.select("match_id", F.col("winner").isNotNull().alias("won"), F.explode(F.array(F.lit(1), F.lit(2))).alias("innings"))
    both = innings.join(expected, ["match_id", "innings"], "full_outer")
    incomplete = (F.col("won").isNull() | (F.col("missing_overs") > 0) | (F.col("missing_balls") > 0)
                  | (F.col("positions").isNull() & F.col("won")))
    return both.where(incomplete).select(
        "match_id", "innings", F.coalesce("positions", F.lit(0)).alias("positions"), "missing_overs", "missing_balls",
        F.col("won").isNotNull().alias("has_record"))


def source_differences(m: DataFrame, documents: DataFrame) -> DataFrame:
    """(match_id, field, table_value, document_value, file_path) where table and documents disagree.

    Of each match the newest table record counts, and the document of the greatest revision,
    then the latest received. Values are compared exactly; a null margin is 0. A document
    whose match the table lacks gives one row, for the field ``match_id``.
    """
    def as_text(prefix: str) -> Column:
        def value(field: str) -> Column:
            column = F.col(prefix)[field]
            return (F.coalesce(column, F.lit(0)) if field in MARGINS else column).cast("string")
        return F.array(*map(value, COMPARED_FIELDS))

    records = with_match_date(latest_match_records(m)).select("match_id", F.struct(*COMPARED_FIELDS).alias("record"))
    newest = latest_by(documents.where("match_id is not null"), ["match_id"], F.struct("revision", "received_at", "file_path"))
    pairs = newest.select("match_id", "file_path", F.struct(*COMPARED_FIELDS).alias("document")).join(records, "match_id", "left")
    compared = F.arrays_zip(F.lit(COMPARED_FIELDS).alias("field"), as_text("record").alias("table_value"),
                            as_text("document").alias("document_value"))
    unknown = F.array(F.struct(F.lit("match_id").alias("field"), F.lit(None).cast("string").alias("table_value"),
                               F.col("match_id").cast("string").alias("document_value")))
    rows = F.when(F.col("record").isNull(), unknown).otherwise(
        F.filter(compared, lambda pair: ~pair["table_value"].eqNullSafe(pair["document_value"])))
    return pairs.select("match_id", F.explode(rows).alias("row"), "file_path").select("match_id", "row.*", "file_path")


def published_total_differences(entries: DataFrame, d: DataFrame, m: DataFrame) -> DataFrame:
    """(stat, year, row_no, player, published, computed) where published totals and deliveries disagree.

    ``entries`` are cells of published leaderboards. An entry is listed if its total is no number
    or not the computed one, and a player without an entry if they have more than the lowest total
    published for that year. Entries without a player are passed over.
    """
    def cell(column: Column) -> Column:
        return F.max(F.when(F.col("column") == column, F.col("value")))
    total_column = F.element_at(F.create_map(*(F.lit(x) for stat in PUBLISHED_TOTALS.items() for x in stat)), F.col("stat"))
    lists = (entries.where(F.col("stat").isin(*PUBLISHED_TOTALS)).groupBy("stat", "year", "row_no")
                    .agg(cell(F.lit("Player")).alias("player"), cell(total_column).alias("given")).where("player <> ''")
                    .withColumn("published", F.when(F.col("given").rlike(r"\A[0-9]+\z"), F.col("given").try_cast("bigint"))))
    lowest = lists.groupBy("stat", "year").agg(F.min("published").alias("lowest"))
    totals = F.explode(F.create_map(F.lit("Most Runs"), F.col("total_runs"), F.lit("Most Wickets"), F.col("total_wickets")))
    computed = player_season_stats(d, m).select("season", "player", totals.alias("stat", "computed"))
    computed = computed.join(lowest.withColumn("season", F.concat(F.lit("IPL-"), F.col("year").cast("string"))), ["season", "stat"])
    both = lists.drop("given").join(computed.select("stat", "year", "player", "computed", "lowest"), ["stat", "year", "player"], "full_outer")
    total = F.coalesce("computed", F.lit(0))
    differs = F.when(F.col("row_no").isNull(), F.col("computed") > F.col("lowest")).otherwise(~F.col("published").eqNullSafe(total))
    return both.where(differs).select("stat", "year", "row_no", "player", "published", total.cast("bigint").alias("computed"))
