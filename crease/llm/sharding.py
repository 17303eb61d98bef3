"""Shards that each hold the corpus mixture.

Rows are shuffled by a seeded hash and ranked within their source; the rank as a
fraction of the source's size spreads every source evenly over (0, 1). Sorting
all rows by that fraction interleaves the sources in proportion, so equal
consecutive cuts give shards of equal row counts with the same mixture each.

No source is ranked in one piece: the hash deals a source's rows into buckets of
bounded expected size, rows are ranked inside buckets, and the sizes of earlier
buckets are added. The global order is numbered in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.session import run_folder
from crease.sources.tables import read_table

ROWS_PER_BUCKET = 2000
SHARDS = 24
OVERHEAD_BYTES = 8


def with_rank(rows: DataFrame, group: str | None, position: Column, order: list[str], total: Column,
              name: str) -> DataFrame:
    """``rows`` numbered from 0 in (``position``, ``order``), separately for every ``group``.

    ``position`` lies in [0, 1) and is spread evenly; ``total`` is the group's row count.
    """
    keys = [group] if group else []
    buckets = F.ceil(total / ROWS_PER_BUCKET)
    placed = rows.withColumn("_bucket", F.least(F.floor(position * buckets), buckets - 1))
    sizes = placed.groupBy(*keys, "_bucket").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    # Dealt by bucket too: Spark would otherwise settle for rows already gathered by group.
    placed = placed.repartition(*keys, "_bucket")
    inside = Window.partitionBy(*keys, "_bucket").orderBy(position, *order)
    return (placed.withColumn("_rank", F.row_number().over(inside) - 1)
                  .join(offsets, [*keys, "_bucket"])
                  .withColumn(name, F.col("_before") + F.col("_rank")).drop("_bucket", "_rank", "_before"))


def mixed_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, id_column: str = "doc_id",
                 text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row of ``docs``.

    Shards differ by at most one row; slots count from 0 inside a shard, in the
    interleaved order. ``size`` is the UTF-8 length plus eight bytes. A null source is a
    source of its own, a null text has no bytes. Rows equal in id, text and source take
    neighbouring places, whichever of them comes first. An empty table has no shards.
    """
    text = F.encode(F.coalesce(F.col(text_column).cast("string"), F.lit("")), "UTF-8")
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + OVERHEAD_BYTES).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")).alias("source"))
    folder = run_folder(docs.sparkSession, "mixed_shards")
    rows = saved(rows, f"{folder}/rows")
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "text_crc32"), 11) / F.lit(float(1 << 53))
    # Written out, so that Spark knows how small they are and does not deal the rows by source to join them.
    counts = saved(rows.groupBy("source").agg(F.count("*").alias("in_source")), f"{folder}/counts")
    ranked = with_rank(rows.join(counts, "source").withColumn("shuffled", shuffled), "source", F.col("shuffled"),
                       ["id", "text_crc32"], F.col("in_source"), "rank")
    total = rows.agg(F.count("*").alias("total"))
    fraction = (F.col("rank") + 0.5) / F.col("in_source")
    ordered = with_rank(ranked.withColumn("fraction", fraction).join(F.broadcast(total)), None, F.col("fraction"),
                        ["source"], F.col("total"), "place")
    # Shard k takes the places from ceil(k * total / shards) on.
    return (ordered.withColumn("shard", F.expr(f"(place * {shards}) div total").cast("int"))
                   .withColumn("slot", F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}"))
                   .select(F.col("id").alias(id_column), "size", "text_crc32", "shard", "slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, shards having equal row counts.

    Null texts have a size of eight bytes; repeated rows are placed one by one.
    """
    placed = mixed_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
