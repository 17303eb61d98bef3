"""Small building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.session import run_folder


def latest_by(df: DataFrame, keys: list[str], version: str | Column) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Written as ``max_by`` over a struct of the row, an aggregate that Spark
    combines map-side, so a key holding a large share of the rows is reduced
    before the shuffle instead of landing whole in one task (a ``row_number``
    window would sort every row of the hot key in one partition). Rows equal in
    keys and version are assumed equal, so which one survives does not matter.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    order = F.col(version) if isinstance(version, str) else version
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, order).alias("_row"))
              .select(*[F.col("_row")[c].alias(c) for c in cols]))


def count_by(df: DataFrame, keys: list[Column | str], count_name: str,
             drop_null_keys: bool = True) -> DataFrame:
    """Rows per key, leaving out null keys (as a value count does)."""
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    out = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_name))
    if drop_null_keys:
        names = [c for c in out.columns if c != count_name]
        out = out.dropna(subset=names)
    return out


def with_position(df: DataFrame, value: str, descending: bool = False, name: str = "position") -> DataFrame:
    """Number the distinct values of ``value`` from 1 in binary string order.

    A single global ``row_number`` window would move every row into one task.
    Instead the rows are sorted by ranges and written once with their place
    within their range; a value's position adds the sizes of the ranges before.
    ``value`` must hold distinct, non-null strings.
    """
    folder = run_folder(df.sparkSession, "positions")
    order = F.col(value).desc() if descending else F.col(value).asc()
    # The id holds the number of the range above bit 33 and the place within it below.
    df.orderBy(order).withColumn("_at", F.monotonically_increasing_id()).write.parquet(folder)
    placed = df.sparkSession.read.parquet(folder).withColumn("_range", F.shiftright("_at", 33))
    # One row per range, of which there are at most as many as shuffle partitions.
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    place = F.col("_at") - F.shiftleft("_range", 33)
    return (placed.join(F.broadcast(offsets), "_range")
                  .withColumn(name, (F.col("_offset") + place + 1).cast("int"))
                  .drop("_at", "_range", "_offset"))


def most_frequent(df: DataFrame, keys: list[str], value: str, name: str | None = None,
                  sums: dict[str, str] | None = None) -> DataFrame:
    """Per ``keys``, the most frequent non-null ``value`` (ties to the smallest).

    Two hash aggregations: count per (keys, value), then pick per keys with
    ``min_by`` ordered by (count descending, value). Both combine map-side,
    unlike a per-group frequency map. ``sums`` adds column sums over all rows of
    a group (output name -> input column), carried through the first level.
    """
    name = name or value
    sums = sums or {}
    first = df.groupBy(*keys, value).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(src).alias(out) for out, src in sums.items()])
    order = F.when(F.col(value).isNotNull(), F.struct(-F.col("_n"), F.col(value)))
    return first.groupBy(*keys).agg(
        F.min_by(F.col(value), order).alias(name), *[F.sum(out).alias(out) for out in sums])
