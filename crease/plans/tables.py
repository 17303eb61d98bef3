"""Writing tables and keeping current-state tables in shared storage.

A current-state table holds the newest row per key. Its folder has one subfolder
per batch, and reading it takes the newest row per key over all finished batches.
A batch is stored as it comes, without a shuffle.
A batch never changes what others wrote: a driver lost while writing leaves an
unfinished subfolder that readers pass over and a replay overwrites. Since the
newest version of a key is a maximum, batches may repeat or come in any order.
``compact`` folds all finished batches into one. ``TableWriter`` does so while it
writes and deletes the batches that it wrote itself once they are folded.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.common import latest_by

log = logging.getLogger("crease")

BATCH, COMPACTED = "batch-", "compacted-"
# Bits that mark repeated keys while batches are folded: 4 MB, whatever the size of the table.
KEY_MARKS = 1 << 25
# Tasks that compare keys for each task that reads them. Files hold many keys in little space, and a task keeps its keys in memory.
KEY_TASKS = 16


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders whose write has finished, in order."""
    success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = success.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(success)
    return sorted(status.getPath().getParent().getName() for status in found or [])


def current_folders(spark: SparkSession, table: str) -> list[str]:
    """The last finished compaction, if any, and the finished batches after it."""
    finished = finished_folders(spark, table)
    compacted = [name for name in finished if name.startswith(COMPACTED)][-1:]
    covered = compacted[0].removeprefix(COMPACTED) if compacted else ""
    return compacted + [name for name in finished if name.startswith(BATCH) and name.removeprefix(BATCH) > covered]


def read_current(spark: SparkSession, table: str, keys: list[str], version: str | Column,
                 before_batch: int | None = None, few_repeats: bool = False) -> DataFrame | None:
    """The newest row per key, or None before the first finished batch.

    With ``before_batch``, the table as it stood before that batch. ``few_repeats`` suits large
    tables where few keys have several rows (see ``newest_of_few_repeats``).
    """
    folders = [name for name in current_folders(spark, table)
               if before_batch is None or int(name.rpartition("-")[2]) < before_batch]
    if not folders:
        return None
    rows = spark.read.parquet(*[f"{table}/{name}" for name in folders])
    # A compaction has one row per key already.
    if len(folders) == 1 and folders[0].startswith(COMPACTED):
        return rows
    return (newest_of_few_repeats if few_repeats else latest_by)(rows, keys, version)


def next_batch(spark: SparkSession, table: str) -> int:
    names = [name.rpartition("-")[2] for name in finished_folders(spark, table)]
    return max(map(int, names), default=-1) + 1


def upsert_latest(spark: SparkSession, table: str, batch: DataFrame, keys: list[str],
                  version: str | Column, batch_id: int | None = None) -> DataFrame:
    """Add ``batch`` to ``table``: per key the row with the greatest ``version`` wins.

    A batch that is replayed gives its ``batch_id`` again and replaces its own earlier
    output; without a number it gets the next one. Returns the current table.
    """
    number = next_batch(spark, table) if batch_id is None else batch_id
    batch.write.mode("overwrite").parquet(f"{table}/{BATCH}{number:012d}")
    return read_current(spark, table, keys, version)


def repeated_key_marks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """(word, bits): a bit for the hash of every key with several rows, in words of 64.

    Only key hashes are shuffled, before they are counted: few repeat, so counting them where they are
    read would fill memory for nothing. Other keys may share a bit, so a bit means "perhaps repeated".
    """
    hashes = rows.select(F.xxhash64(*keys).alias("key")).repartition(KEY_TASKS * rows.rdd.getNumPartitions(), "key")
    repeated = hashes.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    mark = repeated.select(F.pmod("key", F.lit(KEY_MARKS)).alias("mark"))
    return mark.groupBy(F.shiftright("mark", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 as int))")).alias("bits"))


def newest_of_few_repeats(rows: DataFrame, keys: list[str], version: str | Column) -> DataFrame:
    """What ``latest_by`` gives, for rows of which few share their key with others.

    A row whose key comes once is passed on where it is read; only the others are shuffled and
    sorted to find the newest. The rows are read three times, once for their keys alone.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(KEY_MARKS))
    marked = rows.withColumn("_mark", mark).join(
        F.broadcast(repeated_key_marks(rows, keys).toDF("_word", "_bits")), F.shiftright("_mark", 6) == F.col("_word"), "left")
    order = F.col(version) if isinstance(version, str) else version
    several = F.coalesce(F.getbit("_bits", F.col("_mark").bitwiseAND(63).cast("int")) == 1, F.lit(False)) | order.isNull()
    return (marked.where(~several).select(*rows.columns)
                  .unionByName(latest_by(marked.where(several).select(*rows.columns), keys, version)))


def compact(spark: SparkSession, table: str, keys: list[str], version: str | Column) -> None:
    """Fold all finished batches into one folder, which counts once it is complete.

    Run it while no batch is being written. Folders that it replaces stay in place, so
    readers that have opened them can go on. A table that is one compaction stays as it is.
    """
    folders = current_folders(spark, table)
    if not folders or folders[-1].startswith(COMPACTED):
        return
    rows = spark.read.parquet(*[f"{table}/{name}" for name in folders])
    last = folders[-1].rpartition("-")[2]
    newest_of_few_repeats(rows, keys, version).write.mode("overwrite").parquet(f"{table}/{COMPACTED}{last}")


class TableWriter:
    """Adds batches to a current-state table and keeps the number of its folders small.

    After every ``fold_every`` batches all are folded into one folder. Those it replaces are
    deleted one fold later, so whoever opened the table before a fold has until the next one
    to read it. Only folders that this writer made are deleted; what an earlier, stopped run
    left behind stays, and readers pass over it.
    """

    def __init__(self, spark: SparkSession, table: str, keys: list[str], version: str | Column, fold_every: int = 50):
        self.spark, self.table, self.keys, self.version, self.fold_every = spark, table, keys, version, fold_every
        self.made: set[str] = set()
        self.replaced: set[str] = set()
        self.since_fold = 0

    def upsert(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Add ``batch``; a replayed batch gives its ``batch_id`` again."""
        number = next_batch(self.spark, self.table) if batch_id is None else batch_id
        upsert_latest(self.spark, self.table, batch, self.keys, self.version, number)
        self.made.add(f"{BATCH}{number:012d}")
        self.since_fold += 1
        if self.since_fold >= self.fold_every:
            self.fold()

    def read(self, few_repeats: bool = False) -> DataFrame | None:
        return read_current(self.spark, self.table, self.keys, self.version, few_repeats=few_repeats)

    def fold(self) -> None:
        """Fold all batches into one and delete what the fold before this one replaced."""
        self.delete_replaced()
        before = set(current_folders(self.spark, self.table))
        compact(self.spark, self.table, self.keys, self.version)
        current = set(current_folders(self.spark, self.table))
        self.made |= current - before
        self.replaced = self.made - current
        self.since_fold = 0

    def delete_replaced(self) -> None:
        """Delete this writer's folders that the last fold replaced. No reader may still use them."""
        for name in self.replaced:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.table}/{name}")
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        self.made -= self.replaced
        self.replaced = set()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_counted(df: DataFrame, path: str, counts: dict[str, Column],
                  partition_by: list[str] | None = None) -> dict[str, int]:
    """Write ``df`` and return the aggregates ``counts`` of its rows, taken in the same pass."""
    seen = Observation()
    write_parquet(df.observe(seen, *(count.alias(name) for name, count in counts.items())), path, partition_by)
    return seen.get


CSV_READ_OPTIONS = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ROWS_PER_CSV_FILE = 1_000_000


def csv_record(columns: list[Column]) -> Column:
    """One CSV record of text columns: nulls are empty, empty texts are quoted.

    So are texts with a comma, quote, line break or outer white space; their quotes are doubled.
    """
    def field(value: Column) -> Column:
        quoted = value.rlike(r'(?U)[,"\r\n]|^\s|\s\z|\A\z')
        return F.when(quoted, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)
    return F.concat_ws(",", *(F.coalesce(field(column), F.lit("")) for column in columns))


def write_csv(df: DataFrame, path: str, partition_by: str) -> None:
    """``df`` as UTF-8 CSV files with a header line, one folder per value of ``partition_by``.

    Dates are written as yyyy-mm-dd, timestamps in ISO form. A folder has one subfolder for about
    every million rows, so that large ones are written side by side. Earlier output is replaced.
    """
    def text(name: str, kind: str) -> Column:
        return F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") if kind == "timestamp" else F.col(name).cast("string")
    fields = [(name, kind) for name, kind in df.dtypes if name != partition_by]
    header = csv_record([F.lit(name) for name, _ in fields])
    parts = max(1, -(-df.count() // ROWS_PER_CSV_FILE))
    rows = df.select(partition_by, csv_record([text(*field) for field in fields]).alias("record"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("record"), F.lit(parts)).cast("int"))
    # Each folder is written by one task, in the order of this window: the first record brings the header.
    place = F.row_number().over(Window.partitionBy(partition_by, "part").orderBy("record"))
    lines = rows.withColumn("place", place).select(
        partition_by, "part", F.when(F.col("place") == 1, F.concat_ws("\n", header, "record")).otherwise(F.col("record")))
    lines.write.mode("overwrite").partitionBy(partition_by, "part").text(path)
