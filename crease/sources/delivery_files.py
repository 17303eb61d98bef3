"""Loading raw ball-by-ball CSV files of any size from storage.

The first pass reads every file as plain lines, split over tasks wherever they are long.
A file is UTF-8 if all of its lines are (a line break is never part of another character),
else Latin-1; the verdicts of its pieces are merged, and the header is its first line. Files
of the same encoding and header then form one CSV read each, which streams through records
and knows quotes, so a field may hold commas and line breaks.

Files may be compressed with gzip, which takes about a fifth of the space; such a file is read by one task.

Fields bind by the header's names, in any order. Records whose field count differs from the
header's are set aside with their file.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.csv_text import csv_fields, null_if_token
from crease.sources.tables import DELIVERY_COLUMNS, DELIVERY_TYPES

log = logging.getLogger("crease")

CSV_FILES = "*.{csv,csv.gz}"
BOM = "﻿"
READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "lineSep": "\n", "columnNameOfCorruptRecord": "_record", "maxCharsPerColumn": "-1", "nullValue": "", "emptyValue": ""}


@dataclass
class LoadedDeliveryFiles:
    """Result of a load: typed deliveries and the records set aside."""
    deliveries: DataFrame
    bad_records: DataFrame


def file_layouts(spark: SparkSession, path: str, pattern: str = CSV_FILES) -> DataFrame:
    """(encoding, crlf, names, files): the files under ``path`` by encoding, line ends and header."""
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
                  .text(path).select("value", "_metadata.file_path", F.col("_metadata.file_block_start").alias("block"),
                                     # Within a task, ids follow the order of lines.
                                     F.monotonically_increasing_id().alias("line")))
    # Beside a set, Spark keeps the first line of each file in a hash table; by itself, min_by of text sorts all lines.
    files = lines.groupBy("file_path").agg((~F.array_contains(F.collect_set(F.is_valid_utf8("value")), False)).alias("utf8"),
                                           F.min_by(F.col("value").cast("binary"), F.struct("block", "line")).alias("first"))
    header = F.when(F.col("utf8"), F.decode("first", "UTF-8")).otherwise(F.decode("first", "ISO-8859-1"))
    return (files.select(F.when(F.col("utf8"), "UTF-8").otherwise("ISO-8859-1").alias("encoding"),
                         header.endswith("\r").alias("crlf"),
                         csv_fields(F.regexp_replace(header, f"^{BOM}|\r$", "")).alias("names"), "file_path")
                 .groupBy("encoding", "crlf", "names").agg(F.collect_list("file_path").alias("files")))


def _typed(rows: DataFrame, names: list[str]) -> DataFrame:
    """Delivery columns of records (``_0``, ``_1``, ...) under a header; absent ones are null."""
    columns = []
    for name in DELIVERY_COLUMNS:
        text = null_if_token(F.col(f"_{names.index(name)}")) if name in names else F.lit(None).cast("string")
        columns.append(text.try_cast(DELIVERY_TYPES.get(name, "string")).alias(name))
    return rows.select(*columns)


def read_delivery_files(spark: SparkSession, path: str, pattern: str = CSV_FILES) -> LoadedDeliveryFiles:
    """Deliveries of every CSV file under ``path``, one row per record, repeats included.

    Absent columns and unreadable values are null, with a warning for each header that lacks
    columns. Empty files and a folder without files give no rows.
    """
    good = [spark.createDataFrame([], ", ".join(f"{c} {DELIVERY_TYPES.get(c, 'string')}" for c in DELIVERY_COLUMNS))]
    bad = [spark.createDataFrame([], "file_path string, record string, expected int")]
    # One row per combination of encoding and header.
    for layout in file_layouts(spark, path, pattern).collect():
        missing = [name for name in DELIVERY_COLUMNS if name not in layout.names]
        if missing:
            log.warning("%s delivery files lack %s; read as null", len(layout.files), ", ".join(missing))
        schema = ", ".join([*(f"_{i} string" for i in range(len(layout.names))), "_record string"])
        rows = (spark.read.options(**READ_OPTIONS).option("encoding", layout.encoding).schema(schema)
                     .csv(layout.files))
        if layout.crlf:  # the reader would turn every such line end within a field into a plain one
            last = f"_{len(layout.names) - 1}"
            rows = rows.withColumn(last, F.regexp_replace(last, r"\r\z", ""))
        # The reader only notices a wrong field count if every field is asked for.
        whole = F.length(F.concat_ws("", *(f"_{i}" for i in range(len(layout.names))))) >= 0
        good.append(_typed(rows.where(whole & F.col("_record").isNull()), layout.names))
        bad.append(rows.where(whole & F.col("_record").isNotNull()).select(
            F.col("_metadata.file_path"), F.regexp_replace("_record", r"\r\z", "").alias("record"), F.lit(len(layout.names)).alias("expected")))
    return LoadedDeliveryFiles(reduce(DataFrame.unionByName, good), reduce(DataFrame.unionByName, bad))
