"""Upserts of match records: idempotent, and independent of how the feed is batched."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crease.operators.common import latest_by
from crease.operators.prepare import latest_match_records
from crease.plans.tables import (TableWriter, compact, finished_folders, newest_of_few_repeats, read_current,
                                 repeated_key_marks, upsert_latest)
from crease.sources.tables import match_info


def rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


def test_batches_in_any_order_give_the_newest_rows(spark, sf001):
    m = match_info(spark, sf001)
    expected = rows(latest_match_records(m))
    table = tempfile.mkdtemp(prefix="crease-upsert-") + "/matches"
    # Newest versions first, older ones later: a late old version must not win.
    cut = m.agg(F.percentile_approx("updated_at", 0.5)).first()[0]
    newer, older = m.where(F.col("updated_at") >= cut), m.where(F.col("updated_at") < cut)
    upsert_latest(spark, table, newer, ["match_id"], "updated_at")
    got = upsert_latest(spark, table, older, ["match_id"], "updated_at")
    assert rows(got) == expected
    again = upsert_latest(spark, table, m, ["match_id"], "updated_at")
    assert rows(again) == expected


def test_unfinished_batch_is_passed_over_and_replayed(spark):
    table = tempfile.mkdtemp(prefix="crease-upsert-") + "/t"
    old = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k int, v int, x string")
    new = spark.createDataFrame([(1, 2, "c")], "k int, v int, x string")
    # A first batch that was lost while writing: a folder with files but without its success mark.
    old.write.parquet(f"{table}/batch-000000000000")
    os.remove(f"{table}/batch-000000000000/_SUCCESS")
    assert read_current(spark, table, ["k"], "v") is None
    upsert_latest(spark, table, old, ["k"], "v", batch_id=0)
    new.write.parquet(f"{table}/batch-000000000001")
    os.remove(f"{table}/batch-000000000001/_SUCCESS")
    assert rows(read_current(spark, table, ["k"], "v")) == rows(old)
    assert rows(upsert_latest(spark, table, new, ["k"], "v", batch_id=1)) == [(1, 2, "c"), (2, 1, "b")]
    compact(spark, table, ["k"], "v")
    assert rows(upsert_latest(spark, table, old, ["k"], "v")) == [(1, 2, "c"), (2, 1, "b")]


def test_writer_folds_batches_and_deletes_only_its_own(spark):
    table = tempfile.mkdtemp(prefix="crease-upsert-") + "/t"
    version = lambda v: spark.createDataFrame([(k, v, f"{k}-{v}") for k in range(v % 4 + 1)], "k int, v int, x string")
    upsert_latest(spark, table, version(3), ["k"], "v")  # of an earlier run
    writer = TableWriter(spark, table, ["k"], "v", fold_every=3)
    for v in (4, 5, 6, 7, 8):
        writer.upsert(version(v))
    opened = writer.read()
    expected = rows(opened)
    assert expected == [(k, v, f"{k}-{v}") for k, v in enumerate((8, 7, 7, 7))]
    writer.fold()
    assert rows(opened) == rows(writer.read()) == expected
    writer.fold()
    writer.delete_replaced()
    assert rows(writer.read()) == expected
    assert finished_folders(spark, table) == ["batch-000000000000", "compacted-000000000005"]
    writer.upsert(version(9))
    assert rows(writer.read())[:2] == [(0, 9, "0-9"), (1, 9, "1-9")]


def test_folding_marks_repeated_keys_only(spark):
    """Rows of other keys are copied without a shuffle."""
    table = tempfile.mkdtemp(prefix="crease-upsert-") + "/t"
    batch = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "c"), (3, 1, "d"), (None, 1, "e")], "k int, v int, x string")
    assert repeated_key_marks(batch, ["k"]).agg(F.sum(F.bit_count("bits"))).first()[0] == 2
    writer = TableWriter(spark, table, ["k"], "v")
    writer.upsert(batch)
    expected = [(1, 2, "b"), (2, 1, "c"), (3, 1, "d"), (None, 1, "e")]
    assert rows(writer.read()) == expected
    writer.fold()
    assert finished_folders(spark, table) == ["batch-000000000000", "compacted-000000000000"]
    assert rows(writer.read()) == expected


@pytest.mark.parametrize("values", [
    [], [(1, 1, "a")],
    [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (2, 1, "c"), (3, 1, "d")],
    [(None, 1, "a"), (None, 3, "b"), (4, None, "c"), (5, None, "d"), (5, 1, "e"), (6, 1, None)],
    [(7, v, str(v)) for v in range(500)] + [(k, 0, "x") for k in range(8, 40)],
], ids=["empty", "one", "copies", "nulls", "hot"])
def test_few_repeats_give_the_newest_rows(spark, values):
    batch = spark.createDataFrame(values, "k int, v int, x string").repartition(3)
    assert rows(newest_of_few_repeats(batch, ["k"], "v")) == rows(latest_by(batch, ["k"], "v"))


def test_deliveries_are_read_without_sorting_those_recorded_once(spark):
    table = tempfile.mkdtemp(prefix="crease-upsert-") + "/t"
    writer = TableWriter(spark, table, ["k"], "v")
    writer.upsert(spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, v int, x string"))
    plan = writer.read(few_repeats=True)._jdf.queryExecution().executedPlan().toString()
    once, repeated = plan.split("SortAggregate", 1)
    assert "Union" in once and "FileScan" in once and "Sort" not in once
    # Keys are dealt out before they are counted, so no task holds all the keys that it reads.
    marks = repeated_key_marks(spark.read.parquet(f"{table}/batch-000000000000"), ["k"])
    below = marks._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1]
    assert "FileScan" in below and "Aggregate" not in below
