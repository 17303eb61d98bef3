"""Comparing a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_same_rows(spark_df, duck_names, duck_rows, digits: int = 6):
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in duck_names], \
        f"columns differ: {spark_df.columns} vs {duck_names}"
    left = Counter(tuple(_norm(v, digits) for v in r) for r in rows_of_spark(spark_df))
    right = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    only_left = left - right
    only_right = right - left
    assert not only_left and not only_right, (
        f"{sum(only_left.values())} rows only in Spark, e.g. {list(only_left)[:3]}; "
        f"{sum(only_right.values())} rows only in DuckDB, e.g. {list(only_right)[:3]}")
