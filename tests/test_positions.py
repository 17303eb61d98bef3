"""Distributed numbering of distinct values equals a plain sort, for awkward strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from crease.operators.common import with_position

# Made-up names: short ones, shared prefixes, spaces, upper case and non-ASCII letters.
names = st.lists(st.text(alphabet="aAbé Ç-zü", min_size=1, max_size=6), min_size=0, max_size=40,
                 unique=True)


@settings(max_examples=15, deadline=None)
@given(values=names)
def test_positions_follow_binary_string_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(3)
    for descending in (False, True):
        got = [(r.position, r.v) for r in with_position(df, "v", descending=descending).collect()]
        expected = list(enumerate(sorted(values, key=lambda s: s.encode("utf-8"), reverse=descending), 1))
        assert sorted(got) == expected
