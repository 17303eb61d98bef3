"""Hard negatives against a comparison of every anchor with every row. All vectors are made up for the test."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from crease.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, anchor boolean"


def compared_with_all(rows: list[tuple]) -> list[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in v], anchor) for i, label, v, anchor in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (i, label, v, anchor) in enumerate(rows):
        if anchor:
            scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for k, (j, other, w, _) in enumerate(rows) if k != at)
            for positive, j, _ in [row for row in scored if row[2] == label][:5]:
                fits = [row for row in scored if row[2] != label and -50 * positive <= -100 * row[0] <= -95 * positive]
                found += [(i, j, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits[:3], 1)]
    return sorted(found)


def clustered(seed: int, n: int) -> list[tuple]:
    """Vectors near a few centres, groups of equal ones, and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(12)]
    rows = []
    for i in range(n):
        vector = [float(np.float32(c + rng.choice([0, 0.02, 0.1]) * rng.gauss(0, 1))) for c in rng.choice(centres)]
        rows.append((i, rng.randrange(4), vector, i % 20 == 0))
    nan = float("nan")
    return rows + [(n, None, [1.0] * 6, True), (n + 1, 1, None, True), (n + 2, 1, [nan] * 6, True), (n + 3, 2, [1.0, None], True),
                   (n + 4, 1, [float("inf")] * 6, False), (n + 5, 3, [], True), (n + 6, 3, [0.5, -1.0], True), *rows[:5]]


def test_equals_comparison_with_all_rows(spark):
    rows = clustered(1, 900)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("other")))
    assert sorted(map(tuple, found.collect())) == compared_with_all(rows)


def test_leaves_passed_over_hold_no_score_of_the_window():
    vectors = np.floor(256 * np.array([row[2] for row in clustered(2, 3000)[:3000]]))
    tree, leaves = hn.laid_out(vectors[:1000])
    leaf = np.zeros(len(vectors), int)
    lengths = (vectors ** 2).sum(1)
    for node, rows, apart, side in hn.paths(tree, vectors):
        if isinstance(node, int):
            leaf[rows] = node
            continue
        for j in np.unique(side):
            node.nearest[:, j], node.farthest[:, j] = apart[side == j].min(0), apart[side == j].max(0)
            node.shortest[j], node.longest[j] = lengths[rows[side == j]].min(), lengths[rows[side == j]].max()
    scores = vectors[:50] @ vectors.T
    best = scores.max(1, keepdims=True)
    none = np.arange(50)
    anchors = hn.Group(none, none, none, vectors[:50], np.ceil(0.9 * best), np.floor(0.95 * best))
    visits = hn.reached(tree, leaves, anchors)
    within = (scores >= anchors.lows) & (scores <= anchors.highs)
    assert all(visits[i, leaf[within[i]]].all() for i in range(50))
    assert visits.mean() < 0.7


def test_large_numbers_are_scored_in_double_precision(spark):
    rows = [(i, i % 2, [1000.0 + i, 7.0 * i], i < 4) for i in range(40)]
    assert sorted(map(tuple, hn.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect())) == compared_with_all(rows)


def test_empty_tables_and_tables_without_anchors(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(1, 1, [1.0], None), (2, 2, [1.0], False)], SCHEMA)).count() == 0
