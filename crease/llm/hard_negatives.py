"""Hard negatives of embeddings: rows of other labels that score just below an anchor's positives.

The score of two rows is the inner product of their vectors of whole numbers. Rows are
indexed by a multiway tree of hyperplanes. Every node has some split points, and a row
goes to the subtree of the nearest. For each pair of a split point and a sibling subtree,
the node keeps the smallest and greatest distance between the point and the subtree's rows.

A search for scores within a window is one for distances within an annulus around the
anchor, as the subtrees' ranges of vector lengths are kept too. From the anchor's distance
to a split point follows how far rows of the annulus can be from that point; siblings
whose stored range does not meet this interval are passed over. The leaves that remain are
compared in full, so results are exact whatever the tree looks like.

The tree is laid out from a sample; its ranges cover all rows. Leaves are cut into blocks of
bounded size, and anchors that visit a leaf into packs, so large groups of equal vectors are
spread over tasks. Blocks and packs meet in a join by leaf. Scores against the sample tell
beforehand what the best rows must at least reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.session import run_folder

SPLIT_POINTS = 8
# Rows of the sample that lays out the tree, on average, and the number that a leaf holds of them.
SAMPLE_ROWS = 4096
LEAF_SAMPLE = 64
ROWS_PER_BLOCK = 2048
# Whole numbers that these types hold without rounding.
EXACT_SINGLE, EXACT_DOUBLE = 2 ** 24, 2 ** 53

GROUP = "rows binary, ids binary, labels binary, vectors binary, lows binary, highs binary"
LOCATED = "row bigint, id bigint, label bigint, anchor boolean, leaf int, vector binary"


@dataclass
class Node:
    """Split points with, for each point i and child j, the distances between i and the rows of j."""
    points: np.ndarray
    children: list[Node | int]
    nearest: np.ndarray
    farthest: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


@dataclass
class Group:
    """Rows side by side; ``lows`` and ``highs`` are the score windows of anchors, one column each."""
    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    vectors, points = vectors.astype(np.float64), points.astype(np.float64)
    squares = (vectors ** 2).sum(1)[:, None] + (points ** 2).sum(1) - 2 * vectors @ points.T
    return np.sqrt(np.maximum(squares, 0))


def laid_out(sample: np.ndarray) -> tuple[Node | int, int]:
    """A tree over ``sample`` without ranges, and its number of leaves."""
    leaves = 0

    def grown(members: np.ndarray) -> Node | int:
        nonlocal leaves
        chosen = [0]
        if len(members) > LEAF_SAMPLE:
            # Of some candidates, the next point is always the one farthest from those chosen.
            candidates = members[:3 * SPLIT_POINTS]
            apart = distances(candidates, candidates)
            while len(chosen) < SPLIT_POINTS and apart[chosen].min(0).max() > 0:
                chosen.append(int(apart[chosen].min(0).argmax()))
        if len(chosen) == 1:
            leaves += 1
            return leaves - 1
        points = candidates[chosen]
        side, size = distances(members, points).argmin(1), len(points)
        return Node(points, [grown(members[side == i]) for i in range(size)], np.full((size, size), np.inf),
                    np.full((size, size), -np.inf), np.full(size, np.inf), np.full(size, -np.inf))

    return grown(sample), leaves


def paths(tree: Node | int, vectors: np.ndarray) -> Iterator[tuple[Node | int, np.ndarray, np.ndarray, np.ndarray]]:
    """Every node or leaf that rows reach: (it, which rows, their distances to its points, nearest point)."""
    waiting = [(tree, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if isinstance(node, int):
            yield node, rows, None, None
        elif len(rows):
            apart = distances(vectors[rows], node.points)
            side = apart.argmin(1)
            yield node, rows, apart, side
            waiting += [(child, rows[side == i]) for i, child in enumerate(node.children)]


def nodes(tree: Node | int) -> list[Node]:
    return [] if isinstance(tree, int) else [tree, *(node for child in tree.children for node in nodes(child))]


def reached(tree: Node | int, leaves: int, anchors: Group) -> np.ndarray:
    """Which leaves (columns) may hold rows whose score with an anchor (row) lies in one of its windows."""
    visits = np.zeros((len(anchors.rows), leaves), bool)
    length = (anchors.vectors.astype(np.float64) ** 2).sum(1)[:, None]
    waiting = [(tree, np.arange(len(anchors.rows)))]
    while waiting:
        node, at = waiting.pop()
        if isinstance(node, int):
            visits[at, node] = True
            continue
        apart = distances(anchors.vectors[at], node.points)[:, None, :]
        for j, child in enumerate(node.children):
            if node.shortest[j] == np.inf:
                continue  # no row is there
            outer = length[at] + node.longest[j] - 2 * anchors.lows[at]
            inner = length[at] + node.shortest[j] - 2 * anchors.highs[at]
            outer_radius, inner_radius = (np.sqrt(np.maximum(r, 0))[:, :, None] for r in (outer, inner))
            # Distances are roots of whole numbers: this slack is far above their rounding, and below one in the square.
            slack = 1e-7 * (1 + apart + outer_radius.clip(max=1e300))
            near = np.maximum(apart - outer_radius, inner_radius - apart) <= node.farthest[:, j] + slack
            far = apart + outer_radius >= node.nearest[:, j] - slack
            open_window = (near & far).all(2) & (outer >= -1) & (anchors.lows[at] <= anchors.highs[at])
            waiting.append((child, at[open_window.any(1)]))
    return visits


def best_in_windows(anchors: Group, rows: Group, count: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """(anchor, window, row, score, rank) of the first ``count`` rows in each window, by score, then id.

    Only rows of the anchor's label count, or only those of others. Anchor and row are positions.
    """
    scores = anchors.vectors @ rows.vectors.T
    within = (scores >= anchors.lows.min(1)[:, None]) & (scores <= anchors.highs.max(1)[:, None])
    at, of = np.nonzero(within)
    fitting = ((anchors.labels[at] == rows.labels[of]) == same_label) & (anchors.rows[at] != rows.rows[of])
    at, of = at[fitting], of[fitting]
    found = scores[at, of].astype(np.float64)
    order = np.lexsort((rows.ids[of], -found, at))
    at, of, found = at[order], of[order], found[order]
    results = []
    for window in range(anchors.lows.shape[1]):
        inside = (found >= anchors.lows[at, window]) & (found <= anchors.highs[at, window])
        a, r, s = at[inside], of[inside], found[inside]
        rank = np.arange(len(a)) - np.searchsorted(a, a)
        first = rank < count
        results.append((a[first], np.full(first.sum(), window), r[first], s[first], rank[first]))
    return tuple(map(np.concatenate, zip(*results)))


def raised(anchors: Group, sample: Group, count: int, same_label: bool) -> None:
    """Raise each window's lower end to the score that ``count`` rows of the sample reach within it."""
    at, window, _, score, rank = best_in_windows(anchors, sample, count, same_label)
    last = rank == count - 1
    anchors.lows[at[last], window[last]] = score[last]


def matrix(vectors: pa.ListArray, width: int, scale: float) -> np.ndarray:
    """Vectors times ``scale``, rounded down; those shorter than ``width`` end in zeros."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(scale * vectors.flatten().to_numpy().astype(np.float64))
    return out


def _located(tree, width: int, scale: float, kind: type):
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width, scale)
            leaf = np.zeros(len(vectors), np.int32)
            for node, rows, _, _ in paths(tree.value, vectors):
                if isinstance(node, int):
                    leaf[rows] = node
            columns = [batch.column(name) for name in ("row", "id", "label", "anchor")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(leaf), pa.array([v.tobytes() for v in vectors.astype(kind)], pa.binary())],
                ["row", "id", "label", "anchor", "leaf", "vector"])
    return locate


def _stacked(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _ranges(tree, kind: type):
    """Smallest and greatest distances and lengths that the rows of one task have in each node."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = nodes(tree.value)
        number = {id(node): i for i, node in enumerate(known)}
        out = []
        for batch in batches:
            vectors = _stacked(batch.column("vector"), kind).astype(np.float64)
            lengths = (vectors ** 2).sum(1)
            for node, rows, apart, side in paths(tree.value, vectors):
                for j in [] if isinstance(node, int) else np.unique(side).tolist():
                    of_child, length = apart[side == j], lengths[rows[side == j]]
                    out += [(number[id(node)], i, j, low, high) for i, (low, high) in
                            enumerate(zip(of_child.min(0).tolist(), of_child.max(0).tolist()))]
                    out.append((number[id(node)], -1, j, float(length.min()), float(length.max())))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*out)], ["node", "i", "j", "low", "high"])
    return measure


def fill_ranges(tree: Node | int, located: DataFrame, kind: type) -> None:
    """Fill in the ranges of ``tree``'s nodes over all rows; their number depends on the tree alone."""
    shared = located.sparkSession.sparkContext.broadcast(tree)
    measured = located.select("vector").mapInArrow(
        _ranges(shared, kind), "node bigint, i bigint, j bigint, low double, high double")
    known = nodes(tree)
    for node, i, j, low, high in measured.groupBy("node", "i", "j").agg(F.min("low"), F.max("high")).collect():
        if i < 0:
            known[node].shortest[j], known[node].longest[j] = low, high
        else:
            known[node].nearest[i, j], known[node].farthest[i, j] = low, high


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one leaf joined to groups of up to ``ROWS_PER_BLOCK``, from batches sorted by leaf."""
    schema = pa.schema([("leaf", pa.int32()), *((name, pa.binary()) for name in
                                                ("rows", "ids", "labels", "vectors", "lows", "highs"))])
    held, size, leaf = [], 0, None

    def group() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        whole = [table.column(name).to_numpy().astype(np.int64).tobytes() for name in ("row", "id", "label")]
        parts = [b"".join(table.column(name).to_pylist()) for name in ("vector", "lows", "highs")]
        return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in
                                           zip([leaf, *whole, *parts], schema)], schema=schema)

    for batch in batches:
        start = 0
        leaves = batch.column("leaf").to_numpy()
        while start < len(leaves):
            if held and (size == ROWS_PER_BLOCK or leaves[start] != leaf):
                yield group()
                held, size = [], 0
            leaf = int(leaves[start])
            stop = min(int(np.searchsorted(leaves, leaf, "right")), start + ROWS_PER_BLOCK - size)
            held.append(batch.slice(start, stop - start))
            size, start = size + stop - start, stop
    if held:
        yield group()


def packed(rows: DataFrame, spread) -> DataFrame:
    """``rows`` in groups of one leaf; the rows of each leaf are dealt over ``spread`` parts."""
    part = F.pmod(F.xxhash64("row"), spread)
    return (rows.repartition("leaf", part).sortWithinPartitions("leaf", part)
                .mapInArrow(_packed, f"leaf int, {GROUP}"))


def _group(batch: pa.RecordBatch, at: int, prefix: str, kind: type) -> Group:
    def values(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(batch.column(prefix + name)[at].as_buffer(), kind)
    rows = values("rows", np.int64)
    return Group(rows, values("ids", np.int64), values("labels", np.int64), values("vectors", kind).reshape(len(rows), -1),
                 *(values(name, np.float64).reshape(len(rows), -1) for name in ("lows", "highs")))


class Index:
    """All rows of a table in the leaves of a tree, for searches of their anchors."""

    def __init__(self, rows: DataFrame, scale: float, folder: str):
        """``rows`` has id, label, anchor (boolean) and vector, none of them null or without end."""
        self.folder, context = folder, rows.sparkSession.sparkContext
        # Numbers of rows are fixed by writing them: ids may repeat.
        points = saved(rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/points")
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        size, self.n_anchors, width, square = points.agg(
            F.count("*"), F.count_if("anchor"), F.max(F.size("vector")), F.max(squares)).first()
        self.size, width = size, width or 1
        # Rounding down moves each component by less than 1. No sum of products exceeds the longest vector's square.
        bound = (scale * (square or 0) ** 0.5 + width ** 0.5) ** 2
        self.kind = np.float32 if bound < EXACT_SINGLE else np.float64
        drawn = points.where(F.pmod(F.xxhash64("row"), F.lit(1 << 31)) < int(min(1, SAMPLE_ROWS / max(size, 1)) * (1 << 31)))
        sample = drawn.select("row", "id", "label", "vector").toArrow().combine_chunks()
        vectors = matrix(sample.column("vector").combine_chunks(), width, scale) if len(sample) else np.zeros((0, width))
        tree, self.leaves = laid_out(vectors)
        none = np.zeros((len(vectors), 0))
        self.sample = context.broadcast(Group(*(sample.column(name).to_numpy() for name in ("row", "id", "label")),
                                              vectors.astype(self.kind), none, none))
        located = points.select("row", "id", "label", "anchor", "vector").mapInArrow(
            _located(context.broadcast(tree), width, scale, self.kind), LOCATED)
        self.located = saved(located, f"{folder}/located")
        fill_ranges(tree, self.located, self.kind)
        self.tree = context.broadcast(tree)
        sizes = {row.leaf: row["count"] for row in self.located.groupBy("leaf").count().collect()}
        parts = F.create_map(*(F.lit(x) for leaf, n in sizes.items() for x in (leaf, -(-n // ROWS_PER_BLOCK)))) if sizes else None
        whole = self.located.withColumns({"lows": F.lit(b""), "highs": F.lit(b"")})
        self.blocks = saved(packed(whole, parts[F.col("leaf")] if sizes else F.lit(1)), f"{folder}/blocks")

    def best(self, windows: DataFrame, count: int, same_label: bool, name: str) -> DataFrame:
        """(anchor, anchor_id, window, id, score, rank): the best rows in the windows of every anchor.

        ``windows`` has the row of each anchor and ``lows`` and ``highs``, arrays of equal length.
        """
        tree, leaves, sample, kind = self.tree, self.leaves, self.sample, self.kind

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                ends = (np.array(batch.column(end).to_pylist(), np.float64) for end in ("lows", "highs"))
                anchors = Group(batch.column("row").to_numpy(), batch.column("id").to_numpy(), batch.column("label").to_numpy(),
                                _stacked(batch.column("vector"), kind), *ends)
                raised(anchors, sample.value, count, same_label)
                at, leaf = np.nonzero(reached(tree.value, leaves, anchors))
                for start in range(0, len(at), ROWS_PER_BLOCK):
                    part = at[start:start + ROWS_PER_BLOCK]
                    taken = batch.select(["row", "id", "label", "vector"]).take(pa.array(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf[start:start + ROWS_PER_BLOCK].astype(np.int32)), *taken.columns,
                         *(pa.array([e.tobytes() for e in ends[part]], pa.binary()) for ends in (anchors.lows, anchors.highs))],
                        ["leaf", "row", "id", "label", "vector", "lows", "highs"])

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    anchors, rows = _group(batch, i, "a_", kind), _group(batch, i, "", kind)
                    at, window, of, score, _ = best_in_windows(anchors, rows, count, same_label)
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, (anchors.rows[at], anchors.ids[at], window.astype(np.int32), rows.ids[of],
                                            score.astype(np.int64)))), ["anchor", "anchor_id", "window", "id", "score"])

        visits = self.located.where("anchor").drop("anchor", "leaf").join(windows, "row").mapInArrow(
            visit, "leaf int, row bigint, id bigint, label bigint, vector binary, lows binary, highs binary")
        packs = packed(visits, F.lit(max(1, -(-self.n_anchors // ROWS_PER_BLOCK))))
        pairs = self.blocks.join(packs.select("leaf", *(F.col(c).alias("a_" + c) for c in packs.columns[1:])), "leaf")
        found = pairs.mapInArrow(compare, "anchor bigint, anchor_id bigint, window int, id bigint, score bigint")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
        return saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count),
                     f"{self.folder}/{name}")


def hard_negatives(rows: DataFrame, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", anchor_column: str = "anchor", scale: float = 256,
                   positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    Components are multiplied by ``scale`` and rounded down. An anchor's positives are the best
    other rows of its label. For each, the best rows of other labels are returned whose score
    is within ``window`` percent of the positive's. Ties go to the smaller id. Scores are exact
    up to 2^53.

    Rows without id, label or vector, or with a component that is null or not finite, take no
    part. A null anchor mark counts as false. Rows that repeat an id are rows of their own. Vectors
    shorter than the longest end in zeros. Without anchors or other rows the result is empty.
    """
    low, high = window
    usable = rows.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.coalesce(F.col(anchor_column), F.lit(False)).alias("anchor"), F.col(vector_column).cast("array<double>").alias("vector"),
    ).where("id is not null and label is not null and vector is not null").where(
        F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    index = Index(usable, scale, run_folder(rows.sparkSession, "hard_negatives"))
    everything = index.located.where("anchor").select(
        "row", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    best = index.best(everything, positives, True, "positives").select(
        "anchor", "anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"))
    # Whole scores s with low * positive <= 100 * s <= high * positive; missing positives have empty windows.
    ends = best.groupBy(F.col("anchor").alias("row")).agg(F.map_from_entries(F.collect_list(F.struct(
        "window", F.struct(F.ceil(low * F.col("positive_score") / 100).cast("double").alias("low"),
                           F.floor(high * F.col("positive_score") / 100).cast("double").alias("high"))))).alias("ends"))

    def of_each(end: str, missing: float):
        return F.array(*(F.coalesce(F.try_element_at("ends", F.lit(i))[end], F.lit(missing)) for i in range(positives)))
    windows = ends.select("row", of_each("low", float("inf")).alias("lows"), of_each("high", float("-inf")).alias("highs"))
    found = index.best(windows, negatives, False, "negatives")
    return found.join(best.drop("anchor_id"), ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
