"""Groups of near-identical documents.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches a threshold; a group is everything reachable over links. The
result is that of comparing every document with every other, without doing so.

**Sketches.** Each distinct shingle set gets a fast similarity sketch: in each
round every shingle is hashed to one coordinate with a value that carries the
round number, and each coordinate keeps its smallest value. After as many rounds
as coordinates, round ``t + i`` sends all shingles to coordinate ``i``, so every
coordinate fills within ``2 t`` rounds and usually within a few. Two sketches
agree in a coordinate with a probability equal to the similarity. Coordinates
are joined into bands; documents that agree in a whole band share a bucket. With
48 bands of 8, a pair at similarity 0.85 shares none with probability 2e-7.

**Verification.** Pairs from buckets are checked on their full shingle sets. A
bucket may hold a large part of the corpus, so its pairs are not listed. A small
bucket is checked pair by pair. In a larger one every member is checked against
one hub ``h``, and the differences to the hub find what is left. Write ``A`` for
the shingles that a member has beyond the hub's and ``R`` for those it lacks. A
link between ``i`` and ``j`` that the hub does not already connect needs either

* a shingle common to ``A_i`` and ``A_j``: members are put into new buckets by
  (hub, added shingle), which are treated the same way in the next pass; or
* a large common part of ``R_i`` and ``R_j``, when both lack more than they add:
  found by a join on a few lacking shingles, with the needed overlap as filter.

Passes end when no bucket holds two unconnected members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.words import mix, shingle_sets, text_bytes
from crease.session import run_folder
from crease.sources.tables import read_table

SHINGLE_WORDS = 5
BANDS = 48
ROWS_PER_BAND = 8
SIMILARITY_PERCENT = 85
# Buckets of sketches, and buckets of a hub's members, are checked pair by pair up to these sizes.
SMALL_BUCKET = 4
SMALL_REMAINDER = 32
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
# Texts are sketched in blocks of about this size, and so many hashes at once.
BLOCK_BYTES = 1 << 17
HASHES_AT_ONCE = 1 << 14


def similarity_sketches(elements: np.ndarray, owners: np.ndarray, count: int, size: int) -> np.ndarray:
    """Fast similarity sketches, ``size`` coordinates each, of ``count`` sets of 64-bit hashes.

    ``owners`` has the set that each of the ``elements`` belongs to. The elements are well mixed
    already, so one multiplication a round hashes them anew. Empty sets get no coordinates.
    """
    sketches = np.full((count, size), EMPTY, np.uint64)
    first = 0
    while len(elements) and first < 2 * size:
        rounds = np.arange(first, min(first + max(1, HASHES_AT_ONCE // len(elements)), 2 * size), dtype=np.uint64)
        hashed = elements[None, :] * (mix(rounds + np.uint64(1)) | np.uint64(1))[:, None]
        coordinate = ((hashed >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        coordinate[rounds >= size] = (rounds[rounds >= size] - np.uint64(size))[:, None]
        coordinate += owners * np.uint64(size)
        hashed ^= hashed >> np.uint64(32)
        hashed &= np.uint64(0xFFFFFFFF)
        hashed |= (rounds << np.uint64(32))[:, None]
        np.minimum.at(sketches.reshape(-1), coordinate.ravel().view(np.int64), hashed.ravel())
        first += len(rounds)
        # Later rounds only matter to sets with open coordinates.
        left = (sketches == EMPTY).any(axis=1)[owners]
        elements, owners = elements[left], owners[left]
    return sketches


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The sketch of one non-empty set."""
    return similarity_sketches(elements, np.zeros(len(elements), np.uint64), 1, size)[0]


def band_keys(sketches: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit bucket key for every band of every sketch."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in np.moveaxis(sketches.reshape(-1, bands, rows), 2, 0):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def text_blocks(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """The bytes of the texts in blocks that fit a processor's cache, or of one long text."""
    block, size = [], 0
    for data in text_bytes(texts):
        if block and size + len(data) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def sketched(words: int, bands: int, rows: int):
    """Arrow function: text to (number of shingles, digest of the shingle set, bucket keys)."""
    @F.arrow_udf("struct<n: bigint, digest: binary, keys: array<bigint>>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sizes, digests, keys = [], [], []
        for block in text_blocks(texts):
            found, ends = shingle_sets(block, words)
            counts = np.diff(ends, prepend=0)
            owners = np.repeat(np.arange(len(block), dtype=np.uint64), counts)
            of_block = band_keys(similarity_sketches(found, owners, len(block), bands * rows), bands, rows)
            for n, end, of_text in zip(counts.tolist(), ends.tolist(), of_block):
                sizes.append(n)
                digests.append(hashlib.blake2b(found[end - n:end], digest_size=16).digest() if n else None)
                keys.append(of_text if n else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n", "digest", "keys"])
    return sketch_texts


def shingle_hashes(words: int):
    """Arrow function: text to its sorted distinct shingle hashes."""
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([found.view(np.int64) for block in text_blocks(texts)
                         for found in np.split(*of_block(block))], pa.list_(pa.int64()))

    def of_block(block: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, ends = shingle_sets(block, words)
        return found, ends[:-1]
    return sets


def saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to shared storage and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b); the root is the smallest reachable node.

    Every pass first ties the larger neighbours of each node to its smallest one,
    then ties the smaller neighbours to the smallest, until the links are stars
    around their roots. Minima are combined before shuffling.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    step, before = 0, None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        larger = (both.where("near > node").join(lowest, "node")
                      .select(F.col("near").alias("a"), F.least("low", "node").alias("b")))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                         .union(lowest.select("a", "low")).distinct())
        edges = saved(smaller, f"{folder}/{step}")
        # The links no longer change once their count and the sum of their hashes stay the same.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        step, before = step + 1, now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())


def joined_groups(roots: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """``roots`` (node, root) after joining the groups that ``links`` (a, b) connect."""
    of_a, of_b = roots.toDF("a", "root_a"), roots.toDF("b", "root_b")
    between = saved(links.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
                         .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), f"{folder}/between")
    if between.isEmpty():
        return roots
    moved = connected(between, f"{folder}/steps").toDF("root", "new_root")
    return saved(roots.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")),
                 f"{folder}/joined")


def central_companions(shared: DataFrame) -> DataFrame:
    """For every member of (key, id, size): the companion ``a`` that shares most places with others."""
    weight = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    heaviest = shared.join(weight, "id").groupBy("key").agg(
        F.max_by("id", "weight").alias("a"), F.max("weight").alias("weight"))
    return shared.select("key", "id").join(heaviest, "key").groupBy("id").agg(
        F.max_by("a", "weight").alias("a"), F.max("weight").alias("weight"))


def unconnected_pairs(buckets: DataFrame, roots: DataFrame, small: int, folder: str) -> DataFrame:
    """Pairs (a, b, hub) to check of every bucket that holds members of several groups.

    A bucket of up to ``small`` members gives its pairs. A larger one gives each member with
    the hub that most of its members have as central companion: the original of a group of
    copies then serves the buckets of all its copies.
    """
    rooted = buckets.join(roots.toDF("id", "root"), "id").select("key", "id", "root")
    # Buckets of the same members (same count and combined hash) give the same pairs: one of them is enough.
    open_keys = (rooted.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"),
                                           F.bit_xor(F.xxhash64("id")).alias("members"))
                       .where("low <> high").groupBy("size", "members").agg(F.min("key").alias("key")).select("key", "size"))
    shared = saved(rooted.join(open_keys, "key"), f"{folder}/shared")
    few = shared.where(F.col("size") <= small)
    pairs = (few.alias("x").join(few.alias("y"), "key").where("x.id < y.id and x.root <> y.root")
                .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.lit(False).alias("hub")))
    many = shared.where(F.col("size") > small).select("key", "id", "size")
    hubs = (many.join(central_companions(many), "id").groupBy("key", "a").agg(F.count("*").alias("votes"))
                .groupBy("key").agg(F.max_by("a", "votes").alias("a")))
    spokes = many.join(hubs, "key").where("a <> id").select("a", F.col("id").alias("b"), F.lit(True).alias("hub"))
    return pairs.union(spokes)


def _is_link(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each pair with ``linked`` and, for members of a hub, the added and lacking shingles."""
    a = sets.select(F.col("id").alias("a"), F.col("elements").alias("of_a"))
    b = sets.select(F.col("id").alias("b"), F.col("elements").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = pairs.join(b, "b").join(a, "a").withColumn("shared", shared)
    linked = _is_link(F.col("shared"), F.size("of_a"), F.size("of_b"), percent)
    # Members that share a lacking part with another need few added shingles beside what they keep.
    spare = F.col("hub") & (percent * (F.size("of_b") - F.col("shared")) <= (100 - percent) * F.col("shared"))
    return both.select(
        "a", "b", "hub", linked.alias("linked"), F.size("of_a").alias("hub_size"), F.size("of_b").alias("own_size"),
        F.when(F.col("hub"), F.array_except("of_b", "of_a")).alias("added"),
        F.when(spare, F.array_except("of_a", "of_b")).alias("lacking"))


def by_added_shingle(checked: DataFrame, percent: int) -> DataFrame:
    """Buckets (key, id) of the members of a hub that add the same shingle to it.

    Of ``n`` shingles, a linked member can miss ``(1 - s) n`` at most. With the added ones
    in one order for all members, the first that two linked members share is among the first
    ``(1 - s) n + 1`` of both. The order is by rarity, which keeps the buckets small.
    """
    added = checked.where("hub").select(
        F.col("b").alias("id"), F.xxhash64("a").alias("hub"), F.floor((100 - percent) * F.col("own_size") / 100).alias("spare"),
        F.explode("added").alias("e")).select("hub", "id", "spare", F.xxhash64("hub", "e").alias("key"))
    sizes = added.groupBy("key").agg(F.count("*").alias("size"))
    order = Window.partitionBy("hub", "id").orderBy("size", "key")
    return (added.join(sizes, "key").withColumn("place", F.row_number().over(order))
                 .where("place <= spare + 1 and size > 1").select("key", "id").distinct())


def common_omissions(checked: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b, hub) of members that lack so much in common of their hub's shingles that they may be linked.

    With ``r`` lacking and ``x`` added shingles, similarity ``s`` and ``c = s / (1 + s)``, two
    members without a common added shingle are linked only if
    ``(1 - c)(r_i + r_j) - (1 - 2c) n_hub + c (x_i + x_j)`` of the lacking ones are common.
    The side that lacks more than it adds needs ``(1 - c) r + c x`` in common, so it joins
    by its first ``c (r - x) + 1`` lacking shingles only.
    """
    c = percent / (100 + percent)
    rows = checked.where("hub and lacking is not null").select(
        F.col("a").alias("hub_id"), F.col("b").alias("id"), "linked", "hub_size",
        F.size("lacking").alias("r"), F.size("added").alias("x"), F.array_sort("lacking").alias("lacking"))
    first = rows.where("r > x").select(
        "*", F.explode(F.slice("lacking", 1, (F.floor(c * (F.col("r") - F.col("x"))) + 1).cast("int"))).alias("e")).drop("lacking")
    every = rows.where("not linked").select("*", F.explode("lacking").alias("e")).drop("lacking")
    needed = ((1 - c) * (F.col("i.r") + F.col("j.r")) - (1 - 2 * c) * F.col("i.hub_size")
              + c * (F.col("i.x") + F.col("j.x")))
    return (first.alias("i").join(every.alias("j"), ["hub_id", "e"])
                 .where((F.col("i.id") != F.col("j.id")) & (needed <= F.least("i.r", "j.r") + 1e-6))
                 .select(F.least("i.id", "j.id").alias("a"), F.greatest("i.id", "j.id").alias("b"),
                         F.lit(False).alias("hub")).distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = SIMILARITY_PERCENT, words: int = SHINGLE_WORDS,
                    bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Rows are linked when their shingle sets reach ``percent`` similarity; ``component_id``
    is the smallest id of the group and ``kept`` marks its row. Null and empty texts, and
    texts of white space, have no shingles and stay alone. Equal texts share a group. Rows
    that repeat an id count as one document: they share the links of each, and all are kept
    or none. Rows without an id can be linked but not name a group, and are kept if their
    group has no id. Ids are integers.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = saved(texts.select("id", sketched(words, bands, rows)("text").alias("s")).select("id", "s.*"),
                     f"{folder}/sketches")
    # One row stands for all texts with the same shingles.
    distinct = saved(sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"))
                             .where("id is not null"), f"{folder}/distinct")
    buckets = sketches.join(distinct, ["digest", "id"], "left_semi").select("id", F.explode("keys").alias("key"))
    # Most buckets hold one text. Rows that repeat (an id may) are merged once those are gone.
    alike = saved(buckets.join(buckets.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key").distinct(),
                  f"{folder}/alike")
    members = saved(alike.groupBy("id").agg(F.count("*").alias("buckets")).select("id"), f"{folder}/members")
    sets = saved(texts.join(members, "id", "left_semi").select("id", shingle_hashes(words)("text").alias("elements")),
                 f"{folder}/sets")

    # First link every member to its central companion: most groups are whole after that.
    pairs = central_companions(alike).where("a <> id").select("a", F.col("id").alias("b"), F.lit(False).alias("hub"))
    waiting, small = alike.select("key", "id"), SMALL_BUCKET
    roots, step = members.select(F.col("id").alias("node"), F.col("id").alias("root")), 0
    while True:
        checked = saved(compared(pairs, sets, percent), f"{folder}/checked-{step}")
        roots = joined_groups(roots, checked.where("linked").select("a", "b"), f"{folder}/roots-{step}")
        if step:
            waiting, small = by_added_shingle(checked, percent), SMALL_REMAINDER
        step += 1
        pairs = unconnected_pairs(waiting, roots, small, f"{folder}/open-{step}").union(common_omissions(checked, percent))
        pairs = saved(pairs.groupBy("a", "b").agg(F.max("hub").alias("hub")), f"{folder}/pairs-{step}")
        if pairs.isEmpty():
            break

    groups = distinct.join(roots.toDF("id", "root"), "id", "left").select(
        "digest", F.coalesce("root", "id").alias("component_id"))
    return (sketches.join(groups, "digest", "left")
                    .withColumn("component_id", F.coalesce("component_id", "id"))
                    .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id",
                            F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept")))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged."""
    dropped = near_duplicates(docs, id_column, text_column, percent).where("not kept").select(id_column).distinct()
    dropped = saved(dropped, run_folder(docs.sparkSession, "near_duplicates_dropped"))
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
