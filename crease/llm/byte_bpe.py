"""Byte-level BPE encoding and decoding by merge replay over a corpus.

A text is split into pieces, and pairs of neighbouring tokens inside a piece are
merged by rank, lowest first. Instead of searching the next merge piece by
piece, all distinct pieces of a block of texts are laid out in one array, and an
inverted index holds the places of every pair that can merge. Merges are then
applied in rank order to all places at once, and each touches only the index
entries of its two neighbours. Texts are put together from the encoded pieces.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are encoded in blocks of about this size, so the pieces held at once don't grow with the texts.
BLOCK_BYTES = 1 << 18
# After so many newly kept pieces, those that have not turned up since the last time are forgotten.
KEPT_PIECES = 60_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def replay_merges(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Token ids of every piece, by applying merges in rank order over all of them."""
    whole = {i: ranks[piece] for i, piece in enumerate(pieces) if piece in ranks}
    tokens: list[bytes | None] = []
    for i, piece in enumerate(pieces):
        if i not in whole:
            tokens.extend(piece[k:k + 1] for k in range(len(piece)))
            tokens.append(None)  # nothing merges across the end of a piece
    following, previous = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
    places: defaultdict[int, list[int]] = defaultdict(list)
    get = ranks.get
    for at in range(len(tokens) - 1):
        left, right = tokens[at], tokens[at + 1]
        if left is not None and right is not None and (rank := get(left + right)) is not None:
            places[rank].append(at)
    queue = list(places)
    heapq.heapify(queue)

    def enter(at: int, pair: bytes) -> int | None:
        rank = get(pair)
        if rank is not None:
            if rank not in places:
                heapq.heappush(queue, rank)
            places[rank].append(at)
        return rank

    merged_away = bytearray(len(tokens))
    while queue:
        rank = heapq.heappop(queue)
        waiting, paused = sorted(places.pop(rank)), -1
        for at in waiting:
            if merged_away[at]:
                continue
            after = following[at]
            left, right = tokens[at], tokens[after]
            if right is None or get(left + right) != rank:
                continue
            if at < paused:  # a better merge has turned up in this piece
                enter(at, left + right)
                continue
            merged = tokens[at] = left + right
            merged_away[after] = 1
            after = following[at] = following[after]
            previous[after] = at
            better = False
            if tokens[after] is not None:
                new = enter(at, merged + tokens[after])
                better = new is not None and new < rank
            before = previous[at]
            if before >= 0 and tokens[before] is not None:
                new = enter(before, tokens[before] + merged)
                better = better or (new is not None and new < rank)
            if better:
                paused = after
                while tokens[paused] is not None:
                    paused = following[paused]
    encoded, at = [], 0
    for i in range(len(pieces)):
        if i in whole:
            encoded.append([whole[i]])
            continue
        ids = []
        while tokens[at] is not None:
            ids.append(ranks[tokens[at]])
            at = following[at]
        encoded.append(ids)
        at += 1
    return encoded


class Codec:
    """Encodes and decodes blocks of texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers."""
        if len(self.known) > KEPT_PIECES:
            self.known, self.older = {}, self.known
        split = [self.split(text) for text in texts]
        unknown = {piece for pieces in split for piece in pieces if piece not in self.known}
        again = unknown & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in again)
        new = list(unknown - again)
        for piece, ids in zip(new, replay_merges([piece.encode() for piece in new], self.ranks)):
            self.known[piece] = np.array(ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class JoinedValues:
    """Byte strings of a column one after another in one growing buffer, which becomes the column itself."""

    def __init__(self, kind: pa.DataType):
        self.kind, self.data, self.ends = kind, bytearray(), [0]

    def append(self, value: bytes) -> None:
        self.data += value
        self.ends.append(len(self.data))

    def array(self) -> pa.Array:
        """The strings as binary values, or as lists of the 32-bit integers in them."""
        ends, data = np.array(self.ends), pa.py_buffer(self.data)
        if pa.types.is_binary(self.kind):
            return pa.Array.from_buffers(self.kind, len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])
        numbers = pa.Array.from_buffers(pa.int32(), len(self.data) // 4, [None, data])
        return pa.ListArray.from_arrays(pa.array(ends // 4, pa.int32()), numbers)


class SingleValues(list):
    """Numbers or short strings of a column."""

    def __init__(self, kind: pa.DataType):
        super().__init__()
        self.kind = kind

    def array(self) -> pa.Array:
        return pa.array(self, self.kind)


# What can be returned of each text: the type in Spark, the Arrow types, and the values from its bytes, ids and decoded bytes.
RESULTS = {
    "texts": ("struct<ids: array<int>, decoded: binary>", {"ids": pa.list_(pa.int32()), "decoded": pa.binary()},
              lambda text, ids, decoded: (ids, decoded)),
    "checks": ("struct<ids: array<int>, round_trip: boolean>", {"ids": pa.list_(pa.int32()), "round_trip": pa.bool_()},
               lambda text, ids, decoded: (ids, decoded == text)),
    "digests": ("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>",
                {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()},
                lambda text, ids, decoded: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest())),
}


def text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column in blocks of about ``BLOCK_BYTES``; null gives an empty text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield [text or "" for text in texts.slice(start, end - start).to_pylist()]


def encoded_column(codec: Codec, texts: pa.Array, result: str) -> pa.StructArray:
    """What ``RESULTS`` names for every text of an Arrow column."""
    _, types, values = RESULTS[result]
    columns = [(JoinedValues if pa.types.is_list(kind) or pa.types.is_binary(kind) else SingleValues)(kind)
               for kind in types.values()]
    for block in text_blocks(texts):
        for text, ids in zip(block, codec.encode(block)):
            for column, value in zip(columns, values(text.encode(), ids, codec.decode(ids))):
                column.append(value)
    return pa.StructArray.from_arrays([column.array() for column in columns], list(types))


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", result: str = "texts") -> DataFrame:
    """``docs`` with a column ``tokens`` of (ids, decoded): token ids and the bytes they stand for.

    Two other results spare sending every byte back: ``checks`` gives (ids, round_trip), whether
    decoding gives the text again, and ``digests`` gives (n_tokens, ids_sha256, decoded_sha256).
    Null texts count as empty and give no ids. All other columns stay as they are; one of the
    name ``tokens`` is replaced.
    """
    # A worker keeps a broadcast value from task to task, and with it the pieces encoded so far.
    shared = docs.sparkSession.sparkContext.broadcast(Codec(ranks))

    @F.arrow_udf(RESULTS[result][0])
    def tokens(texts: pa.Array) -> pa.Array:
        return encoded_column(shared.value, texts, result)

    return docs.withColumn("tokens", tokens(F.col(text_column).cast("string")))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of the token ids and decoded bytes of every document.

    Documents without text have no tokens and the digests of empty strings.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, ranks, result="digests").select("doc_id", "tokens.*")
