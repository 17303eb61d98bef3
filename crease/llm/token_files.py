"""Token sequences in Arrow files for training loaders.

Documents are encoded, joined in id order and cut into sequences of equal
length. A file holds record batches of fixed-size lists in Arrow's file format,
uncompressed, so a loader that maps it into memory reads any sequence and its
masks at a computed offset without copying:

* ``tokens``: the ids, as the smallest unsigned integers that hold the vocabulary;
* ``used``: false for the padding behind the last token of a file;
* ``document_end``: true for the last token of a document.

``documents`` lists the ids of the documents that end in the sequence, which
makes a file complete in itself.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.session import run_folder
from crease.sources.tables import read_table

END_OF_DOCUMENT = 2
SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
# Texts that start within so many bytes are encoded together, and so many new parts as one text.
BYTES_PER_CALL = 4_000_000
PARTS_PER_TEXT = 300
# Text whose ids a task keeps for later documents; the memory is emptied beyond that.
KEPT_CHARACTERS = 10_000_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def file_schema(length: int, vocabulary: int) -> pa.Schema:
    token = pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()
    return pa.schema([("tokens", pa.list_(token, length)), ("used", pa.list_(pa.bool_(), length)),
                      ("document_end", pa.list_(pa.bool_(), length)), ("documents", pa.list_(pa.int64()))])


def byte_table(*kinds: set[int]) -> bytes:
    """A translation table that sets bit i for the bytes of the i-th kind."""
    return bytes(sum((byte in kind) << i for i, kind in enumerate(kinds)) for byte in range(256))


# A text can be cut between two bytes of which ENDS and BEGINS share one of the first two bits: behind an ASCII
# letter or digit before any other ASCII character, and behind a visible ASCII character before white space. The
# other bits mark a space before a character that is no white space, or may be some: the cut comes before the space.
LETTERS, VISIBLE, WHITE = set(f"{string.ascii_letters}{string.digits}".encode()), set(range(33, 127)), set(b" \t\n\r\f\v")
MAYBE_WHITE = {0xC2, 0xE1, 0xE2, 0xE3}
ENDS = byte_table(LETTERS, VISIBLE, {0x20}, {0x20})
BEGINS = byte_table(set(range(128)) - LETTERS, WHITE, VISIBLE | set(range(0xC3, 0xF5)) - MAYBE_WHITE, MAYBE_WHITE)
CUT_BETWEEN, SPACE_BEFORE_SOLID, SPACE_BEFORE_MAYBE_WHITE = 3, 4, 8
# The first two bytes of all white space beyond ASCII.
WIDE_WHITE = [0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380]


def cut_places(data: bytes) -> np.ndarray:
    """For every place in UTF-8 text, whether a byte-level BPE tokenizer surely never merges across it."""
    cut = np.zeros(len(data) + 1, bool)
    shared = np.frombuffer(data.translate(ENDS), np.uint8)[:-1] & np.frombuffer(data.translate(BEGINS), np.uint8)[1:]
    cut[1:-1] = shared & CUT_BETWEEN
    cut[:-2] |= (shared & SPACE_BEFORE_SOLID) > 0
    spaces, values = np.flatnonzero(shared & SPACE_BEFORE_MAYBE_WHITE), np.frombuffer(data, np.uint8)
    cut[spaces] |= ~np.isin(values[spaces + 1] * np.int32(256) + values[spaces + 2], WIDE_WHITE)
    return cut


class PartEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct part of text once.

    The tokenizer never merges across some places, such as that before a space and a word, so
    a text's ids are those of the parts between them, in order.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Tokens are spelled with one character for each byte.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known: dict[str, bytes] = {}
        self.kept_characters = 0

    def learn(self, parts: list[str]) -> None:
        """Keep the ids of new parts. Those that begin with a space and a word are encoded many at a time."""
        words, others = [], []
        for part in parts:
            (words if part[0] == " " and part[1:] and not part[1].isspace() else others).append(part)
        texts = ["".join(words[i:i + PARTS_PER_TEXT]) for i in range(0, len(words), PARTS_PER_TEXT)] + others
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(encoding.ids for encoding in encodings), "<u4")
        part_ends = np.cumsum([len(part.encode()) for part in chain(words, others)])
        stops = 4 * np.searchsorted(np.cumsum(self.token_bytes[ids]), part_ends) + 4
        stored, start = ids.tobytes(), 0
        for part, stop in zip(chain(words, others), stops.tolist()):
            self.known[part] = stored[start:stop]
            start = stop
        self.kept_characters += sum(map(len, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of every text as little-endian unsigned 32-bit integers."""
        if self.kept_characters > KEPT_CHARACTERS:
            self.known.clear()
            self.kept_characters = 0
        stored = [text.encode() for text in texts]
        data, bounds = b"".join(stored), np.cumsum([0, *map(len, stored)])
        if not data:
            return [b""] * len(texts)
        cut = cut_places(data)
        cut[bounds] = True
        places = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([part for part in distinct if part not in self.known])
        ids = pa.array([self.known[part] for part in distinct], pa.large_binary()).take(parts.indices)
        ends = np.cumsum(np.append(0, pc.binary_length(ids)))[np.searchsorted(places, bounds)].tolist()
        joined = ids.buffers()[2]
        return [joined[start:end].to_pybytes() for start, end in pairwise(ends)]


def encoded(batches: Iterator[pa.RecordBatch], encoder: PartEncoder, end: int) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, token ids with the end id) of every row."""
    last = np.array([end], "<u4").tobytes()
    for batch in batches:
        before = np.cumsum(np.append(0, pc.fill_null(pc.binary_length(batch.column("text")), 0)), dtype=np.int64)[:-1]
        starts = np.flatnonzero(np.diff(before // BYTES_PER_CALL, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, batch.num_rows]):
            part = batch.slice(start, stop - start)
            texts = [text or "" for text in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("id").to_pylist(), encoder.encode(texts)):
                yield doc_id, np.frombuffer(ids + last, "<u4")


def sequence_batches(documents: Iterator[tuple[int, np.ndarray]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of sequences cut from the joined documents; the last one is padded."""
    length = schema.field("tokens").type.list_size
    room = length * SEQUENCES_PER_BATCH
    tokens, ends, owners, filled = np.zeros(room, np.uint32), np.zeros(room, bool), [], 0

    def batch() -> pa.RecordBatch:
        size = -(-filled // length) * length
        per_sequence = np.add.reduceat(ends[:size], np.arange(0, size, length), dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(per_sequence)]).astype(np.int32)
        def lists(values, name):
            kind = schema.field(name).type
            return pa.FixedSizeListArray.from_arrays(pa.array(values, kind.value_type), type=kind)
        return pa.RecordBatch.from_arrays(
            [lists(tokens[:size].astype(schema.field("tokens").type.value_type.to_pandas_dtype()), "tokens"),
             lists(np.arange(size) < filled, "used"), lists(ends[:size], "document_end"),
             pa.ListArray.from_arrays(offsets, pa.array(owners, pa.int64()))], schema=schema)

    for doc_id, ids in documents:
        done = 0
        while done < len(ids):
            taken = min(room - filled, len(ids) - done)
            tokens[filled:filled + taken] = ids[done:done + taken]
            filled, done = filled + taken, done + taken
            if done == len(ids):
                ends[filled - 1] = True
                owners.append(doc_id)
            if filled == room:
                yield batch()
                tokens[:], ends[:], owners, filled = 0, False, [], 0
    if filled:
        yield batch()


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_column: str = "doc_id",
                      text_column: str = "text", length: int = SEQUENCE_LENGTH,
                      end: int = END_OF_DOCUMENT) -> DataFrame:
    """Write ``docs`` in id order as token files; returns one row (part, path, n_tokens) per file.

    Null texts count as empty and give a document of only the end id. Null ids come first,
    rows that repeat an id stand side by side. An empty table gives no files. Parts follow
    each other in id order. Every attempt at a task writes a file of its own name, and only
    files of finished tasks enter the list, which is stored in ``folder`` beside them.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = shared.value
        part = TaskContext.get().partitionId()
        store, root = pyarrow.fs.FileSystem.from_uri(f"{folder}/tokens" if "://" in folder or folder.startswith("file:")
                                                     else os.path.abspath(f"{folder}/tokens"))
        store.create_dir(root, recursive=True)
        path, n_tokens = f"{root}/part-{part:06d}-{uuid.uuid4().hex}.arrow", 0
        schema = file_schema(length, encoder.tokenizer.get_vocab_size())

        def rows():
            yield first
            yield from batches
        with store.open_output_stream(path) as sink, pyarrow.ipc.new_file(sink, schema) as writer:
            for batch in sequence_batches(encoded(rows(), encoder, end), schema):
                n_tokens += int(np.count_nonzero(batch.column("used").flatten().to_numpy(zero_copy_only=False)))
                writer.write_batch(batch)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_tokens": [n_tokens]})

    with open(tokenizer_path, encoding="utf-8") as file:
        # A worker keeps a broadcast value from task to task, and with it the parts encoded so far.
        shared = docs.sparkSession.sparkContext.broadcast(PartEncoder(file.read()))
    ordered = (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
                   .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(write, "part bigint, path string, n_tokens bigint").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def stored_documents(files: DataFrame, folder: str) -> DataFrame:
    """Documents read back from token files: id, start, n_tokens and the crc32 of the ids.

    ``start`` counts the ids of all documents before it over all files. The crc32 is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:")
                                                   else os.path.abspath(folder))[0]
            with store.open_input_file(row["path"]) as source:
                reader = pyarrow.ipc.open_file(source)
                begun, crc, position = row["start"], 0, row["start"]
                for i in range(reader.num_record_batches):
                    batch = reader.get_batch(i)
                    used = int(np.count_nonzero(batch.column("used").flatten().to_numpy(zero_copy_only=False)))
                    tokens = batch.column("tokens").flatten().to_numpy()[:used].astype("<u4")
                    ends = np.flatnonzero(batch.column("document_end").flatten().to_numpy(zero_copy_only=False)) + 1
                    out, last = {"id": batch.column("documents").flatten(), "start": [], "n_tokens": [], "ids_crc32": []}, 0
                    for stop in ends.tolist():
                        out["start"].append(begun)
                        out["n_tokens"].append(position + stop - begun)
                        out["ids_crc32"].append(zlib.crc32(tokens[last:stop], crc))
                        begun, crc, last = position + stop, 0, stop
                    crc, position = zlib.crc32(tokens[last:], crc), position + used
                    yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                        [("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # One row per file: deal them out so that files are read side by side.
    tasks = max(1, files.count())
    return placed.repartition(tasks).mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and return each document as the files hold it."""
    folder = run_folder(spark, "token_files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return stored_documents(files, folder).withColumnRenamed("id", "doc_id")
