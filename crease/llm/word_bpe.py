"""BPE with word ends: encoding by backtracking over longest tokens, decoding by an offset table.

The vocabulary marks tokens that end a word. An Aho-Corasick automaton finds every
token in a word in one pass. Encoding then walks the word, taking the longest token at
each place, and goes back to a shorter one where two neighbours do not fit. Two tokens
fit if applying the merges to their joined text gives just these two tokens; a sequence
whose neighbours all fit is the one that applying all merges by rank would give. No
encoding of a prefix ends at a place that was given up once, so every place is left at
most once and the work grows with the length of the word.

Decoding looks ids up in one string of all tokens, by the offsets of each.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
TEXTS_PER_BLOCK = 200
# Characters of words whose ids a worker keeps for later texts; the memory is emptied beyond that.
KEPT_CHARACTERS = 8_000_000
# Text without white space as Unicode has it (str.split also cuts at the four separators from 1C to 1F).
RUNS = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class MergeTable:
    """The merges of a vocabulary whose tokens are made of units, and which tokens fit side by side.

    A token made by a merge has its two parts and the merge's rank; a unit has no parts and
    rank -1. Merges must come after those that make their parts, as in every trained vocabulary.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.made = {}
        self.parts = {token: (token, token) for token in vocabulary.values()}
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if self.rank[token] >= 0:
                raise ValueError(f"two merges make the token {left + right!r}")
            if max(self.rank[pair[0]], self.rank[pair[1]]) >= rank:
                raise ValueError(f"the merge of {left!r} and {right!r} comes before one of its parts")
            self.made[pair], self.parts[token], self.rank[token] = rank, pair, rank
        self.known: dict[tuple[int, int], bool] = {}

    def meet(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens makes both, before they may merge with each other.

        Takes the two tokens apart again, latest merge first. At each step the pieces at the
        border stood side by side until that merge: one that joins them earlier would have won.
        Equal merges go from left to right.
        """
        while True:
            if self.rank[left] > self.rank[right]:
                until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                until, right = self.rank[right] + 1, self.parts[right][0]
            else:
                return True
            if self.made.get((left, right), until) < until:
                return False

    def fits(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay as they are side by side; kept for later words."""
        pair = (left, right)
        known = self.known.get(pair)
        if known is None:
            if len(self.known) > KEPT_CHARACTERS:
                self.known.clear()
            known = self.known[pair] = pair not in self.made and self.meet(left, right)
        return known


class OffsetTable:
    """Texts by number, stored as one string and the offset of each."""

    def __init__(self, texts: list[str]):
        data = [text.encode() + b" " for text in texts]
        self.offsets = np.concatenate([[0], np.cumsum([len(text) for text in data])])
        self.data = np.frombuffer(b"".join(data), np.uint8)

    def joined(self, ids: np.ndarray) -> bytes:
        """The texts of ``ids``, a space between them."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        behind = np.cumsum(lengths)
        at = np.arange(behind[-1]) + np.repeat(starts - behind + lengths, lengths)
        return self.data[at[:-1]].tobytes()


class WordEndCodec:
    """Encodes and decodes texts with one tokenizer file (its JSON text).

    Normalising and splitting follow the file. Both act within runs of text without white
    space, so ids are found once for each distinct run.
    """

    def __init__(self, model: str):
        self.model = model
        self._load()

    def __getstate__(self):
        return self.model

    def __setstate__(self, model: str):
        self.model = model
        self._load()

    def _load(self) -> None:
        described = json.loads(self.model)
        model, end = described["model"], described["model"]["end_of_word_suffix"]
        vocabulary = dict(model["vocab"])
        merges = [tuple(merge) if isinstance(merge, list) else tuple(merge.split(" ")) for merge in model["merges"]]
        # "ab" + "c</w>" makes "abc</w>": plain concatenation of the vocabulary's own strings.
        self.merges = MergeTable(vocabulary, merges)
        # Lengths, and for every token the next shorter one that it begins with.
        self.length: dict[int, int] = {}
        self.shorter: dict[int, int | None] = {}
        self.automaton, texts_of = ahocorasick.Automaton(), {}
        for text, token in vocabulary.items():
            units = self._units(text.removesuffix(end), text.endswith(end))
            left, right = self.merges.parts[token]
            # A token that its own text is not encoded as never comes out.
            if len(units) == 1 or (left in self.length and right in self.length and self.merges.meet(left, right)):
                self.length[token] = len(units)
                self.automaton.add_word(units, token)
                texts_of[token] = units
        for token, units in texts_of.items():
            begins = (units[:size] for size in range(len(units) - 1, 0, -1))
            self.shorter[token] = next((self.automaton.get(start) for start in begins if start in self.automaton), None)
        self.automaton.make_automaton()
        special = {added["content"]: added["id"] for added in described["added_tokens"]}
        self.special = {text: np.array([token], "<i4").tobytes() for text, token in special.items()}
        self.between = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        names = {token: text for text, token in (vocabulary | special).items()}
        texts = [names.get(token, "") for token in range(max(names) + 1)]
        self.texts, self.numbers = OffsetTable(texts), OffsetTable(list(map(str, range(len(texts)))))
        tokenizer = Tokenizer.from_str(self.model)
        self.normalised, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.known, self.pieces, self.kept_characters = dict(self.special), {}, 0

    @staticmethod
    def _units(text: str, ends: bool) -> str:
        """``text`` with its last character marked if it ends a word, so that the mark is no place to cut."""
        return text[:-1] + chr(ord(text[-1]) + 0x10000) if ends else text

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece, by the longest tokens whose neighbours fit."""
        units, length, shorter = self._units(piece, True), self.length, self.shorter
        known, fits = self.merges.known.get, self.merges.fits
        # Of tokens that start at one place, longer ones end later and replace the shorter.
        longest = {last - length[token]: token for last, token in self.automaton.iter(units)}
        path, left, at, end, given_up = [], None, -1, len(units) - 1, set()
        token = longest[at]
        while True:
            after = at + length[token]
            fitting = left is None or known((left, token))
            if after not in given_up and (fits(left, token) if fitting is None else fitting):
                path.append(token)
                if after == end:
                    return path
                left, at = token, after
                token = longest[at]
                continue
            token = shorter[token]
            while token is None:
                given_up.add(at)
                at -= length[left]
                token = shorter[path.pop()]
                left = path[-1] if path else None

    def _learn(self, runs: list[str]) -> None:
        """Find the ids of ``runs``, as little-endian 32-bit integers."""
        for run, text in zip(runs, self.normalised(" ".join(runs)).split(" ")):
            ids = []
            # Splitting leaves plain letters whole.
            for piece in [text] if text.isascii() and text.isalpha() else [piece for piece, _ in self.split(text)]:
                found = self.pieces.get(piece)
                if found is None:
                    found = self.pieces[piece] = array("i", self.encode_piece(piece)).tobytes()
                    self.kept_characters += len(piece)
                ids.append(found)
            self.known[run] = b"".join(ids)
            self.kept_characters += len(run)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text; the strings of special tokens give their ids."""
        if self.kept_characters > KEPT_CHARACTERS:
            self.known, self.pieces, self.kept_characters = dict(self.special), {}, 0
        split = []
        for text in texts:
            parts = self.between.split(text) if self.between else [text]
            split.append([run for i, part in enumerate(parts) for run in ([part] if i % 2 else RUNS.findall(part))])
        self._learn(list({run for runs in split for run in runs}.difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, runs)), "<i4") for runs in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own texts in UTF-8, a space between them, special tokens included."""
        return self.texts.joined(ids)


def encode_and_decode(docs: DataFrame, model: str, text_column: str = "text", digests: bool = False) -> DataFrame:
    """``docs`` with a column ``tokens`` of (ids, decoded): token ids and the text they stand for.

    With ``digests``, ``tokens`` holds n_tokens, ids_sha256 (of the decimal ids with a space
    between them) and decoded_sha256 instead, which spares sending every id back. Null texts
    count as empty and give no ids. Other columns stay as they are, repeated rows too; one of
    the name ``tokens`` is replaced.
    """
    # A worker keeps a broadcast value from task to task, and with it the words encoded so far.
    shared = docs.sparkSession.sparkContext.broadcast(WordEndCodec(model))
    fields = ([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())] if digests
              else [("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>" if digests
                 else "struct<ids: array<int>, decoded: string>")
    def tokens(texts: pa.Array) -> pa.Array:
        codec, rows = shared.value, []
        for start in range(0, len(texts), TEXTS_PER_BLOCK):
            for ids in codec.encode([text or "" for text in texts.slice(start, TEXTS_PER_BLOCK).to_pylist()]):
                decoded = codec.decode(ids)
                rows.append((len(ids), hashlib.sha256(codec.numbers.joined(ids)).hexdigest(),
                             hashlib.sha256(decoded).hexdigest()) if digests else (ids, decoded.decode()))
        columns = list(zip(*rows)) or [()] * len(fields)
        return pa.StructArray.from_arrays([pa.array(list(values), kind) for values, (_, kind) in zip(columns, fields)],
                                          [name for name, _ in fields])

    return docs.withColumn("tokens", tokens(F.col(text_column).cast("string")))


def document_word_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digests of the token ids and of the decoded text of every document.

    Documents without text give 0 tokens and the digests of empty strings; an empty table gives no rows.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        model = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, model, digests=True).select("doc_id", "tokens.*")
