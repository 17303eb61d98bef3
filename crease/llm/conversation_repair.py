"""Least-cost repair of the turns of conversations.

A repaired conversation is empty or an optional system turn and then pairs of a user
and an assistant turn. Turns can be kept, given the role that fits (2), deleted (3) or
inserted without text (2). Turns without text, and copies of earlier ones, must go;
turns that break off add 1 if they stay. Of the cheapest repairs, that with the
alphabetically first row of edit initials is taken.

Both criteria are one integer. Its high digits are the cost. Its low digits, of fixed
width, spell the edits from the first to the last, with zeros behind the end, so of two
spellings the smaller number is also the alphabetically first. The best repair is then the
shortest path through the states "nothing yet, after system, after user, after assistant"
by ordinary integer minima, from the last turn to the first. From one state each edit
leads to one other state only, so equal costs are always decided by the next letter: long
conversations are solved in blocks of turns, whose integers end in the state where the
next block goes on. The work grows with the number of turns.

Conversations are dealt to tasks and read in order as streams. A task holds one byte for
each turn of the conversation at hand, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.near_duplicates import saved
from crease.session import run_folder

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
# A turn as a number: four times its role plus its fault.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# The states are the roles of the last turn so far, with OTHER before the first turn.
FOLLOWS = {(OTHER, SYSTEM), (OTHER, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NEXT_ROLE = {OTHER: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

DELETE, INSERT, KEEP, REROLE = range(1, 5)
LETTERS = {DELETE: "D", INSERT: "I", KEEP: "K", REROLE: "R"}
TURNS_PER_BLOCK = 64
# Bits of the low digits: three for each letter (at most two inserted turns before each turn
# and at the end), two for the state behind them.
STATE_BITS, LETTER_BITS = 2, 3
LOW_BITS = LETTER_BITS * (3 * TURNS_PER_BLOCK + 2) + STATE_BITS
SPELLING = (1 << LOW_BITS) - (1 << STATE_BITS)
IMPOSSIBLE = 1 << 62


def edited(edit: int, cost: int, rest: int) -> int:
    """The weight of a repair that begins with ``edit`` and goes on as ``rest``."""
    spelling = (edit << LOW_BITS - LETTER_BITS) | ((rest & SPELLING) >> LETTER_BITS & SPELLING)
    return ((rest >> LOW_BITS) + cost << LOW_BITS) | spelling | rest & (1 << STATE_BITS) - 1


def with_inserted(weights: list[int]) -> list[int]:
    """The best weight of every state if up to two turns may be inserted first."""
    for _ in range(2):
        weights = [min(weight, edited(INSERT, 2, weights[NEXT_ROLE[state]])) for state, weight in enumerate(weights)]
    return weights


def before_turn(turn: int, rest: list[int]) -> list[int]:
    """The best weight of every state before ``turn``, given those behind it."""
    role, fault = divmod(turn, 4)
    weights = []
    for state in range(4):
        options = [edited(DELETE, 3, rest[state])]
        if fault in (SOUND, TRUNCATED):
            extra = int(fault == TRUNCATED)
            options.append(edited(REROLE, 2 + extra, rest[NEXT_ROLE[state]]))
            if (state, role) in FOLLOWS:
                options.append(edited(KEEP, extra, rest[role]))
        weights.append(min(options))
    return with_inserted(weights)


@lru_cache(maxsize=10_000)
def cheapest_repair(turns: bytes) -> tuple[int, str]:
    """Cost and edit initials of the best repair of ``turns``, one number from 0 to 15 each."""
    costs = [0, IMPOSSIBLE, IMPOSSIBLE, 0]  # a repair may end before the first turn or after an assistant's
    blocks = []
    for start in reversed(range(0, max(len(turns), 1), TURNS_PER_BLOCK)):
        weights = [cost << LOW_BITS | state for state, cost in enumerate(costs)]
        if not blocks:
            weights = with_inserted(weights)
        for turn in reversed(turns[start:start + TURNS_PER_BLOCK]):
            weights = before_turn(turn, weights)
        blocks.append(weights)
        costs = [weight >> LOW_BITS for weight in weights]
    audit, state = [], OTHER
    for weights in reversed(blocks):
        at = LOW_BITS - LETTER_BITS
        while at >= STATE_BITS and (edit := weights[state] >> at & 7):
            audit.append(LETTERS[edit])
            at -= LETTER_BITS
        state = weights[state] & 3
    return costs[OTHER], "".join(audit)


def _role(role: Column) -> Column:
    return F.coalesce(*(F.when(role.startswith(initial), number) for initial, number in INITIALS.items()), F.lit(OTHER))


def placed_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(id, place, turn, role, text): every turn with its place in its conversation, from 1.

    Turns stand by number, nulls first, and those of the same number by role and text. Null
    roles and texts count as empty. Turns without a conversation are left out.
    """
    rows = turns.select(F.col(conversation).cast("bigint").alias("id"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where("id is not null")
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy("turn", "role", "text")))


def _codes(placed: DataFrame) -> DataFrame:
    """(id, place, turn, code) of placed turns; texts are compared by 128 bits of hash."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    hashed = placed.select("id", "place", "turn", _role(F.col("role")).alias("role"), end.alias("end"),
                           F.xxhash64("role", "text").alias("h"), F.xxhash64("text", F.lit(1), "role").alias("g"))
    earlier = F.row_number().over(Window.partitionBy("id", "h", "g").orderBy("place")) > 1
    fault = (F.when(F.col("end") == "", BLANK).when(earlier, DUPLICATE)
              .when(~F.col("end").isin(*SENTENCE_ENDS), TRUNCATED).otherwise(SOUND))
    return hashed.select("id", "place", "turn", (4 * F.col("role") + fault).cast("tinyint").alias("code"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """The id and rows of each run of rows of one conversation in ``batches``."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for start, stop in zip(starts, starts[1:]):
            if start < stop:
                yield int(ids[start]), batch.slice(start, stop - start)


class _Examined:
    """What is known of one conversation's turns so far."""

    def __init__(self):
        self.codes = bytearray()
        self.first = self.last = None
        self.distinct = 0

    def add(self, rows: pa.RecordBatch) -> None:
        self.codes += rows.column("code").to_numpy().tobytes()
        numbers = rows.column("turn").drop_null().to_numpy()
        if len(numbers):
            self.first = int(numbers[0]) if self.first is None else self.first
            self.distinct += int(np.count_nonzero(np.diff(numbers))) + (self.last != numbers[0])
            self.last = int(numbers[-1])

    def plan(self) -> dict:
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        roles, faults = codes >> 2, codes & 3
        legal = np.isin(roles[:-1] * 4 + roles[1:], [4 * a + b for a, b in FOLLOWS if a != OTHER])
        cost, audit = cheapest_repair(bytes(self.codes))
        return {"gaps": self.last - self.first + 1 - self.distinct if self.distinct else 0,
                "blank": int(np.count_nonzero(faults == BLANK)),
                "duplicate": int(np.count_nonzero(faults == DUPLICATE)),
                "truncated": int(np.count_nonzero(faults == TRUNCATED)),
                "illegal": int(np.count_nonzero(~legal)), "cost": cost, "audit": audit}


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan for each conversation in sorted rows of (id, place, turn, code)."""
    current, seen, plans = None, None, []

    def written() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(plans, pa.schema(
            [("id", pa.int64()), *((name, pa.int64()) for name in FIGURES), ("audit", pa.string())]))

    for conversation, rows in _by_conversation(batches):
        if seen is None or conversation != current:
            if seen is not None:
                plans.append({"id": current} | seen.plan())
            current, seen = conversation, _Examined()
            if len(plans) == 1000:
                yield written()
                plans.clear()
        seen.add(rows)
    if seen is not None:
        plans.append({"id": current} | seen.plan())
        yield written()


def _edited_turns(rows: pa.RecordBatch, letters: Iterator[str], role: int) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that stay or come in, up to the last of ``rows``; then the last role."""
    for given, text in zip(rows.column("role").to_pylist(), rows.column("text").to_pylist()):
        while (letter := next(letters)) == "I":
            role = NEXT_ROLE[role]
            yield letter, ROLE_NAMES[role], ""
        if letter != "D":
            role = NEXT_ROLE[role] if letter == "R" else INITIALS[given[0]]
            yield letter, ROLE_NAMES[role] if letter == "R" else given, text
    return role


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, str, str]]]]:
    """(id, repaired turns) in pieces; each conversation's first row holds its audit, its turns follow."""
    current, letters, role = None, iter(()), OTHER

    def piece(rows: pa.RecordBatch) -> Iterator[tuple[str, str, str]]:
        nonlocal role
        role = yield from _edited_turns(rows, letters, role)

    def rest() -> Iterator[tuple[str, str, str]]:
        nonlocal role
        for letter in letters:
            role = NEXT_ROLE[role]
            yield letter, ROLE_NAMES[role], ""

    for conversation, rows in _by_conversation(batches):
        if conversation != current:
            if current is not None:
                yield current, rest()
            current, letters, role = conversation, iter(rows.column("audit")[0].as_py()), OTHER
            rows = rows.slice(1)
        yield current, piece(rows)
    if current is not None:
        yield current, rest()


def _turn_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])
    current, place = None, 0
    for conversation, turns in _repaired(batches):
        place = place if conversation == current else 0
        rows = [(conversation, place + i, *turn) for i, turn in enumerate(turns, 1)]
        current, place = conversation, place + len(rows)
        yield pa.RecordBatch.from_arrays([pa.array(list(values), field.type) for values, field in
                                          zip(zip(*rows) if rows else [()] * 5, schema)], schema=schema)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, between, done = None, None, b"", []

    def written() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], pa.int64()), pa.array([h for _, h in done])],
                                          ["id", "repaired_sha256"])

    for conversation, turns in _repaired(batches):
        if digest is None or conversation != current:
            if digest is not None:
                done.append((current, digest.hexdigest()))
            current, digest, between = conversation, hashlib.sha256(), b""
            if len(done) == 1000:
                yield written()
                done.clear()
        for _, role, text in turns:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
    if digest is not None:
        done.append((current, digest.hexdigest()))
        yield written()


def repair_plans(placed: DataFrame) -> DataFrame:
    """Faults, cost and edit initials of every conversation of ``placed`` turns (see ``placed_turns``).

    ``gaps`` counts the numbers between the smallest and greatest turn that no turn has;
    ``illegal`` counts neighbours that do not follow each other in a sound conversation. Of
    ``blank``, ``duplicate`` and ``truncated`` each turn counts for the first that holds.
    """
    return _codes(placed).repartition("id").sortWithinPartitions("id", "place").mapInArrow(
        _plans, f"id bigint, {' bigint, '.join(FIGURES)} bigint, audit string")


def repaired_turns(placed: DataFrame, plans: DataFrame, digests: bool = False) -> DataFrame:
    """(id, place, edit, role, text) of the repaired conversations; inserted turns have no text.

    With ``digests``, (id, repaired_sha256) instead: the digest of each conversation's lines
    ``role:text``, which spares sending the texts back.
    """
    heads = plans.select("id", F.lit(0).alias("place"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    rows = heads.unionByName(placed.select("id", "place", F.lit(None).cast("string").alias("audit"), "role", "text"))
    ordered = rows.repartition("id").sortWithinPartitions("id", "place")
    if digests:
        return ordered.mapInArrow(_digest_batches, "id bigint, repaired_sha256 string")
    return ordered.mapInArrow(_turn_batches, "id bigint, place bigint, edit string, role string, text string")


def conversation_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every row of ``conversations`` (conv_id).

    ``turns`` holds conv_id, turn, role and text. Conversations without turns have zeros, an
    empty audit and the digest of no text. Other columns are not read.
    """
    folder = run_folder(turns.sparkSession, "conversation_repair")
    placed = saved(placed_turns(turns), f"{folder}/turns")
    plans = saved(repair_plans(placed), f"{folder}/plans")
    report = plans.join(repaired_turns(placed, plans, digests=True), "id").withColumnRenamed("id", "conv_id")
    nothing = {name: 0 for name in FIGURES} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conversations.select("conv_id").distinct().join(report, "conv_id", "left").fillna(nothing)
                         .select("conv_id", *FIGURES, "audit", "repaired_sha256"))
