"""Conversation repair against a search of all edit sequences. All turns are made up for the test."""

import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from crease.llm.conversation_repair import (cheapest_repair, conversation_report, placed_turns, repair_plans,
                                            repaired_turns)

STATES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def best_repair(turns: list[tuple[str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """(cost, edit initials, repaired lines) of turns (role, text), from every sequence of edits."""
    @cache
    def best(i: int, state: str, inserted: int):
        fitting = "a" if state == "u" else "u"
        options = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        if inserted < 3:
            cost, audit, lines = best(i, fitting, inserted + 1)
            options.append((cost + 2, "I" + audit, (NAMES[fitting] + ":",) + lines))
        if i < len(turns):
            role, text = turns[i]
            cost, audit, lines = best(i + 1, state, 0)
            options.append((cost + 3, "D" + audit, lines))
            seen = text.strip(" \t\n\v\f\r")
            if seen and turns[i] not in turns[:i]:
                broken = seen[-1] not in ".!?"
                cost, audit, lines = best(i + 1, fitting, 0)
                options.append((cost + 2 + broken, "R" + audit, (f"{NAMES[fitting]}:{text}",) + lines))
                if role[:1] in STATES[state]:
                    cost, audit, lines = best(i + 1, role[0], 0)
                    options.append((cost + broken, "K" + audit, (f"{role}:{text}",) + lines))
        return min(options, default=(10 ** 9, "", ()))
    return best(0, "", 0)


def expected(turns: list[tuple[int | None, str | None, str | None]]) -> tuple:
    """The report's columns of one conversation, worked out turn by turn."""
    rows = sorted(((t is not None, t or 0, role or "", text or "") for t, role, text in turns))
    pairs, numbers = [row[2:] for row in rows], sorted({row[1] for row in rows if row[0]})
    faults = []
    for i, (role, text) in enumerate(pairs):
        seen = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not seen else "duplicate" if (role, text) in pairs[:i]
                      else "truncated" if seen[-1] not in ".!?" else "")
    cost, audit, lines = best_repair(pairs)
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    return (gaps, *map(faults.count, ["blank", "duplicate", "truncated"]), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed: int, conversations: int):
    rng, rows = random.Random(seed), []
    for conversation in range(conversations):
        for turn in range(rng.randint(0, 9)):
            rows.append((conversation, rng.choice([turn, turn, turn + 1, None]),
                         rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " ", "", None]),
                         rng.choice(["Yes.", "No!", "Why?\n", "and then", " \t", "", None, "Fine.  ", "é."])))
    return rows


def test_report_equals_the_search_of_all_edits(spark):
    rows, ids = made_up(7, 150), range(151)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = conversation_report(turns.withColumn("id", F.lit("other")), spark.range(151).toDF("conv_id"))
    got = {row.conv_id: tuple(row)[1:] for row in report.collect()}
    assert got == {i: expected([row[1:] for row in rows if row[0] == i]) for i in ids}


def test_long_conversations_are_solved_in_blocks():
    rng = random.Random(5)
    for _ in range(20):
        roles = rng.choices("suao", [1, 4, 4, 1], k=rng.randint(60, 200))
        turns = [(role, f"{i}{rng.choice(['.', ''])}") for i, role in enumerate(roles)]
        codes = bytes(4 * "osua".index(role) + (0 if text.endswith(".") else 3) for role, text in turns)
        assert cheapest_repair(codes) == best_repair(turns)[:2]


def test_repaired_turns_are_returned_in_order(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (1, 2, "assistant", "Yes.")],
                                  "conv_id long, turn long, role string, text string")
    placed = placed_turns(turns)
    rows = repaired_turns(placed, repair_plans(placed)).orderBy("place").collect()
    assert [(row.edit, row.role, row.text) for row in rows] == [
        ("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Still there?"), ("K", "assistant", "Yes.")]


def test_no_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_report(turns, turns).count() == 0
    row = conversation_report(turns, spark.range(1).toDF("conv_id")).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
