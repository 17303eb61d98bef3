"""Near-duplicate groups against comparing every pair, on texts made up for the test."""

import random

import numpy as np

from crease.llm.near_duplicates import near_duplicates, similarity_sketch, without_near_duplicates
from crease.llm.words import shingle_sets, shingles


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Two words"), (4, "two  WORDS"), (5, "one two three four five")]
    for i in range(60):  # copies of one text with one to six changed words
        copy = list(base)
        for _ in range(i % 7):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((100 + i, " ".join(copy)))
    rows += [(300 + i, " ".join(rng.choice(words) for _ in range(80))) for i in range(10)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    want = brute_force(rows)
    assert got == want
    kept = without_near_duplicates(docs, percent=85)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    a, b = similarity_sketch(x[:200], 384), similarity_sketch(x[50:], 384)
    assert abs((a == b).mean() - 0.5) < 0.12
    assert (similarity_sketch(x[:1], 384) != np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_texts_taken_together_have_the_sets_of_each():
    texts = [np.frombuffer(text.encode(), np.uint8) for text in
             ["a b c d e f g", "", "One two", "  ", "x x x x x x x x", "a b c d e f g"]]
    found, ends = shingle_sets(texts, 5)
    for text, together in zip(texts, np.split(found, ends[:-1])):
        assert together.tolist() == shingles(text, 5).tolist()
