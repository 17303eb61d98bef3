"""The corpus operators on small tables made up for the test, odd rows included."""

import hashlib
import os
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import byte_bpe
from crease.llm.byte_bpe import (RANKS_FILE, SPLIT_PATTERN, Codec, document_tokens, encode_and_decode, encoded_column,
                                 read_ranks)
from crease.llm.chat_examples import read_examples, reply_examples
from crease.llm.decontamination import leaked_items
from crease.llm.page_text import Blocks, extracted_pages
from crease.llm.quality_rules import accepted
from crease.llm.sharding import document_shards, mixed_shards
from crease.llm.token_files import TOKENIZER_FILE, PartEncoder, stored_documents, write_token_files
from crease.llm.toxicity import fit_cumulative_link, fit_toxicity, without_toxic

TEXTS = [None, "", "  \n", "a", "Hello, world! It's 42.", "aaaa aaaa " * 40, "Été à l'école — 東京 🙂", "x" * 20_000]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_merge_replay_equals_the_tiktoken_library(tokenizer_dir):
    ranks = read_ranks(os.path.join(tokenizer_dir, RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice("anithe s") for _ in range(60)) for _ in range(500)]
    codec = Codec(ranks)
    for text, ids in zip(texts, codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_texts_in_parts_encode_like_whole_texts(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        model = file.read()
    library, rng = Tokenizer.from_str(model), random.Random(4)
    library.encode_special_tokens = True
    texts = ["".join(rng.choice("ab  \n\t'sé1.\x1c\xa0\0\u3000") for _ in range(30)) for _ in range(3000)] + ["a<|endoftext|> b"]
    for text, ids in zip(texts, PartEncoder(model).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_encoding_holds_little_more_than_its_result(tokenizer_dir):
    codec = Codec(read_ranks(os.path.join(tokenizer_dir, RANKS_FILE)))
    texts = pa.array(["a b " * 2500] * 400)
    tracemalloc.start()
    try:
        column = encoded_column(codec, texts, "checks")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert pc.all(column.field("round_trip")).as_py()
    assert peak < 4 * column.nbytes


def test_pieces_forgotten_between_blocks_are_encoded_again(tokenizer_dir, monkeypatch):
    ranks = read_ranks(os.path.join(tokenizer_dir, RANKS_FILE))
    texts = pa.array([f"piece{i % 7} other{i}" if i % 5 else None for i in range(60)])
    want = encoded_column(Codec(ranks), texts, "texts")
    monkeypatch.setattr(byte_bpe, "KEPT_PIECES", 3)
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 20)
    got = encoded_column(Codec(ranks), texts, "texts")
    assert got.equals(want)
    assert got.field("decoded").to_pylist() == [(text or "").encode() for text in texts.to_pylist()]


def test_parts_are_cut_only_where_tokens_end(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        model = file.read()
    library, encoder, rng = Tokenizer.from_str(model), PartEncoder(model), random.Random(6)
    library.encode_special_tokens = True
    for signs in ("  \n\r\x0b\x85a'tB9-“”—…\u2003\u1680\u180e\u200b\ufeff", "ab 'llré გა ạế を、。\u3000東 🙂\u0301", "  aé.\n\xa0\u2028١٢ab"):
        texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(30))) for _ in range(3000)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.encode(["", ""]) == [b"", b""] and encoder.encode([]) == []


def test_a_word_is_encoded_once_whatever_follows_it(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
        encoder = PartEncoder(file.read())
    words = [f"{a}{b}" for a in "bdfgk" for b in "aeiou"]
    encoder.encode([f" {word}{sign}" for word in words for sign in ("", ".", ",", "!", ";", "\n", "...", ")")])
    assert len(encoder.known) == len(words) + 7


def test_token_files_round_trip(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    files = write_token_files(docs, str(tmp_path / "out"), path, length=16)
    got = {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in stored_documents(files, str(tmp_path / "out")).collect()}
    library, start, want = Tokenizer.from_file(path), 0, {}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want


def test_shards_follow_the_mixture(spark):
    rows = [(i, "t", "big" if i % 3 else None) for i in range(600)]
    placed = mixed_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=7).collect()
    by_shard = {s: [r for r in placed if r.shard == s] for s in range(7)}
    assert {len(rs) for rs in by_shard.values()} == {85, 86}
    for rs in by_shard.values():
        assert sorted(r.slot for r in rs) == list(range(len(rs)))
        assert abs(sum(r.doc_id % 3 == 0 for r in rs) - len(rs) / 3) <= 2
    assert mixed_shards(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_leaks_with_changed_values(spark):
    item = "A farmer has 12 apples and gives 5 kg of them to Anna every day. How many days until the 12 apples are gone?"
    changed = item.replace("12", "30").replace("Anna", "Boris")
    uneven = item.replace("12", "30", 1)
    docs = spark.createDataFrame([(1, f"intro text here. {item} more"), (2, changed), (3, uneven), (4, "clean text " * 20),
                                  (5, None), (6, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in leaked_items(docs, items).collect()}
    assert set(found) == {(1, 9), (2, 9)} and found[1, 9] == 0 and found[2, 9] == 2


def leaks(spark, item, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in leaked_items(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()}


def test_leaks_survive_an_edit_of_a_recurring_word(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(59)]
    words[5] = words[30] = words[50] = "the"
    assert leaks(spark, " ".join(words), [" ".join(words[:30] + ["a"] + words[31:])]) == {0}


def test_leaks_in_part_and_of_short_items(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(59)]
    around = "some other text stands here"
    assert leaks(spark, " ".join(words), [f"{around} {' '.join(words[10:40])} {around}", f"{around} {' '.join(words[:9])} {around}"]) == {0}
    assert leaks(spark, " ".join(words[:15]), [" ".join([around, *words[:7], "edited", *words[8:15], around])]) == {0}
    assert leaks(spark, "What is 12 times 7?", [f"{around}. What is 12 times 7? {around}", f"{around}. What is 15 times 3? {around}", around]) == {0, 1}
    # Answers of a few words stand in ordinary texts.
    assert leaks(spark, "Yes", [f"{around}, yes, {around}", "yes", "no"]) == {1}
    assert leaks(spark, "In the summer", [f"{around} in the summer {around}"]) == set()


def test_leaks_of_number_lists(spark):
    listed = " ".join(str(i * i) for i in range(20))
    others = " ".join(str(7 * i) for i in range(3000))
    assert leaks(spark, listed, [f"The squares: {listed} and so on", others]) == {0}
    assert leaks(spark, f"Continue this list of numbers as far as you can: {listed}", [others]) == set()


def test_leaks_with_another_name_at_sentence_starts(spark):
    item = "Tom has 5 apples. Tom buys 7 more apples. Tom gives 3 apples to Ann. How many apples are left?"
    assert leaks(spark, item, [item.replace("Tom", "Eva"), item.lower(), "Tom has no apples. " * 9]) == {0, 1}


def test_chat_examples_read_back(spark):
    odd = r"</s>[INST] a\</s> <\\s> <<SYS>> [/INST]\ "
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "assistant", None), (2, 0, None, "x")]
    examples = reply_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert not examples.where(F.substring("formatted", 4, 10_000).contains("[INST]")).count()
    got = {r.conv_id: r for r in read_examples(examples).collect()}
    want = spark.range(1).select(F.sha2(F.lit(odd), 256), F.sha2(F.lit(f"user\n{odd}\nassistant\n{odd}\nassistant\n\n"), 256)).first()
    assert (got[1].loss_sha256, got[1].turns_sha256, got[1].loss_chars) == (want[0], want[1], len(odd))
    assert (got[2].n_turns, got[2].loss_chars) == (1, 0)


def test_chat_examples_hold_their_whole_context(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    examples = reply_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.position: r for r in examples.collect()}
    turns = [f"<s>{role}\n{text}</s>\n" for _, _, role, text in rows]
    assert {position: r.formatted for position, r in got.items()} == {n: "".join(turns[:n + 1]) for n in (1, 3, 4)}
    assert [got[n].formatted[got[n].loss_start:][:got[n].loss_chars] for n in (1, 3)] == ["b", "d"]
    assert got[4].loss_start is None


def test_page_text_leaves_out_what_stands_beside(spark):
    page = ("<html><body><header>Site</header><nav><a>Menu</a></nav><div class='post-1'><h1>T &amp; U</h1><p>One <b>two<br>three"
            "<p>Four  five six seven eight nine ten<script>x('</p>')</script></div><div class='comments'>Nice</div><footer>F</footer>")
    rows = [(1, "https://h.example/1", page), (2, "https://h.example/2", None), (3, None, "")]
    got = {r.page_id: r.text for r in extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & U\n\nOne two three\n\nFour five six seven eight nine ten", 2: "", 3: ""}


@pytest.mark.parametrize("opening", ["<article class='post comments-open'>", "<div class='content no-sidebar'>",
                                     "<main class='has-banner'>", "<div class='banner'>"])
def test_page_text_stays_whatever_its_class_says(opening):
    page = f"<body><div class='sidebar-left'>Beside</div>{opening}<p>{'One two three. ' * 9}</p></body>"
    assert [text for _, text in Blocks(page).blocks] == [("One two three. " * 9).strip()]


@pytest.mark.parametrize("page", ["<article><h1>Title</h1><div class='lead'>Lead</div><div class='body'>{}</div></article>",
                                  "<h1>Title</h1><article><p>Lead<div class='body'>{}</div></article>",
                                  "<div><h1>Title</h1><div class='lead'>Lead</div><div class='body'>{}</div></div>"])
def test_page_text_keeps_title_and_lead(spark, page):
    body = "word " * 99 + "end"
    rows = [(i, f"https://h.example/{i}", f"<body><nav>Menu</nav>{page.format(body)}</body>") for i in range(3)]
    got = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Title\n\nLead\n\n{body}"}


ARTICLE = "<h2>The title</h2><div class=lead>A lead of some words.</div><div class=text><p>" + "Much text. " * 30 + "<p>More.</div>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"


@pytest.mark.parametrize("page", [
    # Hosts without article elements, whose menus have names of their own.
    f"<body><div class=top-strip><h1>Site</h1>{MENU}</div><div id=content>{ARTICLE}</div><div class=bottom-links><a href=/i>Us</a> <a href=/j>Jobs</a></div>",
    f"<body><div id=all><div class=masthead>{MENU}</div><div class=c1>{ARTICLE}</div><div class=x>{MENU}Street 1</div></div></body>",
    # Menus without end tag.
    f"<body><nav>{MENU}<article>{ARTICLE}</article></body>",
    f"<body><nav>{MENU}<div id=content>{ARTICLE}</div><footer>Owner</footer></body>",
    # A form around the whole page.
    f"<body><form><nav>{MENU}</nav><div id=content>{ARTICLE}</div></body>"])
def test_page_text_without_article_elements_or_end_tags(spark, page):
    pages = spark.createDataFrame([(1, "http://a.b/1", page), (2, "http://a.b/2", page)], "page_id long, url string, html string")
    text = "\n\n".join(["The title", "A lead of some words.", ("Much text. " * 30).strip(), "More."])
    assert {row.text for row in extracted_pages(pages).collect()} == {text}


def test_quality_rules_keep_columns_and_reject_junk(spark):
    good = " ".join(f"word{i}" for i in range(50))
    rows = [(i, good + str(i), "en", None, 1) for i in range(20)] + [(50, "again and " * 40, "en", None, 1), (51, None, None, "s", 1),
                                                                      (52, good.replace("word", "## $$"), "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int")
    kept = accepted(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(20))


def test_quality_rules_reject_junk_that_fills_a_small_source(spark):
    good = " ".join(f"word{i}" for i in range(50))
    # Junk made up for the test: one source of a single text, one where it is half of the texts.
    junk = good.replace("word", "## $$")
    rows = [(i, good + str(i), "en", "large") for i in range(60)] + [(100, junk, "en", "single"), (101, junk, "xx", "single")]
    rows += [(200 + i, junk if i % 2 else good, "en", "half") for i in range(6)]
    kept = accepted(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in kept} == {*range(60), 200, 202, 204}


def test_toxicity_learns_words_and_orders_grades(spark):
    rng = random.Random(2)
    words = [f"plain{i}" for i in range(50)]
    text = lambda bad: " ".join(rng.choices(words, k=20) + ["awfulword"] * bad)
    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(200)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(999, None)], "doc_id long, toxic int")
    kept = {r.doc_id for r in without_toxic(docs, fit_toxicity(docs, labels)).collect()}
    assert kept == {i for i in range(200) if i % 4} | {999}
    rows = [np.arange(k) for k in (0, 0, 0, 1, 1, 2, 2)]
    weights, thresholds = fit_cumulative_link(rows, np.array([0, 0, 0, 1, 1, 2, 2]), 2)
    assert (weights > 0).all() and thresholds[0] < thresholds[1]


def test_columns_of_encoded_documents(spark, tokenizer_dir, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ranks = read_ranks(os.path.join(tokenizer_dir, RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: library.encode_ordinary(text or "") for i, text in enumerate(TEXTS)}
    checks = encode_and_decode(docs, ranks, result="checks").select("doc_id", "tokens.*").collect()
    assert {row.doc_id: row.ids for row in checks} == ids and all(row.round_trip for row in checks)
    digests = document_tokens(spark, str(tmp_path)).collect()
    assert {(row.doc_id, row.n_tokens, row.ids_sha256, row.decoded_sha256) for row in digests} == {
        (i, len(found), hashlib.sha256(np.array(found, "<u4").tobytes()).hexdigest(),
         hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()) for i, found in ids.items()}


def test_registered_columns_of_shards(spark, tmp_path):
    """Every column against plain Python, on texts made up for the test."""
    rng = random.Random(8)
    rows = [(i, rng.choice(["é", "word ", "", None]), rng.choice(["web", "web", "web", "books", None])) for i in range(1003)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = document_shards(spark, str(tmp_path))
    assert placed.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("text_crc32", "bigint"), ("law", "string"),
                             ("shard", "int"), ("slot", "bigint"), ("grown_shard", "int")]
    got = placed.collect()
    data = {i: (text or "").encode() for i, text, _ in rows}
    assert {(row.doc_id, row.size, row.text_crc32) for row in got} == {(i, len(d) + 8, zlib.crc32(d)) for i, d in data.items()}
    slots, mixture = {}, {}
    for row in got:
        slots.setdefault(row.shard, []).append(row.slot)
        mixture.setdefault(row.shard, []).append(rows[row.doc_id][2])
    assert sorted(slots) == list(range(24)) and {len(found) for found in slots.values()} <= {41, 42}
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    web = sum(source == "web" for _, _, source in rows) / 1003
    assert all(abs(found.count("web") - web * len(found)) < 3 for found in mixture.values())
