"""Backtracking BPE against the tokenizers library. All texts are made up for the test."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from crease.llm.word_bpe import TOKENIZER_FILE, WordEndCodec, encode_and_decode


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    signs = [chr(i) for i in range(1, 0x2FFF, 7)] + ["Σ", "İ", "<|endoftext|>", "<|startoftext|>", " ", "'s", "\x1c", "́"] * 20
    return ([None, "", " \n", "It's 42 o'clock!", "a" * 20_000, "ab" * 5_000]
            + ["".join(rng.choices("aabthenisor lc", k=rng.randint(1, 60))) for _ in range(2000)]
            + ["".join(rng.choices(signs, k=rng.randint(1, 20))) for _ in range(2000)])


def test_ids_and_decoded_text_equal_the_library(model):
    codec, library = WordEndCodec(model), Tokenizer.from_str(model)
    for text in made_up_texts():
        ids, want = codec.encode([text or ""])[0], library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == want
        assert codec.decode(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_columns_of_whole_tables(spark, model):
    texts, library = made_up_texts()[:300], Tokenizer.from_str(model)
    docs = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    ids = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    decoded = [library.decode(found, skip_special_tokens=False) for found in ids]
    rows = encode_and_decode(docs, model).orderBy("doc_id").collect()
    assert [(row.tokens.ids, row.tokens.decoded, row.ids) for row in rows] == [(i, d, "kept") for i, d in zip(ids, decoded)]
    rows = encode_and_decode(docs, model, digests=True).orderBy("doc_id").select("tokens.*").collect()

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(row) for row in rows] == [(len(i), sha256(" ".join(map(str, i))), sha256(d)) for i, d in zip(ids, decoded)]
    assert encode_and_decode(docs.limit(0), model).count() == 0
