"""Counts that describe the form of a text, for quality rules and quality models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crease.llm.words import WHITE_SPACE, span_hashes, text_bytes, window_hashes, word_spans

WINDOW_WORDS = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations",
            "n_capitals", "n_digits"]


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOL, EXCLAMATION = _flags(b"#*$%&|<>"), _flags(b"!")
CAPITAL, DIGIT = _flags(bytes(range(65, 91))), _flags(b"0123456789")


def repeated_words(words: np.ndarray, size: int) -> int:
    """Words inside windows of ``size`` words that occur twice or more, the first time included."""
    windows = window_hashes(words, size)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + size] -= 1
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def measure(data: np.ndarray) -> tuple[int, ...]:
    """The values of ``MEASURES`` for the UTF-8 bytes of one text."""
    starts, ends = word_spans(data)
    lines = [line for line in data.tobytes().split(b"\n") if line.strip()]
    counts = np.bincount(data, minlength=256)
    # Bytes 0x80 to 0xBF continue a character.
    characters = int(counts.sum() - counts[WHITE_SPACE].sum() - counts[0x80:0xC0].sum())
    return (len(starts), characters, int(counts[SYMBOL].sum()), len(lines), len(lines) - len(set(lines)),
            repeated_words(span_hashes(data, starts, ends), WINDOW_WORDS),
            int(counts[EXCLAMATION].sum()), int(counts[CAPITAL].sum()), int(counts[DIGIT].sum()))


def text_measures():
    """Arrow function: text to a struct of ``MEASURES``; a null text counts as empty."""
    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in MEASURES)}>")
    def measures(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(data) for data in text_bytes(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], MEASURES)
    return measures
