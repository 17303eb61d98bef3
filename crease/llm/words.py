"""Words and word windows of texts as numpy arrays.

A word is a run of bytes outside ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Texts are handled as UTF-8 bytes, so
a text is scanned by whole-array operations and never split into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32

# Odd, so it has an inverse modulo 2^64 and powers can be divided out again.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every text of an Arrow column, without copying; null gives no bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        yield from (np.empty(0, np.uint8) for _ in range(len(texts)))
        return
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)
    present = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield data[starts[i]:starts[i + 1]] if present[i] else data[:0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    """Powers 0, 1, 2, ... of ``base`` modulo 2^64, kept for later texts."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        size = max(1 << 16, 1 << (length - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(HASH_BASE, len(data))[:len(data)],
              out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(HASH_BASE_INVERSE, len(data) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(HASH_BASE) + words[i:i + n]
    return mix(out)


def shingles(data: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct window hashes of a text, A-Z taken as a-z.

    A text with fewer than ``size`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    data = LOWER_CASE[data]
    words = span_hashes(data, *word_spans(data))
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def shingle_sets(texts: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``shingles`` of several texts at once: all sets one after another, and where each ends."""
    data = np.full(sum(map(len, texts)) + len(texts), 0x20, np.uint8)
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    for text, end in zip(texts, text_ends.tolist()):
        data[end - 1 - len(text):end - 1] = text
    data = LOWER_CASE[data]
    starts, ends = word_spans(data)
    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, size)
    sets, first = [], 0
    for last in np.searchsorted(starts, text_ends).tolist():
        if last - first >= size:
            found = windows[first:last - size + 1]
            found.sort()
            repeats = found[1:] == found[:-1]
            sets.append(found[np.concatenate([[True], ~repeats])] if repeats.any() else found)
        else:
            sets.append(window_hashes(words[first:last], last - first) if last > first else words[:0])
        first = last
    return np.concatenate(sets), np.cumsum([len(found) for found in sets])
