"""Vectorised scans over the bytes of many texts at once.

The texts of an Arrow column lie in one byte buffer.  These helpers find and
hash words in that buffer with numpy, a bounded slice of texts at a time, so
a task's memory does not follow the size of its partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BLOCK = 1 << 17

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.ones(_BLOCK + 1, np.uint64)
            table[1:] = np.uint64(base)
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (one-to-one)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def release_memory() -> None:
    """Give back what this process has freed.  Spark keeps its Python workers for later jobs, and they keep such memory."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and ends; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most `limit` bytes together; a longer text is a range of its own."""
    first, count = 0, len(bounds) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last
        first = last


def word_table(separators: bytes) -> np.ndarray:
    """For each byte value, whether it belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; no word reaches over the end of its text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = in_word[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edge = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[edge] = word[edge]
    edge = bounds[1:][bounds[:-1] < bounds[1:]] - 1
    ends[edge] = word[edge]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are sorted and don't overlap."""
    power, inverse = _power_tables()
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = int(np.searchsorted(ends, base + _BLOCK, "right"))
        if last <= first:
            out[first] = _hash_long(data[base : ends[first]])
            first += 1
            continue
        block = data[base : ends[last - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[block] * power[: len(block)], out=sums[1:])
        at, to = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[to] - sums[at]) * inverse[at]
        first = last
    return mix(out + (ends - starts).astype(np.uint64))


def _hash_long(span: np.ndarray) -> np.uint64:
    """The same for one span longer than a block, from the hashes of its blocks."""
    cuts = np.append(np.arange(0, len(span), _BLOCK), len(span))
    value = 0
    for part in hash_spans(span, cuts[:-1], cuts[1:]):
        value = (value * _BASE + int(part)) % (1 << 64)
    return np.uint64(value)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of `size` consecutive words; fewer words make one run."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    value = np.zeros(count, np.uint64)
    for step in range(min(size, len(words))):
        value = value * np.uint64(_BASE) + words[step : step + count]
    return mix(value + np.uint64(min(size, len(words))))
