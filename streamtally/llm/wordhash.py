"""Words, n-grams and their 64-bit hashes for whole Arrow columns of text at once.

A word is a run of bytes other than space and the control characters 9-13.  All helpers
work on the UTF-8 bytes of a column with numpy, so a task spends nanoseconds per byte and
no Python object is made per word.  Two different words get the same hash with a chance
of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RNG = np.random.Generator(np.random.PCG64(20260302))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_SEGMENT = 1 << 20  # bytes hashed at once; bounds the memory for very long texts
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown on demand and kept for the process."""
    if len(_powers[0]) < size:
        size = max(size, _SEGMENT + 4096)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its row offsets; null counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a column: byte positions, and ``rows[i]:rows[i + 1]`` are those of row i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def find_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    data, offsets = utf8(texts)
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never spans two rows
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), offsets)


def hash_words(words: Words, fold: bool = True) -> np.ndarray:
    """One hash per word; ``fold`` reads A-Z as a-z."""
    values, out = _FOLDED_VALUES if fold else _BYTE_VALUES, np.empty(len(words.start), np.uint64)
    i = 0
    while i < len(out):
        base = words.start[i]
        j = max(i + 1, int(np.searchsorted(words.end, base + _SEGMENT, "right")))
        size = int(words.end[j - 1] - base)
        powers, inverse = _power_tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[words.data[base: base + size]] * powers[:size], out=sums[1:])
        a, b = words.start[i:j] - base, words.end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows, and their row offsets like ``Words.rows``."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    size = len(hashes) - n + 1
    grams = np.zeros(size, np.uint64)
    for k in range(n):
        grams = grams * np.uint64(_BASE) + hashes[k: k + size]
    valid = np.ones(size, bool)
    for k in range(1, n):  # windows that would run into the next row
        cut = rows[1:-1] - k
        valid[cut[(cut >= 0) & (cut < size)]] = False
    kept = np.zeros(size + 1, np.int64)
    np.cumsum(valid, out=kept[1:])
    return mix(grams[valid]), kept[np.minimum(rows, size)]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """Per row the sorted distinct n-word shingles; a shorter text is one shingle."""
    words = find_words(texts)
    hashes = hash_words(words)
    grams, bounds = ngrams(hashes, words.rows, n)
    out = []
    for i in range(len(words.rows) - 1):
        own = grams[bounds[i]: bounds[i + 1]]
        if len(own):
            own = np.sort(own)
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            own = own[keep]
        elif words.rows[i + 1] > words.rows[i]:
            whole = np.uint64(1)
            for h in hashes[words.rows[i]: words.rows[i + 1]]:
                whole = np.uint64((int(whole) * _BASE + int(h)) % 2**64)
            own = mix(np.array([whole], np.uint64))
        out.append(own)
    return out
