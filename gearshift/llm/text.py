"""Array helpers for text columns inside Python tasks.

A whole Arrow batch of texts is treated as one byte array with document
offsets, so words, word hashes and shingles of thousands of documents come
from a few NumPy passes instead of a loop over characters.  UTF-8 keeps every
byte of a non-ASCII character at 128 or above, so word classes that only name
ASCII characters can be decided byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Everything but the space and the control characters 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Digits, letters and every byte of a non-ASCII character.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def bounded_slices(column: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``max_bytes``; a longer text stays whole."""
    if len(column) == 0:
        return
    _, offsets = text_bytes(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield column.slice(start, end - start)
        start = end


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each document's first word.

    A word is a longest run of bytes for which ``inside`` holds; it never
    crosses from one document into the next.
    """
    member = inside[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = member[:-1], member[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, longest: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word, A-Z taken as a-z; ``longest`` hashes only that many leading bytes."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts if longest is None else np.minimum(ends - starts, longest)
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _STEP, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    codes = _BYTE_CODES[LOWER[data[np.repeat(starts, lengths) + within]]]
    return mix(np.add.reduceat(codes * powers[within], first) + lengths.astype(np.uint64))


def hash_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the index of each document's first run.

    A document of fewer words has one run, its whole word sequence; a document
    without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.cumsum(runs) - runs
    at = np.repeat(first[:-1] - begin, runs) + np.arange(int(runs.sum()))
    last = np.repeat(first[1:], runs)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = at + k
        known = here < last
        value = value * _STEP + np.where(known, words[np.minimum(here, max(len(words) - 1, 0))], np.uint64(k + 1)) \
            if len(words) else value
    return mix(value), np.append(begin, runs.sum())


def hash_prefixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple[int, ...]
                  ) -> list[np.ndarray]:
    """Hashes of every word's first ``sizes`` bytes (ascending), A-Z taken as a-z; a shorter word counts whole."""
    value, power, out = np.zeros(len(starts), np.uint64), np.uint64(1), []
    for k in range(max(sizes)):
        at = starts + k
        value = value + np.where(at < ends, _BYTE_CODES[LOWER[data[np.minimum(at, len(data) - 1)]]] * power,
                                 np.uint64(0)) if len(starts) else value
        with np.errstate(over="ignore"):
            power = power * _STEP
        if k + 1 in sizes:
            out.append(mix(value + np.uint64(1_000_003 * (k + 1))))
    return out
