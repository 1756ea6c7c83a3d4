"""Word and window hashes of whole Arrow text columns, without a Python object per word.

Every function works on the bytes of many texts at once. Separators are ASCII, so cutting UTF-8
bytes at them cuts the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NON_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

SLICE_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


class Words(NamedTuple):
    """The words of a run of texts. Text i has the words first[i] to first[i + 1].

    starts and ends are each word's bytes in data.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def text_of(self, word: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word, side="right") - 1


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a text column into row ranges of about `most` bytes; a longer text stands alone."""
    if not len(column):
        return
    _, offsets = _buffers(column)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield start, stop
        start = stop


def words(column: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Hash every word of every text; null texts have none. fold_case lowers A-Z only."""
    data, offsets = text_buffers(column)
    size = len(data)
    if not size:
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    values = _byte_values(separators, fold_case)[data]
    inside = values != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(_span_hashes(values, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes."""
    return _span_hashes(_byte_values(b"", False)[data], starts, ends)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, inverse = _powers(_BYTE_BASE, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every `width` consecutive words of one text, and each window's first word."""
    count = len(found.hashes)
    if count < width:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    power, inverse = _powers(_WORD_BASE, count)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(found.hashes * power[:count], out=sums[1:])
    fits = np.zeros(count + 1, np.int32)
    lengths = np.diff(found.first)
    long = lengths >= width
    np.add.at(fits, found.first[:-1][long], 1)
    np.add.at(fits, found.first[1:][long] - width + 1, -1)
    at = np.flatnonzero(np.cumsum(fits[:-1]))
    return mix((sums[at + width] - sums[at]) * inverse[at]), at


def covered(at: np.ndarray, width: int | np.ndarray, count: int) -> np.ndarray:
    """Which of `count` words lie in a window that starts at one of `at`."""
    steps = np.zeros(count + 1, np.int32)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + width, -1)
    return np.cumsum(steps[:-1]) > 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits may choose a bucket."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offset in them; null texts are empty."""
    data, offsets = _buffers(column)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


@lru_cache
def _byte_values(separators: bytes, fold_case: bool) -> np.ndarray:
    """Each byte's term in a word's hash, 0 for separators."""
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """base ** i and its inverse modulo 2 ** 64, for every i below at least `count`."""
    if base not in _tables or len(_tables[base][0]) < count:
        size = max(count, SLICE_BYTES + 1)
        tables = []
        for step in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if count > 16 * SLICE_BYTES:
            return tables[0], tables[1]
        _tables[base] = tables[0], tables[1]
    return _tables[base]
