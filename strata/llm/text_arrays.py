"""Texts of an Arrow batch as flat numpy arrays.

A column of strings is cut into blocks of half a megabyte (a longer text is a
block of its own), so that memory stays bounded whatever the row sizes. Words,
lines and shingles are ranges of one flat array; ``RangeHash`` hashes any range
from prefix sums, without a loop over ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 512 << 10

# Odd multiplier of the range hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, so that every input bit moves every output bit."""
    x = values.astype(np.uint64) + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of ``(first row, UTF-8 bytes, offsets)``; row i of a block is
    ``bytes[offsets[i]:offsets[i + 1]]``. A null text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    rows = len(column)
    if not rows:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, rows + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of UTF-8 bytes, with the offsets counted in code points."""
    starts = (data & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(starts)))
    return np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), before[offsets]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs where ``mask`` holds, cut at row borders."""
    if not len(mask):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    border = np.zeros(len(mask) + 1, bool)
    border[offsets] = True
    starts = mask.copy()
    starts[1:] &= ~mask[:-1] | border[1:-1]
    ends = mask.copy()
    ends[:-1] &= ~mask[1:] | border[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


@cache
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RangeHash:
    """64-bit hashes of ranges of a symbol array; equal ranges hash alike wherever they lie."""

    def __init__(self, symbols: np.ndarray):
        room = max(BLOCK_BYTES, 1 << len(symbols).bit_length()) + 1
        self._inverse = _powers(_INVERSE, room)
        terms = (symbols.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[: len(symbols)]
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its class (1 letter, 2 number, 3 white space, 0 other) and its lower-case form.

    Code points whose lower case is more than one character stay as they are."""
    import unicodedata

    classes = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        kind = unicodedata.category(letter)[0]
        if kind == "L":
            classes[point] = 1
            if len(low := letter.lower()) == 1:
                lower[point] = ord(low)
        elif kind == "N":
            classes[point] = 2
        elif letter.isspace() and not 0x1C <= point <= 0x1F:
            classes[point] = 3
    return classes, lower
