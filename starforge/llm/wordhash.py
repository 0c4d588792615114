"""Vectorised word splitting and hashing over the raw UTF-8 bytes of an Arrow text column.

Texts are handled in blocks of whole documents of about ``BLOCK_BYTES``, so the
memory of a task follows the block (or its one longest text), not the batch.
No Python string is made for any word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

ASCII_SPACE = np.zeros(256, dtype=bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True
#: lower-cases A-Z and keeps every other byte
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if not _powers or len(_powers["up"]) < size:
        length = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct stay distinct)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(kind)
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"", kind) if kind == pa.large_binary() else "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Block:
    """Consecutive whole texts: rows ``first`` .. of the batch, their bytes and offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs without separator bytes; no run crosses a text's end."""
        inside = ~separators[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        heads, tails = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        begins[heads], ends[tails] = inside[heads], inside[tails]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The text, counted from 0 in the block, that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def prefix_hash(self) -> np.ndarray:
        """Running polynomial hash, from which ``span_hash`` cuts any substring's hash."""
        up, _ = _power_tables(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values()[self.data] * up[:len(self.data)], out=sums[1:])
        return sums


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings [start, end), equal for equal bytes wherever they stand."""
    _, down = _power_tables(len(prefix))
    return (prefix[ends] - prefix[starts]) * down[starts]


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES,
           lower: bool = False) -> Iterator[Block]:
    """Cut a text column into blocks of at most ``limit`` bytes, or of one longer text."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        stop = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        stop = min(max(stop, first + 1), rows)
        piece = data[offsets[first]:offsets[stop]]
        yield Block(first, LOWER[piece] if lower else piece, offsets[first:stop + 1] - offsets[first])
        first = stop


def windows(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first-word indexes of all windows of ``length`` words inside one text."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + mix(hashes[i:i + count] + np.uint64(i + 1))
    first = np.flatnonzero(rows[:count] == rows[length - 1:])
    return mix(total[first]), first
