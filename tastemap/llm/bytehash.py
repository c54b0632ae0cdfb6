"""Hashing the words and n-grams of many texts with a few array passes.

A batch of texts is one byte array plus offsets. A prefix sum of
``table[byte] * base**position`` (mod 2**64) gives the hash of any byte range
by one subtraction and one multiplication, so the cost per byte does not
depend on how many words or n-grams are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C1B  # 3 mod 8: keeps the hashes of reordered bytes apart


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    column = column.cast(pa.large_string() if pa.types.is_string(column.type) else pa.large_binary(), safe=False) \
        if not (pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer text is a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class ByteHasher:
    """Range hashes of byte arrays; keeps the powers of the base between calls."""

    def __init__(self, fold_case: bool = True):
        byte = np.arange(256, dtype=np.uint64)
        if fold_case:
            byte[65:91] += np.uint64(32)
        self.table = mix((byte + np.uint64(1)) * np.uint64(0x632BE59BD9B4E019))
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        self.power = self.inverse = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        """Take the bytes that later calls refer to."""
        if len(self.power) < len(data) + 1:
            steps = np.full(len(data) + 1, BASE, np.uint64)
            steps[0] = 1
            self.power = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self.inverse = np.cumprod(steps, dtype=np.uint64)
        self.data = data
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.power[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per byte range ``[start, end)``; equal bytes give equal hashes."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def grams(self, n: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of every ``n`` neighbouring characters, and where each part of the data starts among them.

        ``bounds`` cut the data into parts, from 0 to its end; no n-gram runs over a bound.
        """
        begin = np.flatnonzero((self.data & 0xC0) != 0x80)  # continuation bytes begin no character
        at = np.searchsorted(begin, bounds)
        begin = np.append(begin, len(self.data))
        whole = np.ones(max(0, len(begin) - n), bool)
        for k in range(1, n):
            late = at[1:] - k
            whole[late[(late >= 0) & (late < len(whole))]] = False
        first = np.concatenate([[0], np.cumsum(whole)])[np.minimum(at, len(whole))]
        pick = np.flatnonzero(whole)
        return self.ranges(begin[pick], begin[pick + n]), first

    def words(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every run of non-blank bytes; ``bounds`` also end a word."""
        blank = np.ones(len(self.data) + 1, bool)
        blank[:-1] = self.space[self.data]
        fresh = np.zeros(len(self.data) + 1, bool)
        fresh[bounds] = True
        before = np.ones(len(blank), bool)
        before[1:] = blank[:-1]
        start = np.flatnonzero(~blank & (before | fresh))
        end = np.flatnonzero(~before & (blank | fresh))
        return start, end


def part_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each part of ``values``; ``first`` has where the parts start, and the end of the last.

    Each part is summed by itself, so its sum does not depend on its neighbours.
    """
    out, full = np.zeros(len(first) - 1), first[1:] > first[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, first[:-1][full], dtype=np.float64)
    return out
