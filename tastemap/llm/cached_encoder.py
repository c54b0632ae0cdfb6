"""Turning whole texts into token ids by encoding each distinct piece once.

Where a tokenizer treats the pieces of a text independently of each other, a
piece that occurs a thousand times needs one encoding and a thousand array
copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tastemap.llm.bytehash import ByteHasher


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``values[start:start + length]`` over all rows."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


def space_pieces(hasher: ByteHasher, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces that begin at a single space between visible characters, or where a text begins.

    Byte-level tokenizers that bind one space to the word after it always start
    a token there. Next to a character that may be a non-ASCII blank no piece begins.
    """
    b = hasher.data
    here = np.flatnonzero(b == 32)
    here = here[(here > 2) & (here < len(b) - 1)]
    after = np.isin(b[here + 1], (0xC2, 0xE1, 0xE2, 0xE3)) | hasher.space[b[here + 1]]
    before = hasher.space[b[here - 1]] | (b[here - 2] == 0xC2) | np.isin(b[here - 3], (0xE1, 0xE2, 0xE3))
    odd = np.isin(b[here + 1], (28, 29, 30, 31)) | np.isin(b[here - 1], (28, 29, 30, 31))
    start = np.unique(np.concatenate([here[~(after | before | odd)], bounds[:-1]]))
    start = start[start < len(b)]
    return start, np.append(start[1:], len(b))


class CachedEncoder:
    """Ids of many texts at once. The memory of pieces is emptied when it holds ``most`` of them."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], pieces=space_pieces, most: int = 1 << 20):
        self.encode, self.pieces, self.most = encode, pieces, most
        self.hasher = ByteHasher(fold_case=False)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        lists = self.encode(texts)
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.fromiter((i for x in lists for i in x), np.uint32, int(lengths.sum()))
        self.rows = np.concatenate([self.rows, np.arange(len(lists)) + len(self.lengths)])
        self.starts = np.concatenate([self.starts, np.cumsum(lengths) - lengths + len(self.ids)])
        self.lengths, self.ids = np.concatenate([self.lengths, lengths]), np.concatenate([self.ids, flat])
        self.keys = np.concatenate([self.keys, keys])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.rows = self.keys[order], self.rows[order]

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in ``data`` and the offsets of each text among them."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        self.hasher.load(data)
        start, end = self.pieces(self.hasher, bounds)
        if len(self.keys) > self.most:
            self._forget()
        keys, first, inverse = np.unique(self.hasher.ranges(start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        if new.any():
            raw = data.tobytes()
            self._learn(keys[new], [raw[start[i]:end[i]].decode("utf-8", "replace") for i in first[new]])
        row = self.rows[np.searchsorted(self.keys, keys)][inverse]
        lengths = self.lengths[row]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return gather(self.ids, self.starts[row], lengths), total[np.searchsorted(start, bounds)]
