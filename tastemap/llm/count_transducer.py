"""Weighted acyclic automata that map phrases of up to three words to counts.

States are phrase prefixes and arcs are words. An automaton is built in one
pass over sorted n-grams: a new state begins wherever an n-gram leaves the path
of the one before it. ``END`` closes n-grams that are shorter than three words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

END = 0  # the arc that ends a phrase; words are numbered from 1


@dataclass
class CountTransducer:
    """``words[i - 1]`` is the word of number i. Per level: the words on the arcs, and how many arcs
    leave the state behind each; the arcs of the last level carry the counts."""

    words: list[bytes]
    first: np.ndarray
    first_size: np.ndarray
    second: np.ndarray
    second_size: np.ndarray
    third: np.ndarray
    weight: np.ndarray

    @classmethod
    def from_sorted(cls, words: list[bytes], a: np.ndarray, b: np.ndarray, c: np.ndarray, weight: np.ndarray) -> CountTransducer:
        """From distinct n-grams, sorted by their first, second and third word number."""
        new_b = np.ones(len(a), bool)
        new_b[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at_b = np.flatnonzero(new_b)
        starts = a[at_b]
        new_a = np.ones(len(at_b), bool)
        new_a[1:] = starts[1:] != starts[:-1]
        at_a = np.flatnonzero(new_a)
        sizes = lambda at, total: np.diff(np.append(at, total))
        return cls(words, starts[at_a], sizes(at_a, len(at_b)), b[at_b], sizes(at_b, len(a)), c, weight)

    def ngrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The three word numbers of every n-gram."""
        a = np.repeat(self.first, self.first_size)
        return np.repeat(a, self.second_size), np.repeat(self.second, self.second_size), self.third

    def prefix_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """The summed weight behind every arc of the first and of the second level."""
        total = np.concatenate([[0], np.cumsum(self.weight)])
        at_b = np.concatenate([[0], np.cumsum(self.second_size)])
        at_a = at_b[np.concatenate([[0], np.cumsum(self.first_size)])]
        return np.diff(total[at_a]), np.diff(total[at_b])

    def compose(self, phrases: list[bytes]) -> np.ndarray:
        """The count of each space-joined phrase, found by walking its words from the start state; 0 if there is no such path."""
        number = {w: i for i, w in enumerate(self.words, 1)}
        asked = np.full((len(phrases), 3), END, np.int64)
        for row, phrase in enumerate(phrases):
            for place, word in enumerate(phrase.split(b" ")):
                asked[row, place] = number.get(word, -1)
        width = len(self.words) + 1
        state, known = np.zeros(len(phrases), np.int64), (asked >= 0).all(axis=1)
        levels = ((self.first, np.array([len(self.first)])), (self.second, self.first_size), (self.third, self.second_size))
        for place, (arcs, size) in enumerate(levels):
            keys = np.repeat(np.arange(len(size)), size) * width + arcs
            wanted = state * width + asked[:, place]
            state = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            known &= keys[state] == wanted if len(keys) else False
        return np.where(known, self.weight[state], 0) if len(self.weight) else np.zeros(len(phrases), np.int64)


def union(parts: list[CountTransducer]) -> CountTransducer:
    """One automaton with the summed counts of all ``parts``."""
    number: dict[bytes, int] = {}
    columns: list[list[np.ndarray]] = [[], [], []]
    for part in parts:
        new = np.array([END, *(number.setdefault(w, len(number) + 1) for w in part.words)], np.int64)
        for column, old in zip(columns, part.ngrams(), strict=True):
            column.append(new[old])
    a, b, c = map(np.concatenate, columns)
    pairs, pair = np.unique(a * (len(number) + 1) + b, return_inverse=True)
    keys, at = np.unique(pair * (len(number) + 1) + c, return_inverse=True)
    weight = np.bincount(at, np.concatenate([p.weight for p in parts]), len(keys)).astype(np.int64)
    pair, c = np.divmod(keys, len(number) + 1)
    a, b = np.divmod(pairs[pair], len(number) + 1)
    return CountTransducer.from_sorted(list(number), a, b, c, weight)
