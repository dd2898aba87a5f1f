"""An FM-index over the words of one shard of texts.

The index answers "where do these words stand in a row?" by backward search:
a phrase is read from its last word to its first, and each word narrows a
range of the sorted suffixes by two rank queries on a wavelet matrix of the
preceding words.  Ranges become places by walking back to the next suffix
whose position was kept.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8  # every eighth position is kept


class WaveletMatrix:
    """Rank and access over whole numbers, one bit level at a time."""

    def __init__(self, values: np.ndarray, bits: int):
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        self.shifts = range(bits - 1, -1, -1)
        for shift in self.shifts:
            bit = (values >> shift & 1).astype(bool)
            self.ones.append(np.r_[0, np.cumsum(bit, dtype=np.int32)].astype(np.int32))
            self.zeros.append(len(values) - int(self.ones[-1][-1]))
            values = np.r_[values[~bit], values[bit]]

    def descend(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the prefix up to ``place`` ends within the run of ``value``;
        less the same for place 0, that is the value's rank."""
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            before = ones[place]
            place = np.where(value >> shift & 1, zeros + before, place - before)
        return place


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in sorted order, by doubling.  Every 0 ends a run of words; as
    the zeros rank by position, no comparison goes beyond one."""
    ends = text == 0
    rank = text.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(int(ends.sum()))
    step, n = 1, len(text)
    while True:
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:] + 1
        key = rank * (n + int(text.max()) + 2) + follow
        order = np.argsort(key)
        ordered = key[order]
        new = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        step *= 2


class TextIndex:
    """The FM-index of ``text``: words as numbers from 1 to ``words``, runs
    ended by 0."""

    def __init__(self, text: np.ndarray, words: int):
        order = suffix_order(text)
        self.before = text[order - 1]
        bits = max(1, words.bit_length())
        self.matrix = WaveletMatrix(self.before, bits)
        counts = np.bincount(text, minlength=(1 << bits) + 1)
        # In sorted order the suffixes of a word start here; in the matrix its run starts elsewhere.
        codes = np.arange(1 << bits)
        self.shift = np.r_[0, np.cumsum(counts)][:1 << bits] - self.matrix.descend(codes, np.zeros(1 << bits, np.int64))
        # The first word of a run is always kept, so no walk leaves its run.
        kept = (order % SAMPLED == 0) | (self.before == 0)
        self.position = np.where(kept, order, -1)

    def step(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.matrix.descend(word, place) + self.shift[word]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase (rows, padded with 0 in front)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        alive = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            alive = alive[(low[alive] < high[alive]) & (column[alive] > 0)]
            if not len(alive):
                break
            low[alive] = self.step(column[alive], low[alive])
            high[alive] = self.step(column[alive], high[alive])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in sorted order."""
        found, walked = np.empty(len(places), np.int64), 0
        waiting = np.arange(len(places))
        while len(waiting):
            at = self.position[places]
            done = at >= 0
            found[waiting[done]] = at[done] + walked
            waiting, places = waiting[~done], places[~done]
            places = self.step(self.before[places], places)
            walked += 1
        return found
