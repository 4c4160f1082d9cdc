"""A model of words: logistic mixing of hashed-context bit predictors.

A word is coded bit by bit and ends with a space; the end of a text is an empty
word.  Each predictor knows how many zeros and ones followed its context in the
training tokens.  Three of them look at the last one, two or three bytes of the
word, through hashed tables.  The fourth looks at all of the word so far, so it
knows every training word by its count; its counts are exact and come from the
words themselves, however many there are.  The predictions are combined in the
logistic domain by weights that depend on how often the word so far was seen,
and the weights adapt with every portion of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ORDERS = (1, 2, 3)
CONTEXTS = len(ORDERS) + 1
# Slots per hashed predictor, as a power of two.  Three letters make about as many contexts in any amount of text.
SLOT_BITS = 20
GATES = 24
# Bytes at a word's start whose counts are shared by all tasks.
HEAD = 3
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (len(ORDERS), 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass
class Heads:
    """How many training tokens start with each three bytes, as sums up to each of them."""

    values: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, heads: list[bytes], times: list[int]) -> Heads:
        values = np.array([int.from_bytes((head + b" ")[:HEAD].ljust(HEAD, b"\0")) for head in heads], np.int64)
        order = np.argsort(values)
        return cls(values[order], np.concatenate([[0], np.cumsum(np.array(times, np.int64)[order])]))

    def below(self, value: np.ndarray) -> np.ndarray:
        return self.sums[np.searchsorted(self.values, value)]


class Portion:
    """Distinct words, in order and each ended by a space, that hold all training words with their first three bytes."""

    def __init__(self, words: list[bytes], times: np.ndarray):
        self.words, self.exact = words, times
        self.times = times.astype(np.float32)
        self.data = np.frombuffer(b"".join(words), np.uint8)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owner = np.repeat(np.arange(len(words)), self.sizes)

    def bit(self, level: int) -> np.ndarray:
        return (self.data >> (7 - level)) & 1

    def slots(self, keep: np.ndarray | slice = slice(None)) -> Iterator[np.ndarray]:
        """For each of the 8 bits of all bytes, or of some: the hashed predictors' slots."""
        place = np.arange(len(self.data)) - self.starts[self.owner]
        wide, recent, keys = self.data.astype(np.uint64) + np.uint64(1), np.zeros(len(self.data), np.uint64), []
        for back in ORDERS:
            recent[back:] += np.where(place[back:] >= back, wide[:-back], 0).astype(np.uint64) << np.uint64(9 * (back - 1))
            keys.append(recent[keep] * _FACTORS[len(keys), 0])
        data = self.data[keep]
        for level in range(8):
            node = (data >> (8 - level) if level else np.zeros_like(data)).astype(np.uint64) + np.uint64(1 << level)
            yield np.stack([((key + node * one) * other) >> np.uint64(64 - SLOT_BITS) for key, (one, other) in zip(keys, _FACTORS)]).view(np.int64)

    def seen(self, heads: Heads) -> np.ndarray:
        """Training tokens that go on with a zero and with a one after the same bits: (8, 2, bytes)."""
        own = self.times[self.owner]
        seen = np.stack([np.stack([own * (1 - self.bit(level)), own * self.bit(level)]) for level in range(8)])
        if not len(self.sizes):
            return seen
        value = np.zeros(len(self.sizes), np.int64)
        for at in range(HEAD):
            inside = self.sizes > at
            value[inside] |= self.data[self.starts[inside] + at].astype(np.int64) << (8 * (HEAD - 1 - at))
        first = np.flatnonzero(np.diff(value, prepend=-1))
        word_head = np.cumsum(np.diff(value, prepend=-1) != 0) - 1
        for at in range(HEAD):
            inside = np.flatnonzero(self.sizes > at)
            for level in range(8):
                width = 1 << (8 * HEAD - 8 * at - level)
                low = value[first] // width * width
                below, middle, above = heads.below(low), heads.below(low + width // 2), heads.below(low + width)
                seen[level, :, self.starts[inside] + at] = np.stack([middle - below, above - middle], axis=1)[word_head[inside]]
        # Words that share more than their head stand next to each other.
        group, alive, at = word_head, np.arange(len(self.sizes)), HEAD
        while True:
            longer = self.sizes[alive] > at
            alive, group = alive[longer], group[longer]
            if len(alive):
                change = np.diff(group, prepend=-1) != 0
                begin = np.flatnonzero(change)
                shared = np.repeat(np.diff(np.append(begin, len(alive))) > 1, np.diff(np.append(begin, len(alive))))
                alive, group = alive[shared], group[shared]
            if not len(alive):
                return seen
            place, change = self.starts[alive] + at, np.diff(group, prepend=-1) != 0
            byte, times = self.data[place], self.times[alive].astype(np.float64)
            for level in range(8):
                node = np.flatnonzero(change)
                ones = (byte >> (7 - level)) & 1
                sums = np.stack([np.add.reduceat(times * (1 - ones), node), np.add.reduceat(times * ones, node)], axis=1)
                seen[level, :, place] = np.repeat(sums, np.diff(np.append(node, len(alive))), axis=0)
                change = change | (np.diff(ones, prepend=ones[:1]) != 0)
            group, at = np.cumsum(change), at + 1


def empty_counts() -> np.ndarray:
    """Zeros and ones seen in each slot of each hashed predictor."""
    return np.zeros((len(ORDERS), 1 << SLOT_BITS, 2), np.float32)


def count(table: np.ndarray, portion: Portion) -> None:
    """Add the words of a portion, as often as they occur."""
    times = portion.times[portion.owner].astype(np.float64)
    for level, slots in enumerate(portion.slots()):
        for context, slot in enumerate(slots):
            table[context] += np.bincount(2 * slot + portion.bit(level), times, 2 << SLOT_BITS).reshape(-1, 2)


def leaning(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """How strongly counts speak for a one: the logarithm of its odds."""
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05)))


class Mixer:
    """Combines what the predictors' contexts say into the probability of each bit.

    ``hashed`` has the leaning of each hashed predictor's slots.
    """

    def __init__(self, hashed: np.ndarray, heads: Heads, weights: np.ndarray | None = None):
        self.hashed, self.heads = hashed, heads
        if weights is None:
            weights = np.full((GATES, CONTEXTS), 0.1)
            weights[:, -1] = 0.8
        self.weights = weights

    def levels(self, portion: Portion, left_out: np.ndarray | None = None,
               keep: np.ndarray | slice = slice(None)) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each of the 8 bits of all bytes, or of some: the bit, the predictors' inputs, the gate, and the mixed leaning."""
        exact, weights = portion.seen(self.heads), self.weights.T.astype(np.float32)
        for level, slots in enumerate(portion.slots(keep)):
            bit, (zeros, ones) = portion.bit(level)[keep], exact[level][:, keep]
            if left_out is not None:  # a token must not be predicted from itself
                zeros, ones = np.maximum(zeros - left_out * (1 - bit), 0), np.maximum(ones - left_out * bit, 0)
            gate = np.minimum(np.frexp(zeros + ones + 1)[1] - 1, GATES - 1)
            inputs = [*(values[slot] for values, slot in zip(self.hashed, slots)), leaning(zeros, ones)]
            yield bit, inputs, gate, np.clip(sum(weight[gate] * value for weight, value in zip(weights, inputs)), -16, 16)

    def adapt(self, portion: Portion, rate: float = 0.3) -> None:
        """Move the weights towards those that code this portion's tokens best, each left out of the counts once."""
        times = portion.times[portion.owner]
        slope, bend = np.zeros((GATES, CONTEXTS)), np.full((GATES, CONTEXTS), 1e-3)
        for bit, inputs, gate, mixed in self.levels(portion, np.minimum(times, 1)):
            chance = 1 / (1 + np.exp(-mixed))
            wrong, doubt = times * (bit - chance), times * chance * (1 - chance)
            for context, value in enumerate(inputs):
                slope[:, context] += np.bincount(gate, wrong * value, GATES)
                bend[:, context] += np.bincount(gate, doubt * value * value, GATES)
        self.weights = self.weights + rate * np.clip(slope / bend, -0.3, 0.3)

    def score(self, portion: Portion, known: int = 0) -> np.ndarray:
        """log10 of each word's probability, given its first ``known`` bytes."""
        if not len(portion.sizes):
            return np.zeros(0)
        surprise = np.zeros(len(portion.data))
        keep = np.flatnonzero(np.arange(len(surprise)) >= (portion.starts + known)[portion.owner])
        for bit, _, _, mixed in self.levels(portion, keep=keep):
            surprise[keep] += np.log(1 + np.exp(np.where(bit == 1, -mixed, mixed)))
        return np.add.reduceat(surprise, portion.starts) / -np.log(10)
