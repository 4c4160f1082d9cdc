"""How a word starts, given the word before it.

The bit predictors of ``mixing`` look at one word.  Here their prediction for
each bit of a word's first bytes is mixed with that of one more predictor, which
knows how often zeros and ones came there after the same word before.  A common
word is a context of its own; the others share one with all words that end
alike, so any amount of text makes about as many contexts.  The end of a text
counts as a word, and the next text's first word follows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanewise.llm.mixing import GATES, HEAD, Mixer, Portion, leaning
from lanewise.llm.words import numbered

# Slots of the predictor's table, as a power of two.
SLOT_BITS = 21
# A common word makes up at least this part of all tokens, so there are no more common words than this.
COMMON = 4096
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


class Bit(NamedTuple):
    """One bit of the starts that are long enough, which form groups with equal bytes up to this one."""

    place: int  # of its byte
    level: int  # in its byte
    inside: np.ndarray  # the starts
    group: np.ndarray  # of each start
    first: np.ndarray  # start of each group, and so on:
    times: np.ndarray
    learned: np.ndarray
    value: np.ndarray
    slots: np.ndarray


def bytes_as_numbers(values: pa.Array, size: int) -> np.ndarray:
    """Each value's bytes, ``size`` at most, as one number; shorter values count as if zeros followed."""
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    data, found = np.append(data, np.zeros(size, np.uint8)), np.zeros(len(values), np.int64)
    for at in range(size):
        found = found << 8 | np.where(offsets[:-1] + at < offsets[1:], data[offsets[:-1] + at], 0)
    return found


class Starts:
    """The distinct starts of words in some texts, told apart by the word before and by whether the text is learned from.

    ``numbers`` has each token's number in ``words``; ``sizes`` and ``learned``
    have each text's number of words and whether it is learned from.
    """

    def __init__(self, words: pa.Array, numbers: np.ndarray, sizes: np.ndarray, learned: np.ndarray, common: pa.Array):
        self.is_end = np.zeros(len(numbers) + len(sizes), bool)
        self.is_end[np.cumsum(sizes + 1) - 1] = True
        token = np.full(len(self.is_end), len(words))
        token[~self.is_end] = numbers
        words = pa.concat_arrays([words, pa.array([b""], words.type)])
        ending = COMMON + bytes_as_numbers(pc.binary_slice(words, -2), 2)
        own = pc.fill_null(pc.index_in(words, common), -1).to_numpy()
        context = np.where(own < 0, ending, own)
        start = bytes_as_numbers(pc.binary_slice(pc.binary_join_element_wise(words, b" ", b""), 0, HEAD), HEAD)
        before = np.concatenate([[len(words) - 1], token[:-1]])
        keys = np.repeat(learned, sizes + 1).astype(np.int64) << 32 | context[before]
        self.keys, of_token = numbered(keys << 8 * HEAD | start[token])
        order = np.argsort(self.keys)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.keys, self.of_token = self.keys[order], rank[of_token]
        self.times = np.bincount(self.of_token, minlength=len(order))
        self.start, self.learned = self.keys & ((1 << 8 * HEAD) - 1), self.keys >> (32 + 8 * HEAD) == 1

    def bits(self) -> Iterator[Bit]:
        inside = np.arange(len(self.keys))
        for place in range(HEAD):
            so_far = self.keys[inside] >> 8 * (HEAD - 1 - place)
            new = np.diff(so_far, prepend=-1) != 0
            first, group = inside[new], np.cumsum(new) - 1
            times, learned = np.bincount(group, self.times[inside], len(first)), self.learned[first]
            context = (self.keys[first] >> 8 * HEAD & 0xFFFFFFFF).astype(np.uint64) * _FACTORS[0]
            for level in range(8):
                left = 8 * (HEAD - place) - level
                node = self.start[first] >> left | 1 << (8 * HEAD - left)
                slots = (context + node.astype(np.uint64)) * _FACTORS[1] >> np.uint64(64 - SLOT_BITS)
                yield Bit(place, level, inside, group, first, times, learned, self.start[first] >> (left - 1) & 1, slots.view(np.int64))
            inside = inside[so_far & 0xFF != 32]


def empty_table() -> np.ndarray:
    """Zeros and ones seen in each slot."""
    return np.zeros((1 << SLOT_BITS, 2), np.float32)


def count_starts(table: np.ndarray, starts: Starts) -> None:
    """Add the tokens that are learned from."""
    seen = [((2 * bit.slots + bit.value)[bit.learned], bit.times[bit.learned]) for bit in starts.bits()]
    places, times = (np.concatenate(part) for part in zip(*seen))
    table += np.bincount(places, times, table.size).reshape(-1, 2)


class Follower:
    """Mixes what the word so far and the word before say about each bit.

    The weights depend on how often the word so far came after the word before.
    """

    def __init__(self, table: np.ndarray, mixer: Mixer, weights: np.ndarray | None = None):
        self.table, self.mixer = table.view(np.float64).ravel(), mixer  # a slot's two counts are fetched as one value
        self.weights = np.full((GATES, 2), 0.5) if weights is None else weights
        self.bend = np.tile(np.eye(2), (GATES, 1, 1))

    def _levels(self, starts: Starts) -> Iterator[tuple[Bit, list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each bit: both inputs, the gate, and the mixed leaning."""
        codes, of_start = np.unique(starts.start, return_inverse=True)
        words = [code.to_bytes(HEAD) for code in codes.tolist()]
        portion = Portion([word[:word.find(b" ") + 1] or word for word in words], np.zeros(len(words)))
        alone = [mixed for *_, mixed in self.mixer.levels(portion)]
        weights = self.weights.T.astype(np.float32)
        for bit in starts.bits():
            zeros, ones = np.ascontiguousarray(self.table.take(bit.slots).view(np.float32).reshape(-1, 2).T)
            # A token must not be predicted from itself.
            zeros, ones = np.maximum(zeros - (bit.learned & (bit.value == 0)), 0), np.maximum(ones - (bit.learned & (bit.value == 1)), 0)
            gate = np.minimum(np.frexp(zeros + ones + 1)[1] - 1, GATES - 1)
            inputs = [alone[bit.level][portion.starts[of_start[bit.first]] + bit.place], leaning(zeros, ones)]
            yield bit, inputs, gate, np.clip(sum(weight[gate] * value for weight, value in zip(weights, inputs)), -16, 16)

    def adapt(self, starts: Starts) -> None:
        """Move the weights towards those that code the learned tokens best, by as much as these count among all so far."""
        slope = np.zeros((GATES, 2))
        for bit, inputs, gate, mixed in self._levels(starts):
            chance = 1 / (1 + np.exp(-mixed))
            times = bit.times * bit.learned
            wrong, doubt = times * (bit.value - chance), times * chance * (1 - chance)
            for i, value in enumerate(inputs):
                slope[:, i] += np.bincount(gate, wrong * value, GATES)
                for j, other in enumerate(inputs):
                    self.bend[:, i, j] += np.bincount(gate, doubt * value * other, GATES)
        self.weights = self.weights + np.clip(np.linalg.solve(self.bend, slope[..., None])[..., 0], -0.5, 0.5)

    def score(self, starts: Starts) -> np.ndarray:
        """log10 probability of each token's first bytes."""
        total = np.zeros(len(starts.keys))
        for bit, _, _, mixed in self._levels(starts):
            total[bit.inside] -= np.log(1 + np.exp(np.where(bit.value == 1, -mixed, mixed))).take(bit.group)
        return total[starts.of_token] / np.log(10)
