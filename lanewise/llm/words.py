"""Fingerprints of words and word runs, computed with numpy on whole Arrow columns.

A word is a run of bytes other than the space and the control characters 9 to
13.  Its fingerprint is a 64-bit polynomial hash of its bytes; a run of
consecutive words gets the same kind of hash over the words' fingerprints.
Both come from prefix sums, so the cost per byte doesn't depend on the run's
length.  Equal words and runs always have equal fingerprints; different ones
collide with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS["up"]) < n:
        size = max(n, 2 * len(_POWERS["up"]))
        for name, base in (("up", _BASE), ("down", np.uint64(pow(int(_BASE), -1, 1 << 64)))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different values stay different."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values by first appearance, and each value's number among them; faster than to sort them all."""
    found = pa.array(values).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of ``symbols[start:end]`` for each pair of positions."""
    up, down = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of several texts, in order: fingerprints, byte positions, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and fingerprints of all runs of ``length`` words inside one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.hashes)) + length <= last)
        return at, run_hashes(self.hashes, at, at + length)

    def texts_of(self, at: np.ndarray) -> np.ndarray:
        """Index of the text that holds each word position."""
        return np.searchsorted(self.first, at, side="right") - 1


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split texts into words; ``offsets`` are the texts' borders in ``data``."""
    inside = ~BLANK[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    starts[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = run_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def pieces(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with up to ``most`` bytes of text each, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, total = 0, 0
    for i, size in enumerate(sizes):
        if i > begin and total + size > most:
            yield batch.slice(begin, i - begin)
            begin, total = i, 0
        total += size
    if begin < len(sizes):
        yield batch.slice(begin)
