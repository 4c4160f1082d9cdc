"""MinHash signatures of word-shingle sets."""

from __future__ import annotations

import numpy as np

from lanewise.llm.words import Words, run_hashes


def choose_bands(similarity: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows per band that find a pair of the given similarity with the given probability.

    More rows let fewer unlike pairs through, so the most rows win whose bands
    still fit into ``most_hashes`` hash functions.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = int(np.ceil(np.log1p(-recall) / np.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hash functions can't reach a recall of {recall} at {similarity}")
    return best


def multipliers(n: int) -> np.ndarray:
    """Odd factors of n hash functions, the same in every process."""
    return np.random.default_rng(20240229).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words, and where each text's begin.

    A text with fewer words, but at least one, has one shingle of all its words.
    """
    at, hashes = words.runs(size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = run_hashes(words.hashes, words.first[short], words.first[short + 1])
        place = np.searchsorted(at, words.first[short])
        hashes = np.insert(hashes, place, whole)
    return hashes, np.concatenate([[0], np.cumsum(np.where(counts < size, counts > 0, counts - size + 1))])


def signatures(hashes: np.ndarray, borders: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over each non-empty slice; (functions, slices) of 32 bits."""
    found = np.empty((len(factors), len(borders)), np.uint32)
    for row, factor in zip(found, factors):
        row[:] = np.minimum.reduceat(((hashes * factor) >> np.uint64(32)).astype(np.uint32), borders)
    return found
