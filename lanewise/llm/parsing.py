"""Prefix-free parsing: the order of all suffixes of repetitive text from its few different phrases.

A phrase starts at each place whose next eight bytes have a small hash, and
ends with the eight bytes that start the next one.  Repeated text repeats its
phrases, so the dictionary of different ones stays small.  Sorting it, and then
the parse (the text as a list of phrases), puts every suffix in order: by the
rest of its own phrase, then by the place of what follows among the parse's
suffixes.
"""

from __future__ import annotations

import numpy as np

from lanewise.llm.words import run_hashes

TRIGGER = 8
# One place in so many starts a phrase.
SPACING = 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes at each place: they fit into one number, so it is a product."""
    if len(data) < TRIGGER:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - TRIGGER + 1, "<u8", np.ascontiguousarray(data), strides=(1,)) * _FACTOR


def triggers(hashes: np.ndarray) -> np.ndarray:
    """Where phrases start."""
    return np.flatnonzero(hashes < np.uint64((1 << 64) // SPACING))


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Each row's place among the different rows, in order; the first key counts most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    new[1:] = np.logical_or.reduce([key[order][1:] != key[order][:-1] for key in keys])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def parse_order(phrases: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the parse's suffixes by their first ``depth`` phrases; ``left`` counts the phrases up to the text's end."""
    ranks, known = phrases, 1
    while known < depth and ranks.max(initial=0) + 1 < len(ranks):
        follower = np.full(len(ranks), -1)
        inside = np.flatnonzero(left > known)
        follower[inside] = ranks[inside + known]
        ranks, known = _ranks(ranks, follower), 2 * known
    return ranks


def repeated_starts(data: np.ndarray, borders: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on stand at another place too, inside one of the texts between ``borders``."""
    found = np.zeros(len(data), bool)
    sizes = np.diff(borders)
    end = np.repeat(borders[1:], sizes)
    place = np.arange(len(data))
    starts = place[place + length <= end]
    if len(starts) < 2:
        return found

    # The parse: phrases begin at triggers and where a text begins.
    begin = triggers(rolling_hashes(data))
    begin = np.union1d(begin[begin + TRIGGER <= end[begin]], borders[:-1][sizes > 0])
    last = np.append(end[begin[1:] - 1] == begin[1:], True)
    finish = np.where(last, end[begin], np.append(begin[1:], 0) + TRIGGER)
    raw, hashes = data.tobytes(), run_hashes(data.astype(np.uint64) + np.uint64(1), begin, finish)
    _, example, phrase = np.unique(hashes, return_index=True, return_inverse=True)
    dictionary = [raw[a:b] for a, b in zip(begin[example].tolist(), finish[example].tolist())]
    rank = np.empty(len(dictionary), np.int64)
    rank[sorted(range(len(dictionary)), key=dictionary.__getitem__)] = np.arange(len(dictionary))
    ends = np.flatnonzero(last)
    left = ends[np.searchsorted(ends, np.arange(len(begin)))] - np.arange(len(begin)) + 1
    follows = parse_order(rank[phrase], left, length)

    # Suffixes in order: by the rest of their phrase, as far as it counts, and then by the next phrase's rank.
    own = np.searchsorted(begin, starts, side="right") - 1
    rest = np.minimum(finish[own], starts + length)
    wide = data.astype(np.uint64) + np.uint64(1)
    after = np.where((finish[own] < starts + length) & ~last[own], follows[np.minimum(own + 1, len(begin) - 1)], -1)
    order = np.lexsort((after, run_hashes(wide, starts, rest)))
    text = run_hashes(wide, starts, starts + length)[order]
    same = np.flatnonzero(text[1:] == text[:-1])
    found[starts[order[same]]] = found[starts[order[same + 1]]] = True
    return found
