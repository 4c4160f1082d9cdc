"""Removal of all long byte strings that a corpus holds more than once.

Texts are parsed into phrases (see ``parsing``).  The longest phrase inside a
string of ``length`` bytes names its group, so all its copies meet there; a
first pass drops the strings whose longest phrase stands nowhere else, which is
most of them.  What remains is repetitive, and a group's suffix order shows
which strings repeat.  Groups too large for a task's memory compare strings by
fingerprint instead, which Spark counts like any other value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.parsing import TRIGGER, repeated_starts, rolling_hashes, triggers
from lanewise.llm.scratch import stored
from lanewise.llm.words import mix, pieces, run_hashes, utf8

# Pieces of text of a group that a task may hold at once.
MOST_IN_GROUP = 100_000
# Bytes whose suffixes are put in order at once.
SORTED_BYTES = 1 << 18
# Bytes of text that are taken apart at once: few enough to stay in a processor's cache.
PORTION = 1 << 17


def least_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The least hash of up to 32 bytes inside the string at each place."""
    eights = min(4, length // (2 * TRIGGER))
    size = len(hashes) - TRIGGER * (eights - 1)
    least = mix(sum(hashes[TRIGGER * i :][:size] * np.uint64(2 * i + 1) for i in range(eights)))
    span, reach = length - TRIGGER * eights + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def grouped_strings(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places whose strings have the same group: first place, number of places, group, and 2 if some may be equal.

    A string without a whole phrase takes its group from its bytes with the least hash.
    """
    sizes = np.diff(offsets)
    end = np.repeat(offsets[1:], sizes)
    hashes = rolling_hashes(data)
    begin = triggers(hashes)
    begin = begin[begin + TRIGGER <= end[begin]]
    whole = np.flatnonzero(end[begin[:-1]] == end[begin[1:]])
    begin, finish = begin[whole], begin[whole + 1] + TRIGGER
    short = finish - begin <= length
    begin, finish = begin[short], finish[short]
    wide = data.astype(np.uint64) + np.uint64(1)
    longest_first = (np.uint64(length) - (finish - begin).astype(np.uint64)) << np.uint64(44)
    names = longest_first | (run_hashes(wide, begin, finish) >> np.uint64(20))

    # Between these places, the phrases inside a string stay the same.
    usable = np.stack([offsets[:-1], offsets[1:] - length + 1])[:, sizes >= length]
    cuts = np.unique(np.concatenate([usable.ravel(), begin + 1, finish - length]))
    text = np.searchsorted(usable[0], cuts, side="right") - 1
    inside = (text >= 0) & (cuts < usable[1][text]) if usable.size else np.zeros(len(cuts), bool)
    at, n = cuts[inside], np.diff(cuts, append=0)[inside]
    low, high = np.searchsorted(begin, at), np.searchsorted(finish, at + length, side="right")
    some = high > low
    group = np.zeros(len(at), np.uint64)
    level, span = names, 1
    while some.any() and span <= (high - low).max():
        chosen = np.flatnonzero(some & (high - low >= span) & (high - low < 2 * span))
        group[chosen] = np.minimum(level[low[chosen]], level[high[chosen] - span])
        level = np.minimum(level[:-span], level[span:]) if len(level) > span else level
        span *= 2
    group[some] = mix(group[some])

    # Only a phrase that soon comes again lets strings of one run be equal.
    order = np.argsort(names, kind="stable")
    again = order[1:][(names[order][1:] == names[order][:-1]) & (np.diff(begin[order]) < length)]
    times = 1 + np.isin(group, mix(np.unique(names[again])))

    # Strings without a phrase.
    alone = np.flatnonzero(~some)
    single = np.repeat(at[alone] - np.cumsum(n[alone]) + n[alone], n[alone]) + np.arange(n[alone].sum())
    at, n = np.concatenate([at[some], single]), np.concatenate([n[some], np.ones(len(single), np.int64)])
    group = np.concatenate([group[some], least_hashes(hashes, length)[single] if len(single) else group[:0]])
    single_from, order = len(group) - len(single), np.argsort(at, kind="stable")
    times = np.concatenate([times[some], np.ones(len(single), np.int64)])
    at, n, group, times, phrased = at[order], n[order], group[order], times[order], order < single_from
    new = np.ones(len(at), bool)
    new[1:] = (group[1:] != group[:-1]) | (at[1:] != at[:-1] + n[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return at, n, group, times
    return at[first], np.add.reduceat(n, first), group[first], np.where(phrased[first], times[first], np.minimum(np.add.reduceat(times, first), 2))


def list_groups(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's groups, and how often it has each."""
    for batch in batches:
        for piece in pieces(batch, "text", PORTION):
            data, offsets = utf8(piece.column("text"))
            at, _, group, times = grouped_strings(data, offsets, length)
            text = np.searchsorted(offsets, at, side="right") - 1
            order = np.lexsort((group, text))
            text, group, times = text[order], group[order], times[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (group[1:] != group[:-1])
            first = np.flatnonzero(new)
            yield pa.record_batch({"row": piece.column("row").take(pa.array(text[first])), "group": group[first].view(np.int64),
                                   "times": np.add.reduceat(times, first) if len(first) else times})


def cut_pieces(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text behind each run of strings whose group isn't unique; strings of the largest groups singly, by fingerprint."""
    for batch in batches:
        for piece in pieces(batch, "text", PORTION):
            data, offsets = utf8(piece.column("text"))
            at, n, group, _ = grouped_strings(data, offsets, length)
            listed = lambda name: np.unique(piece.column(name).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
            row = lambda at: piece.column("row").take(pa.array(np.searchsorted(offsets, at, side="right") - 1))
            place = lambda at: at - offsets[np.searchsorted(offsets, at, side="right") - 1]
            large = np.isin(group, listed("large"))
            kept = np.isin(group, listed("groups")) & ~large
            raw = data.tobytes()
            texts = [raw[a:b] for a, b in zip(at[kept].tolist(), (at + n + length - 1)[kept].tolist())]
            yield pa.record_batch({"group": group[kept].view(np.int64), "row": row(at[kept]), "place": place(at[kept]), "text": pa.array(texts, pa.binary())})
            single = np.repeat(at[large] - np.cumsum(n[large]) + n[large], n[large]) + np.arange(n[large].sum())
            prints = run_hashes(data.astype(np.uint64) + np.uint64(1), single, single + length)
            yield pa.record_batch({"group": prints.view(np.int64), "row": row(single), "place": place(single), "text": pa.nulls(len(single), pa.binary())})


def copied_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts' borders, and whether the string at each place stands at another one too.

    Strings of more text than a task may put in order are compared by fingerprint.
    """
    borders = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    if borders[-1] <= 16 * SORTED_BYTES:
        return borders, repeated_starts(np.frombuffer(b"".join(texts), np.uint8), borders, length)
    prints, places = [], []
    for text, start in zip(texts, borders.tolist()):
        at = np.arange(max(0, len(text) - length + 1))
        prints.append(run_hashes(np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), at, at + length))
        places.append(at + start)
    _, which, times = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    found = np.zeros(borders[-1], bool)
    found[np.concatenate(places)] = times[which] > 1
    return borders, found


def copied_runs(held: list[tuple[int, int, int]], texts: list[bytes], length: int) -> pa.RecordBatch:
    """Runs of repeated strings in pieces (row, place, number of its text); equal pieces are looked at once."""
    rows, places, which = np.array(held, np.int64).T
    borders, found = copied_starts(texts, length)
    for text in np.flatnonzero(np.bincount(which) > 1):
        found[borders[text] : borders[text + 1] - length + 1] = True
    # A text's last places start no string, so runs end before the next text.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]])))
    first, n = edges[::2], edges[1::2] - edges[::2]
    low, high = np.searchsorted(first, borders[which]), np.searchsorted(first, borders[which + 1])
    piece = np.repeat(np.arange(len(which)), high - low)
    run = np.arange(len(piece)) - np.repeat(np.cumsum(high - low) - high, high - low)
    return pa.record_batch({"row": rows[piece], "place": places[piece] + first[run] - borders[which[piece]], "n": n[run]})


def order_groups(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where strings repeat, from pieces of which each group's come one after another."""
    held, texts, size, last = [], {}, 0, None
    for batch in batches:
        for group, row, place, text in zip(*(batch.column(name).to_pylist() for name in ("group", "row", "place", "text"))):
            if size > SORTED_BYTES and group != last:
                yield copied_runs(held, list(texts), length)
                held, texts, size = [], {}, 0
            if text not in texts:
                texts[text] = len(texts)
                size += len(text)
            held.append((row, place, texts[text]))
            last = group
    if held:
        yield copied_runs(held, list(texts), length)


def cut_texts(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text", PORTION):
            kept, facts = [], []
            for text, runs in zip(piece.column("text"), piece.column("runs")):
                data = (text.as_py() or "").encode()
                removed, until, parts, spans = 0, 0, [], 0
                for run in sorted((run["place"], run["n"]) for run in runs.as_py() or ()):
                    start, end = run[0], run[0] + run[1] - 1 + length
                    if start > until or not spans:
                        parts.append(data[until:start])
                        spans += 1
                    removed += end - max(start, until)
                    until = end
                facts.append((len(data), removed, spans))
                kept.append(b"".join([*parts, data[until:]]))
            columns = [pa.array(column, pa.int64()) for column in zip(*facts)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns, pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "data"])


def remove_copied_bytes(documents: DataFrame, length: int = 200, most_in_group: int = MOST_IN_GROUP) -> DataFrame:
    """Drop every byte of strings of ``length`` bytes that start at two places or more in all texts.

    ``documents`` needs an integer ``doc_id`` and ``text``, which counts as
    UTF-8; a NULL text is empty.  All copies go, the first one and those inside
    the same text included.  Strings end where their text does, may overlap,
    and are judged on the texts as they came in.  Returns per row: doc_id,
    n_bytes, n_removed, n_spans (unbroken removed runs) and the bytes that are
    left, joined, as ``data``.  Repeated rows are copies of each other.
    """
    if length < 2 * TRIGGER:
        raise ValueError(f"strings need {2 * TRIGGER} bytes or more")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))
    long_ones = texts.where(F.octet_length("text") >= length).select("row", "text")
    groups = stored(long_ones.mapInArrow(partial(list_groups, length), "row long, group long, times long"), "string-groups")
    repeated = groups.groupBy("group").agg(F.sum("times").alias("n")).where("n > 1")
    shared = groups.join(repeated, "group").groupBy("row").agg(
        F.collect_set("group").alias("groups"), F.collect_set(F.when(F.col("n") > most_in_group, F.col("group"))).alias("large"))
    cut = stored(long_ones.join(shared, "row").mapInArrow(partial(cut_pieces, length), "group long, row long, place long, text binary"), "string-pieces")

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = cut.where("text IS NOT NULL").repartition(tasks, "group").sortWithinPartitions("group").mapInArrow(
        partial(order_groups, length), "row long, place long, n long")
    single = cut.where("text IS NULL").select("group", "row", "place")
    counted = single.join(single.groupBy("group").count().where("count > 1"), "group").select("row", "place", F.lit(1).cast("long").alias("n"))
    runs = ordered.union(counted).groupBy("row").agg(F.collect_set(F.struct("place", "n")).alias("runs"))
    return texts.join(runs, "row", "left").mapInArrow(
        partial(cut_texts, length), "doc_id long, n_bytes long, n_removed long, n_spans long, data binary")
