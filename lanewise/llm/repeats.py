"""Removal of long passages that already stand in an earlier document.

All suffixes of all documents, as sequences of words, form one suffix tree; a
node ``length`` words deep with leaves from several documents is a repeated
passage.  The tree is too large for one place, so it is split by prefixes.  A
suffix's group is named by the least fingerprint among the half-length word
runs of its first ``length`` words, so equal prefixes share a group.  Groups
from a single document can't hold a repeat and drop out.  Each other group fits
a task's memory, and there its subtree grows from the root: words, then pairs of
words, and so on, until its nodes are ``length`` words deep.  Where a group is
too large, the prefix that names it is lengthened to all ``length`` words, and
it is a single node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.scratch import stored
from lanewise.llm.words import Words, pieces, utf8, words_of


def _window_keys(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window of ``length`` words, and the smallest fingerprint of the half-length runs in it."""
    half = (length + 1) // 2
    at, hashes = words.runs(half)
    least = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    least[at] = hashes
    span, reach = length - half + 1, 1  # runs per window; least[i] covers ``reach`` runs from i on
    while reach < span:
        step = min(reach, span - reach)
        least[:-step] = np.minimum(least[:-step], least[step:])
        reach += step
    starts, _ = words.runs(length)
    return starts, least[starts]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the row before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _keys(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                ids = piece.column("id").to_numpy(zero_copy_only=False)
                words = words_of(*utf8(piece.column("text")))
                starts, keys = _window_keys(words, length)
                owner = ids[words.texts_of(starts)]
                new = _changes(owner, keys)
                yield pa.record_batch({"id": owner[new], "key": keys[new].view(np.int64)})

    return run


def _suffixes(length: int):
    """Runs of consecutive suffixes of the same group, with all of their words; those of too large groups singly, by their node.

    Half of a word's fingerprint tells it apart well enough here: a passage
    that differs from another one in a single word is taken for it once in
    2**32 times.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                ids = piece.column("id").to_numpy(zero_copy_only=False)
                words = words_of(*utf8(piece.column("text")))
                starts, keys = _window_keys(words, length)
                listed = lambda name: np.unique(piece.column(name).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
                text = words.texts_of(starts)
                large = np.isin(keys, listed("large"))
                kept = np.flatnonzero(np.isin(keys, listed("keys")) & ~large)
                # Inside a text, suffixes follow each other word by word.
                begin = _changes(keys[kept], starts[kept] - np.arange(len(kept)), text[kept])
                first, n = kept[begin], np.diff(np.append(begin, len(kept)))
                raw = (words.hashes >> np.uint64(32)).astype(np.uint32)
                rows = [raw[a:b].tobytes() for a, b in zip(starts[first].tolist(), (starts[first] + n + length - 1).tolist())]
                place = (starts - words.first[text]).astype(np.int32)
                yield pa.record_batch({"key": keys[first].view(np.int64), "id": ids[text[first]], "start": place[first], "words": pa.array(rows, pa.binary())})
                single = np.flatnonzero(large)
                nodes = words.runs(length)[1][single]
                yield pa.record_batch({"key": nodes.view(np.int64), "id": ids[text[single]], "start": place[single], "words": pa.nulls(len(single), pa.binary())})

    return run


def earliest_leaves(runs: list[np.ndarray], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each suffix that starts in a run of words and has ``length`` of them: the least owner below its node at that depth.

    Nodes get their numbers from those half as deep, so a few steps reach any depth.
    """
    symbols = np.concatenate(runs)
    sizes = np.array([len(run) for run in runs])
    end = np.repeat(np.cumsum(sizes), sizes)
    at = np.arange(len(symbols))
    node, depth = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while depth < length:
        step = min(depth, length - depth)
        at = at[at + depth + step <= end[at]]
        deeper = np.zeros(len(symbols), np.int64)
        deeper[at] = np.unique(node[at] * len(symbols) + node[at + step], return_inverse=True)[1]
        node, depth = deeper, depth + step
    least = np.full(len(symbols), np.iinfo(np.int64).max)
    np.minimum.at(least, node[at], np.repeat(owners, sizes)[at])
    return np.split(least[node[at]], np.cumsum(sizes - length + 1)[:-1])


def _subtrees(length: int, most_words: int = 100_000):
    """Where suffixes have a node with a leaf from an earlier document, from runs of which each group's come one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Equal runs share their nodes, so only the first document of each counts.
        held, earliest, size, last = [], {}, 0, None

        def repeated() -> pa.RecordBatch:
            least = dict(zip(earliest, earliest_leaves([np.frombuffer(words, np.uint32) for words in earliest], np.array(list(earliest.values())), length)))
            found = []
            for owner, start, words in held:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], least[words] < owner, [False]])))
                found += [(owner, start + a, b - a) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            return pa.record_batch({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in enumerate(
                {"id": pa.int64(), "start": pa.int32(), "n": pa.int32()}.items())})

        for batch in batches:
            for key, *row in zip(*(batch.column(name).to_pylist() for name in ("key", "id", "start", "words"))):
                if size > most_words and key != last:
                    yield repeated()
                    held, earliest, size = [], {}, 0
                owner, _, words = row
                size += 0 if words in earliest else len(words) // 4
                earliest[words] = min(owner, earliest.get(words, owner))
                held.append(row)
                last = key
        if held:
            yield repeated()

    return run


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = (text.as_py() or "").encode().split()
                sizes.append(len(words))
                if starts.is_valid:
                    borders = np.zeros(len(words) + 1, np.int32)
                    at, n = (starts.values.field(name).to_numpy() for name in ("start", "n"))
                    np.add.at(borders, at, 1)
                    np.add.at(borders, at + n + length - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(borders[:-1]) == 0)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({"doc_id": batch.column("id"), "n_words": pa.array(sizes, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    return run


def repeated_suffixes(documents: DataFrame, length: int = 50, most_in_group: int = 50_000) -> DataFrame:
    """Where a document repeats ``length`` words that start in a document with a smaller id.

    Returns (id, start, n): n suffixes in a row, of which the first begins at
    the document's word ``start``.  Documents without an id and texts shorter
    than ``length`` words have none.  Groups from more than ``most_in_group``
    documents are too large for a task.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL AND text IS NOT NULL")
    keys = stored(texts.mapInArrow(_keys(length), "id long, key long"), "prefix-groups")
    in_several = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("size")).where("low < high")
    shared = keys.join(in_several, "key").groupBy("id").agg(
        F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("size") > most_in_group, F.col("key"))).alias("large"))
    suffixes = stored(texts.join(shared, "id").mapInArrow(_suffixes(length), "key long, id long, start int, words binary"), "suffixes")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_trees = suffixes.where("words IS NOT NULL").repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(
        _subtrees(length), "id long, start int, n int")
    nodes = suffixes.where("words IS NULL").select("key", "id", "start")
    first = nodes.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return in_trees.union(nodes.join(first, "key").where("low < id").select("id", "start", F.lit(1).alias("n")))


def remove_repeats(documents: DataFrame, length: int = 50, most_in_group: int = 50_000) -> DataFrame:
    """Drop the words of passages of ``length`` words or more that an earlier document holds.

    ``documents`` needs an integer ``doc_id`` and ``text``; ids are unique, and
    the smaller id counts as earlier.  All runs are judged on the texts as they
    came in.  Returns per row: doc_id, n_words, n_removed and the kept words,
    joined by single spaces, as ``text``.  A NULL text has no words; a row with
    a NULL id keeps all of its words and takes none from others.
    """
    repeats = repeated_suffixes(documents, length, most_in_group).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("starts"))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    return texts.join(repeats, "id", "left").mapInArrow(
        _without(length), "doc_id long, n_words long, n_removed long, text string")
