"""Documents whose sets of word shingles are alike, by banded MinHash and exact comparison.

Texts with the same words form one class and are compared once.  Each class
lands in one bucket per band of its signature; classes that share a bucket are
compared on their full shingle sets.  A large bucket is split into blocks, and
each pair of blocks is one unit of work, so no task holds a whole bucket.
Links are counted where they are found and never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.components import connected
from lanewise.llm.minhash import choose_bands, multipliers, shingles, signatures
from lanewise.llm.scratch import stored
from lanewise.llm.words import mix, pieces, run_hashes, utf8, words_of

# Classes of one bucket that are compared in one matrix.
BLOCK = 256


def _bands(size: int, bands: int, rows: int):
    factors = multipliers(bands * rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = words_of(*utf8(piece.column("text")))
                hashes, borders = shingles(words, size)
                some = np.flatnonzero(np.diff(borders))
                if not len(some):
                    continue
                least = signatures(hashes, borders[some], factors).astype(np.uint64).reshape(bands, rows, -1)
                buckets = np.zeros((bands, len(some)), np.uint64)
                for row in range(rows):
                    buckets = mix(buckets * np.uint64(31) + least[:, row] + np.uint64(1))
                buckets = mix(buckets + np.arange(bands, dtype=np.uint64)[:, None])
                yield pa.record_batch({
                    "id": piece.column("id").take(pa.array(some)),
                    "content": run_hashes(words.hashes, words.first[some], words.first[some + 1]).view(np.int64),
                    "buckets": pa.FixedSizeListArray.from_arrays(
                        buckets.T.ravel().view(np.int64), bands).cast(pa.list_(pa.int64())),
                })

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, borders = shingles(words_of(*utf8(piece.column("text"))), size)
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(borders, borders[1:])]
                yield pa.record_batch({"id": piece.column("id"), "shingles": pa.array(sets, pa.binary())})

    return run


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each two sets have in common."""
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    several = counts > 1
    place, owner = (np.cumsum(several) - 1)[place][several[place]], owner[several[place]]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(several.sum()), columns):
        a, b = np.searchsorted(place, [low, low + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], place[a:b] - low] = 1
        common += has @ has.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def _compare(rows: list[dict], similarity: float) -> Iterator[tuple[int, int, int]]:
    """(id, links, smallest linked id of its group) for the members of one pair of blocks."""
    ids = np.array([r["id"] for r in rows])
    copies = np.array([r["copies"] for r in rows])
    block = np.array([r["block"] for r in rows])
    buckets = np.array([r["buckets"] for r in rows])
    sets = [np.frombuffer(r["shingles"], np.uint64) for r in rows]
    common = shared_counts(sets)
    sizes = common.diagonal()
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if rows[0]["low"] != rows[0]["high"]:
        linked &= block[:, None] != block[None, :]
    band = int(np.flatnonzero(buckets[0] == rows[0]["bucket"])[0])
    counted = linked.copy()  # a pair counts in the first bucket that it shares
    for column in buckets.T[:band]:
        counted &= (column[:, None] != column[None, :]) | (column == 0)[:, None]
    links = counted @ copies
    group, before = np.argsort(np.argsort(ids)), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(linked, group, len(ids)).min(axis=1))
    near = np.sort(ids)[group]
    for i in np.flatnonzero(linked.any(axis=1)):
        yield int(ids[i]), int(links[i]), int(near[i])


def _links(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def result(rows):
            found = list(_compare(rows, similarity)) if len(rows) > 1 else []
            ids, links, near = zip(*found) if found else ((), (), ())
            return pa.record_batch({"id": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64()),
                                    "near": pa.array(near, pa.int64())})

        for batch in batches:
            for row in batch.to_pylist():
                if (at := (row["bucket"], row["low"], row["high"])) != key:
                    yield result(rows)
                    key, rows = at, []
                rows.append(row)
        yield result(rows)

    return run


def near_duplicates(documents: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """The group of near copies of every document, and how many documents it is linked to.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``similarity``; a pair at that limit is
    found with a probability of ``recall``, a closer one more surely.  Returns
    (doc_id, class_id, n_links): class_id is the smallest doc_id that links
    lead to, n_links counts all linked documents, equal ones included.

    ``doc_id`` is a unique integer.  Texts of fewer than ``size`` words match
    only texts of the same words; texts without words match none and form their
    own class.  A row with a NULL id has a NULL class and no links.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = texts.where("id IS NOT NULL AND text IS NOT NULL")
    signed = stored(known.mapInArrow(_bands(size, bands, rows), "id long, content long, buckets array<long>"), "signed")
    classes = signed.groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("buckets").alias("buckets"))
    classes = stored(classes, "classes")
    placed = classes.select("id", F.explode("buckets").alias("bucket"))
    full = placed.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("first"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
    # Buckets of different bands that hold the same classes are compared once.
    full = full.where("size > 1").groupBy("size", "first", "members").agg(F.min("bucket").alias("bucket"))
    members = stored(placed.join(full.select("bucket", "size"), "bucket"), "members")
    shared = members.groupBy("id").agg(F.collect_set("bucket").alias("shared"))
    compared = classes.join(shared, "id").select(
        "id", "copies", F.transform("buckets", lambda b: F.when(F.array_contains("shared", b), b).otherwise(0)).alias("buckets"))
    sets = known.join(compared, "id").select("id", "text").mapInArrow(_sets(size), "id long, shingles binary")
    blocks = F.ceil(F.col("size") / BLOCK)
    work = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks)).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    work = work.select("id", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    work = work.join(compared.join(sets, "id"), "id").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    found = stored(work.mapInArrow(_links(similarity), "id long, links long, near long"), "found")
    groups = connected(found.where("id <> near").select(F.col("id").alias("a"), F.col("near").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    of_class = classes.join(linked, "id", "left").select(
        "content", F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = signed.select("id", "content").join(of_class, "content").select("id", "class_id", "n_links")
    return texts.select("id").join(result, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_duplicates(documents: DataFrame, similarity: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies, and all rows with a NULL doc_id."""
    copies = near_duplicates(documents, similarity, size, recall).where("class_id < doc_id")
    return documents.join(copies.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
