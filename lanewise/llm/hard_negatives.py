"""Mines hard negatives: vectors of another label that score almost as high as an anchor's own positives.

Vectors lie in blocks of bounded size, and every block of anchors meets every
block of vectors.  Inside a block, a threshold algorithm finds the best rows
without scoring all of them.  Each dimension has a list of the rows, sorted by
component.  An anchor reads all lists from the end that its component's sign
favours, scores each row when it first appears, and stops once no unread row
can score as high as the last one that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.scratch import stored

# Rows of a block: vectors to search, and anchors that search them.
BLOCK, ANCHORS = 4096, 4096
# Tasks that the pairs of blocks are dealt out to at most; a task takes its pairs one after another.
MOST_TASKS = 10_000
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def matrix(lists: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    lists = lists.combine_chunks()
    filled = np.zeros((len(lists), dimensions), np.int64)
    filled[np.arange(dimensions) < pc.list_value_length(lists).to_numpy()[:, None]] = lists.flatten().to_numpy()
    return filled


class Lists:
    """The rows of a block, and for each dimension their order by component, from either end."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        rising = np.argsort(rows, axis=0, kind="stable").astype(np.int32)
        self.orders = np.stack([rising, rising[::-1]])

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score): rows and scores that surely hold its ``most`` best eligible rows."""
        used = np.flatnonzero(anchor)
        weights, side = anchor[used], (anchor[used] > 0).astype(np.int8)
        seen, depth, step = np.zeros(len(self.rows), bool), 0, 16
        scores = np.zeros(len(self.rows), np.int64)
        if not len(used):
            seen[:] = True
        while True:
            if len(used):
                last = min(depth + step, len(self.rows))
                fresh = np.zeros(len(self.rows), bool)
                fresh[self.orders[side, np.arange(depth, last)[:, None], used]] = True
                fresh = np.flatnonzero(fresh & ~seen)
                seen[fresh], scores[fresh] = True, self.rows[fresh] @ anchor
                threshold = self.rows[self.orders[side, last - 1, used], used] @ weights
                depth, step = last, 2 * step
            usable, found, needed = np.flatnonzero(seen & eligible), [], []
            for low, high in windows:
                inside = usable[(scores[usable] >= low) & (scores[usable] <= high)]
                found.append((inside, scores[inside]))
                needed.append(low if len(inside) < most else np.partition(scores[inside], -most)[-most])
            # A row with the score of the last one could still come first by its id.
            if seen.all() or threshold < min(needed):
                return found


def search(dimensions: int, most: int, least_percent: int | None):
    """Searches one block of vectors for one block of anchors: for positives, or given these, for negatives."""

    def found(vectors: pa.Table, anchors: pa.Table) -> Iterator[tuple]:
        ids, labels = vectors["id"].to_numpy(), vectors["label"].to_numpy()
        lists = Lists(matrix(vectors["components"], dimensions))
        for i, anchor in enumerate(matrix(anchors["components"], dimensions)):
            anchor_id, same = anchors["id"][i].as_py(), labels == anchors["label"][i].as_py()
            if least_percent is None:
                targets, windows = [(None, None)], [(LOWEST, HIGHEST)]
                eligible = same & (ids != anchor_id)
            else:
                # Below zero, a share of a score is more than the score: no row fits.
                targets = [(p["id"], p["score"]) for p in anchors["positives"][i].as_py() if p["score"] >= 0]
                windows = [(-(-least_percent * score // 100), score) for _, score in targets]
                eligible = ~same
            for target, (rows, scores) in zip(targets, lists.best(anchor, eligible, windows, most) if windows else ()):
                for at in np.lexsort((ids[rows], -scores))[:most]:
                    yield anchor_id, *target, int(ids[rows[at]]), int(scores[at])

    def run(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = list(found(vectors, anchors)) if len(vectors) and len(anchors) else []
        names = ("anchor_id", "positive_id", "positive_score", "id", "score")
        return pa.table({name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(names)})

    return run


def met(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, run) -> DataFrame:
    """``run`` on every pair of a block of vectors and a block of anchors."""
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    vectors = vectors.withColumn("block", block(blocks)).withColumn("anchor_block", every(anchor_blocks))
    anchors = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("block", every(blocks))
    pairs = [side.repartition(min(blocks * anchor_blocks, MOST_TASKS), "block", "anchor_block").groupBy("block", "anchor_block") for side in (vectors, anchors)]
    return pairs[0].cogroup(pairs[1]).applyInArrow(
        run, "anchor_id long, positive_id long, positive_score long, id long, score long")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """The closest rows of another label for every anchor and each of its positives.

    ``vectors`` needs an integer ``vec_id``, ``embedding`` (numbers) and an
    integer ``label``; ``anchors`` is the condition that makes a row an anchor.
    Components count as floor(256 * x), and a row's score is its inner product
    with the anchor, which must fit into 64 bits.  Higher scores come first, of
    equal ones the smaller id.  An anchor's positives are its first other rows
    of the same label.  Its negatives for a positive are the first rows of
    other labels that score at most what the positive does and
    ``least_percent`` of that at least.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Rows with a NULL id, label, vector or component, or one
    that isn't finite, take no part.  Of rows with the same id one counts: that
    with the smallest label, then vector.  Shorter vectors end in zeros.
    """
    finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.struct(F.col("label").cast("long").alias("label"), components.alias("components"),
                                                           F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "vectors")
    asking = stored(rows.where("anchor").drop("anchor"), "anchors")
    n, n_anchors, dimensions = rows.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("components")), F.lit(0))).first()
    blocks, anchor_blocks = max(1, ceil(n / BLOCK)), max(1, ceil(n_anchors / ANCHORS))
    rows = rows.drop("anchor")

    order = [F.desc("score"), F.asc("id")]
    first = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*order))
    own = met(rows, asking, blocks, anchor_blocks, search(dimensions, positives, None)).withColumn("rank", first).where(F.col("rank") <= positives)
    own = own.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asking = stored(asking.join(own, "id"), "anchors")
    first = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*order))
    return met(rows, asking, blocks, anchor_blocks, search(dimensions, negatives, least_percent)).withColumn("rank", first).where(
        F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                                           "positive_score", F.col("score").alias("negative_score"))
