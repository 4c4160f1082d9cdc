"""Benchmark items that stand inside training documents.

Test items are short and documents long, so whole-document signatures hardly
ever agree.  Items are therefore partitioned by size, and for each partition
the documents are read in overlapping windows of about that size, whose MinHash
values meet those of the items.  Candidates are verified on the full shingle
sets of item and document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.minhash import multipliers, signatures
from lanewise.llm.words import pieces, utf8, words_of

# Shingles in a window of the smallest partition; smaller items are looked up shingle by shingle.
SMALLEST = 8


class Items:
    """A bounded block of test items, ready to be searched for in documents."""

    def __init__(self, ids: list[int], texts: list[str], size: int, containment: float, hashes: int):
        words = words_of(*utf8(pa.array(texts, pa.string())))
        at, found = words.runs(size)
        owner = words.texts_of(at)
        self.ids, self.containment, self.size = ids, containment, size
        self.sets = [np.unique(found[owner == i]) for i in range(len(ids))]
        self.factors = multipliers(hashes)
        counts = np.array([len(s) for s in self.sets], np.int64)
        small = [i for i in np.flatnonzero((counts > 0) & (counts < SMALLEST))]
        self.small = self._table([self.sets[i] for i in small], small)
        self.partitions = []  # (window reach, one table of minimum -> item per hash function)
        reach = SMALLEST
        while counts.max(initial=0) >= reach:
            inside = np.flatnonzero((counts >= reach) & (counts < 2 * reach))
            if len(inside):
                sets = [self.sets[i] for i in inside]
                borders = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
                least = signatures(np.concatenate(sets), borders, self.factors)
                self.partitions.append((2 * reach, [self._table([[v] for v in row], inside) for row in least]))
            reach *= 2

    @staticmethod
    def _table(values: list, items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values in order, their items, and a bitmap of the values' low 16 bits that rules most others out."""
        flat = np.concatenate([np.asarray(v, np.uint64) for v in values]) if len(values) else np.zeros(0, np.uint64)
        owner = np.repeat(np.asarray(items, np.int64), [len(v) for v in values])
        order = np.argsort(flat, kind="stable")
        seen = np.zeros(1 << 16, bool)
        seen[flat & np.uint64(0xFFFF)] = True
        return flat[order], owner[order], seen

    @staticmethod
    def _matches(table, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in values, item) for all equal values."""
        known, owner, seen = table
        at = np.flatnonzero(seen[(values & values.dtype.type(0xFFFF)).astype(np.uint16)])
        low = np.searchsorted(known, values[at].astype(np.uint64), side="left")
        counts = np.searchsorted(known, values[at].astype(np.uint64), side="right") - low
        each = np.repeat(np.arange(len(at)), counts)
        nth = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
        return at[each], owner[low[each] + nth]

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(first shingle, last shingle, item) of the stretches in which an item may stand."""
        found = set()
        if len(self.small[0]):
            found.update((at, at, item) for at, item in zip(*(x.tolist() for x in self._matches(self.small, shingles))))
        if not self.partitions or not len(shingles):
            return found
        last = len(shingles) - 1
        for k, factor in enumerate(self.factors):
            values = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
            reach = SMALLEST
            least = np.minimum.reduceat(values, np.arange(0, len(values), reach))
            for wanted, tables in self.partitions:
                while reach < wanted:
                    least = np.minimum(least[::2], np.append(least[1::2], least[-1:])[: len(least[::2])])
                    reach *= 2
                # An item may begin in one stretch and end in the next.
                at, items = self._matches(tables[k], np.minimum(least, np.append(least[1:], least[-1:])))
                found.update((i * reach, min((i + 2) * reach - 1, last), item) for i, item in zip(at.tolist(), items.tolist()))
        return found

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                words = words_of(*utf8(piece.column("text")))
                at, shingles = words.runs(self.size)
                owner = words.texts_of(at)
                borders = np.searchsorted(owner, np.arange(len(piece) + 1))
                pairs = {(text, item) for low, high, item in self.candidates(shingles)
                         for text in range(owner[low], owner[high] + 1)}
                rows = []
                for text, item in sorted(pairs):
                    wanted = self.sets[item]
                    shared = int(np.isin(wanted, shingles[borders[text]:borders[text + 1]]).sum())
                    if shared >= self.containment * len(wanted) - 1e-9:
                        rows.append((text, self.ids[item], shared, len(wanted)))
                texts, items, shared, sizes = zip(*rows) if rows else ((), (), (), ())
                yield pa.record_batch({
                    "doc_id": piece.column("id").take(pa.array(texts, pa.int64())), "item_id": pa.array(items, pa.int64()),
                    "n_shared": pa.array(shared, pa.int64()), "n_shingles": pa.array(sizes, pa.int64())})


def contaminations(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8, size: int = 5,
                   hashes: int = 32, items_at_once: int = 20_000, bytes_at_once: int = 16 << 20) -> DataFrame:
    """Which documents hold which test items: (doc_id, item_id, n_shared, n_shingles).

    A document holds an item if at least ``containment`` of the item's distinct
    ``size``-word shingles occur in it.  With 32 hash functions an item at that
    limit is found with a probability over 0.998, a complete one more surely.
    The items are read in blocks of at most about ``items_at_once`` rows and
    ``bytes_at_once`` bytes, each of which goes to all executors.

    NULL texts and items of fewer than ``size`` words match nothing; repeated
    items are searched once; rows with a NULL doc_id or item_id are reported
    with that NULL.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where("text IS NOT NULL").distinct()
    rows, length = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // items_at_once), -(-length // bytes_at_once))
    found = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast(
            Items([r.id for r in chosen], [r.text for r in chosen], size, containment, hashes))
        found.append(texts.mapInArrow(
            lambda batches, shared=shared: shared.value.search(batches), "doc_id long, item_id long, n_shared long, n_shingles long"))
    return reduce(DataFrame.unionByName, found)


def without_contaminated(documents: DataFrame, benchmark: DataFrame, containment: float = 0.8, size: int = 5) -> DataFrame:
    """The documents that hold no test item; rows with a NULL doc_id stay."""
    found = contaminations(documents, benchmark, containment, size).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)
