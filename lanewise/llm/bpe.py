"""Byte-pair encoding of whole texts, and its exact inverse.

A text is cut into pieces, and each piece starts as a doubly linked list of
byte symbols.  A priority queue holds the pairs that the vocabulary merges, by
merge rank; merged pairs leave stale entries behind, which are skipped when
they surface.  Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0  -     　"
# A stretch without white space and the space before it can't merge with its neighbours.
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The split pattern of byte-level vocabularies.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class Recent(dict):
    """A mapping that computes missing values and remembers the last ``most`` to twice as many of them."""

    def __init__(self, compute: Callable, most: int = 300_000):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key):
        if (value := self.older.get(key)) is None:
            value = self.compute(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if visible, else the next free one from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    names = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class BytePairs:
    """A byte-level vocabulary with merge ranks, from the JSON text of a tokenizer file."""

    def __init__(self, source: str):
        described = json.loads(source)
        model, split = described["model"], described["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or described["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        characters = byte_characters()
        byte = {c: i for i, c in enumerate(characters)}
        ids = model["vocab"]
        strings = {i: bytes(byte[c] for c in token) for token, i in ids.items()}
        self.first = [ids[c] for c in characters]
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        strings |= {i: token.encode() for token, i in self.special.items()}
        self.strings = pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.large_binary())
        self.borders = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = Recent(lambda piece: pack(f"<{len(ids := self.merge(piece.encode()))}i", *ids))
        self.stretches = Recent(lambda stretch: b"".join(map(self.pieces.__getitem__, PIECE.findall(stretch))))

    def merge(self, piece: bytes) -> list[int]:
        """Merge a piece's symbols, lowest rank first and leftmost first among equals."""
        symbols = [self.first[b] for b in piece]
        end, rank_of = len(symbols), self.ranks.get
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # An entry is a rank and the place of the pair's left symbol.
        queue = [rank << 32 | at for at in range(end - 1)
                 if (rank := rank_of(symbols[at] << 32 | symbols[at + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            gone = after[at]
            if gone == end or symbols[at] < 0 or rank_of(symbols[at] << 32 | symbols[gone]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[at], symbols[gone] = merged, _ = self.merged[rank], -1
            after[at] = follower = after[gone]
            if follower < end:
                before[follower] = at
                if (rank := rank_of(merged << 32 | symbols[follower])) is not None:
                    heappush(queue, rank << 32 | at)
            if (previous := before[at]) >= 0 and (rank := rank_of(symbols[previous] << 32 | merged)) is not None:
                heappush(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> bytes:
        """The text's ids as 32-bit integers."""
        if self.special and self.borders.search(text):
            return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self.encode(part)
                            for part in self.borders.split(text) if part)
        return b"".join(map(self.stretches.__getitem__, STRETCH.findall(text)))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids."""
        joined = self.strings.take(ids.flatten())  # one string after another
        offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset :] if len(joined) else np.zeros(1, np.int64)
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        borders = offsets[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(borders, borders[1:])]


@lru_cache(1)
def byte_pairs(source: str) -> BytePairs:
    """The vocabulary of a tokenizer file; a worker's later tasks go on with the pieces it knows."""
    return BytePairs(source)


def lists_of(values: list[bytes], dtype=np.int32) -> pa.ListArray:
    """An Arrow list array from the raw values of each list."""
    width = np.dtype(dtype).itemsize
    offsets = np.fromiter(accumulate((len(v) // width for v in values), initial=0), np.int32, len(values) + 1)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), dtype)))


def read_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """The token ids of every whole text, as (doc_id, ids).

    Special tokens that the vocabulary adds are recognised in the text; none is
    put in.  A NULL or empty text has no ids.  The tokenizer file is read where
    this is called, and its content goes to the executors.
    """
    source = documents.sparkSession.sparkContext.broadcast(read_text(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(source.value)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                ids = [vocabulary.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": lists_of(ids)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of every list of ids, as (doc_id, ids, text); bytes that aren't valid UTF-8 become U+FFFD."""
    source = tokens.sparkSession.sparkContext.broadcast(read_text(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(source.value)
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                texts = pa.array(vocabulary.decode(part.column("ids")), pa.string())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": part.column("ids"), "text": texts})

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
