"""Token ids of a corpus in flat binary files, as training code reads them.

A data set is a number of shards in ascending order of doc_id.  Each shard has
three files of little-endian integers without header: ``.bin`` holds the ids of
all its documents one after another, in 16 bits where the vocabulary allows it,
else in 32; ``.idx`` holds 64-bit offsets, one per document and one for the
end; ``.doc`` holds the 64-bit document ids.  A table lists the shards with
their base: the number of ids in all shards before them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.bpe import Recent, byte_characters, read_text
from lanewise.llm.files import create, mapped
from lanewise.llm.scratch import scratch_path, stored

SHARD = "path string, first_doc long, n_docs long, n_tokens long, width int"
# Latin letters that need no composing, and the punctuation that may follow them.
LETTERS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering what words become."""

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != (
                self.tokenizer.encode("a", add_special_tokens=False).ids + self.tokenizer.encode("b", add_special_tokens=False).ids):
            raise ValueError("this tokenizer encodes the space between words")
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.model, self.characters = self.tokenizer.model, dict(enumerate(byte_characters()))
        self.words = Recent(self._word)
        # Letters may skip normalizing and splitting, which take most of the time, if this tokenizer does no more to them.
        self.direct = all(self._letters(*LETTERS.fullmatch(word).groups()) == self._whole(word)
                          for word in ("Straße", "ÀÉÎõü,", "training.", "Internationalisation?!"))

    def _bytes(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _whole(self, word: str) -> bytes:
        return self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _letters(self, letters: str, punctuation: str) -> bytes:
        symbols = letters.lower().encode().decode("latin-1").translate(self.characters)
        return self._bytes([token.id for token in self.model.tokenize(symbols)]) + (self._whole(punctuation) if punctuation else b"")

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.direct and (parts := LETTERS.fullmatch(text)):
            letters, punctuation = parts.groups()
            return self._letters(letters, "") + (self.words[punctuation.encode()] if punctuation else b"")
        return self._whole(text)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.words.__getitem__, (text or "").encode().split()))


@lru_cache(1)
def word_encoder(source: str) -> WordEncoder:
    """The encoder of a tokenizer file; a worker's later tasks go on with the words it knows."""
    return WordEncoder(source)


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and write the ids in ascending order of doc_id.

    ``tokenizer_file`` describes a tokenizer that drops white space.  The files
    go to ``folder``, by default a new one in the shared folder.  Returns the
    table of shards, with the base of each.  A NULL or empty text has the end
    id only; rows with a NULL doc_id come first and keep a NULL id as -1.
    """
    spark = documents.sparkSession
    source = spark.sparkContext.broadcast(read_text(tokenizer_file))
    folder = folder or scratch_path(spark, "tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path = word_encoder(source.value), f"{folder}/{uuid4().hex}"  # a second attempt writes other files
        end = np.array([end_id], f"<u{encoder.width}").tobytes()
        ids, total, file = [], [0], None
        for batch in batches:
            file = file or create(f"{path}.bin")
            for key, text in zip(batch.column("id"), batch.column("text")):
                encoded = encoder.encode(text.as_py()) + end
                file.write(encoded)
                ids.append(-1 if key.as_py() is None else key.as_py())
                total.append(total[-1] + len(encoded) // encoder.width)
        if ids:
            file.close()
            for suffix, values in (("idx", np.array(total, "<u8")), ("doc", np.array(ids, "<i8"))):
                with create(f"{path}.{suffix}") as part:
                    part.write(values.tobytes())
            yield pa.record_batch({
                "path": [path], "first_doc": pa.array([ids[0]], pa.int64()), "n_docs": pa.array([len(ids)], pa.int64()),
                "n_tokens": pa.array([total[-1]], pa.int64()), "width": pa.array([encoder.width], pa.int32())})

    ordered = documents.select(F.col("doc_id").cast("long").alias("id"), "text").repartitionByRange("id").sortWithinPartitions("id")
    shards = stored(ordered.mapInArrow(run, SHARD), "shards")
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_tokens(shards: DataFrame, at_once: int = 1 << 22) -> DataFrame:
    """Every document of a data set, as (doc_id, start, n_tokens, ids).

    start counts the ids of all documents before it; ids are 32-bit
    little-endian integers, whatever width the files have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            with mapped(f"{shard['path']}.idx") as index, mapped(f"{shard['path']}.doc") as keys, mapped(f"{shard['path']}.bin") as data:
                offsets, docs = np.frombuffer(index.read_buffer(), "<u8").astype(np.int64), np.frombuffer(keys.read_buffer(), "<i8")
                low = 0
                while low < len(docs):
                    high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + at_once, side="right")) - 1)
                    data.seek(int(offsets[low]) * shard["width"])
                    ids = np.frombuffer(data.read_buffer(int(offsets[high] - offsets[low]) * shard["width"]), f"<u{shard['width']}")
                    borders = ((offsets[low : high + 1] - offsets[low]) * 4).astype(np.int32)
                    yield pa.record_batch({
                        "doc_id": docs[low:high], "start": offsets[low:high] + shard["base"], "n_tokens": np.diff(offsets[low : high + 1]),
                        "ids": pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(borders), pa.py_buffer(ids.astype("<u4"))])})
                    low = high

    # A number of partitions that is asked for stays, however small the list is: one shard a task.
    return shards.repartition(max(1, shards.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
