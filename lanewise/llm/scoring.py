"""How probable each document is under a language model learned from the corpus.

The model codes a text line by line: as a line that training documents hold,
or word by word; which of the two is likelier adapts as the text goes on.
Every word, and the end of the text, is coded by the mixed bit predictors of
``mixing``, and its first bytes with regard to the word before, by ``followers``.
White space and the case of A to Z don't count.

Counts cover the whole corpus and never meet in one place: documents travel in
packs, each pack lists its distinct words and lines, and gets back only their
counts and costs.  The vocabulary is dealt out by the words' first three bytes,
so a task has all words that share more than these.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.followers import COMMON, Follower, Starts, count_starts, empty_table
from lanewise.llm.mixing import CONTEXTS, GATES, HEAD, Heads, Mixer, Portion, count, empty_counts, leaning
from lanewise.llm.scratch import stored
from lanewise.llm.words import LOWER, Words, numbered, pieces, run_hashes, utf8, words_of

PACK = ("pack long, trained long, ids array<long>, words array<int>, sizes array<int>, lines array<int>, line_at array<int>, "
        "low binary, high binary, names array<binary>, counts array<int>")
SCORE = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
         "score double, bits_per_byte double")
PART = "part int, counts binary"
WEIGHTS = "seen long, weights binary"
# Distinct words that one task counts into a table of its own.
WORDS_A_TASK = 500_000
# Tokens of the texts that one task counts into a table of its own.
TOKENS_A_TASK = 10_000_000
# Steps that the mixing weights take at least, over a vocabulary however small.
LEAST_STEPS = 20


def held_out(doc_id: int | None) -> bool:
    """One document in ten isn't learned from, chosen by its id."""
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def words_in_parts(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 18) -> Words:
    """The words of several texts, taken from a few texts at a time: finding them needs many times the memory of a text."""
    parts, low = [], 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1)
        begin = offsets[low]
        words = words_of(data[begin : offsets[high]], offsets[low : high + 1] - begin)
        parts.append((words.hashes, words.starts + begin, words.ends + begin, np.diff(words.first)))
        low = high
    hashes, starts, ends, sizes = (np.concatenate(part) for part in zip(*parts))
    return Words(hashes, starts, ends, np.concatenate([[0], np.cumsum(sizes)]))


def read(texts: pa.Array) -> tuple[np.ndarray, Words, np.ndarray, np.ndarray]:
    """Lower-case bytes, words, each line's first word and end, and each line's fingerprint; lines without a word don't count."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    words = words_in_parts(data, offsets)
    line = np.searchsorted(np.flatnonzero(data == 10), words.starts) + np.repeat(np.arange(len(texts)), np.diff(words.first)) * (len(data) + 1)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    ends = np.append(first[1:], len(line)) if len(first) else first
    return data, words, np.stack([first, ends]), run_hashes(words.hashes ^ np.uint64(0x5555555555555555), first, ends)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs of documents: their distinct words and lines, how often training documents hold each, and the texts as numbers.

    ``words``, ``sizes`` and ``lines`` count each document's words, bytes and
    lines; ``line_at`` has each line's first word and then each line's number;
    ``low`` and ``high`` have each word's number, of which frequent words have
    small ones, split into its lower 16 bits and the rest.
    """
    random = np.random.default_rng()
    for batch in batches:
        for piece in pieces(batch, "text"):
            data, words, lines, line_keys = read(piece.column("text"))
            learned = np.array([not held_out(i) for i in piece.column("id").to_pylist()])
            of_word = np.repeat(learned, np.diff(words.first))
            keys, place = numbered(words.hashes)
            at = np.zeros(len(keys), np.int64)
            at[place] = np.arange(len(place))
            order = np.argsort(-np.bincount(place, minlength=len(keys)), kind="stable")
            place, at = np.argsort(order)[place], at[order]
            raw = data.tobytes()
            names = [raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            rows, row_place = np.unique(line_keys, return_inverse=True)
            counts = np.concatenate([np.bincount(place, of_word, len(keys)), np.bincount(row_place, of_word[lines[0]], len(rows))])
            # No word holds a line break, so it marks the name of a line.
            names += [b"\n" + row.tobytes() for row in rows]
            sizes = np.concatenate([[0], np.cumsum(words.ends - words.starts + 1)])[words.first]
            cells = [piece.column("id"), np.diff(words.first), np.diff(sizes), np.diff(np.searchsorted(lines[0], words.first)),
                     np.concatenate([lines[0], row_place + len(keys)]), None, None, pa.array(names, pa.binary()), counts]
            schema = [pa.int64(), *[pa.int32()] * 4, None, None, pa.binary(), pa.int32()]
            arrays = [None if cell is None else pa.ListArray.from_arrays(
                pa.array([0, len(cell)], pa.int32()), cell if isinstance(cell, pa.Array) else pa.array(cell.astype(kind.to_pandas_dtype())))
                for cell, kind in zip(cells, schema)]
            arrays[5] = pa.array([(place & 0xFFFF).astype("<u2").tobytes()])
            arrays[6] = pa.array([(place >> 16).astype("<u2").tobytes()])
            yield pa.RecordBatch.from_arrays([pa.array([int(random.integers(1 << 62))]), pa.array([int(learned.sum())]), *arrays],
                                             names=[column.split()[0] for column in PACK.split(", ")])


def portions(batches: Iterator[pa.RecordBatch], most: int = 10_000) -> Iterator[Portion]:
    """The words of rows sorted by ``head``, in portions that hold all words of their heads."""
    held, last = [], None

    def portion() -> Portion:
        held.sort()
        return Portion([word for word, _ in held], np.array([n for _, n in held], np.float64))

    for batch in batches:
        for head, name, n in zip(*(batch.column(column).to_pylist() for column in ("head", "name", "n"))):
            if name[:1] in (b"\n", b""):
                continue
            if len(held) >= most and head != last:
                yield portion()
                held = []
            held.append((name + b" ", n))
            last = head
    if held:
        yield portion()


def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's words in the hashed predictors' counts, cut into parts."""
    table = None
    for portion in portions(batches, 100_000):
        table = empty_counts() if table is None else table
        count(table, portion)
    if table is not None:
        for part, values in enumerate(table.reshape(-1, 1 << 16)):
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": [values.tobytes()]})


def listed(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    """The numbers that a row's list holds."""
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)


def word_numbers(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """Each token's number among the words of its pack."""
    low, high = (np.frombuffer(batch.column(name)[row].as_buffer(), "<u2").astype(np.int64) for name in ("low", "high"))
    return low + (high << 16)


def starts_of(batch: pa.RecordBatch, row: int, common: pa.Array) -> Starts:
    """How the words of a pack start, and what they follow."""
    names = batch.column("names")[row].values
    words = names.filter(pc.not_equal(pc.binary_slice(names, 0, 1), b"\n"))
    learned = np.array([not held_out(i) for i in batch.column("ids")[row].values.to_pylist()])
    return Starts(words, word_numbers(batch, row), listed(batch, "words", row), learned, common)


def count_followers(common: pa.Array, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The starts of this task's words by the word before, counted and cut into parts."""
    table = None
    for batch in batches:
        for row in range(len(batch)):
            table = empty_table() if table is None else table
            count_starts(table, starts_of(batch, row, common))
    if table is not None:
        for part, values in enumerate(table.reshape(-1, 1 << 16)):
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": [values.tobytes()]})


def fit_followers(common: pa.Array, model, table, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights of the word before, adapted over all of this task's texts, and the number of tokens that these stand for."""
    follower, seen = Follower(table.value, Mixer(*model.value, weights)), 0
    for batch in batches:
        for row in range(len(batch)):
            starts = starts_of(batch, row, common)
            follower.adapt(starts)
            seen += int(starts.times[starts.learned].sum())
    if seen:
        yield pa.record_batch({"seen": pa.array([seen], pa.int64()), "weights": [follower.weights.tobytes()]})


def lead(common: pa.Array, model, table, weights: np.ndarray, follow: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs without names, but with the log10 probability of the first bytes of each line's words, and of each text's end."""
    follower = Follower(table.value, Mixer(*model.value, weights), follow)
    for batch in batches:
        for row in range(len(batch)):
            starts = starts_of(batch, row, common)
            costs = follower.score(starts)
            sums = np.concatenate([[0.0], np.cumsum(costs[~starts.is_end])])
            first = np.split(listed(batch, "line_at", row), 2)[0]
            pack = batch.slice(row, 1).drop_columns(["names"])
            for name, values in (("led", np.diff(sums[np.append(first, len(sums) - 1)])), ("ended", costs[starts.is_end])):
                pack = pack.append_column(name, pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, pa.float32())))
            yield pack


def add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of equal parts, which come one after another."""
    part, total = None, None
    for batch in batches:
        for at, values in zip(batch.column("part").to_pylist(), batch.column("counts")):
            values = np.frombuffer(values.as_buffer(), np.float32)
            if at != part:
                if part is not None:
                    yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": [total.tobytes()]})
                part, total = at, np.zeros_like(values)
            total = total + values
    if part is not None:
        yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": [total.tobytes()]})


def fit_weights(model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mixing weights adapted over all of this task's words, and the number of tokens that these stand for."""
    mixer, first, steps, seen = Mixer(*model.value), [], 0, 0
    for portion in portions(batches):
        mixer.adapt(portion)
        steps, seen = steps + 1, seen + int(portion.exact.sum())
        if steps <= LEAST_STEPS:
            first.append(portion)
    while first and steps < LEAST_STEPS:
        mixer.adapt(first[steps % len(first)])
        steps += 1
    if steps:
        yield pa.record_batch({"seen": pa.array([seen], pa.int64()), "weights": [mixer.weights.tobytes()]})


def spell(model, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name and count of every word and line, and every word's log10 probability given its first bytes."""
    mixer, lines = Mixer(*model.value, weights), []

    def passed() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_line = pc.equal(pc.binary_slice(batch.column("name"), 0, 1), b"\n")
            lines.append(batch.filter(is_line))
            yield batch.filter(pc.invert(is_line))

    def costs(names, n, spelled: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"name": pa.array(names, pa.binary()), "n": n, "spelled": spelled.astype(np.float32)})

    def of_lines() -> Iterator[pa.RecordBatch]:
        for rows in lines:
            yield costs(rows.column("name"), rows.column("n"), np.zeros(len(rows)))
        lines.clear()

    for portion in portions(passed()):
        yield costs([word[:-1] for word in portion.words], portion.exact.astype(np.int64), mixer.score(portion, HEAD))
        yield from of_lines()
    yield from of_lines()


def score_pack(facts: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokens, distinct, lines_seen, texts_seen = (facts[k] for k in ("tokens", "distinct", "lines", "texts"))
    scale = log10(tokens + 0.1 * (distinct + 1))
    base_end = log10(texts_seen + 0.1) - scale
    for batch in batches:
        for pack in range(len(batch)):
            numbers = lambda name: listed(batch, name, pack)
            ids, n = batch.column("ids")[pack].values.to_pylist(), numbers("counts").astype(float)
            spelled = np.zeros(len(n))
            if batch.column("at")[pack].is_valid:
                n[numbers("at")], spelled[numbers("at")] = numbers("n"), numbers("spelled")
            place = word_numbers(batch, pack)
            base = np.log10(n + 0.1) - scale
            sums = [np.concatenate([[0.0], np.cumsum(values[place])]) for values in (base, spelled, n > 0)]
            first, row_place = np.split(numbers("line_at"), 2)
            copies, by_word = n[row_place].tolist(), (np.diff(sums[1][np.append(first, len(place))]) + numbers("led")).tolist()
            a, line, rows = 0, 0, []
            for doc_id, words, size, lines, end in zip(ids, *(numbers(name).tolist() for name in ("words", "sizes", "lines", "ended"))):
                b, out, until = a + words, held_out(doc_id), line + lines
                score = end + score_lines(copies[line:until], by_word[line:until], 0 if out else 1, lines_seen)
                rows.append((doc_id, out, words + 1, int(sums[2][b] - sums[2][a]) + (texts_seen > 0), tokens,
                             float(sums[0][b] - sums[0][a]) + base_end, score, -score / log10(2) / (size + 1)))
                a, line = b, until
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()))],
                names=[column.split()[0] for column in SCORE.split(", ")])


def score_lines(copies: list[float], by_word: list[float], own: int, lines_seen: int) -> float:
    """log10 probability of a text's lines; ``own`` copies of each line are the text's own and don't count."""
    total, repeated, seen = 0.0, 0.1, 1.0  # the share of repeated lines so far, with a prior of a tenth
    for n, words in zip(copies, by_word):
        share = repeated / seen
        plain, copied = words + log10(1 - share), log10(share * (n - own) / lines_seen) if n > own else -1e9
        high = max(plain, copied)
        line = high + log(10 ** (plain - high) + 10 ** (copied - high)) / log(10)
        total += line
        repeated += min(0.999, 10 ** (copied - line))
        seen += 1
    return total


def summed(parts: DataFrame, table: np.ndarray) -> np.ndarray:
    """The sum of all tasks' tables, of fixed size, in place of an empty one."""
    flat = table.reshape(-1, 1 << 16)
    for row in parts.repartition("part").sortWithinPartitions("part").mapInArrow(add_parts, PART).toLocalIterator():
        flat[row.part] = np.frombuffer(row.counts, np.float32)
    return table


def averaged(fitted: DataFrame, shape: tuple[int, int]) -> np.ndarray | None:
    """The mean of all tasks' weights, by the tokens that they were fitted to; None if there are none."""
    rows = fitted.collect()  # a few numbers a task
    return (sum(r.seen * np.frombuffer(r.weights) for r in rows) / sum(r.seen for r in rows)).reshape(shape) if rows else None


def score_documents(documents: DataFrame) -> DataFrame:
    """Score every whole text (doc_id, text) by a model learned from nine documents in ten.

    ``base_score`` is the log10 probability of the words and one end under
    smoothed word counts, ``score`` that of the model; n_known counts the tokens
    that training documents hold, train_tokens all of their tokens.  A NULL or
    empty text has the end only.  Rows with a NULL doc_id are learned from or
    not like any other, by the text "None" in place of the id.
    """
    spark = documents.sparkSession
    packs = stored(documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(pack_texts, PACK), "packs")
    counted = packs.select(F.explode(F.arrays_zip("names", "counts")).alias("x")).select(F.col("x.names").alias("name"), F.col("x.counts").cast("long").alias("n"))
    ends = packs.select(F.lit(b"").alias("name"), F.col("trained").alias("n"))  # a text ends with an empty word
    names = counted.union(ends).withColumn("head", F.substring("name", 1, HEAD)).repartition("head").groupBy("head", "name").agg(F.sum("n").alias("n"))
    names = stored(names.sortWithinPartitions("head"), "vocabulary")
    is_line = F.substring("name", 1, 1) == F.lit(b"\n")
    facts = names.agg(*(F.coalesce(value, F.lit(0)).cast("long").alias(name) for name, value in (
        ("tokens", F.sum(F.when(~is_line, F.col("n")))), ("distinct", F.count_if(~is_line & (F.col("n") > 0))),
        ("lines", F.sum(F.when(is_line, F.col("n")))), ("texts", F.sum(F.when(F.col("name") == F.lit(b""), F.col("n"))))))).first().asDict()

    known = names.where(~is_line & (F.col("n") > 0))
    heads = known.groupBy("head").agg(F.sum("n").alias("n")).toArrow()  # a number for three bytes: 2**24 at most
    heads = Heads.of(*(heads[name].to_pylist() for name in ("head", "n")))
    learned = known.coalesce(max(1, facts["distinct"] // WORDS_A_TASK))
    counts = summed(learned.mapInArrow(count_bits, PART), empty_counts())
    model = leaning(counts[..., 0], counts[..., 1]), heads
    shared = spark.sparkContext.broadcast(model)
    weights = averaged(known.mapInArrow(partial(fit_weights, shared), WEIGHTS), (GATES, CONTEXTS))

    common = known.where(F.col("n") * COMMON >= facts["tokens"]).select("name").toArrow()["name"].to_pylist()  # COMMON words at most
    common = pa.array(sorted(common), pa.binary())
    texts = packs.select("ids", "words", "low", "high", "names")
    some = texts.coalesce(max(1, facts["tokens"] // TOKENS_A_TASK))
    table = spark.sparkContext.broadcast(summed(some.mapInArrow(partial(count_followers, common), PART), empty_table()))
    follow = averaged(texts.mapInArrow(partial(fit_followers, common, shared, table, weights), WEIGHTS), (GATES, 2))
    costs = names.mapInArrow(partial(spell, shared, weights), "name binary, n long, spelled float").select(F.xxhash64("name").alias("key"), "n", "spelled")

    # A pack that holds all copies of a line knows their number already.
    asked = packs.select("pack", F.posexplode(F.arrays_zip("names", "counts")).alias("at", "x")).select(
        "pack", "at", F.xxhash64("x.names").alias("key"), "x.counts")
    answers = asked.join(costs, "key").where("n <> counts OR spelled <> 0").groupBy("pack").agg(
        *(F.collect_list(name).alias(name) for name in ("at", "n", "spelled")))  # in the same order; lists of numbers are small
    packs = packs.drop("trained")
    schema = ", ".join(f"{name} {kind}" for name, kind in packs.drop("names").dtypes) + ", led array<float>, ended array<float>"
    led = packs.mapInArrow(partial(lead, common, shared, table, weights, follow), schema)
    return led.join(answers, "pack", "left").mapInArrow(partial(score_pack, facts), SCORE)
