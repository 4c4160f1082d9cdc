"""Groups the spelling variants of a corpus's words by composing finite-state machines.

The vocabulary is an acceptor.  Composed with a transducer that makes exactly
one edit, and with the acceptor again, it accepts the pairs of words that differ
by one inserted, deleted or replaced letter.  The composition is taken apart at
its initial states: two such words share their first half or their last one, so
each half names a partition, whose acceptor holds the rest of its words only.
A partition grows with the words that share a half, not with the vocabulary.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.scratch import stored


def count_words(least_length: int, most_held: int = 500_000):
    """Counts of each task's words; a task hands over what it has once it holds ``most_held`` of them."""
    letters = re.compile(rb"[A-Za-z\xC0-\xFF]{%d,}" % least_length)

    def handed(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([word.decode("latin-1") for word in counts], pa.string()),
                                "n": pa.array(counts.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # All letters have one byte in this encoding; what it lacks becomes a question mark.
                counts.update(letters.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > most_held:
                    yield handed(counts)
                    counts = Counter()
        yield handed(counts)

    return run


class Acceptor:
    """A minimal acyclic automaton: states with the same continuations are one state, whichever words lead there."""

    def __init__(self):
        self.states: list[tuple[bool, tuple[tuple[str, int], ...]]] = []
        self.numbers: dict[tuple, int] = {}
        self.common = cache(self._common)
        self.replaced = cache(self._replaced)
        self.inserted = cache(self._inserted)

    def add(self, words: list[str], low: int = 0, high: int | None = None, depth: int = 0) -> int:
        """The state that accepts the ends, from ``depth`` on, of a range of sorted, distinct words."""
        high = len(words) if high is None else high
        final = low < high and len(words[low]) == depth
        low, arcs = low + final, []
        while low < high:
            letter, until = words[low][depth], low + 1
            while until < high and words[until][depth] == letter:
                until += 1
            arcs.append((letter, self.add(words, low, until, depth + 1)))
            low = until
        state = final, tuple(arcs)
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _common(self, one: int, other: int) -> list[str]:
        """The words that both states accept."""
        (final, arcs), (ends, others) = self.states[one], self.states[other]
        found, targets = [""] if final and ends else [], dict(others)
        for letter, target in arcs:
            if letter in targets:
                for word in self.common(target, targets[letter]):
                    found.append(letter + word)
        return found

    def _replaced(self, state: int) -> list[tuple[str, str]]:
        """Pairs of accepted words that differ in one letter."""
        arcs, found = self.states[state][1], []
        for i, (letter, target) in enumerate(arcs):
            for pair in self.replaced(target):
                found.append((letter + pair[0], letter + pair[1]))
            for other, rest in arcs[i + 1 :]:
                for word in self.common(target, rest):
                    found.append((letter + word, other + word))
        return found

    def _inserted(self, short: int, long: int) -> list[tuple[str, str]]:
        """Pairs of a word of one state and a word of the other with one more letter, at the last place that explains it."""
        found, targets = [], dict(self.states[short][1])
        for letter, target in self.states[long][1]:
            for word in self.common(short, target):
                if word[:1] != letter:
                    found.append((word, letter + word))
            if letter in targets:
                for pair in self.inserted(targets[letter], target):
                    found.append((letter + pair[0], letter + pair[1]))
        return found


def one_edit_pairs(rests: list[str], length: int, at_end: bool) -> list[tuple[str, str]]:
    """Pairs of rests one edit apart, of which one at least has ``length`` letters and none has fewer.

    Without ``at_end``, a letter added after the last one doesn't count.
    """
    acceptor, rests = Acceptor(), sorted(rests)
    short = acceptor.add([rest for rest in rests if len(rest) == length])
    long = acceptor.add([rest for rest in rests if len(rest) > length])
    grown = acceptor.inserted(short, long)
    return acceptor.replaced(short) + (grown if at_end else [pair for pair in grown if not pair[1].startswith(pair[0])])


def enumerate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every partition; a partition's rows come one after another."""
    rows = (row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("size", "half", "front", "word", "n"))))
    found, usual = [], sys.getrecursionlimit()
    for (size, half, front), members in groupby(rows, itemgetter(0, 1, 2)):
        members = {word[len(half) :] if front else word[: len(word) - len(half)]: (word, n) for *_, word, n in members}
        if len(members) == 1:
            continue
        sys.setrecursionlimit(max(usual, 4 * size))  # a state calls the next one for each letter
        for one, other in one_edit_pairs(list(members), size - len(half), front):
            found += (members[one] + members[other], members[other] + members[one])
        if len(found) > 50_000:
            yield near_rows(found)
            found = []
    yield near_rows(found)


def near_rows(found: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    kinds = {"word": pa.string(), "n": pa.int64(), "near": pa.string(), "near_n": pa.int64()}
    return pa.record_batch({name: pa.array([row[i] for row in found], kind) for i, (name, kind) in enumerate(kinds.items())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs (word, n, near, near_n) of words (word, n) that are one edit apart.

    Words are distinct and have two letters or more.
    """
    length = F.char_length("word")
    # A word meets words of its own length and longer ones in one pair of partitions, shorter ones in another.
    sizes = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where("size > 1")
    first = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(F.struct(F.left("word", first).alias("half"), F.lit(True).alias("front")),
                     F.struct(F.right("word", F.col("size") - first).alias("half"), F.lit(False).alias("front")))
    partitions = sizes.select("word", "n", "size", F.inline(halves))
    # A number that is asked for keeps small tables, which take long, in several tasks.
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return partitions.repartition(tasks, "size", "half", "front").sortWithinPartitions("size", "half", "front").mapInArrow(
        enumerate_pairs, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """The end (word, root) of every chain of (word, form); each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        if moved.where("further IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(documents: DataFrame, least_length: int = 5, least_count: int = 3, dominance: float = 2) -> DataFrame:
    """Every frequent word of the texts, with the more usual spelling that it may be a variant of.

    Words are maximal runs of A to Z, a to z and the code points U+00C0 to
    U+00FF; only A to Z are lower-cased.  Those with ``least_length`` letters
    and ``least_count`` occurrences in all texts count.  Two words are near if
    one insertion, deletion or replacement of a letter makes one the other.
    ``form`` is the near word with the most occurrences (of several, the first
    in code-point order) if it has ``dominance`` times the word's own at least,
    ``root`` the end of the chain of forms, or the word itself.

    Takes (text) and returns (word, form, root, n, n_near, form_n).  NULL and
    empty texts have no words; repeated rows count as often as they occur.
    """
    if least_length < 2 or dominance <= 1:
        raise ValueError("words need two letters or more, and a form must be more frequent than its variant")
    counts = documents.select("text").mapInArrow(count_words(least_length), "word string, n long")
    vocabulary = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= dominance * F.col("n")
    near = stored(near.withColumns({name: F.when(usual, F.col(name)) for name in ("form", "form_n")}), "near-words")
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
