"""Copied byte strings and suffix order against plain searches."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from lanewise.llm import copied_bytes
from lanewise.llm.copied_bytes import remove_copied_bytes
from lanewise.llm.parsing import repeated_starts

SCHEMA = "doc_id long, text string"


def starts_of_copies(texts, length):
    every = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [[every[t[i:i + length]] > 1 if i + length <= len(t) else False for i in range(len(t))] for t in texts]


def brute_force(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    found = []
    for (key, _), text, copies in zip(rows, texts, starts_of_copies(texts, length)):
        gone = np.zeros(len(text) + 1, bool)
        for i in np.flatnonzero(copies):
            gone[i:i + length] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        found.append((key, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(found, key=str)


def corpus(draw):
    passage = lambda n, letters="abcdefgh é": "".join(draw.choices(letters, k=n))
    shared = [passage(n) for n in (40, 60, 90, 150, 400)]
    texts = ["".join(draw.choice([passage(draw.randrange(80)), draw.choice(shared), draw.choice(shared)[7:70]]) for _ in range(6)) for _ in range(80)]
    texts += [None, "", "=" * 30, "=" * 300, "=-" * 100, "ab" * 31 + passage(50), texts[3], texts[3], "x" + texts[5][:-1], passage(5000, "ab")]
    return texts


def test_same_bytes_go_as_in_a_search_over_all_strings(spark):
    texts = corpus(random.Random(2))
    rows = [*enumerate(texts), (None, texts[7]), (4, texts[4]), (5, "other text " * 9)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for length, most in ((60, 20_000), (60, 3), (61, 0), (33, 20_000)):
        found = sorted((tuple(r)[:4] + (bytes(r.data),) for r in remove_copied_bytes(table, length, most).collect()), key=str)
        assert found == brute_force(rows, length), (length, most)


def test_same_bytes_go_where_a_group_is_too_large_to_order(spark, monkeypatch):
    texts = [(t or "").encode() for t in corpus(random.Random(4))]
    copies = [x for part in starts_of_copies(texts, 40) for x in part]
    assert copied_bytes.copied_starts(texts, 40)[1].tolist() == copies
    monkeypatch.setattr(copied_bytes, "SORTED_BYTES", 10)
    assert copied_bytes.copied_starts(texts, 40)[1].tolist() == copies


def test_suffix_order_finds_all_copies():
    draw = random.Random(6)
    for length in (9, 25, 70):
        texts = [(t or "").encode() for t in corpus(draw)]
        borders = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        found = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), borders, length)
        assert found.tolist() == [x for part in starts_of_copies(texts, length) for x in part]


def test_no_rows(spark):
    assert remove_copied_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
