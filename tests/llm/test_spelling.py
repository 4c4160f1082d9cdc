"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from lanewise.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(texts, least_length, least_count):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found(spark, texts, **settings):
    rows = spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), **settings).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def test_same_pairs_and_chains_as_comparing_all_words(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abé", k=draw.choice([2, 4, 5, 6, 7]))) for _ in range(400)]
    words += ["A" * n for n in range(2, 9)] + ["étÉt", "ÉtÉt", "x" * 1500, "x" * 1501, "x" * 700 + "y" + "x" * 799]
    texts = [draw.choice([" ", ", ", "\n", "9", "ű", "😀"]).join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=50)) for _ in range(120)]
    texts += [None, "", "x" * 1500, "x" * 1500 + " " + "x" * 1501, "x" * 700 + "y" + "x" * 799]
    for length, count in ((5, 3), (2, 1)):
        assert found(spark, texts, least_length=length, least_count=count) == brute_force(texts, length, count)


def test_no_texts_and_repeated_rows(spark):
    assert found(spark, []) == {}
    assert found(spark, ["letter"] * 8 + ["leter"] * 3) == {"letter": (None, "letter", 8, 1, None), "leter": ("letter", "letter", 3, 1, 8)}
