"""Language-model scores: the base against plain counts, and the model on documents held out from training."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import log2, log10

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm.followers import Follower, Starts, count_starts, empty_table
from lanewise.llm.mixing import Heads, Mixer, Portion, count, empty_counts, leaning
from lanewise.llm.scoring import held_out, score_documents

SCHEMA = "doc_id long, text string"


def base(rows):
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in rows}
    counts = Counter(w for k, words in tokens.items() if not held_out(k) for w in words)
    total, size = sum(counts.values()), len(counts)
    return {k: (held_out(k), len(words), sum(counts[w] > 0 for w in words), total,
                pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words))) for k, words in tokens.items()}


def corpus():
    draw = random.Random(12)
    parts = "ba be bi ko ku la le mi no ra re si ta te to un".split()
    vocabulary = ["".join(draw.choices(parts, k=draw.choice([1, 2, 2, 3]))) for _ in range(300)]
    word = lambda: draw.choice(vocabulary[:draw.choice([10, 60, 300])]) if draw.random() < 0.9 else "".join(draw.choices(parts, k=4))
    rows = [(i, "\n".join(" ".join(word() for _ in range(draw.randrange(1, 20))) for _ in range(8))) for i in range(400)]
    noise = lambda: "".join(draw.choices("qwxzvjkpfy", k=8))
    keys = [i for i in range(1000, 1400) if held_out(i)]
    copies = [(k, rows[i][1]) for i, k in enumerate(keys[:10]) if not held_out(i)]
    return rows, copies, [(k, " ".join(noise() for _ in range(80))) for k in keys[10:20]]


def test_base_counts_and_better_model_on_held_out_texts(spark):
    rows, copies, noise = corpus()
    odd = [(2000, None), (2001, ""), (2002, "ÀB Ab aB\x1c\n\n x"), (2003, "Ta " * 500)]
    every = rows + copies + noise + odd
    found = {r.doc_id: r for r in score_documents(spark.createDataFrame(every, SCHEMA).repartition(5)).collect()}
    assert {k: tuple(r)[1:6] for k, r in found.items()} == base(every)
    fresh = [found[k] for k, _ in rows if held_out(k)]
    letters = Counter("".join(t for _, t in rows))
    single = -sum(n * log2(n / letters.total()) for n in letters.values()) / letters.total()
    assert max(r.bits_per_byte for r in fresh) < 0.8 * single  # of a model that knows how frequent each letter is
    assert all(found[k].score > 0.5 * found[k].base_score for k, _ in copies)
    assert min(found[k].bits_per_byte for k, _ in noise) > max(r.bits_per_byte for r in fresh)
    assert all(r.score < 0 for r in found.values())


def test_no_documents_or_none_to_learn_from(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    key = next(i for i in range(100) if held_out(i))
    row = score_documents(spark.createDataFrame([(key, "some text")], SCHEMA)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score < 0


def trained(words):
    """A mixer that has seen each word as often as it is listed, and a portion of any words."""
    counts = Counter(words)
    heads = Heads.of([w[:3] for w in counts], list(counts.values()))

    def portion(names):
        ended = sorted(name + b" " for name in names)
        return Portion(ended, np.array([counts[name[:-1]] for name in ended]))

    table = empty_counts()
    count(table, portion(counts))
    return Mixer(leaning(table[..., 0], table[..., 1]), heads), portion


def test_exact_counts_are_those_of_all_tokens_with_the_same_bits():
    draw = random.Random(1)
    words = [bytes(draw.choices(b"ab\x01\xff", k=draw.choice([0, 1, 2, 3, 4, 5, 9]))) for _ in range(300)]
    mixer, portion = trained(words)
    part = portion({*words, b"new", b"abab" * 5})
    seen = part.seen(mixer.heads)
    bits = lambda word: "".join(f"{x:08b}" for x in word + b" ")
    tokens = [bits(word) for word in words]
    names = [part.data[a:a + n].tobytes()[:-1] for a, n in zip(part.starts, part.sizes)]
    for name, start in zip(names, part.starts):
        for at in range(8 * len(name) + 8):
            before = bits(name)[:at]
            found = seen[at % 8, :, start + at // 8]
            assert found.tolist() == [sum(t.startswith(before + x) for t in tokens) for x in "01"], (name, at)


def test_probabilities_of_all_words_sum_to_at_most_one():
    mixer, portion = trained([b"a"] * 5 + [b"ab"] * 2 + [b"b"])
    words = [b""] + [bytes([x]) for x in range(256) if x != 32] + [bytes([x, y]) for x in b"abc" for y in range(256) if y != 32]
    total = (10 ** mixer.score(portion(words))).sum()
    assert 0.3 < total <= 1


def test_no_words_cost_nothing():
    mixer, portion = trained([b"a"])
    assert mixer.score(portion([])).shape == (0,)


def test_words_are_likelier_after_those_they_usually_follow(spark):
    draw = random.Random(3)
    pairs = [("red", "apple"), ("old", "tower"), ("wet", "stone"), ("big", "river")]
    rows = [(i, " ".join(word for _ in range(30) for word in draw.choice(pairs))) for i in range(300)]
    first, second = [i for i in range(1000, 1100) if held_out(i)][:2]
    usual = [word for _ in range(10) for pair in pairs for word in pair]
    swapped = [word for _ in range(10) for (a, _), (_, b) in zip(pairs, pairs[1:] + pairs[:1]) for word in (a, b)]
    assert Counter(usual) == Counter(swapped)
    documents = spark.createDataFrame([*rows, (first, " ".join(usual)), (second, " ".join(swapped))], SCHEMA)
    found = {r.doc_id: r for r in score_documents(documents).collect()}
    assert found[first].base_score == pytest.approx(found[second].base_score)
    assert found[first].score > found[second].score + 20


def test_starts_after_any_word_sum_to_one():
    mixer, _ = trained([b"a"] * 5 + [b"ab"] * 2 + [b"b"])
    table, words = empty_table(), pa.array([b"a", b"ab", b"b"])
    count_starts(table, Starts(words, np.array([0, 1, 0, 2, 0, 1]), np.array([4, 2]), np.array([True, True]), words))
    follower = Follower(table, mixer)
    # Every byte that can come first after "a", each as the start of all words that begin with it.
    singles = [bytes([x]) for x in range(256) if x not in (32, 97)]
    numbers = np.array([n for i in range(len(singles)) for n in (len(singles), i)])
    starts = Starts(pa.array([*singles, b"a"]), numbers, np.array([len(numbers)]), np.array([False]), words)
    total = (10 ** follower.score(starts)[1:-1:2]).sum()
    assert 0.05 < total <= 1
