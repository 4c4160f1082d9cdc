"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from lanewise.llm import near_duplicates as module
from lanewise.llm.minhash import choose_bands
from lanewise.llm.near_duplicates import near_duplicates


def all_pairs(rows, similarity=0.8):
    sets = {}
    for key, text in rows:
        words = (text or "").split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {a: {b for b in sets if a != b and sets[a] and sets[b]
                 and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])} for a in sets}
    found = {}
    for key in sorted(sets):
        todo, group = [key], {key}
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        found[key] = (min(group), len(links[key]))
    return found


@pytest.mark.parametrize("block", [256, 7])
def test_groups_and_link_counts_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    draw = random.Random(3)
    word = lambda: "w" + str(draw.randrange(400))
    rows = []
    for group in range(12):
        text = [word() for _ in range(150)]
        for _ in range(1 + 4 * group):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(150)] = word()
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    rows += [(900, None), (901, ""), (902, "a b"), (903, " a  b\n"), (904, "a c"), (905, rows[5][1]), (906, rows[5][1])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == all_pairs(rows)


def test_no_rows_and_rows_without_id(spark):
    documents = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert {tuple(r) for r in near_duplicates(documents).collect()} == {(None, None, 0), (1, 1, 0)}
    assert near_duplicates(documents.where("false")).count() == 0


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 64
