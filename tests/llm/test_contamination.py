"""Test items in documents against exact containment of every pair."""

from __future__ import annotations

import random

from lanewise.llm.contamination import contaminations


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_finds_the_items_that_exact_containment_finds(spark):
    draw = random.Random(11)
    prose = lambda n: " ".join("w" + str(draw.randrange(3000)) for _ in range(n))
    items = [(i, prose(draw.choice([3, 5, 7, 12, 20, 35, 60, 130]))) for i in range(80)] + [(80, None), (81, ""), (None, prose(30))]
    documents = []
    for i in range(150):
        parts = [prose(draw.choice([0, 4, 30, 3000]))]
        for _ in range(draw.randrange(3)):
            words = (draw.choice(items)[1] or "").split()
            if words and draw.random() < 0.5:
                words[draw.randrange(len(words))] = "changed"
            parts += [" ".join(words), prose(draw.choice([0, 50]))]
        documents.append((i, "\n".join(parts)))
    documents += [(150, None), (151, ""), (None, items[5][1])]
    wanted = {(d, i) for d, text in documents for i, item in items
              if shingles(item) and len(shingles(item) & shingles(text)) >= 0.8 * len(shingles(item))}
    texts = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items + items[:3], "item_id long, text string")
    for at_once in (20_000, 30):
        found = contaminations(texts, tests, items_at_once=at_once).collect()
        assert len(found) == len(wanted) and {(r.doc_id, r.item_id) for r in found} == wanted
    assert contaminations(texts, tests.where("false")).count() == 0
    assert contaminations(texts.where("false"), tests).count() == 0
