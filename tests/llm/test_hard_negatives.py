"""Hard negatives against scoring every pair of rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from lanewise.llm import hard_negatives as module
from lanewise.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, every, positives=5, negatives=5):
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, own, label in rows:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:negatives]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return found


def vectors(draw, n, dimensions):
    centres = [[draw.gauss(0, 1) for _ in range(dimensions)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = draw.choice(centres)
        # Sixteenths stay the same as 32-bit numbers, and they make ties.
        rows.append((i, [round(16 * (x + draw.gauss(0, 0.5))) / 16 for x in centre], draw.randrange(4)))
    return rows


def test_same_rows_as_scoring_every_pair(spark, monkeypatch):
    draw = random.Random(3)
    for dimensions, block in ((2, 4096), (12, 100)):
        monkeypatch.setattr(module, "BLOCK", block)
        monkeypatch.setattr(module, "ANCHORS", 40)
        rows = vectors(draw, 600, dimensions) + [(-10, [0.0] * dimensions, 1), (-20, [1.0], 2), (1000, [], 3), (1010, None, 1), (1020, [1.0] * dimensions, None),
                                                 (1030, [None] * dimensions, 1), (1040, [float("nan")], 1), (1050, [float("inf")], 1), (None, [1.0], 1)]
        rows += [(i + 2000, v, label) for i, v, label in rows[:100]]
        table = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(4)
        found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
        assert len(found) == len(set(found)) and set(found) == brute_force(rows, 10)


def test_search_stops_before_it_has_read_all_rows():
    draw = random.Random(4)
    rows = module.np.array([[draw.randrange(-200, 200), draw.randrange(-200, 200)] for _ in range(4000)])
    lists = module.Lists(rows)
    anchor = module.np.array([100, -3])
    (found, scores), = lists.best(anchor, module.np.ones(4000, bool), [(module.LOWEST, 10**9)], 5)
    assert len(found) < 2000 and sorted(scores)[-5:] == sorted(rows @ anchor)[-5:]


def test_no_rows_no_anchors_and_one_label(spark):
    table = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 1)], SCHEMA)
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0
    assert hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives(table, F.lit(True)).count() == 0
