"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import random
import re

from lanewise.llm.repeats import remove_repeats


WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    first = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            first[run] = min(first.get(run, key), key)
    kept = {}
    for key, text in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - length + 1) if first[tuple(words[i:i + length])] < key
                for j in range(i, i + length)}
        kept[key] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return kept


def test_same_words_go_as_in_a_search_over_all_windows(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefgh") + str(draw.randrange(30))
    passages = [[word() for _ in range(n)] for n in (6, 7, 9, 14, 30)]
    rows = [(i, " ".join(word() for _ in range(draw.randrange(25))) + " \n"
             + "\t".join(draw.choice(passages)) + " " + " ".join(draw.choice(passages)[1:])) for i in range(60)]
    rows += [(70, None), (71, ""), (72, "one two"), (73, rows[0][1]), (74, rows[0][1]), (75, "x " * 40)]
    for length, most in ((6, 50_000), (7, 50_000), (10, 50_000), (7, 3), (6, 0)):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length, most).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == brute_force(rows, length)


def test_no_rows_and_rows_without_id(spark):
    documents = spark.createDataFrame([(None, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeats(documents, 3).collect()) == [0, 0]
    assert remove_repeats(documents.where("false"), 3).count() == 0
