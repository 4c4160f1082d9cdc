"""Quality measures against plain Python, and verdicts on small corpora."""

from __future__ import annotations

import random
import re
from collections import Counter

from lanewise.llm.quality import judged, without_rejected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {j for i, w in enumerate(windows) if w in often for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures_match_plain_python(spark):
    draw = random.Random(8)
    word = lambda: draw.choice(["a", "bé", "c#", "🙂", "x<y", "d\x1c", "e\x85f", "g h"])
    texts = [None, "", " \n \t", "one", "a b c d e a b c d e", "a a a a a a a", "\nx\n\nx\n"]
    texts += ["".join(word() + draw.choice([" ", "\n", "\t ", "  "]) for _ in range(draw.randrange(60))) for _ in range(200)]
    frame = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    for r in judged(frame).collect():
        assert tuple(r)[1:7] == counts(texts[r.doc_id]), texts[r.doc_id]


def corpus():
    draw = random.Random(9)
    prose = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    menu = "home about us contact  imprint privacy terms login"
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{prose(60)}", "a") for i in range(40)]  # real text under a shared menu
    rows += [(100 + i, f"{menu}\n{prose(2)}", "a") for i in range(10)]  # hardly anything but the menu
    rows += [(200, f"{menu}\n{prose(2)}", "b")]  # the same on a host where the line is rare
    copy = [prose(40), prose(40), prose(40)]
    for i in range(90):  # near copies of one good text
        changed = [line.split() for line in copy]
        changed[draw.randrange(3)][draw.randrange(40)] = prose(1)
        rows.append((300 + i, "\n".join(map(" ".join, changed)), "a"))
    rows += [(400 + i, "\n".join(copy), "a") for i in range(90)]
    return [(i, text, "en", host, len(text)) for i, text, host in rows]


def test_rejects_documents_that_their_hosts_menu_fills(spark):
    frame = spark.createDataFrame(corpus(), SCHEMA).repartition(4)
    assert {r.doc_id for r in judged(frame).where("NOT kept").collect()} == set(range(100, 110))
    texts = {r.doc_id: r.text for r in without_rejected(frame).collect()}
    before = {r[0]: r[1] for r in corpus() if r[0] not in range(100, 110)}
    assert texts == {i: t.split("\n", 1)[1] if i < 100 else t for i, t in before.items()}


def rejected(spark, texts):
    """Positions of the texts that are not kept, all from one host."""
    frame = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    return {r.doc_id for r in judged(frame).where("NOT kept").collect()}


def prose_of(seed):
    draw = random.Random(seed)
    return lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))


def test_rejects_stubs_on_a_host_that_has_hardly_anything_else(spark):
    prose = prose_of(10)
    menu = prose(40)
    stubs = [f"{menu}\n{prose(10)}" for _ in range(1000)]
    assert rejected(spark, stubs + [f"{menu}\n{prose(200)}" for _ in range(5)]) == set(range(1000))


def test_finds_boilerplate_that_stands_in_each_document_three_times(spark):
    prose = prose_of(11)
    reply = "reply to this message or report it to us"
    texts = [f"{reply}\n{prose(60)}\n{reply}\n{prose(60)}\n{reply}" for _ in range(100)]
    frame = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.text for r in without_rejected(frame).collect()} == {
        i: "\n".join(t.split("\n")[1:4:2]) for i, t in enumerate(texts)}


def test_copies_of_one_page_neither_hide_a_menu_nor_become_boilerplate(spark):
    prose, draw = prose_of(12), random.Random(13)
    menu = "home about us contact imprint privacy terms login"
    page = [prose(draw.choice([12, 20, 40])) for _ in range(30)]
    copies = []
    for i in range(1500):
        lines = [line.split() for line in page]
        for line in draw.sample(lines, i % 4):
            line[draw.randrange(len(line))] = prose(1)
        copies.append("\n".join([menu, *map(" ".join, lines)]))
    stubs = [f"{menu}\n{prose(2)}" for _ in range(200)]
    assert rejected(spark, stubs + [f"{menu}\n{prose(60)}" for _ in range(300)] + copies) == set(range(200))


def test_no_documents_and_extra_columns(spark):
    rows = corpus()[:2] + corpus()[:1] + [(None, *corpus()[3][1:]), (None, None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS line", "2 AS host", "3 AS lines", "4 AS kept")
    assert without_rejected(frame).columns == frame.columns and without_rejected(frame).count() == 4
    assert judged(frame.where("false")).count() == 0
