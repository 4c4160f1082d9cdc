"""The queries over a small data folder against plain Python, digests included, and the pipeline stage by stage.

All texts, pages and credentials are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from test_copied_bytes import brute_force as without_copies
from test_repeats import brute_force as without_repeats
from test_scoring import base
from tokenizers import Tokenizer

import corpus_pipeline
from lanewise.llm import queries

WORD = re.compile("[^\x20\x09-\x0D]+")
sha256 = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def documents():
    draw = random.Random(11)
    vocabulary = ["".join(draw.choices("abcdefghijklmnoprstuvwyzäé", k=draw.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage, leaked = prose(80), prose(40)
    texts = [prose(120) + ".\n" + prose(60) for _ in range(60)]
    texts += [prose(30) + " " + passage + "\n" + prose(30), passage + " " + prose(90), texts[0], texts[1] + " end", prose(100) + " " + leaked + " " + prose(50)]
    texts += [prose(70) + " password: hunter2hunter2 " + prose(50), "AKIA" + "ABCD" * 4, "same line here\n" * 40, "one two three four five six " * 9, "# | $ " * 8]
    texts += ["", None, " \t\n", "=" * 700, "naïve\u2028Text\x1c 😀 <|endoftext|> \x00"]
    return [(i, text, "en", f"site{i % 3}", len(text or "")) for i, text in enumerate(texts)], [(1, leaked), (2, None), (3, "not in any document at all or so")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows, items = documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"http://example.org/{i}", text and f"<article><p>{text}</p></article>") for i, text, *_ in rows]
    spark.createDataFrame(pages + [(100, None, pages[0][2])], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def rows_of(frame):
    rows = frame.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


TEXTS = {i: text for i, text, *_ in documents()[0]}


def test_token_digests(spark, folder):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.no_truncation()
    coder.no_padding()
    ids = {i: coder.encode(text or "", add_special_tokens=False).ids for i, text in TEXTS.items()}
    assert rows_of(queries.token_digests(spark, folder)) == {
        i: (len(x), sha256(",".join(map(str, x))), sha256(coder.decode(x, skip_special_tokens=False))) for i, x in ids.items()}


def test_stored_tokens(spark, folder):
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coder.no_truncation()
    coder.no_padding()
    expected, start = {}, 0
    for i, text in sorted(TEXTS.items()):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert rows_of(queries.stored_tokens(spark, folder)) == expected


def test_document_quality(spark, folder):
    found = rows_of(queries.document_quality(spark, folder))
    for i, text in TEXTS.items():
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        runs = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4))
        repeated = {j + k for j in range(len(words) - 4) if runs[tuple(words[j:j + 5])] > 1 for k in range(5)}
        copies = sum(bool(WORD.search(line)) and line in lines[:j] for j, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert found[i][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated), failed), i
        assert not (failed and found[i][6])


def test_removed_passages_and_strings(spark, folder):
    rows = list(TEXTS.items())
    assert rows_of(queries.repeat_removal(spark, folder)) == {
        i: (n, removed, sha256(text)) for i, (n, removed, text) in without_repeats(rows, 50).items()}
    assert rows_of(queries.copied_byte_removal(spark, folder)) == {i: (n, removed, spans, sha256(data)) for i, n, removed, spans, data in without_copies(rows, 200)}


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    expected = {}
    for i, data in pages.items():
        last = max(j for j in pages if pages[j] == data)
        again = len(data) >= 1000 and i != last
        expected[i] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", last if again else None, True)
    assert rows_of(queries.archived_pages(spark, folder)) == expected
    assert any(row[2] == "revisit" for row in expected.values())


def test_scores_texts_and_groups(spark, folder):
    assert {i: row[:5] for i, row in rows_of(queries.language_model_scores(spark, folder)).items()} == base(list(TEXTS.items()))
    texts = rows_of(queries.page_texts(spark, folder))
    assert all(n == len(text) for _, text, n in texts.values())
    groups = rows_of(queries.near_duplicate_groups(spark, folder))
    assert groups[0][0] == groups[62][0] and groups[1][0] == groups[63][0] != groups[0][0] and len(groups) == len(TEXTS)
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()} == {(64, 1)}


def test_pipeline_stage_by_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "token ids" or docs.columns == before.columns
        assert kept[name] <= {r.doc_id for r in before.select("doc_id").collect()}
    clean = set(range(2, 60))
    assert all(clean <= ids for ids in kept.values())
    assert not kept["quality rules"] & {67, 68, 69, 70, 71, 72}
    assert len(kept["near duplicates"] & {0, 62}) == len(kept["near duplicates"] & {1, 63}) == 1
    assert 64 in kept["near duplicates"] and 64 not in kept["benchmark leaks"]
    assert kept["token ids"] == kept["secrets"] == kept["benchmark leaks"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == kept["token ids"]
