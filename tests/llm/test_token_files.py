"""Token files against the tokenizers library, read back by numpy alone."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from lanewise.llm.token_files import read_tokens, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_files_hold_the_ids_of_the_library_in_order(spark, tmp_path):
    draw = random.Random(4)
    characters = "abcXYZ é̀ßΣς 12's't,.<|>\n\t\x1c\x85　漢🙂"
    texts = ["".join(draw.choice(characters) for _ in range(draw.randrange(80))) for _ in range(300)]
    rows = [(i * 7 % 1000, t) for i, t in enumerate(texts)] + [(2000, None), (2001, ""), (2002, "A<|endoftext|>b <|startoftext|>"), (-5, "first"),
        (2003, "Straße, STRASSE! Ünïcode?! l'été Ångström... o÷o a×b x. .x Aa.b ªº µm don't; can't:")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    shards = write_tokens(frame, FILE, end_id=1, folder=str(tmp_path / "out"))
    library = Tokenizer.from_file(FILE)
    wanted, start = {}, 0
    for key, text in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        wanted[key] = (start, ids)
        start += len(ids)
    found = read_tokens(shards, at_once=100).collect()
    assert {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found} == wanted
    assert all(r.n_tokens == len(wanted[r.doc_id][1]) for r in found)
    files = [r.path for r in shards.orderBy("base").collect()]
    assert np.concatenate([np.memmap(f"{f}.bin", "<u2", "r") for f in files]).tolist() == [i for _, ids in wanted.values() for i in ids]


def test_no_documents(spark):
    assert read_tokens(write_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE, 1)).count() == 0
