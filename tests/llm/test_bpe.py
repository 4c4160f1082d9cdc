"""Byte-pair encoding against the tokenizers library, and as an exact round trip."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanewise.llm.bpe import BytePairs, decode, encode, read_text

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairs(read_text(FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def ids(vocabulary, text):
    return memoryview(vocabulary.encode(text)).cast("i").tolist()


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t  ab'sTé1!<|>\x1c\x85\xa0　ßñ漢🙂"), st.characters(codec="utf-8")), max_size=60))
def test_encodes_any_text_as_the_library(vocabulary, library, text):
    wanted = library.encode(text, add_special_tokens=False).ids
    assert ids(vocabulary, text) == wanted
    assert vocabulary.decode(pa.array([wanted], pa.list_(pa.int32()))) == [library.decode(wanted, skip_special_tokens=False)] == [text]


def test_whole_table(spark, library):
    draw = random.Random(2)
    long = " ".join("".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 12))) for _ in range(30_000))
    texts = [None, "", "a<|endoftext|>  b", "  it's\n\n fine ", "a" * 3000, long, long]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decode(encode(frame, FILE), FILE).collect()
    assert {r.doc_id: r.text for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert encode(frame.where("false"), FILE).count() == 0


def test_decodes_lists_that_are_missing_empty_or_cut_inside_a_character(vocabulary):
    library = Tokenizer.from_file(FILE)
    whole = library.encode("漢🙂é", add_special_tokens=False).ids
    lists = [None, [], whole, whole[:1], whole[1:], None, whole[:-1]]
    wanted = [library.decode(ids or [], skip_special_tokens=False) for ids in lists]
    assert vocabulary.decode(pa.array(lists, pa.list_(pa.int32()))) == wanted
    assert vocabulary.decode(pa.array(lists, pa.list_(pa.int32())).slice(3, 3)) == wanted[3:6]
    assert vocabulary.decode(pa.array([], pa.list_(pa.int32()))) == []
