"""Main-text extraction: block splitting, the chain's algorithms, and accuracy on pages held out from training."""

from __future__ import annotations

import itertools
import math
import time

import pytest

from lanewise.llm.html_blocks import blocks_of
from lanewise.llm.labelled_pages import labelled_pages
from lanewise.llm.main_text import Chain, extract, features_of, standard_model

PAGE = """<!DOCTYPE html><html><head><title>No &amp; title</title><style>p{}</style><script>var t="</p>";</script></head><body>
<div class="cookie-notice">We use cookies. <button>OK</button></div>
<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy this now, today.</div>
<article><h1>A  &lt;title&gt;
 here</h1><p><b>First&nbsp;paragraph, with &amp;amp; and <a href="x">a link</a>.<br><p>Second one.<p>Third</article>
<section id="comments"><h2>Comments</h2><p>I liked this text a lot, thank you.</p></section>
<form class="newsletter"><label>Your address</label></form><footer>&copy; Example &middot; All rights.</footer>"""


def test_blocks_end_where_block_elements_do():
    blocks = blocks_of("a <b>b</b>\n c<p>d<br>e<li>f<script><p>x</script>g < h</li></p>&#105;")
    assert [b.text for b in blocks] == ["a b c", "d e", "f", "g < h", "i"]


def test_tags_without_an_end_are_text():
    assert [b.text for b in blocks_of("""x <a b="1 <p>c</p> '>' <i """)] == ["x <a b=\"1", "c", "'>' <i"]
    assert [b.text for b in blocks_of("""<p title='>' class="a>b">c <q d>e</q> <!f <b""")] == ["c e <!f <b"]


@pytest.mark.parametrize("part", ["<a ", "<a b='", "<!", "<a<", "<a \"", "<div>x", "<b>x", "<b></i>", "<p class=x>x", "</p>", "<ul><li>x", "<div class=c>", "&amp;x<br>"])
def test_time_grows_with_the_page_only(part):
    """Pages of a megabyte, made up of one part over and over, take seconds."""
    began = time.process_time()
    blocks = blocks_of("<article>some text" + part * (1_000_000 // len(part)) + " ' \" >")
    features_of(blocks)
    assert blocks and time.process_time() - began < 20


def test_decoding_and_chances_match_all_label_sequences():
    chain = Chain({}, [[0.7, -0.4], [-1.1, 0.9]])
    scores = [0.3, -1.2, 0.8, 0.1, -0.5]
    value = lambda labels: sum(s for s, y in zip(scores, labels) if y) + sum(chain.moves[a][b] for a, b in zip(labels, labels[1:]))
    every = list(itertools.product((False, True), repeat=len(scores)))
    assert chain.decode(scores) == list(max(every, key=value))
    total = sum(math.exp(value(x)) for x in every)
    chances, expected = chain.chances(scores)
    for at, chance in enumerate(chances):
        assert chance == pytest.approx(sum(math.exp(value(x)) for x in every if x[at]) / total)
    assert expected[0][1] == pytest.approx(sum(math.exp(value(x)) * list(zip(x, x[1:])).count((False, True)) for x in every) / total)
    assert chain.decode([]) == []


def test_labels_pages_it_has_not_seen():
    chain, right, total = standard_model(), 0, 0
    for html, labels in labelled_pages(300, seed=1):
        found = chain.decode(chain.scores(features_of(blocks_of(html))))
        right += sum(a == b for a, b in zip(found, labels))
        total += len(labels)
    assert right / total > 0.97


def test_extracts_the_article_alone(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", PAGE), (4, "u", "<nav><a href='x'>menu</a></nav>")]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A <title> here\nFirst\xa0paragraph, with &amp; and a link.\nSecond one.\nThird"
    assert {(r.page_id, r.url, r.text) for r in found} == {(1, "u", text), (2, None, ""), (3, "u", ""), (None, "u", text), (4, "u", "")}
