"""The main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of text blocks.  Each block votes by the elements around
it and by its text, neighbours tend to agree, and the best sequence of labels
for the whole page is found with the Viterbi algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.html_blocks import Block, Place, blocks_of
from lanewise.llm.labelled_pages import labelled_pages

def place_features(place: Place) -> list[str]:
    """What the elements around a block say about it."""
    region = place.regions[-1]
    return ["always", f"own {place.own}", f"region {region}", f"region {region} {place.own}", f"regions {' '.join(place.regions)}",
            *(f"in {tag}" for tag in place.tags), *(f"named {word}" for word in place.names), *{f"near {word}" for word in place.near}]


def text_features(block: Block) -> list[str]:
    """What a block's length, links and punctuation say about it."""
    text = block.text
    return [f"length {len(text).bit_length()}", f"links {4 * min(block.links, len(text)) // len(text)}",
            f"ends {text[-1] if text[-1] in '.!?:,;' else 'other'}", f"commas {min(3, text.count(','))}", f"first {text[0] if text[0] in '©|»#' else ''}"]


@dataclass
class Chain:
    """Weights of a two-label chain; a label's score is its features' weight, and label False scores 0."""

    weights: dict[str, float] = field(default_factory=dict)
    # moves[a][b]: from label a to label b.
    moves: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, page: list[list[str]]) -> list[float]:
        weight = self.weights.get
        return [sum(weight(f, 0.0) for f in features) for features in page]

    def decode(self, scores: list[float]) -> list[bool]:
        """The best sequence of labels (Viterbi)."""
        (a, b), (c, d) = self.moves
        no, yes, back = 0.0, 0.0, []
        for at, score in enumerate(scores):
            if at:
                back.append((no + a < yes + c, no + b < yes + d))
                no, yes = max(no + a, yes + c), max(no + b, yes + d)
            yes += score
        labels = [yes > no] if scores else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def chances(self, scores: list[float]) -> tuple[list[float], list[list[float]]]:
        """Each block's chance of label True, and the expected number of each move (forward-backward)."""
        moves = [[math.exp(x) for x in row] for row in self.moves]
        local = [math.exp(max(-30.0, min(30.0, s))) for s in scores]
        forward, total = [], (1.0, 1.0)
        for at, yes in enumerate(local):
            if at:
                total = (total[0] * moves[0][0] + total[1] * moves[1][0], total[0] * moves[0][1] + total[1] * moves[1][1])
            size = total[0] + total[1] * yes
            total = (total[0] / size, total[1] * yes / size)
            forward.append(total)
        expected, chances, later = [[0.0, 0.0], [0.0, 0.0]], [], (1.0, 1.0)
        for at in range(len(local) - 1, -1, -1):
            no, yes = forward[at][0] * later[0], forward[at][1] * later[1]
            chances.append(yes / (no + yes))
            if at:
                after = (later[0], later[1] * local[at])
                pairs = [[forward[at - 1][a] * moves[a][b] * after[b] for b in (0, 1)] for a in (0, 1)]
                size = sum(map(sum, pairs))
                for a in (0, 1):
                    for b in (0, 1):
                        expected[a][b] += pairs[a][b] / size
                later = tuple(moves[a][0] * after[0] + moves[a][1] * after[1] for a in (0, 1))
                size = later[0] + later[1]
                later = (later[0] / size, later[1] / size)
        return chances[::-1], expected


def features_of(blocks: list[Block]) -> list[list[str]]:
    known: dict[Place, list[str]] = {}
    for block in blocks:
        if block.place not in known:
            known[block.place] = place_features(block.place)
    return [known[block.place] + text_features(block) for block in blocks]


def train(pages: list[tuple[str, list[bool]]], rounds: int = 8, rate: float = 0.3, decay: float = 1e-5) -> Chain:
    """Fit a chain to labelled pages by gradient steps on the likelihood of each page's labels."""
    chain, squares = Chain(), {}
    examples = [(features_of(blocks_of(html)), labels) for html, labels in pages]

    def step(key, gradient: float, value: float) -> float:
        squares[key] = squares.get(key, 1e-2) + gradient * gradient
        return value + rate * (gradient - decay * value) / math.sqrt(squares[key])

    for _ in range(rounds):
        for features, labels in examples:
            if len(features) != len(labels):
                raise ValueError("a page needs one label per text block")
            chances, expected = chain.chances(chain.scores(features))
            for names, label, chance in zip(features, labels, chances):
                if abs(gradient := label - chance) > 1e-3:
                    for name in names:
                        chain.weights[name] = step(name, gradient, chain.weights.get(name, 0.0))
            for a in (0, 1):
                for b in (0, 1):
                    seen = sum(x == a and y == b for x, y in zip(labels, labels[1:]))
                    chain.moves[a][b] = step((a, b), seen - expected[a][b], chain.moves[a][b])
    return chain


@cache
def standard_model(pages: int = 800) -> Chain:
    """The model fitted to the library's own labelled pages, the same in every process."""
    return train(labelled_pages(pages))


def main_text(html: str | None, chain: Chain) -> str:
    """The page's main text, one block a line."""
    blocks = blocks_of(html or "")
    labels = chain.decode(chain.scores(features_of(blocks)))
    return "\n".join(block.text for block, main in zip(blocks, labels) if main)


def extract(pages: DataFrame, chain: Chain | None = None) -> DataFrame:
    """The main text of every page (page_id, url, html), as (page_id, url, text).

    White space inside a block becomes one space, character references are
    decoded, and blocks are joined by a line break.  A page without main text,
    a NULL html included, has an empty text.
    """
    chain = pages.sparkSession.sparkContext.broadcast(chain or standard_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                texts = [main_text(html.as_py(), chain.value) for html in part.column("html")]
                yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string")
