"""The text blocks of an HTML page, each with the elements around it."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html import unescape

TAG = re.compile(r"<(?:(!--)|([!?])|(/?)(?=[a-zA-Z]))")
NAME = re.compile(r"[^\s/>]*")
ATTRIBUTES = re.compile(r"""(?>[^>"']+|"[^"]*"|'[^']*')*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"[\x09-\x0D\x20]+")
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content isn't text of the page.
HIDDEN = frozenset("script style title noscript template textarea select iframe object svg math".split())
# Elements that don't interrupt a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# A new one of these ends an open one of the same list.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# An end tag that is left out isn't looked for beyond these.
SCOPES = frozenset("ul ol dl table article section div nav aside header footer main body form".split())


REGIONS = frozenset("article main nav aside header footer form section table".split())
STYLES = frozenset("b a span i em strong".split())


class Place:
    """What the elements around a text say about it; each adds to what its parent says."""

    def __init__(self, parent: Place | None = None, tag: str = "", names: tuple[str, ...] = ()):
        self.inside: dict[tuple[str, tuple[str, ...]], Place] = {}
        if parent is None:
            self.own, self.regions, self.tags, self.names, self.near = "none", ("none",), frozenset(), frozenset(), ()
            return
        self.own = parent.own if tag in STYLES else tag
        self.regions = parent.regions if tag not in REGIONS else (tag,) if parent.regions == ("none",) else (parent.regions[-1], tag)
        self.tags = parent.tags if tag in parent.tags else parent.tags | {tag}
        self.names = parent.names if parent.names.issuperset(names) else parent.names.union(names)
        self.near = (parent.near + names)[-2:]

    def child(self, tag: str, names: tuple[str, ...]) -> Place:
        """The place inside an element; elements that are alike share it."""
        if (tag, names) not in self.inside:
            self.inside[tag, names] = Place(self, tag, names)
        return self.inside[tag, names]


@dataclass
class Block:
    """A run of text between block elements; ``links`` counts its characters inside links."""

    text: str
    place: Place
    links: int


def names_of(attributes: str) -> tuple[str, ...]:
    """The words in an element's class, id and role, lower-case and without plural s."""
    found = (a or b or c for a, b, c in NAMES.findall(attributes))
    return tuple(dict.fromkeys(word.lower().rstrip("s") for value in found for word in WORDS.findall(value)))


class _Page:
    def __init__(self):
        self.blocks: list[Block] = []
        self.open: list[tuple[str, Place]] = [("", Place())]
        self.times: Counter[str] = Counter()
        self.parts: list[str] = []
        self.place = self.open[0][1]
        self.links = 0

    def text(self, raw: str) -> None:
        around = self.open[-1][1]
        if not self.parts:
            if not raw.strip("\t\n\v\f\r "):
                return
            self.place = around
        self.parts.append(raw)
        if "a" in around.tags:
            self.links += len(raw)

    def end_block(self) -> None:
        if self.parts:
            text = SPACE.sub(" ", unescape("".join(self.parts))).strip(" ")
            if text:
                self.blocks.append(Block(text, self.place, self.links))
            self.parts, self.links = [], 0

    def begin(self, tag: str, names: tuple[str, ...]) -> None:
        self.open.append((tag, self.open[-1][1].child(tag, names)))
        self.times[tag] += 1

    def close(self, tags: tuple[str, ...], beyond: bool = False) -> None:
        """End the innermost open element of ``tags``, and what is open inside it."""
        if not any(self.times[tag] for tag in tags):
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self.times.subtract(tag for tag, _ in self.open[at:])
                del self.open[at:]
                return
            if not beyond and self.open[at][0] in SCOPES:
                return


class _Ends:
    """Where tags end.  Once one has no end, the others' are looked up, as searching for each might read the whole page."""

    def __init__(self, html: str):
        self.html, self.last, self.marks, self.ends = html, html.rfind(">"), None, []

    def after(self, at: int) -> int | None:
        """Behind the first ``>`` from ``at`` on that isn't in quotes."""
        if at > self.last:
            return None
        if self.marks is None:
            if found := ATTRIBUTES.match(self.html, at):
                return found.end()
            self.marks = [mark.start() for mark in re.finditer("""[>"']""", self.html)]
            self.ends, quotes = [None] * (len(self.marks) + 1), {}
            for i in range(len(self.marks) - 1, -1, -1):
                mark = self.html[self.marks[i]]
                self.ends[i] = self.marks[i] + 1 if mark == ">" else self.ends[quotes[mark] + 1] if mark in quotes else None
                quotes[mark] = i
        return self.ends[bisect_left(self.marks, at)]


def blocks_of(html: str) -> list[Block]:
    """All text blocks in page order; missing end tags are supplied as browsers do in the common cases."""
    page, ends, at, seek = _Page(), _Ends(html), 0, 0
    while tag := TAG.search(html, seek):
        start, name = tag.start(), None
        if tag[1]:
            end = html.find("-->", tag.end())
            end = len(html) if end < 0 else end + 3
        elif tag[2]:
            end = html.find(">", tag.end()) + 1 if start < ends.last else None
        else:
            name = NAME.match(html, tag.end())
            end = ends.after(name.end())
        if end is None:  # a tag without an end is text
            seek = name.end() if name else tag.end()
            continue
        if start > at:
            page.text(html[at:start])
        at = seek = end
        if name is None:
            continue
        attributes, name = html[name.end() : end - 1], name[0].lower()
        if name not in INLINE:
            page.end_block()
        elif name == "br":
            page.text(" ")
        if tag[3]:
            page.close((name,), beyond=name not in INLINE)
        elif name in HIDDEN:
            closing = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = seek = closing.end() if closing else len(html)
        elif name not in VOID:
            if name not in INLINE:
                page.close(("p",))
            if name in SIBLINGS:
                page.close(SIBLINGS[name])
            page.begin(name, names_of(attributes) if attributes else ())
    page.text(html[at:])
    page.end_block()
    return page.blocks
