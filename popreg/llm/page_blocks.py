"""Leaf blocks of an HTML page, with the elements around them and features of both.

A leaf block is the text between two block-level boundaries.  White space in
it is one space, character references are decoded, and scripts, styles and
the page's head are no text.  Pages need not be well formed: an end tag
closes what is open inside its element, and a paragraph or list item ends
where the next one starts.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that begin a new block.  All others are part of the text around them.
BLOCKS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html iframe label legend li main menu nav ol option p pre section select
summary table tbody td textarea tfoot th thead tr ul
""".split())
SILENT = frozenset("head math noscript object script style svg template title".split())
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}, "option": {"option"},
           "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NAMING = {"class", "id", "role", "aria-label", "itemprop"}


class Element(NamedTuple):
    """An open element; what holds for it and all around it is shared with those around it where nothing is new."""

    tag: str
    parent: str
    above: frozenset[str]
    nearest: tuple[str, ...]  # words of the names of the nearest element that has any


_OUTSIDE = Element("", "", frozenset(["above "]), ())


class Block(NamedTuple):
    text: str
    linked: int  # characters of ``text`` that are in links
    inside: Element


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.tags: Counter[str] = Counter()  # of the open elements
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.silent: list[str] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, min(self.linked, len(text)), self.open[-1] if self.open else _OUTSIDE))
        self.parts, self.linked, self.links = [], 0, 0

    def enter(self, tag: str, names: tuple[str, ...]) -> None:
        own = {f"above {tag}", *(f"named {w}" for w in names)}
        around = self.open[-1] if self.open else Element("", "", frozenset(), ())
        above = around.above if own <= around.above else around.above | own
        self.open.append(Element(tag, around.tag, above, names or around.nearest))
        self.tags[tag] += 1

    def leave(self) -> str:
        tag = self.open.pop().tag
        self.tags[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SILENT:
            self.silent.append(tag)
        elif tag == "body":
            self.silent = []
        if tag == "a":
            self.links = 1
        elif tag in ("br", "img", "input", "wbr"):
            self.parts.append(" " if tag != "wbr" else "")
        elif tag in BLOCKS:
            self.flush()
            closes = _CLOSES.get(tag, {"p"})
            while self.open and self.open[-1].tag in closes:
                self.leave()
            if tag != "hr":
                names = " ".join(v or "" for k, v in attrs if k in _NAMING)
                self.enter(tag, tuple(w.lower() for w in _NAME.findall(names)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in self.silent:
            del self.silent[self.silent.index(tag):]
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.flush()
            while self.tags[tag] and self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += self.links * len(data.strip())


def blocks(html: str | None) -> list[Block]:
    """All leaf blocks of a page, in page order."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.blocks


def _step(value: float, limits: tuple[float, ...]) -> int:
    return sum(value >= x for x in limits)


def features(block: Block) -> list[str]:
    """Names of what holds for a block: elements above it, their names' words, and the form of its text."""
    text, n = block.text, len(block.text)
    words, around = text.count(" ") + 1, block.inside
    # The nearest element that has names says most about a block.
    found = around.above.union(f"nearest {w}" for w in around.nearest) | {
        f"in {around.tag}", f"within {around.parent} {around.tag}",
        f"words {_step(words, (2, 4, 8, 16, 32, 64))}", f"links {_step(block.linked / n, (0.01, 0.3, 0.7))}",
        f"stops {_step(sum(map(text.count, '.!?')), (1, 2, 4))}", f"commas {_step(text.count(','), (1, 3))}"}
    if text[-1] in ".!?:…\"”»":
        found |= {"ends"}
    if text[0] in "©®™" or "©" in text:
        found |= {"copyright"}
    return sorted(found)
