"""Reading HTML into a small tree of blocks, and aligning two such trees."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import isqrt

import numpy as np

#: Elements whose content is never shown as text.  Without an end tag they reach to the end of the page.
UNSEEN = frozenset("script style noscript title iframe textarea".split())
#: The same for drawings, players and controls, but these do not hide anything unless they are closed.
UNSEEN_CLOSED = frozenset("template svg math object canvas audio video".split())
#: Elements that start a block of their own; all others run within a line of text.
BLOCKS = frozenset("""html head body article section main nav aside header footer form fieldset div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd
table caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary dialog hr menu hgroup center""".split())
#: An open element of the first kind ends where one of the second starts.
CLOSES = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:[^>\"'/]|/(?!>)|\"[^\"]*\"|'[^']*')*+/>|<(?P<unseen>" + "|".join(sorted(UNSEEN)) + r")\b[^>]*>.*?(?:</(?P=unseen)\s*>|\Z)"
    r"|<(?P<closed>" + "|".join(sorted(UNSEEN_CLOSED)) + r")\b[^>]*>.*?</(?P=closed)\s*>"
    r"|<(?P<control>button|select)\b[^>]*>(?:[^<]|<(?!/?(?P=control)\b))*+</(?P=control)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.I | re.S)
_NAMES = re.compile(r"\b(class|id|role|hidden|aria-label)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)


@dataclass(slots=True)
class Node:
    """An element that forms a block; ``content`` holds its texts (numbers of blocks) and elements in order."""

    tag: str
    names: str = ""
    content: list = field(default_factory=list)


def parse(html: str | None) -> tuple[Node, list[str]]:
    """The tree of block elements, and the text of each block in page order.

    Missing end tags are supplied as browsers do.  Character references are
    decoded and white space inside a block becomes one space.
    """
    root, texts, line = Node("#root"), [], []
    open_nodes, html, at = [root], html or "", 0

    def end_line() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            open_nodes[-1].content.append(len(texts))
            texts.append(text)
        line.clear()

    for m in _MARKUP.finditer(html):
        line.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            line.append(" ")
        if tag not in BLOCKS:
            continue
        end_line()
        if m["end"]:
            for i in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[i].tag == tag:
                    del open_nodes[i:]
                    break
            continue
        while tag in CLOSES.get(open_nodes[-1].tag, ()):
            open_nodes.pop()
        attributes = m["attributes"] or ""
        names = " ".join(f"{n} {a or b or c}" if n.lower() == "hidden" else a or b or c for n, a, b, c in _NAMES.findall(attributes)) if attributes.strip(" /") else ""
        node = Node(tag, names.lower())
        open_nodes[-1].content.append(node)
        if tag != "hr":
            open_nodes.append(node)
    line.append(html[at:])
    end_line()
    return root, texts


def blocks_below(node: Node, skipped: Callable[[Node], bool] = lambda node: False) -> Iterator[int]:
    """Numbers of the blocks in ``node`` in page order, without those in ``skipped`` elements."""
    open_parts = [iter(node.content)]
    while open_parts:
        part = next(open_parts[-1], None)
        if part is None:
            open_parts.pop()
        elif isinstance(part, int):
            yield part
        elif not skipped(part):
            open_parts.append(iter(part.content))


@dataclass(slots=True)
class Slot:
    """Sibling elements of one kind, taken together: their own texts and the slots below them."""

    label: str
    blocks: list[int]
    below: list[Slot]


#: Elements nested deeper than this count as one with the element around them.
DEEPEST = 100


def slots_of(nodes: list[Node], label: str, depth: int = 0) -> Slot:
    """The page's outline: neighbouring elements of one kind fold into one slot, so repeats of any length align."""
    if depth == DEEPEST:
        return Slot(label, [b for node in nodes for b in blocks_below(node)], [])
    blocks, runs = [], []
    for node in nodes:
        for part in node.content:
            if isinstance(part, int):
                blocks.append(part)
            elif runs and runs[-1][0] == (name := f"{part.tag} {part.names}"):
                runs[-1][1].append(part)
            else:
                runs.append((f"{part.tag} {part.names}", [part]))
    return Slot(label, blocks, [slots_of(own, name, depth + 1) for name, own in runs])


def align(a: Slot, b: Slot) -> list[tuple[Slot, Slot]]:
    """The largest set of pairs of slots that keeps order and ancestry, by simple tree matching.

    Slots of one shape are compared once, whatever their number, and only some
    rows of the table of sizes are kept, so outlines of any size fit.
    """
    return _Matching().pairs(a, b) if a.label == b.label else []


class _Matching:
    """Sizes of the largest matchings between the shapes of two outlines."""

    def __init__(self) -> None:
        self.shapes: dict[tuple, int] = {}
        self.shape_of: dict[int, int] = {}
        self.sizes: dict[tuple[int, int], int] = {}

    def shape(self, slot: Slot) -> int:
        if id(slot) not in self.shape_of:
            self.shape_of[id(slot)] = self.shapes.setdefault((slot.label, *map(self.shape, slot.below)), len(self.shapes))
        return self.shape_of[id(slot)]

    def size(self, a: Slot, b: Slot) -> int:
        """Pairs between two slots of one label."""
        if not a.below or not b.below:
            return 1
        both = self.shape(a), self.shape(b)
        if both not in self.sizes:
            if both[0] == both[1]:
                self.sizes[both] = len(numbered(a))
            else:
                row, after = np.zeros(len(b.below) + 1, np.int32), self.rows(b.below)
                for x in a.below:
                    row = after(row, x)
                self.sizes[both] = int(row[-1]) + 1
        return self.sizes[both]

    def rows(self, columns: list[Slot]) -> Callable[[np.ndarray, Slot], np.ndarray]:
        """The step from one row of the table of sizes to the next."""
        places: dict[str, list[int]] = {}
        for j, y in enumerate(columns):
            places.setdefault(y.label, []).append(j)
        gains: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def after(row: np.ndarray, x: Slot) -> np.ndarray:
            if x.label not in places:
                return row
            if (shape := self.shape(x)) not in gains:
                same = places[x.label]
                gains[shape] = np.array(same), np.array([self.size(x, columns[j]) for j in same], np.int32)
            at, gain = gains[shape]
            best = row.copy()
            best[at + 1] = np.maximum(best[at + 1], row[at] + gain)
            return np.maximum.accumulate(best)

        return after

    def pairs(self, a: Slot, b: Slot) -> list[tuple[Slot, Slot]]:
        if self.shape(a) == self.shape(b):
            return list(zip(numbered(a), numbered(b)))
        after, step = self.rows(b.below), isqrt(len(a.below)) + 1
        row = np.zeros(len(b.below) + 1, np.int32)
        kept = []
        for i, x in enumerate(a.below):
            if i % step == 0:
                kept.append(row)
            row = after(row, x)
        matched, j = [], len(b.below)
        for k in reversed(range(len(kept))):
            part, table = a.below[k * step:(k + 1) * step], [kept[k]]
            for x in part:
                table.append(after(table[-1], x))
            i = len(part)
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    matched.append((part[i], b.below[j]))
        return [(a, b), *(pair for x, y in reversed(matched) for pair in self.pairs(x, y))]


def numbered(slot: Slot) -> list[Slot]:
    """The slot and all below it, parents first."""
    out, rest = [], [slot]
    while rest:
        out.append(rest.pop())
        rest += reversed(out[-1].below)
    return out
