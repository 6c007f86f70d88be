"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's tree is aligned with that of a
reference page of its host.  Places whose text stays the same on nearly all
pages are template; places that vary show where the article lies.  Menus, footers, adverts,
comments and the like vary too, so elements that say what they are are left out
by name.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised, packed, unpacked
from sensorqa.llm.dom import Node, Slot, align, blocks_below, numbered, parse, slots_of

#: A place is template when this share of the aligned pages has the reference's text there.
CONSTANT_SHARE = 0.9
#: Pages a host needs before its template is judged.
MIN_PAGES = 10
#: Reference pages are broadcast up to this size in all, and joined by host beyond.
BROADCAST_BYTES = 16 << 20

_ASIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
#: Names in class, id or role that mark a block as no part of the article.
_ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertisements advertising sponsor sponsored promo promotion banner cookie cookies consent
gdpr notice notices alert newsletter subscribe signup login sidebar side complementary menu nav navbar navigation breadcrumb breadcrumbs pagination pager
toolbar footer contentinfo masthead topbar comment comments respond replies disqus share sharing social related recommended popup modal overlay hidden
search widget""".split())
#: Of these, the ones that may as well name a part of an article, and so hide nothing within one.
_SURE_NAMES = _ASIDE_NAMES - frozenset("side complementary menu alert banner overlay hidden search widget login notices toolbar masthead".split())
_ARTICLE_TAGS = frozenset("html body main article".split())
_LETTERS = re.compile(r"[^\W\d_]+")


def _named_aside(names: str, listed: frozenset[str]) -> bool:
    """Whether a whole name is listed, or made up of listed words only, as cookie-notice is and has-sidebar is not."""
    return any((words := _LETTERS.findall(name)) and listed.issuperset(words) for name in names.split())


def _is_aside(node: Node, in_article: bool, around: frozenset[int]) -> bool:
    if node.tag in _ARTICLE_TAGS or id(node) in around:
        return False
    return node.tag in _ASIDE_TAGS or (node.tag == "header" and not in_article) or bool(
        node.names and _named_aside(node.names, _SURE_NAMES if in_article else _ASIDE_NAMES))


def _around_articles(root: Node) -> frozenset[int]:
    """The elements that hold every article and main element of the page, whatever they are called."""
    nodes, above = [root], [-1]
    for i, node in enumerate(nodes):  # grows as it goes: parents before what they hold
        parts = [part for part in node.content if isinstance(part, Node)]
        nodes += parts
        above += [i] * len(parts)
    held = [0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        held[above[i]] += held[i] + (nodes[i].tag in ("article", "main"))
    return frozenset(id(n) for n, below in zip(nodes, held) if held[0] and below == held[0])


def _articles(root: Node, around: frozenset[int]) -> list[Node]:
    """The outermost article elements outside asides, or else the main element."""
    found: dict[str, list[Node]] = {"article": [], "main": []}
    rest = [(root, False)]
    while rest:
        node, inside = rest.pop()
        if node.tag in found and not (node.tag == "article" and inside):
            found[node.tag].append(node)
        inside = inside or node.tag == "article"
        rest += [(part, inside) for part in reversed(node.content) if isinstance(part, Node) and not _is_aside(part, False, around)]
    return found["article"] or found["main"][:1]


def _shown(node: Node, in_article: bool, around: frozenset[int]) -> list[int]:
    return list(blocks_below(node, lambda part: _is_aside(part, in_article, around)))


def _text(slot: Slot, texts: list[str]) -> str:
    return "\n".join(texts[i] for i in slot.blocks)


def _outline(html: str | None) -> tuple[Node, list[str], Slot]:
    root, texts = parse(html)
    return root, texts, slots_of([root], "")


def _template_blocks(texts: list[str], outline: Slot, reference: str, template: frozenset[int]) -> set[int]:
    """The page's blocks that lie in template places and hold the reference's text there."""
    _, known, wanted = _outline(reference)
    place = {id(s): i for i, s in enumerate(numbered(wanted))}
    return {block for a, b in align(wanted, outline) if place[id(a)] in template and _text(a, known) == _text(b, texts) for block in b.blocks}


def main_text(html: str | None, reference: str | None = None, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks in page order.

    Article elements that hold nothing but template, as a notice repeated on all
    pages does, are left out beside others; the others are kept whole.  On pages
    without an article or main element the article reaches from the first to the
    last block that is not template, with all between.  Where template outweighs
    that, the article itself is repeated on the host's pages, and all blocks stay.
    """
    root, texts, outline = _outline(html)
    around = _around_articles(root)
    fixed = _template_blocks(texts, outline, reference, template) if template and reference is not None else set()
    articles = _articles(root, around)
    if articles:
        shown = [_shown(n, True, around) for n in articles]
        # Names are wrong about an article that they would leave without any text.
        shown = [own or list(blocks_below(n)) for n, own in zip(articles, shown)]
        shown = [own for own in shown if not fixed.issuperset(own)] or shown
        return "\n\n".join(texts[b] for own in shown for b in own)
    blocks = _shown(root, False, around)
    varying = [i for i, b in enumerate(blocks) if b not in fixed]
    own = blocks[varying[0]:varying[-1] + 1] if varying else []
    if 2 * sum(len(texts[b]) for b in own) >= sum(len(texts[b]) for b in blocks):
        blocks = own
    return "\n\n".join(texts[b] for b in blocks)


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each place of a host's reference page is met, and with the same text."""
    for batch in batches:
        seen: dict[tuple[str, int], list[int]] = defaultdict(lambda: [0, 0])
        for (host, reference), pages in batch.groupby(["host", "reference"], sort=False)["html"]:
            _, known, wanted = _outline(reference)
            place = {id(s): i for i, s in enumerate(numbered(wanted)) if s.blocks}
            for html in pages:
                _, texts, outline = _outline(html)
                for a, b in align(wanted, outline):
                    if id(a) in place:
                        count = seen[host, place[id(a)]]
                        count[0] += 1
                        count[1] += _text(a, known) == _text(b, texts)
        yield pd.DataFrame([(h, p, n, same) for (h, p), (n, same) in seen.items()], columns=["host", "place", "pages", "same"])


def induce_wrappers(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``(host, reference, template)``: a reference page per host and its places that are template.

    All pages count.  A host with few pages, or whose pages show no varying
    place (as when nearly all are copies of one page), has no template.
    """
    rows = pages.select(_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).where("html is not null")
    order = F.xxhash64("html")
    references = materialised(rows.groupBy("host").agg(F.min_by("html", F.struct(order, F.octet_length("html"))).alias("reference")), "wrapper-references")
    places = (_with_host(rows, references).select("host", "reference", "html").mapInPandas(_compare, "host string, place int, pages long, same long")
              .groupBy("host", "place").agg(F.sum("pages").alias("pages"), F.sum("same").alias("same")))
    constant = F.col("same") >= CONSTANT_SHARE * F.col("pages")
    found = places.groupBy("host").agg(
        F.collect_list(F.when(constant & (F.col("pages") >= MIN_PAGES), F.col("place"))).alias("template"), F.count_if(~constant).alias("varying"))
    template = F.when(F.col("varying") > 0, F.col("template")).otherwise(F.array().cast("array<int>"))
    return materialised(references.join(found, "host", "left").select("host", "reference", F.coalesce(template, F.array().cast("array<int>")).alias("template")), "wrappers")


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))


def _with_host(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Joins each row to its host's wrapper; wrappers of a checked size are broadcast, so pages need no shuffle."""
    size = wrappers.agg(F.sum(F.octet_length("reference"))).first()[0] or 0
    return rows.join(F.broadcast(wrappers) if size <= BROADCAST_BYTES else wrappers, "host", "left")


def extract_main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """All rows of ``pages`` with the ``text`` of their article.

    Blocks follow in page order, two line ends apart.  Null or empty pages and
    pages without an article text give an empty text.  Pages without a host in
    their address share one wrapper.
    """
    @F.pandas_udf("string")
    def extract(html: pd.Series, reference: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, r, frozenset(t if t is not None else ())) for h, r, t in zip(html, reference, template)], dtype=object)

    wrappers = induce_wrappers(pages, html_col, url_col)
    rows = packed(pages).withColumn("host", _host(F.col("doc")[url_col]))
    return unpacked(_with_host(rows, wrappers).withColumn("text", extract(F.col("doc")[html_col], "reference", "template")), "text")
