"""The main text of web pages, found by scoring the page's tree.

Every paragraph has points for its length and commas, less the share of it that
is link text. An element takes over half the points of those inside it, so the
element that directly holds most of the prose comes out best. That container is
kept, with those of its siblings that hold prose too; menus, notices, adverts,
forms and comments are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import slices, table

#: A comment, a tag or a declaration. What is still open at the end of the page
#: reaches to the end, as in a browser.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
#: Elements that hold no markup; the page goes on behind their closing tag.
RAW = {name: re.compile(rf"</{name}(?=[\s/>]|\Z)", re.I) for name in (
    "script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")}
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main "
    "menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Blocks that are paragraphs of the element around them.
PARAGRAPHS = frozenset("p pre li dd dt h1 h2 h3 h4 h5 h6 caption figcaption summary".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Open elements that a new one of the same group closes, up to a holder.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol menu dl table select div section article body".split())
#: Elements that are never part of the text.
ASIDE = frozenset("nav aside footer form button select option noscript template svg math head "
                  "dialog menu search object canvas audio video datalist".split())
#: Words in an element's class, id or role that tell the same.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav "
    "navbar navigation menu breadcrumb breadcrumbs pagination pager sidebar aside footer masthead "
    "header cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe "
    "signup login comment comments disqus reply replies respond share sharing social related "
    "recommended widget toolbar complementary contentinfo search".split())
#: Elements that hold the page as a whole; words in their class tell about its layout.
WHOLE = frozenset("html body main article".split())
#: Siblings count as part of the text from this share of the best points on.
SIBLING_SHARE = 0.2


class Page:
    """The elements and text blocks of a page, each element after its parent."""

    def __init__(self, html: str):
        self.tags, self.parents, self.aside = ["#"], [0], [False]
        #: Blocks: element, text, characters inside links.
        self.blocks: list[tuple[int, str, int]] = []
        self.open, self.pieces, self.links, self.linked = [0], [], 0, 0
        at = 0
        while markup := MARKUP.search(html, at):
            self.add_text(html[at:markup.start()])
            at = markup.end()
            name = (markup[2] or "").lower()
            if not name:
                continue
            if markup[1]:
                self.end(name)
            else:
                self.start(name, markup[3])
                if name in RAW:
                    close = RAW[name].search(html, at)
                    at = close.start() if close else len(html)
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, text: str) -> None:
        if text and not self.aside[self.open[-1]]:
            text = unescape(text)
            self.pieces.append(text)
            if self.links:
                self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self.end_block()
            self.close({"p"}, HOLDERS)
        elif name == "br":
            self.pieces.append(" ")
        if name in CLOSED_BY:
            self.close(CLOSED_BY[name], HOLDERS)
        if name in VOID:
            return
        parent = self.open[-1]
        self.tags.append(name)
        self.parents.append(parent)
        self.aside.append(self.aside[parent] or name in ASIDE or self.is_aside(name, attributes))
        self.open.append(len(self.tags) - 1)
        self.links += name == "a"

    def end(self, name: str) -> None:
        if name in BLOCKS:
            self.end_block()
        # A closing tag without its element is ignored; a table's cells are closed from inside.
        self.close({name}, {"table"} if name in BLOCKS and name != "table" else BLOCKS)

    def close(self, names: set[str], holders: frozenset[str] | set[str]) -> None:
        """Close the innermost open element of ``names``, not looking past a holder."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in names:
                self.links -= sum(self.tags[i] == "a" for i in self.open[depth:])
                del self.open[depth:]
                return
            if tag in holders:
                return

    @staticmethod
    def is_aside(name: str, attributes: str) -> bool:
        if not attributes.strip(" /"):
            return False
        found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)}
        if "hidden" in found or found.get("aria-hidden") == "true" or re.search(
                r"display\s*:\s*none", found.get("style", "")):
            return True
        told = " ".join(found.get(k, "") for k in ("class", "id", "role"))
        return name not in WHOLE and name not in HEADINGS and not ASIDE_WORDS.isdisjoint(
            re.split(r"[^a-z]+", told)) or name == "article" and "comment" in told


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by line breaks; "" if there is none."""
    page = Page(html or "")
    if not page.blocks:
        return ""
    count = len(page.tags)
    points, size, linked = [0.0] * count, [0] * count, [0] * count
    for element, text, links in page.blocks:
        size[element] += len(text)
        linked[element] += links
        worth = (len(text) / 100 + text.count(",") + text.count("，")) * (1 - links / len(text))
        points[page.parents[element] if page.tags[element] in PARAGRAPHS else element] += worth
    for element in range(count - 1, 0, -1):
        parent = page.parents[element]
        points[parent] += points[element] / 2
        size[parent] += size[element]
        linked[parent] += linked[element]
    points = [p * (1 - a / n) if n else 0.0 for p, a, n in zip(points, linked, size)]
    best = max(range(count), key=points.__getitem__)
    top = best
    while best and page.tags[best] not in ("article", "main"):
        best = page.parents[best]
    # Prose inside an article stands for the whole article.
    best = best or top
    parent, least = page.parents[best], SIBLING_SHARE * points[best]
    kept = [False] * count
    for element in range(count):
        beside = element and best and page.parents[element] == parent
        kept[element] = element == best or element > 0 and kept[page.parents[element]] or bool(
            beside and size[element] and (points[element] >= least > 0 or (
                page.tags[best] != "article" and page.tags[element] in PARAGRAPHS
                and linked[element] < size[element] / 3)))
    return "\n".join(text for element, text, _ in page.blocks if kept[element])


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    ``text`` is empty for pages without any, null ones included; ``n_chars``
    counts its code points. Further columns are ignored, repeated rows stay.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "html")):
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    found = (pages.select(F.col("page_id").cast("long"), "url", "html")
             .mapInArrow(run, "page_id long, url string, text string"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages in the table ``pages``."""
    return extracted(table(spark, sf_dir, "pages"))
