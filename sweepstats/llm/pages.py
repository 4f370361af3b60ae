"""Main text of web pages, without the templates of their sites.

Every element subtree that may belong to a site's template is hashed; Spark
counts in how many different articles of its host each hash occurs. Subtrees that recur
on the pages of a host are deleted; inside articles, where a sentence may well be
quoted, only those that most articles have. So are elements that say what they are:
menus, headers, footers, sidebars, notices, adverts, forms, reader comments.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored

MIN_ARTICLES = 5
ARTICLE_SHARE = 0.5  # of a host's different articles, for a template inside them
ITSELF = 0  # stands for a whole article among its subtrees

UNSEEN = {"script", "style", "head", "title", "noscript", "template", "svg", "math", "canvas", "object",
          "iframe", "audio", "video", "select", "textarea", "button", "datalist"}
FURNITURE = {"nav", "aside", "footer", "form", "menu", "dialog", "header"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
# Whole words of class and id values that name furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|\s)(?:site-|page-|main-|top-|global-)?(?:ads?|adverts?|advertisements?|advertising|sponsored|promos?|banners?|"
    r"sidebars?|navigation|navbar|nav|menus?|breadcrumbs?|cookies?|consent|notices?|alerts?|popups?|modals?|"
    r"newsletter|subscribe|signup|share|sharing|social|related|recommended|comments?|replies|respond|disqus|"
    r"footer|header|masthead|pagination|pager|toolbar|skip-link|login)"
    r"(?:[-_](?:\d+|box|bar|list|area|section|wrapper|container|block|links?|banner|form|thread|unit|slot|item|body|widget))*(?=\s|$)")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
          "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
          "tfoot", "th", "thead", "tr", "ul", "br", "caption", "option"}
# A new element of the second set ends an open one of the first.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "td", "blockquote", "nav", "aside"}
TEMPLATES = {"div", "section", "ul", "ol", "dl", "table", "p", "center"} | FURNITURE
ARTICLES = {"article", "main"}
INLINE = {"a", "abbr", "b", "cite", "code", "em", "font", "i", "label", "small", "span", "strong", "sub", "sup", "time", "u"}
MARKS = {"class", "id", "role", "hidden"}


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    start: int
    furniture: bool
    article: bool = False  # is an article or holds one
    own_article: bool = False


class _Page(HTMLParser):
    """Text pieces of a page, and the ranges of pieces that its elements cover."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.pieces: list[str | None] = []  # None parts blocks
        self.open: list[_Element] = []
        self.unseen = 0  # open elements whose text is not shown
        self.removed: list[tuple[int, int]] = []
        self.articles: list[tuple[int, int]] = []
        self.subtrees: list[tuple[int, int, int]] = []  # hash, start, end
        self.within: list[list[int]] = [[]]  # hashes by the innermost open article; the first list is the page's own
        self.parts: list[tuple[int, int, list[int]]] = []  # start and end of an article, hashes in it
        self.feed(html)
        self.close()
        while self.open:
            self._end()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.pieces.append(None)
            self._imply_ends(tag)
        elif tag in INLINE and not any(name in MARKS for name, _ in attrs):
            return
        if tag in VOID:
            return
        furniture, article = tag in FURNITURE, tag in ARTICLES
        if attrs:
            values = {name: value or "" for name, value in attrs if name in MARKS}
            role = values.get("role", "").lower()
            names = f"{values.get('class', '')} {values.get('id', '')}".lower()
            named = names != " " and tag not in ("html", "body") and bool(FURNITURE_NAMES.search(names))
            furniture = furniture or named or role in FURNITURE_ROLES or "hidden" in values
            article = (article or role == "main") and not named
        if tag == "header" and len(self.within) > 1:
            furniture = False  # an article's header has its title
        self.unseen += tag in UNSEEN
        if article:
            self.within.append([])
        self.open.append(_Element(tag, len(self.pieces), furniture, article, article))

    def _imply_ends(self, tag: str) -> None:
        ends = ENDS.get(tag, set()) | ({"p"} if tag != "br" else set())
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth].tag in ends:
                while len(self.open) > depth:
                    self._end()
            elif self.open[depth].tag in CONTAINERS:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.pieces.append(None)
        for element in reversed(self.open):
            if element.tag == tag:
                while self._end() is not element:
                    pass
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)

    def _end(self) -> _Element:
        element = self.open.pop()
        span = element.start, len(self.pieces)
        self.unseen -= element.tag in UNSEEN
        if element.article and self.open:
            self.open[-1].article = True
        if element.own_article:
            self.articles.append(span)
            self.parts.append((*span, self.within.pop()))
        elif element.furniture and not element.article:
            self.removed.append(span)
        if element.tag in TEMPLATES and not element.article:
            text = " ".join(" ".join(p.split()) if p else "|" for p in self.pieces[span[0]:span[1]]).strip(" |")
            if text:
                # Apart, so that teasers of an article do not count against the article itself.
                place = "article" if len(self.within) > 1 else "page"
                digest = _digest(f"{place} {element.tag} {text}")
                self.subtrees.append((digest, *span))
                self.within[-1].append(digest)
        return element

    def text(self, ranges: list[tuple[int, int]], removed: Iterable[tuple[int, int]]) -> str:
        """Blocks of the ranges without the removed ones, parted by one space."""
        keep = bytearray(len(self.pieces))
        for start, end in ranges:
            keep[start:end] = b"\1" * (end - start)
        for start, end in removed:
            keep[start:end] = bytes(end - start)
        joined = "".join(("\n" if piece is None else piece) if kept else "\n"
                         for piece, kept in zip(self.pieces, keep, strict=True))
        return " ".join(joined.split())

    def occurrences(self) -> set[tuple[int, int, bool, bool]]:
        """(subtree, article, inside, shown): subtrees, the text they stand in, whether
        that is an article, and whether the page's text can have them.

        An article is known by its text, so copies of it are one. What stands
        outside articles belongs to the text of the whole page.
        """
        whole = self.text(self.articles, self.removed)
        only_articles = bool(whole)
        whole = _digest(whole or self.text([(0, len(self.pieces))], self.removed))
        found = {(subtree, whole, False, not only_articles) for subtree in self.within[0]}
        for start, end, subtrees in self.parts:
            article = whole if len(self.parts) == 1 and only_articles else _digest(self.text([(start, end)], self.removed))
            found.update((subtree, article, True, True) for subtree in (ITSELF, *subtrees))
        return found


def main_text(html: str | None, recurring: set[int]) -> str:
    """The article of a page; of a page without one, all that is not furniture or template.

    If every part of a page recurs on its host, the page is a copy of others
    rather than a template, and keeps its recurring parts.
    """
    page = _Page(html or "")
    everything = [(0, len(page.pieces))]
    templates = [(start, end) for digest, start, end in page.subtrees if digest in recurring]
    for ranges in (page.articles, everything):
        for removed in (page.removed + templates, page.removed):
            if ranges and (text := page.text(ranges, removed)):
                return text
    return ""


def host(url: str = "url") -> Column:
    """Host of a URL in lower case; empty for null or other texts."""
    return F.coalesce(F.regexp_extract(F.lower(F.col(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def page_templates(pages: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """(host, page, recurring): per page (host, page, html), its subtrees that are templates of the host.

    They stand on pages with at least ``min_articles`` different articles. Inside
    articles they also stand in ``ARTICLE_SHARE`` of all that the host has. Equal
    articles count as one.
    """
    def occurrences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(site, page, *found) for site, page, html in zip(frame["host"], frame["page"], frame["html"], strict=True)
                    for found in _Page(html or "").occurrences()]
            yield pd.DataFrame(rows, columns=["host", "page", "subtree", "article", "inside", "shown"])

    found = stored(pages.select("host", "page", "html").mapInPandas(
        occurrences, "host string, page long, subtree long, article long, inside boolean, shown boolean"))
    counts = stored(found.select("host", "subtree", "inside", "article").distinct()
                    .groupBy("host", "subtree", "inside").count().where(F.col("count") >= min_articles))
    articles = counts.where(F.col("subtree") == ITSELF).select("host", (F.col("count") * ARTICLE_SHARE).alias("least"))
    recurring = counts.where(F.col("subtree") != ITSELF).join(articles, "host", "left").where(
        ~F.col("inside") | (F.col("count") >= F.col("least")))
    return (found.where("shown").select("host", "page", "subtree").distinct()
            .join(recurring, ["host", "subtree"], "left_semi")
            .groupBy("host", "page").agg(F.collect_list("subtree").alias("recurring")))


def extract_pages(pages: DataFrame, min_articles: int = MIN_ARTICLES) -> DataFrame:
    """page_id, url and the main text of every page (page_id, url, html).

    Character references are decoded; white space becomes one space, also
    between blocks. A null or empty page has an empty text; repeated rows are
    each returned; an empty table gives no rows; other columns are ignored. Pages meet only those templates
    that they have themselves, so a host may have any number of pages and of
    templates.
    """
    keyed = pages.select("page_id", "url", "html", host().alias("host"), F.xxhash64("html").alias("page"))
    joined = keyed.join(stored(page_templates(keyed, min_articles)), ["host", "page"], "left")

    @F.pandas_udf("string")
    def extract(html: pd.Series, recurring: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if r is None else set(r)) for h, r in zip(html, recurring, strict=True)],
                         dtype=object)

    return joined.select("page_id", "url", extract("html", "recurring").alias("text"))
