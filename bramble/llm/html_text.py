"""The main text of web pages, found by the ratio of text to tags.

The events of a streaming parser are gathered into lines, one for each block of the page. Lines with
much text for few tags, after smoothing over their neighbours, are split from the others by
two-means clustering. They point to the part of the page that holds the article, and all of that
part is returned, but for menus, notices and other things that surround an article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is no text of the article.
OUTSIDE = frozenset("""
    aside audio button canvas datalist dialog footer form head header iframe map menu nav noscript
    object script select style svg template textarea title video
""".split())
#: Elements that can hold the whole article.
PARTS = frozenset("article body div main section table tbody td tr".split())
#: Elements that start a new line.
BLOCKS = PARTS | frozenset("""
    address blockquote br caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5
    h6 hgroup hr li ol p pre summary tfoot th thead ul
""".split())
#: Elements that an open head can hold; any other one ends it.
IN_HEAD = frozenset("""
    base basefont bgsound head link meta noframes noscript script style template title
""".split())
#: Elements that end without an end tag: for the start tag that ends them, the elements that it ends
#: and those that it does not reach out of.
CELLS, LISTS = ("td", "th"), ("dl", "menu", "ol", "ul")
ENDED_BY = {
    "li": (("li",), LISTS + CELLS), "option": (("option",), ("datalist", "select")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), LISTS + CELLS)),
    **dict.fromkeys(CELLS, (CELLS, ("table",))), "tr": (("tr", *CELLS), ("table",)),
    **dict.fromkeys(("tbody", "tfoot", "thead"),
                    (("caption", "tbody", "tfoot", "thead", "tr", *CELLS), ("table",))),
}
#: Elements that end an open paragraph.
AFTER_P = (BLOCKS - {"body", "br", "caption", *ENDED_BY} | frozenset("""
    aside dd dialog dt footer form header li menu nav
""".split()))
AROUND_P = ("button", "caption", "object", "table", "template", *CELLS)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark a menu, notice, advert or reader comments.
SURROUNDING_WORDS = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|commentlist|"
    r"complementary|consent|contentinfo|cookies?|disclaimer|footer|gdpr|header|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|"
    r"social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])")
SURROUNDING = re.compile(r"(?:^|[\s_-])" + SURROUNDING_WORDS, re.IGNORECASE)
#: A name that starts with such a word, unlike with-sidebar, which can name what stands beside it.
PLAINLY_SURROUNDING = re.compile(r"(?:^|\s)" + SURROUNDING_WORDS, re.IGNORECASE)
#: Names of parts that never hold the article, however much text they have.
ADVERT = re.compile(r"(?:^|\s)(?:ads?|adverts?|advertisement|advertising|consent|cookies?|gdpr|newsletter|"
                    r"popup|promo|sponsor|sponsored|subscribe)(?:$|[\s_-])", re.IGNORECASE)
READERS = re.compile(r"(?:^|\s)(?:comments?|commentlist|replies)(?:$|[\s_-])", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Lines(HTMLParser):
    """Collects the lines of a page and the tree of the parts that they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # of each part: its parent, whether it surrounds the article for sure, and its name if that
        # speaks of surroundings
        self.parents, self.outside, self.named = [0], [False], [""]
        self.heading, self.article = [False], [False]
        self.open = [("", 0)]
        # where the open elements of each tag stand in ``open``, and where those that are PARTS do
        self.places: dict[str, list[int]] = defaultdict(list)
        self.part_places = [0]
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.of: list[int] = []
        self.pieces: list[str] = []
        self.count = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.texts.append(text)
            self.tags.append(self.count)
            self.of.append(self.open[-1][1])
            self.count = 0
        self.pieces = []

    def innermost(self, tags: Iterable[str]) -> int:
        """The place of the last opened element with one of the tags; 0 if none is open."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def end_from(self, place: int) -> None:
        """End the open element at this place and all in it."""
        self.end_line()
        while len(self.open) > place:
            tag, _ = self.open.pop()
            self.places[tag].pop()
            if tag in PARTS:
                self.part_places.pop()

    def end_implied(self, tag: str) -> None:
        """End the open elements that cannot go on when an element with this tag starts."""
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_from(len(self.open) - 1)
        if tag in AFTER_P and self.places["p"] and self.places["p"][-1] > self.innermost(AROUND_P):
            self.end_from(self.places["p"][-1])
        if tag in ENDED_BY:
            ended, around = ENDED_BY[tag]
            while (place := self.innermost(ended)) > self.innermost(around):
                self.end_from(place)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in OUTSIDE:
            self.end_line()
        self.end_implied(tag)
        self.count += 1
        if tag in VOID:
            return
        given = dict(attrs)
        name = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        named = name if tag not in ("html", "body") and SURROUNDING.search(name) else ""
        out = (tag in OUTSIDE or "hidden" in given or given.get("aria-hidden") == "true"
               or bool(HIDDEN.search(given.get("style") or "")))
        part = self.open[-1][1]
        if tag in PARTS or named or out:
            self.parents.append(part)
            self.outside.append(out or self.outside[part])
            self.named.append(named)
            self.heading.append(False)
            self.article.append(tag in ("article", "main"))
            part = len(self.parents) - 1
        elif tag == "h1":
            self.heading[part] = True
        elif tag not in BLOCKS:
            return
        self.places[tag].append(len(self.open))
        if tag in PARTS:
            self.part_places.append(len(self.open))
        self.open.append((tag, part))

    def handle_endtag(self, tag: str) -> None:
        self.count += 1
        if tag in BLOCKS or tag in OUTSIDE:
            self.end_line()
        place = self.innermost((tag,))
        # a stray end tag does not close the part around it
        if place and (tag in PARTS or tag in OUTSIDE or place > self.part_places[-1]):
            self.end_from(place)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)


def smooth(values: np.ndarray, deviation: float = 1.0) -> np.ndarray:
    """Gaussian smoothing over three deviations to both sides."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach ** 2 / (2 * deviation ** 2))
    return np.convolve(np.pad(values, 3, mode="edge"), kernel / kernel.sum(), "valid")


def threshold(values: np.ndarray) -> float:
    """The border between the two clusters of the values (two-means)."""
    border = values.mean()
    for _ in range(50):
        high = values > border
        if not high.any() or high.all():
            break
        moved = (values[high].mean() + values[~high].mean()) / 2
        if abs(moved - border) < 1e-9:
            break
        border = moved
    return border


def dense_lines(page: Lines, lines: list[int]) -> list[int]:
    """Those of the lines that have much text for few tags."""
    ratio = smooth(np.array([len(page.texts[i]) / max(page.tags[i], 1) for i in lines]))
    return [i for i, high in zip(lines, ratio >= threshold(ratio)) if high]


def with_inner(parents: list[int], values: list[int]) -> list[int]:
    """The sum over each part and all parts in it; parts come after their parents."""
    sums = list(values)
    for i in range(len(parents) - 1, 0, -1):
        sums[parents[i]] += sums[i]
    return sums


def text_held(page: Lines, lines: list[int]) -> list[int]:
    """How much text of the lines each part holds."""
    held = [0] * len(page.parents)
    for i in lines:
        held[page.of[i]] += len(page.texts[i])
    return with_inner(page.parents, held)


def surroundings(page: Lines) -> list[bool]:
    """Of each part, whether it is left out.

    A name alone does not leave out a part with the h1 or most of the dense text (nearly all of it
    for reader comments, which can be longer than the article), nor a part that holds an article
    and is not plainly named as surroundings. Adverts and notices are left out even if they have most of
    the text, once an article or text below its heading stands outside all named parts. If names would still leave out most of the dense text,
    as where every paragraph is some-widget, only the plain ones count.
    """
    lines = [i for i, part in enumerate(page.of) if not page.outside[part]]
    if not lines:
        return page.outside
    dense = dense_lines(page, lines)
    held, headings = text_held(page, dense), with_inner(page.parents, page.heading)
    articles = with_inner(page.parents, [a and not o for a, o in zip(page.article, page.outside)])
    free = [not out and not name for out, name in zip(page.outside, page.named)]
    for i in range(1, len(free)):
        free[i] = free[i] and free[page.parents[i]]
    beside = [i for i in lines if free[page.of[i]]]
    article_beside = len(beside) > 1 or any(page.article[page.of[i]] for i in beside)
    adverts = [article_beside and bool(ADVERT.search(name)) for name in page.named]
    for plain_only in (False, True):
        left_out = page.outside[:]
        for i, name in enumerate(page.named):
            if name and not left_out[i] and not headings[i]:
                plain = PLAINLY_SURROUNDING.search(name)
                most = 0.9 if READERS.search(name) else 0.5
                left_out[i] = adverts[i] or held[i] <= most * held[0] and bool(
                    plain or not plain_only and articles[i] == page.article[i])
            left_out[i] |= left_out[page.parents[i]]
            adverts[i] |= adverts[page.parents[i]]
        without = [i for i in dense if not adverts[page.of[i]]]
        if 2 * sum(len(page.texts[i]) for i in without if not left_out[page.of[i]]) >= sum(
                len(page.texts[i]) for i in without):
            break
    return left_out


def main_text(html: str | None) -> str:
    """The article's text with single spaces, or an empty string if the page has none."""
    page = Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    parents, n = page.parents, len(page.parents)
    left_out = surroundings(page)
    lines = [i for i, part in enumerate(page.of) if not left_out[part]]
    if not lines:
        return ""
    held = text_held(page, dense_lines(page, lines))
    heading = with_inner(parents, [h and not o for h, o in zip(page.heading, left_out)])
    children: dict[int, list[int]] = {}
    for i in range(1, n):
        children.setdefault(parents[i], []).append(i)
    part = 0  # down to the article, or else to the smallest part that holds all dense lines
    while not page.article[part] and (below := [
            c for c in children.get(part, ()) if held[c] == held[0]
            and (heading[c] > 0) >= (heading[part] > 0) and not left_out[c]]):
        part = below[0]
    inside = [i == part for i in range(n)]
    for i in range(part + 1, n):
        inside[i] = inside[parents[i]]
    return " ".join(page.texts[i] for i in lines if inside[page.of[i]])


def text_column(html: str | Column) -> Column:
    """The main text of a page; NULL has none."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return texts(html)
