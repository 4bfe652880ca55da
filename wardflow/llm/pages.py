"""Main text of web pages from parser events and smoothed text density.

The standard library's streaming parser turns a page into lines: one for each
block of text, with the number of tags met since the last one. Blocks inside
elements that never hold an article's text (menus, headers, footers, sidebars,
notices, adverts, forms, comments) are marked on the way. The text-to-tag
ratios of the lines are smoothed with a Gaussian, and two-means clustering of
the smoothed ratios sets the threshold that parts content regions from the
rest. The article around most of the dense text is the main content, so its
short paragraphs stay. Without an article element it is the smallest container
with nearly all of the dense text, as an article may be split over several.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SIGMA = 1.0
NEARLY_ALL = 0.9

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("script style template noscript head title svg math iframe object canvas audio video select "
                   "textarea button".split())
ASIDE = frozenset("nav header footer aside form menu dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset("article main".split())
CONTAINERS = ARTICLE | frozenset("body div section td center blockquote".split())
# Names in class, id or role that mark an element as not part of the article. A
# name of several words counts if all of them are listed here or only say where:
# 'cookie-banner' and 'site-header', but not 'has-sidebar' or 'article-header'.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar "
                        "navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget cookie "
                        "cookies consent notice alert popup modal newsletter subscribe share sharing social related "
                        "recommended comment comments disqus login search pagination pager".split())
PLACE_WORDS = frozenset("site main top bottom left right primary secondary global box bar list area section wrapper "
                        "container block inner".split())
_WORDS = re.compile(r"[a-z]+")


def _names_aside(value: str) -> bool:
    names = [set(_WORDS.findall(name)) for name in value.lower().split()]
    return any(words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS for words in names)


class _Lines(HTMLParser):
    """Collects (text, tags met since the last text, number of its mark, number of its container)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []
        self.lines: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        #: The container around each container and whether it is an article; 0 is the page.
        self.around = [(0, False)]
        #: The mark around each mark, whether only a name made it, and the articles inside; 0 is no mark.
        self.marks = [[0, False, 0]]

    def _state(self) -> tuple[bool, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0)

    def asides(self) -> np.ndarray:
        """For each mark, whether it or one around it holds.

        A name is no proof: it doesn't hold around all articles of a page, nor around most of
        its text when hardly any is left without a mark.
        """
        held = np.bincount([mark for _, _, mark, _ in self.lines], [len(text) for text, *_ in self.lines], len(self.marks))
        unmarked, articles = held[0], np.array([mark[2] for mark in self.marks])
        for i in range(len(self.marks) - 1, 0, -1):
            held[self.marks[i][0]] += held[i]
            articles[self.marks[i][0]] += articles[i]
        out = np.zeros(len(self.marks), bool)
        for i, (parent, by_name, _) in enumerate(self.marks[1:], 1):
            doubtful = by_name and (articles[i] == articles[0] > 0 or
                                    held[i] * 2 >= held[0] and unmarked <= (1 - NEARLY_ALL) * held[i])
            out[i] = out[parent] or not doubtful
        return out

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            _, mark, container = self._state()
            self.lines.append((text, self.tags, mark, container))
            self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag == "p" and self.open and self.open[-1][0] == "p":
            self.open.pop()
        silent, mark, container = self._state()
        hidden = any(key == "hidden" for key, _ in attrs)
        if tag in ASIDE:
            # An article's own header holds its title.
            marked = tag != "header" or not self.around[container][1]
        else:
            marked = tag not in ("html", "body") and any(
                _names_aside(value) for key, value in attrs if key in ("class", "id", "role") and value)
        if marked:
            self.marks.append([mark, tag not in ASIDE, 0])
            mark = len(self.marks) - 1
        self.marks[mark][2] += tag in ARTICLE
        if tag in CONTAINERS:
            self.around.append((container, tag in ARTICLE))
            container = len(self.around) - 1
        self.open.append((tag, silent or hidden or tag in SILENT, mark, container))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.parts.append(data)


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing that keeps the level at both ends."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(values)), kernel)[reach:-reach]
    return np.convolve(values, kernel)[reach:-reach] / weight


def content_threshold(values: np.ndarray) -> float:
    """The midpoint between the centres of two clusters on a line."""
    low, high = float(values.min()), float(values.max())
    while True:
        middle = (low + high) / 2
        upper = values >= middle
        centres = (float(values[~upper].mean()) if not upper.all() else low), float(values[upper].mean())
        if centres == (low, high):
            return middle
        low, high = centres


def _main_container(around: list[tuple[int, bool]], own: np.ndarray) -> np.ndarray:
    """For each container, whether it lies in the main one; `own` is the dense text directly in each."""
    held = own.copy()
    for i in range(len(around) - 1, 0, -1):
        held[around[i][0]] += held[i]
    main = int(np.flatnonzero(held * 2 >= held[0])[-1])
    outer = main
    while outer and not around[outer][1]:
        outer = around[outer][0]
    main = outer or int(np.flatnonzero(held >= NEARLY_ALL * held[0])[-1])
    inside = np.zeros(len(around), bool)
    for i, (parent, _) in enumerate(around):
        inside[i] = i == main or inside[parent]
    return inside


def main_text(html: str | None) -> str:
    """The blocks of the main content, two line breaks between each two."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    asides = parser.asides()
    lines = [line for line in parser.lines if not asides[line[2]]]
    if not lines:
        return ""
    size = np.array([len(line[0]) for line in lines], float)
    container = np.array([line[3] for line in lines])
    density = smooth(size / np.maximum(1, [line[1] for line in lines]))
    dense = np.where(density >= content_threshold(density), size, 0)
    inside = _main_container(parser.around, np.bincount(container, dense, len(parser.around)))
    return "\n\n".join(lines[i][0] for i in np.flatnonzero(inside[container]))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for every page; `text` is empty where a page has none.

    Null pages count as empty. Broken markup is read as browsers do where it
    matters here: unclosed elements end with their parent.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(html) for html in batch.pop("html")]
            batch["page_id"] = batch["page_id"].astype("Int64")
            yield batch

    return (pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInPandas(read, "page_id long, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
