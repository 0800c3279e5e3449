"""The main text of web pages, found by how much text each tag path carries.

All blocks of text below the same tags form one path. Articles have paths with
long, punctuated blocks; menus and the like have short ones, mostly links. The
ratio of a path, smoothed over its neighbours on the page, thus tells which
blocks are content. Where these lie in an article element, the whole article is
taken, its short blocks included. Parts that the page itself names as menus,
adverts, comments and so on are left out first.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
NEVER = frozenset(
    "aside button canvas dialog footer head iframe menu nav noscript object script select style svg template textarea".split()
)
# Words in an element's class, ID or role that name something other than the article.
NAMES = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promoted recommended related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe teaser toolbar widget".split()
)
# Elements that don't interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element that starts ends an open one of the first kinds, unless one of the second kinds lies between.
_CELLS, _TERMS = ({"td", "th"}, {"tr", "table"}), ({"dt", "dd"}, {"dl"})
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": _TERMS, "dd": _TERMS, "tr": ({"tr"}, {"table"}), "td": _CELLS, "th": _CELLS}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
MARKS = re.compile(r"[.,;:!?…。、，！？]")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Page(HTMLParser):
    """A page's elements, each with the number of the one around it, and its blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Per element: the one around it, tag, name of its path's last step, and whether it is surely (2) or maybe (1) no article.
        self.elements: list[tuple[int, str, str, int]] = [(0, "", "", 0)]
        self.open, self.tags, self.blocks = [0], Counter(), []
        self.pieces, self.linked, self.silent = [], 0, 0
        self.feed(html)
        if self.rawdata.startswith("<!--"):  # an open comment hides the rest
            self.rawdata = ""
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((next(e for e in reversed(self.open) if self.elements[e][1] not in INLINE), text, self.linked))
        self.pieces, self.linked = [], 0

    def _pop(self, place: int) -> None:
        """Close the element at ``place`` among the open ones, and all within it."""
        tags = [self.elements[e][1] for e in self.open[place:]]
        if any(tag not in INLINE for tag in tags):
            self._end_block()
        self.tags.subtract(tags)
        self.silent -= sum(tag in INLINE and self.elements[e][3] > 0 for e, tag in zip(self.open[place:], tags))
        del self.open[place:]

    def _pop_last(self, tags: set[str], reach: set[str] | None = None) -> None:
        """Close the innermost element of these kinds within ``reach``, by default within inline elements only."""
        if any(self.tags[tag] for tag in tags):
            for place in range(len(self.open) - 1, 0, -1):
                tag = self.elements[self.open[place]][1]
                if tag in tags:
                    return self._pop(place)
                if tag in reach if reach else tag not in INLINE:
                    return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.pieces.append(" " if tag == "br" else "")
            if tag == "hr":
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            self._pop_last({"p"})
        if tag in CLOSES:
            self._pop_last(*CLOSES[tag])
        given = dict(attrs)
        called = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
        names = {w.lower() for w in WORDS.findall(called)} | set(WORDS.findall(called.lower()))
        unseen = "hidden" in given or "display:none" in (given.get("style") or "").replace(" ", "")
        # An article's own header is part of it.
        outside = not self.tags["article"] and not self.tags["main"]
        doubt = int(tag == "form" or bool(names & NAMES) or (outside and "header" in names))
        if tag in NEVER or unseen or (outside and tag == "header"):
            doubt = 2
        self.elements.append((self.open[-1], tag, f"{tag}.{given.get('class') or ''}", doubt))
        self.open.append(len(self.elements) - 1)
        self.tags[tag] += 1
        self.silent += tag in INLINE and doubt > 0

    def handle_endtag(self, tag: str) -> None:
        if self.tags[tag]:
            self._pop(next(p for p in range(len(self.open) - 1, 0, -1) if self.elements[self.open[p]][1] == tag))

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append(data)
            self.linked += len(data) if self.tags["a"] else 0


def main_text(html: str | None) -> str:
    """The article's blocks, in page order with an empty line between; empty if the page has none."""
    page = _Page(html or "")
    count = len(page.elements)
    chars, titled = np.zeros(count, np.int64), np.zeros(count, bool)
    for element, text, _ in page.blocks:
        chars[element] += len(text)
    for element in range(count - 1, 0, -1):
        above, tag, _, doubt = page.elements[element]
        chars[element] *= doubt < 2
        chars[above] += chars[element]
        titled[above] |= doubt < 2 and (titled[element] or tag in ("h1", "main"))
    # An element with a doubtful name may still wrap the whole page: then it holds the title and most of the text.
    sure, out, path, body, paths = [False] * count, [False] * count, [0] * count, [0] * count, {}
    for element in range(1, count):
        above, tag, step, doubt = page.elements[element]
        wraps = titled[element] and 2 * chars[element] > chars[0]
        sure[element] = sure[above] or doubt == 2
        out[element] = out[above] or doubt == 2 or (doubt == 1 and not wraps)
        path[element] = paths.setdefault((path[above], step), len(paths) + 1)
        inner = tag == "article" and page.elements[body[above]][1] != "article"
        body[element] = element if inner or tag == "main" else body[above]
    # If nothing else is left, an article counts even within an element of a doubtful name.
    blocks = [b for b in page.blocks if not out[b[0]]] or [b for b in page.blocks if body[b[0]] and not sure[b[0]]]
    if not blocks:
        return ""
    content = _content([(path[element], text, linked) for element, text, linked in blocks])
    weight: dict[int, int] = defaultdict(int)
    for (element, text, _), good in zip(blocks, content):
        weight[path[body[element]]] += len(text) * bool(good)
    chosen = max(weight, key=weight.get)
    if chosen:
        return "\n\n".join(text for element, text, _ in blocks if path[body[element]] == chosen)
    ends = np.flatnonzero(content)
    first, last = ends[0], ends[-1]
    while first and page.elements[blocks[first - 1][0]][1] in HEADINGS:
        first -= 1
    kept = range(first, last + 1)
    return "\n\n".join(blocks[i][1] for i in kept if content[i] or page.elements[blocks[i][0]][1] in HEADINGS)


def _content(blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """Which blocks, given as path, text and linked characters, have paths that carry text."""
    sums = defaultdict(lambda: np.zeros(3))
    for path, text, linked in blocks:
        sums[path] += (max(0, len(text) - linked), len(MARKS.findall(text)), 1)
    # Characters outside links, and punctuation marks at the length of a phrase, per block of the path.
    ratio = np.array([(sums[path][0] + 20 * sums[path][1]) / sums[path][2] for path, *_ in blocks])
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), np.array([1, 2, 4, 2, 1]) / 10, mode="valid")
    fused = np.sqrt(ratio * smooth)
    return fused >= min(fused.std(), fused.max())


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The ID, URL and main ``text`` of every row of ``pages``; a null page has an empty text."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
