"""Main text of web pages.

The standard library's parser reports tags and text as they stream by; no tree is
built. Each block of text is a line, with the number of tags that it took. Lines
of an article have much text and few tags, menus the reverse. The ratios are
smoothed along the page with a Gaussian, so that a short paragraph between long
ones counts with them, and lines above a threshold between the two clusters are
content. The article or main element around most of the content is the article; a
page without one gives the smallest part that holds all content.

Within that part the text is taken whole: what markup declares to be something
else (menus, adverts, forms, reader comments and so on) is left out, and nothing
more, however short a paragraph is. A class or id, or a form, only counts as such a
declaration if the element does not hold most of the article: "with-sidebar" may
be the name of a menu's box or of the whole page's, and some web frameworks put the
whole page into a form.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.shared import text_of
from govlens.sources.tables import read_table

#: Elements that never hold article text, and roles and name parts that say so.
SKIPPED_TAGS = frozenset(
    "nav aside footer script style noscript template head title iframe object svg canvas button select"
    " textarea dialog menu audio video".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog alertdialog menu menubar".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager"
    " pagination popup promo promotion related replies respond share sharing sidebar signup skip social sponsor"
    " sponsored sponsors subscribe toolbar widget widgets".split()
)
#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can be the part of the page that holds the article.
PARTS = frozenset("article main section div td body".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose end tag closes what is still open in them.
NESTED = PARTS | SKIPPED_TAGS | frozenset("form header table ul ol dl blockquote figure details fieldset html".split())

#: Elements whose end tag may be missing, as the start of one of these ends them, and
#: the elements in which that holds. A paragraph is ended by any block.
IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
LISTS = frozenset("table ul ol dl menu".split())

_NAME_PART = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")
#: Width of the Gaussian in lines.
SMOOTHING = 1.5
#: Least distance of the two clusters' means (logarithms); closer ones are one.
APART = 1.0


class PageLines(HTMLParser):
    """Collects the lines of a page: text, tags and the part that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open elements that nest: (tag, part number, skipped, suspect number).
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]
        self.parents = [0]
        self.article = {0: False}
        #: Parts that are article or main elements, with their tag.
        self.marked: dict[int, str] = {}
        #: For each element whose name speaks against it, the one around it.
        self.suspects = [0]
        self.lines: list[tuple[str, int, int]] = []
        #: Lines as read: pieces of text with their suspect, tags and part.
        self.read: list[tuple[list[tuple[int, str]], int, int]] = []
        self.text: list[tuple[int, str]] = []
        self.tags = 0

    def _end_line(self) -> None:
        if self.text:
            self.read.append((self.text, self.tags, self.open[-1][1]))
            self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SKIPPED_TAGS:
            self._end_line()
            self._end_implied(tag)
        elif tag == "br":
            self.text.append((0, " "))
        self.tags += 1
        _, part, skipped, suspect = self.open[-1]
        if tag in VOID:
            return
        given = dict(attrs)
        out = skipped or self._is_skipped(tag, given, part)
        suspected = not out and self._is_suspect(tag, given)
        if suspected:
            self.suspects.append(suspect)
            suspect = len(self.suspects) - 1
        if tag in NESTED or suspected or out and not skipped:
            if tag in PARTS and not out:
                self.parents.append(part)
                part = len(self.parents) - 1
                self.article[part] = tag in ("article", "main") or self.article[self.parents[part]]
                if tag in ("article", "main"):
                    self.marked[part] = tag
            self.open.append((tag, part, out, suspect))

    def _end_implied(self, tag: str) -> None:
        """Close elements that the start of ``tag`` ends without an end tag."""
        for ended, limits in (({"p"}, NESTED), (IMPLIED_ENDS.get(tag, ()), LISTS)):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in ended:
                    del self.open[at:]
                elif self.open[at][0] in limits:
                    break

    def _is_skipped(self, tag: str, attrs: dict[str, str | None], part: int) -> bool:
        if tag in ("html", "body", "main", "article"):
            return False
        if tag in SKIPPED_TAGS or (tag == "header" and not self.article[part]):
            return True
        return (attrs.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in attrs

    def _is_suspect(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag == "form":
            return True
        if tag in ("html", "body", "main", "article") or not ("class" in attrs or "id" in attrs):
            return False
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        return any(name.lower() in SKIPPED_NAMES for name in _NAME_PART.findall(names))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in SKIPPED_TAGS:
            self._end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append((self.open[-1][3], data))

    def _join(self, left_out: set[int]) -> list[tuple[str, int, int]]:
        """The lines without the text of some suspects; tags of lines without
        text count with the next."""
        lines, tags = [], 0
        for pieces, more, part in self.read:
            tags += more
            words = " ".join("".join([text for suspect, text in pieces if suspect not in left_out]).split())
            if words:
                lines.append((words, tags, part))
                tags = 0
        return lines

    def _left_out(self) -> set[int]:
        """Suspects that hold no more than half of any long article. Without an
        article element, the main element or the page's content is the article."""
        tag = "article" if "article" in self.marked.values() else "main"
        articles = {part for part, name in self.marked.items() if name == tag}
        counts = [True] * len(self.read)
        if not articles:
            articles = {0}
            lengths = np.array([sum(len(text.strip()) for _, text in pieces) for pieces, _, _ in self.read])
            counts = content_lines(lengths, np.array([tags for _, tags, _ in self.read]))
        leaves: dict[tuple[int, int], int] = defaultdict(int)
        for (pieces, _, part), counted in zip(self.read, counts):
            if counted:
                for suspect, text in pieces:
                    leaves[part, suspect] += len(text.strip())
        held: dict[tuple[int, int], int] = defaultdict(int)
        for (part, suspect), length in leaves.items():
            around = [0]
            while suspect:
                around.append(suspect)
                suspect = self.suspects[suspect]
            while True:
                if part in articles:
                    for each in around:
                        held[part, each] += length
                if not part:
                    break
                part = self.parents[part]
        longest = max((held[part, 0] for part in articles), default=0)
        long = {part: held[part, 0] for part in articles if 2 * held[part, 0] >= longest}
        kept = {suspect for (part, suspect), length in held.items() if part in long and 2 * length > long[part]}
        return set(range(1, len(self.suspects))) - kept

    def finish(self) -> None:
        self.close()
        self._end_line()
        self.lines = self._join(self._left_out() if self.read and len(self.suspects) > 1 else set())


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines are content: smoothed text-to-tag ratio above the threshold
    that parts the ratios into two clusters. All are if there is one cluster."""
    ratio = np.log1p(lengths / np.maximum(tags, 1))
    reach = np.arange(-4, 5)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(ratio, kernel)[4:-4] / np.convolve(np.ones(len(ratio)), kernel)[4:-4]
    threshold = smooth.mean()
    for _ in range(20):
        high = smooth >= threshold
        if high.all() or not high.any():
            break
        middle = (smooth[high].mean() + smooth[~high].mean()) / 2
        if abs(middle - threshold) < 1e-6:
            break
        threshold = middle
    high = smooth >= threshold - 1e-9
    if high.any() and not high.all() and smooth[high].mean() - smooth[~high].mean() < APART:
        return np.ones(len(smooth), bool)
    return high


def main_text(html: str) -> str:
    """The article of one whole page: its blocks in page order, one a line.
    Empty if the page has no text outside of what is skipped."""
    page = PageLines()
    page.feed(html)
    page.finish()
    if not page.lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.lines])
    content = content_lines(lengths, np.array([tags for _, tags, _ in page.lines]))
    weight: dict[int, int] = defaultdict(int)
    for (_, _, part), length, counts in zip(page.lines, lengths.tolist(), content.tolist()):
        if counts:
            while True:
                weight[part] += length
                if part == page.parents[part]:
                    break
                part = page.parents[part]
    # The innermost part with most of the content tells which article it is.
    total = weight[0]
    around = [max((p for p, w in weight.items() if w > 0.6 * total), default=0)]
    while around[-1]:
        around.append(page.parents[around[-1]])
    # Of the article and main elements around it, or else of all parts, the
    # smallest that misses no content.
    marked = {p: weight[p] for p in around if p in page.marked} or weight
    region = max(p for p, w in marked.items() if w == marked[min(marked)])

    def inside(part: int) -> bool:
        while part > region:
            part = page.parents[part]
        return part == region

    return "\n".join(text for text, _, part in page.lines if inside(part))


def extract(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the column ``html`` as ``name``. A null
    page gives an empty text. An existing column called ``name`` is replaced."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(main_text)

    return pages.withColumn(name, run(text_of(html)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
