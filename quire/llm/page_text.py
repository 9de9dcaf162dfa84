"""Main text of web pages by text-to-tag ratio.

The parser's events are cut into lines at block elements. Parts of a page that never
hold its article, such as menus and forms, are skipped by element, role or class
name. For the other lines the ratio of text to tags is smoothed with a Gaussian, so
that a short paragraph among long ones ranks with them, and lines over a threshold
form the content. If it lies in article or main elements, these give the text, else the
innermost element that holds all of it; all their lines are included, short ones too.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm.batches import map_batches

#: Elements that never hold article text.
SKIPPED = frozenset(
    "head script style noscript template iframe object svg canvas nav footer aside form select button dialog menu".split()
)
#: Names in class, id or role that mark such a part, alone or joined with each other, as in cookie-notice.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies share sharing sidebar social sponsor sponsored subscribe toolbar "
    "complementary contentinfo search widget".split()
)
#: Words that may stand beside them in such a name, as in comment-list. Names with any other word, such as has-sidebar
#: or comments-open, tell how an element is laid out and don't hide it.
PART_WORDS = frozenset(
    "area bar block bottom box button buttons container form inner item items links list panel posts primary secondary "
    "section site slot top unit wrap wrapper".split()
)
CONTAINERS = frozenset("html body main article section div table tbody tr td header".split())
BLOCKS = CONTAINERS | SKIPPED | frozenset(
    "address blockquote br caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary th thead tfoot ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements by which a page marks its article.
ARTICLES = frozenset(("article", "main"))
#: Share of the content that these must hold to be taken for the article.
MOST = 0.9


def _names_skipped_part(value: str) -> bool:
    """Whether one of the names in a class, id or role attribute marks a part without article text."""
    for name in value.lower().split():
        words = {word for word in re.split(r"[\W_]+", name) if word and not word[0].isdigit()}
        if words & SKIPPED_NAMES and words <= SKIPPED_NAMES | PART_WORDS:
            return True
    return False


class _Lines(HTMLParser):
    """Collects (text, tags, enclosing containers) for each line outside skipped parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool, tuple[int, ...]]] = [("", False, ())]
        self.parts: list[str] = []
        self.tags = self.elements = 0
        self.articles: set[int] = set()

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.open[-1][2]))
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self.open[-1][0] == "p":
                self.open.pop()  # a block ends the paragraph before it
        self.tags += 1
        if tag == "body":
            del self.open[1:]
        if tag in _VOID:
            return
        _, skipped, path = self.open[-1]
        named = any(name in ("class", "id", "role") and value and _names_skipped_part(value) for name, value in attrs)
        own = tag in SKIPPED or (tag == "header" and "article" not in [name for name, _, _ in self.open])
        if tag in CONTAINERS or own or named:
            self.elements += 1
            if tag in ARTICLES:
                self.articles.add(self.elements)
            hidden = skipped or own or (named and tag not in ("html", "body", *ARTICLES))
            self.open.append((tag, hidden, (*path, self.elements) if tag in CONTAINERS else path))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.parts.append(data)


def smoothed(ratios: np.ndarray, width: float = 1.0) -> np.ndarray:
    """Gaussian mean over neighbouring lines, weighted within the page's ends."""
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    total = np.convolve(ratios, kernel)[reach : reach + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]


def main_text(html: str) -> str:
    """The page's article, white space turned to single spaces; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.lines
    if not lines:
        return ""
    sizes = np.array([len(text) for text, _, _ in lines], float)
    ratios = smoothed(sizes / np.array([max(tags, 1) for _, tags, _ in lines]))
    content = ratios >= min(ratios.std(), ratios.max())
    marked = np.array([not parser.articles.isdisjoint(path) for _, _, path in lines])
    if sizes[content & marked].sum() >= MOST * sizes[content].sum():
        return " ".join(text for (text, _, _), inside in zip(lines, marked, strict=True) if inside)
    around = set.intersection(*(set(path) for (_, _, path), inside in zip(lines, content, strict=True) if inside))
    # elements are numbered as they open, so the last one around all content is the innermost
    chosen = max(around, default=None)
    return " ".join(text for text, _, path in lines if chosen is None or chosen in path)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    Null and empty pages have an empty text. Repeated rows give repeated results; other
    columns are not read.
    """

    def start():
        def score(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            return pa.record_batch(
                {
                    "page_id": batch.column("page_id"),
                    "url": batch.column("url"),
                    "text": pa.array(texts, pa.string()),
                    "n_chars": pa.array(map(len, texts), pa.int64()),
                }
            )

        return score

    return map_batches(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", start)
