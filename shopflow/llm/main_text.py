"""The main text of web pages by scoring their element tree.

Every block of text passes points to the elements around it: one to start with,
one for each comma and up to three for its length, less the share of its text
that is link text. The element with most points holds the article, together with
the article or main element around it, if there is one. Its siblings are kept if
they have a fifth of its points, and paragraphs, headings and sections beside it
if they read like text. Elements that never belong to an article (menus, forms,
scripts, notices, adverts, comments) are left out first, but not a form or a
layout element with such a name that is wrapped around the article itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT_OUT = frozenset("""
    aside button canvas datalist dialog fieldset footer head header iframe input label menu nav noscript object
    script select style svg template textarea title
""".split())
UNWANTED = frozenset("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer
    header masthead menu modal nav navbar navigation newsletter notice popup promo related respond share sharing sidebar
    social sponsor sponsored subscribe toolbar widget
""".split())
# Of these, names of things that have a text of their own, so much text alone doesn't make them the article.
OWN_TEXT = frozenset("""
    ad ads advert advertisement comment comments consent cookie cookies disclaimer disqus newsletter notice popup promo related
    respond sponsor sponsored subscribe widget
""".split())
BLOCKS = frozenset("""
    address article blockquote body center dd details div dl dt figcaption figure form h1 h2 h3 h4 h5 h6 hr html li main ol p pre
    section summary table tbody td tfoot th thead tr ul
""".split())
PARAGRAPHS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
INLINE = frozenset("button label".split())  # left out on their own, but words of a sentence in a paragraph
BESIDE = PARAGRAPHS | {"section"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where another one of these begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
           "option": {"option"}, "head": {"body"}}
_NAMES = re.compile(r"[a-z]+")


class _Page(HTMLParser):
    """Collects the blocks of text of a page and the tree of elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.out = [0], ["html"], [False]
        self.names: list[set[str]] = [set()]  # those of UNWANTED that an element has
        self.open = [0]
        self.inside: Counter[str] = Counter()  # open elements by tag
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            element = next((e for e in reversed(self.open) if self.tag[e] in BLOCKS), 0)
            self.blocks.append((element, text, self.linked))
        self.pieces, self.linked = [], 0

    def leave(self, position: int) -> None:
        self.inside.subtract(self.tag[e] for e in self.open[position:])
        del self.open[position:]

    def splits(self, tag: str) -> bool:
        """Whether an element of this kind ends the text before it here."""
        return tag in BLOCKS or tag in LEFT_OUT and not (tag in INLINE and any(self.inside[t] for t in PARAGRAPHS))

    def unwanted_names(self, tag: str, known: dict[str, str | None]) -> set[str]:
        words = " ".join(known.get(a) or "" for a in ("class", "id", "role")).lower().split()
        parts = [set(_NAMES.findall(w)) for w in words]
        if tag in PARAGRAPHS:  # a paragraph of social history is no social bar
            parts = [p for p in parts if p <= UNWANTED]
        names = set().union(*parts) & UNWANTED
        return names - {"header", "masthead"} if self.inside["article"] else names

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.splits(tag):
            self.end_block()
        for position in range(len(self.open) - 1, max(0, len(self.open) - 8), -1):
            known = self.tag[self.open[position]]
            if tag in ENDS_AT.get(known, ()) or known == "p" and tag in BLOCKS:
                self.leave(position)
                break
            if known in BLOCKS:
                break
        if tag == "br":
            self.pieces.append(" ")
        if tag in EMPTY:
            return
        known = dict(attrs)
        names = self.unwanted_names(tag, known)
        left_out = tag in LEFT_OUT and self.splits(tag) and not (tag == "header" and self.inside["article"])
        out = left_out or "hidden" in known or tag not in BLOCKS and bool(names)
        self.parent.append(self.open[-1])
        self.tag.append(tag)
        self.names.append(names)
        self.out.append(out or self.out[self.open[-1]])
        self.open.append(len(self.tag) - 1)
        self.inside[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.splits(tag):
            self.end_block()
        for position in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[position]] == tag:
                self.leave(position)
                break

    def handle_data(self, data: str) -> None:
        if not self.out[self.open[-1]]:
            self.pieces.append(data)
            if self.inside["a"]:
                self.linked += len(data)


def _score(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * max(0.0, 1 - linked / len(text))


def _clutter(page: _Page) -> list[bool]:
    """Which elements are forms or have unwanted names, or lie in such elements, and don't hold the article."""
    held, mains, titles = [0.0] * len(page.tag), [0] * len(page.tag), [0] * len(page.tag)
    for element, text, linked in page.blocks:
        held[element] += _score(text, linked)
    for element in range(len(page.tag) - 1, -1, -1):  # children come before their parents
        tag = page.tag[element]
        mains[element] += tag == "main" and held[element] > 0
        titles[element] += (tag == "h1" or tag == "article" and not page.names[element]) and held[element] > 0
        if element:
            for sums in (held, mains, titles):
                sums[page.parent[element]] += sums[element]
    # Where a page marks its article, only what holds such a mark can be wrapped around it.
    marked = any(t in ("article", "main") and h > 0 and not n for t, h, n in zip(page.tag, held, page.names))
    clutter = [False] * len(page.tag)
    for element in range(1, len(page.tag)):
        tag, names = page.tag[element], page.names[element]
        suspect = tag == "form" or tag not in ("html", "body", "article", "main") and names
        most = held[element] > held[0] / 2
        wraps = mains[element] or most and (titles[element] or not marked and not names & OWN_TEXT)
        clutter[element] = clutter[page.parent[element]] or bool(suspect and not wraps)
    return clutter


def _reads_like_text(text: str, linked: int) -> bool:
    return linked < len(text) / 4 if len(text) > 80 else not linked and text.rstrip("\"')”’»").endswith((".", "!", "?", "…", "。"))


def main_text(html: str) -> str:
    """The article's blocks, joined by empty lines; empty if there are none."""
    page = _Page()
    # What follows the last > has no whole tag; the parser would look for the end of each one.
    end = html.rfind(">") + 1
    page.feed(html[:end] + html[end:].replace("<", "&lt;"))
    page.close()
    page.end_block()
    clutter = _clutter(page)
    blocks = [b for b in page.blocks if not clutter[b[0]]]
    if not blocks:
        return ""
    points = [0.0] * len(page.tag)
    for element, text, linked in blocks:
        score = _score(text, linked)
        around = page.parent[element] if page.tag[element] in PARAGRAPHS else element
        for share in (1, 0.5, 0.25):
            points[around] += share * score
            if not around:
                break
            around = page.parent[around]
    best = max(range(len(points)), key=points.__getitem__)
    above = [best]
    while above[-1]:
        above.append(page.parent[above[-1]])
    whole = next((e for tag in ("article", "main") for e in above if page.tag[e] == tag), best)
    # Blocks in a kept element stay; those that are only near the best one stay if they read like text.
    kept, near = [False] * len(points), [False] * len(points)
    for element in range(len(points)):  # parents come before their children
        parent = page.parent[element]
        beside = bool(element and best) and parent == page.parent[best]
        kept[element] = element == best or beside and points[element] >= 0.2 * points[best] or kept[parent]
        near[element] = element == whole or beside and page.tag[element] in BESIDE or near[parent]
    found, follows = [], False
    for element, text, linked in reversed(blocks):
        inside = whole != best and near[element] and linked <= len(text) / 2
        if page.tag[element] in HEADINGS:
            # A heading goes with the text below it.
            follows = kept[element] or inside or near[element] and not linked and follows
        else:
            follows = kept[element] or inside or near[element] and _reads_like_text(text, linked)
        if follows:
            found.append(text)
    return "\n\n".join(reversed(found))


def extract_main_text(html: Column) -> Column:
    """The main text of a column of whole pages; a null page has an empty text."""
    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in parts:
            yield pages.map(lambda page: main_text(page or ""), na_action=None)

    return extract(html)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row, repeated rows included."""
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), extract_main_text(F.col(html_col)).alias("text"))
