"""Main text of web pages by composite text density.

Every element gets its characters per tag, adjusted for the share that stands in links.
The subtree whose children's densities have the largest sum holds the article.  The lowest
density on the way from it up to the body is the threshold at which its surroundings belong
to it as well; sections among them must also come near it in their own sum, which a notice
doesn't.  Menus, adverts, forms and the like that say so by their tags, roles and class names
count for nothing, unless they hold the article.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|</(?P<end>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"""
    r"""|<(?P<start>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(?P<loose>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = {tag: re.compile(rf"</{tag}\b[^>]*(?:>|\Z)|\Z", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noscript", "svg")}
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: What a start tag ends if it is open, and the elements that this doesn't reach beyond.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Elements, roles and words of class names and ids of what surrounds an article.
ASIDE_TAGS = frozenset("head nav header footer aside button select dialog menu template object canvas audio video".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal overlay"
    " nav navigation navbar menu breadcrumb breadcrumbs pagination pager sidebar aside widget footer masthead toolbar skip"
    " comment comments commentlist disqus replies respond share sharing social related recommended newsletter subscribe subscription signup login search".split()
)
#: Of these, the names of what readers wrote, which may be longer than the article.
READER_WORDS = frozenset("comment comments commentlist disqus replies respond".split())
#: Words that turn a class name into a statement on the layout (``has-sidebar``).
LAYOUT = frozenset("has with no without".split())
#: What names the fields of a form.
FIELD_NAMES = frozenset(("label", "legend"))


#: Share of the text around it that an element must hold to be kept despite its tag or name.
FORM_SHARE, NAMED_SHARE, READERS_SHARE = 0.5, 0.75, 0.999
#: Elements that stand for single blocks of text, and those that say they are the article.
BLOCKS = HEADINGS | frozenset("p ul ol dl blockquote pre table figure".split())
ARTICLES = frozenset(("article", "main"))


def attributes_of(tag: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; the first of each name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), "".join(values))
    return found


def is_aside(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element surrounds the article by its tag or role, or is hidden."""
    if tag in ASIDE_TAGS:
        return True
    if not attributes or tag in ("html", "body") or tag in ARTICLES:
        return False
    return (
        attributes.get("role", "").lower() in ASIDE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden", "").lower() == "true"
        or bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", attributes.get("style", ""), re.I))
    )


def share_to_stay(tag: str, attributes: dict[str, str]) -> float:
    """The share of the text around it that an element needs to be kept; 0 if nothing speaks against it."""
    if tag == "form":
        return FORM_SHARE
    if tag in ("html", "body") or tag in ARTICLES:
        return 0.0
    for one in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {w.lower() for w in NAMES.findall(one)}
        if words & ASIDE_WORDS and not words & LAYOUT:
            return READERS_SHARE if words & READER_WORDS else NAMED_SHARE
    return 0.0


class Page:
    """The elements of a page in document order, with the text that stands in each of them."""

    def __init__(self, html: str):
        self.tags, self.parents, self.dropped, self.shares = ["html"], [-1], [False], [0.0]
        self.pieces: list[tuple[int, str]] = []
        self.stack = [0]
        #: Depths at which each tag is open, and those of elements that aren't inline.
        self.open: dict[str, list[int]] = {}
        self.blocks = [0]
        at = 0
        while found := TAG.search(html, at):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            if end := found["end"]:
                self._close(end.lower())
            elif start := found["start"] or found["loose"]:
                tag = start.lower()
                if found["loose"] and not found[0].endswith(">"):
                    break  # cut off within the tag
                if tag in RAW:
                    at = RAW[tag].search(html, at).end()
                else:
                    self._open(tag, found["attributes"] or "")
        else:
            self._text(html[at:])
        if any(self.shares):
            self._drop_small()

    def _text(self, text: str) -> None:
        if not self.dropped[self.stack[-1]]:
            self.pieces.append((self.stack[-1], unescape(text) if "&" in text else text))

    def _depth(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element with one of the tags, or 0."""
        return max((self.open[tag][-1] for tag in tags if self.open.get(tag)), default=0)

    def _leave(self, depth: int) -> None:
        """Closes the element at ``depth`` and all within it."""
        while len(self.stack) > depth:
            tag = self.tags[self.stack.pop()]
            self.open[tag].pop()
            if tag not in INLINE:
                self.blocks.pop()

    def _open(self, tag: str, written: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.stack[-1], "\n"))
            if tag != "br":
                ended, bounds = ENDS.get(tag, ({"p", *HEADINGS} if tag in HEADINGS else {"p"}, {"table", "td", "th", "li", "div", "article", "section", "body"}))
                depth = self._depth(ended)
                if depth and depth >= self._depth(bounds):
                    self._leave(depth)
        if tag in VOID or tag in ("html", "body") and self.open.get(tag):
            return
        if tag == "body" and self.tags[self.stack[-1]] == "head":
            self._leave(len(self.stack) - 1)
        parent = self.stack[-1]
        attributes = attributes_of(written) if written else {}
        # The header of an article holds its headline, that of a page doesn't.
        within = tag == "header" and self._depth(ARTICLES)
        of_field = tag in FIELD_NAMES and self._depth(("form",))
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(bool(self.dropped[parent] or of_field or not within and is_aside(tag, attributes)))
        self.shares.append(0.0 if self.dropped[-1] else share_to_stay(tag, attributes))
        self.open.setdefault(tag, []).append(len(self.stack))
        if tag not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append(len(self.tags) - 1)

    def _close(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.stack[-1], "\n"))
        depth = self._depth((tag,))
        if depth and (tag not in INLINE or depth > self.blocks[-1]):
            self._leave(depth)

    def _drop_small(self) -> None:
        """Drops forms and elements named like surroundings, but not those around the article.

        Such an element stays if it holds the main element, or its share of the text around it
        (of the article that it is in, or else of the page; links don't count).  Outside of the
        article element of a page it stays only if it is a form with an article in it.
        """
        n = len(self.tags)
        chars, articles, mains = [0] * n, [int(tag in ARTICLES) for tag in self.tags], [tag == "main" for tag in self.tags]
        for node, text in self.pieces:
            chars[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            if not self.dropped[i]:
                up = self.parents[i]
                chars[up] += chars[i] if self.tags[i] != "a" else 0
                articles[up] += articles[i]
                mains[up] |= mains[i]
        scope = [0] * n
        for i in range(1, n):
            up = self.parents[i]
            scope[i] = i if self.tags[i] in ARTICLES else scope[up]
            if self.dropped[up]:
                self.dropped[i] = True
            elif share := self.shares[i]:
                around = scope[i]
                elsewhere = not around and articles[0] > articles[i]
                stays = mains[i] or share == FORM_SHARE and articles[i] or not elsewhere and chars[i] > share * chars[around]
                self.dropped[i] = self.dropped[i] or not stays

    def densities(self) -> list[float]:
        """Composite text density of every element."""
        n = len(self.tags)
        chars, links, tags, link_tags = [0] * n, [0] * n, [1] * n, [0] * n
        for node, text in self.pieces:
            chars[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            if self.tags[i] == "a":
                links[i], link_tags[i] = chars[i], tags[i]
            if not self.dropped[i]:
                up = self.parents[i]
                chars[up] += chars[i]
                links[up] += links[i]
                tags[up] += tags[i]
                link_tags[up] += link_tags[i]
        linked = links[0] / max(1, chars[0])

        def density(c: int, lc: int, t: int, lt: int) -> float:
            base = math.log(c / max(1, c - lc) * lc + linked * c + math.e)
            return c / t * math.log(max(1.0, c / max(1, lc) * t / max(1, lt))) / max(0.1, math.log(base) if base > 1 else 0.1) if c else 0.0

        return [0.0 if self.dropped[i] else density(chars[i], links[i], tags[i], link_tags[i]) for i in range(n)]

    def main_text(self) -> str:
        """Text of the densest subtree and of what around it is as dense, white space made single blanks."""
        density = self.densities()
        n = len(density)
        total = [0.0] * n
        for i in range(1, n):
            total[self.parents[i]] += density[i]
        best = max(range(n), key=lambda i: (total[i], density[i], -i))
        path = [best]
        while path[-1]:
            path.append(self.parents[path[-1]])
        body = next((k for k, i in enumerate(path) if self.tags[i] == "body"), len(path) - 1)
        threshold = min(density[i] for i in path[: body + 1])
        # An element that says it is the article stands for the part of it that was found.
        whole = next((i for i in reversed(path) if self.tags[i] in ARTICLES), best)
        above, chosen = set(path[path.index(whole) + 1 :]), [False] * n

        def belongs(i: int) -> bool:
            if self.tags[i] in HEADINGS or self.tags[i] in INLINE:
                return True
            return density[i] >= threshold and (self.tags[i] in BLOCKS or 4 * total[i] >= total[best])

        for i in range(n):
            up = self.parents[i]
            chosen[i] = not self.dropped[i] and (i == whole or i in above or up >= 0 and chosen[up] and (up not in above or belongs(i)))
        return " ".join("".join(text for node, text in self.pieces if chosen[node] or text == "\n").split())


def main_text(html: Column) -> Column:
    """The article of whole pages; an empty text for null and empty pages."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([Page(page).main_text() if page else "" for page in pages], dtype=object)

    return extract(html)
