"""Main text of web pages by composite text density.

A page becomes a tree of its block elements; inline tags only count.  The density of a node is its characters per
tag, lowered the more of them sit in links.  The node whose children's densities sum to the most is the heart of the
article.  The article is the article or main element around it; on pages without one, it reaches up to the outermost
node that has more text of the same kind beside the heart.  Everything in it is kept, however short.  Elements that
announce themselves as navigation, notices, adverts, forms or comments do not take part, unless the article is in them.
"""

from __future__ import annotations

import heapq
import html
import math
import re
import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is not text, and those that are never part of an article.
_RAW = frozenset("script style noscript template textarea title iframe object svg annotation canvas".split())
_TO_THE_END = frozenset("script style noscript textarea title iframe".split())  # without an end tag they take the rest of the page
_BOILERPLATE = frozenset("nav footer aside form button select dialog menu".split())
_BOILERPLATE_NAMES = frozenset((
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent gdpr notice notices alert "
    "popup modal overlay sidebar nav navbar navigation menu breadcrumb breadcrumbs pagination pager footer header masthead "
    "comment comments commentlist topnav subnav sidenav respond disqus replies related recommended share sharing social newsletter subscribe signup login "
    "search complementary contentinfo dialog").split())
# Words that may stand beside such a name: "site-footer" is a footer, "no-sidebar" is not a sidebar.
_BESIDE_NAMES = frozenset((
    "site page main top bottom left right primary secondary bar links list item items box block area section widget widgets "
    "user users reader readers google slot unit policy "
    "container wrapper wrap post posts article articles story stories buttons icons form thread text").split())
_COMMENT_NAMES = frozenset("comment comments reply replies respond".split())  # an article of such a name is a comment
_THREAD_NAMES = frozenset("discussion discussions".split())  # inside an article they name one of its sections
_BLOCKS = frozenset((
    "html body address article blockquote center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul caption").split()) | _BOILERPLATE
_PROSE = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends an open element of these kinds, up to the nearest of the given containers.
_ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table")}
_NO_PARAGRAPH = _BLOCKS - frozenset("html body td th li dd dt caption".split())


def _named(attributes: str, names: frozenset[str]) -> bool:
    """Whether a whole class name, id or role says that the element is one of ``names``."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.findall(r"[a-z]+", name))
            if words & names and words <= names | _BOILERPLATE_NAMES | _BESIDE_NAMES:
                return True
    return False


class _Page:
    """Block tree of one page with its pieces of text in page order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.skipped = [-1], ["body"], [False]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [0], [0], [0]
        self.pieces: list[tuple[int, str | None]] = []  # None: a block begins or ends here
        self.stack = [0]
        links, at, size = 0, 0, len(source)
        while at < size:
            mark = _MARKUP.search(source, at)
            self._text(source[at:mark.start() if mark else size], links)
            if not mark:
                break
            at, name = mark.end(), (mark[2] or "").lower()
            if not name:
                continue
            if mark[1]:
                links -= name == "a" and links > 0
                self._close(name)
            elif name in _RAW:
                closed = name == "svg" and mark[3].endswith("/")
                end = None if closed else re.compile(rf"</{name}\s*>", re.I).search(source, at)
                at = end.end() if end else size if name in _TO_THE_END else at
            else:
                links = 1 if name == "a" else links
                self._open(name, mark[3])
        self._skip()

    def _text(self, raw: str, links: int) -> None:
        if raw:
            text, node = html.unescape(raw), self.stack[-1]
            self.pieces.append((node, text))
            size = len(text) - sum(map(text.count, " \n\t"))
            self.chars[node] += size
            self.link_chars[node] += size if links else 0

    def _open(self, name: str, attributes: str) -> None:
        if name not in _BLOCKS:
            self.tags[self.stack[-1]] += 1
            self.link_tags[self.stack[-1]] += name == "a"
            if name == "br":
                self.pieces.append((self.stack[-1], " "))
            return
        if name in ("html", "body"):
            return
        if name in _NO_PARAGRAPH:
            self._end("p", "table td th li div article section main body")
        if name in _ENDS:
            self._end(*_ENDS[name])
        self.pieces.append((self.stack[-1], None))
        if name in _VOID:
            return
        above, node = self.stack[-1], len(self.parent)
        within = any(self.tag[n] in ("article", "main") for n in self.stack)
        names = (_COMMENT_NAMES if name == "article" else frozenset() if name == "main" else _BOILERPLATE_NAMES if within
                 else _BOILERPLATE_NAMES | _THREAD_NAMES)
        out = name in _BOILERPLATE or (name == "header" and not within) or _named(attributes, names)
        for column, value in ((self.parent, above), (self.tag, name), (self.skipped, out), (self.chars, 0), (self.tags, 1),
                              (self.link_chars, 0), (self.link_tags, 0)):
            column.append(value)
        self.stack.append(node)

    def _end(self, kinds: str, containers: str) -> None:
        """End the outermost open element of some kinds inside the nearest container."""
        stop, found = containers.split(), None
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tag[self.stack[depth]]
            if tag in kinds.split():
                found = depth
            elif tag in stop:
                break
        if found:
            self.pieces.append((self.stack[-1], None))
            del self.stack[found:]

    def _close(self, name: str) -> None:
        if name in _BLOCKS and name not in ("html", "body"):
            for depth in range(len(self.stack) - 1, 0, -1):
                if self.tag[self.stack[depth]] == name:
                    self.pieces.append((self.stack[-1], None))
                    del self.stack[depth:]
                    return

    def _skip(self) -> None:
        """Skip what lies in boilerplate, but not boilerplate that the article itself lies in.

        That is a form with more text than there is outside, or a named element with more text that holds the
        article, the main element or the title, or that holds paragraphs while there is no text at all outside.
        """
        size = len(self.parent)
        marked, self.skipped = self.skipped, [False] * size
        if any(marked):
            plain = [c - lc for c, lc in zip(self.chars, self.link_chars)]
            whole, seen = plain[:], plain[:]  # text of each subtree, with and without the boilerplate in it
            heart = [2 if tag in ("article", "main", "h1") else int(tag == "p") for tag in self.tag]
            for node in range(size - 1, 0, -1):
                above = self.parent[node]
                whole[above] += whole[node]
                seen[above] += 0 if marked[node] else seen[node]
                heart[above] = max(heart[above], heart[node])
            outer, below = [0] * size, {}  # nearest boilerplate around each node, and what lies directly in it
            for node in range(1, size):
                outer[node] = node if marked[node] else outer[self.parent[node]]
                if marked[node]:
                    below.setdefault(outer[self.parent[node]], []).append(node)
            known = any(not outer[n] and seen[n] and self.tag[n] in ("article", "main") for n in range(size))
            outside = seen[0]

            def rank(node: int) -> tuple[bool, int, int]:
                return heart[node] < 2 and self.tag[node] != "form", -whole[node], node

            work = [rank(n) for n in below.get(0, ())]
            heapq.heapify(work)
            while work:
                node = heapq.heappop(work)[2]
                if whole[node] > outside and (self.tag[node] == "form" or (
                        self.tag[node] not in _BOILERPLATE and heart[node] > (1 if outside else 0) and not (outside and known))):
                    marked[node] = False
                    outside += seen[node]
                    for inner in below.get(node, ()):
                        heapq.heappush(work, rank(inner))
        for node in range(1, size):
            self.skipped[node] = marked[node] or self.skipped[self.parent[node]]

    def densities(self) -> list[float]:
        """Composite density of every node, from totals over its subtree."""
        for node in range(len(self.parent) - 1, 0, -1):
            for column in (self.chars, self.tags, self.link_chars, self.link_tags):
                column[self.parent[node]] += 0 if self.skipped[node] else column[node]
        page_share = self.link_chars[0] / max(self.chars[0], 1)
        out = []
        for c, t, lc, lt in zip(self.chars, self.tags, self.link_chars, self.link_tags):
            t, plain = max(t, 1), max(c - lc, 1)
            base = math.log(c / plain * lc + page_share * c + math.e)
            out.append(c / t * math.log(max(c / max(lc, 1) * t / max(lt, 1), 1.0) + 1) / math.log(base + 1) if c else 0.0)
        return out

    def main_node(self) -> int:
        density = self.densities()
        total, children = [0.0] * len(density), [[] for _ in density]
        for node in range(1, len(density)):
            if not self.skipped[node] and self.chars[node]:
                total[self.parent[node]] += density[node]
                children[self.parent[node]].append(node)
        best = max(range(len(total)), key=lambda n: (total[n], -n))
        path = [best]
        while path[-1]:
            path.append(self.parent[path[-1]])
        for name in ("article", "main"):
            if around := [n for n in path if self.tag[n] == name]:
                return around[-1]
            below = [n for n in range(best + 1, len(total)) if self.tag[n] == name and not self.skipped[n]
                     and 2 * self.chars[n] > self.chars[best] and self._inside(n, best)]
            if below:
                return below[0]
        prose = [tag in _PROSE for tag in self.tag]
        for node in range(len(prose) - 1, 0, -1):
            prose[self.parent[node]] |= prose[node] and not self.skipped[node]
        threshold = min(density[n] for n in path)
        for node, above in zip(path, path[1:]):
            if any(2 * self.link_chars[n] <= self.chars[n] and (prose[n] or density[n] >= threshold)
                   for n in children[above] if n != node):
                best = above
        return best

    def _inside(self, node: int, above: int) -> bool:
        while node > above:
            node = self.parent[node]
        return node == above

    def text(self) -> str:
        main = self.main_node()
        inside = [False] * len(self.parent)
        for node in range(len(inside)):
            inside[node] = not self.skipped[node] and (node == main or (node > 0 and inside[self.parent[node]]))
        blocks, current = [], []
        for node, piece in [*self.pieces, (0, None)]:
            if piece is None:
                if current and (block := " ".join("".join(current).split())):
                    blocks.append(block)
                current = []
            elif inside[node]:
                current.append(piece)
        return "\n\n".join(blocks)


def main_text(source: str | None) -> str:
    """Main text of one page: blocks in page order, separated by an empty line."""
    return _Page(source).text() if source else ""


def with_main_text(pages: DataFrame, source: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page in column ``out`` (an existing one is replaced).

    NULL and empty pages, and pages without text, give an empty text.  Pages are independent of each other, so
    repeated rows and empty tables need no special case.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(s) for s in sources], dtype=object)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() != out.lower()]
    return pages.select(*kept, extract(F.col(f"`{source}`")).alias(out))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
