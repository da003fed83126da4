"""The main text of web pages by composite text density.

For every element of a page the density is its characters per tag, lowered by
the share of link text.  An element's density sum is what its children's
densities add up to; the element with the largest sum holds the article.  The
lowest density on the way from it to the page body is the threshold that text
beside it must reach to belong to the article as well.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup.
RAW = {name: re.compile(rf"</{name}(?=[\s/>]|$)", re.I)
       for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
#: Elements that are never part of an article's text.
FURNITURE = set(
    "head script style noscript template title nav footer aside button select textarea"
    " iframe object svg canvas audio video dialog menu".split())
BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol"
    " p pre section summary table tbody td tfoot th thead tr ul".split())
#: An opening tag ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Such elements hide the open ones outside them from ENDS.
SCOPE = {"ul", "ol", "dl", "table", "select", "body", "html"}

#: Words in class, id and role that mark what surrounds an article.
MARKS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner"
    " nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo"
    " masthead cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe"
    " signup login search share sharing social related recommended comment comments respond"
    " disqus replies discussion discussions reactions talkback guestbook pagination pager toolbar".split())
#: The density sums of a page's only article element count this much more.
SOLE_ARTICLE = 64
#: Text beside the densest element belongs to the article from this part of the threshold on:
#: the threshold is an average, and the parts of a divided article have paragraphs of unlike length.
NEAR = 0.25
#: Readers' comments may be longer than the article.
COMMENTS = set("comment comments respond disqus replies discussion discussions reactions talkback guestbook".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)
MAIN_ROLE = re.compile(r"""\brole\s*=\s*["']?main\b|\bitemprop\s*=\s*["']?articleBody\b""", re.I)

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<!--|<[!?][^>]*+>""")

#: Where a page breaks off inside a tag or a comment.
UNFINISHED = re.compile(r"<(?=[!?/a-zA-Z])")


class Page:
    """The elements of a page in page order, with their text and line breaks."""

    def __init__(self, html: str):
        self.parent, self.name, self.furniture, self.main = [0], ["body"], [False], [False]
        self.marked, self.comments = [False], [False]
        self.content: list[tuple[int, str | None]] = []  # a text, or None where a block begins or ends
        self._open, self._names = [0], {"body": 1}
        self._read(html)
        self._finish()

    def _read(self, html: str) -> None:
        at, last = 0, html.rfind(">") + 1
        while found := TAG.search(html, at, last):
            self._text(html[at:found.start()])
            at = found.end()
            closing, name, attributes = found.groups()
            if name is None:
                if found[0] == "<!--":
                    end = html.find("-->", at)
                    at = len(html) if end < 0 else end + 3
                continue
            name = name.lower()
            if closing:
                self._close(name)
                continue
            self._start(name, attributes)
            if name in RAW:
                end = RAW[name].search(html, at)
                at = end.start() if end else len(html)
        self._text(UNFINISHED.split(html[at:], maxsplit=1)[0])

    def _text(self, text: str) -> None:
        if text:
            self.content.append((self._open[-1], text))

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK and self._names.get("p"):
            self._close("p")
        if name in ENDS:
            self._end_siblings(ENDS[name])
        outer = self._open[-1]
        node = len(self.parent)
        self.parent.append(outer)
        self.name.append(name)
        self.furniture.append(name in FURNITURE or bool(attributes and HIDDEN.search(attributes)))
        named = NAMED.findall(attributes) if attributes else ()
        words = {word.lower() for value in named for word in WORDS.findall(value)}
        self.marked.append(name == "form" or not words.isdisjoint(MARKS))
        self.comments.append(not words.isdisjoint(COMMENTS))
        self.main.append(name in ("article", "main") or bool(attributes and MAIN_ROLE.search(attributes)))
        if name in BLOCK or name == "br":
            self.content.append((node, " " if name == "br" else None))
        if name not in VOID:
            self._open.append(node)
            self._names[name] = self._names.get(name, 0) + 1

    def _end_siblings(self, names: set[str]) -> None:
        for node in reversed(self._open):
            if self.name[node] in names:
                self._close(self.name[node])
                return
            if self.name[node] in SCOPE:
                return

    def _close(self, name: str) -> None:
        if not self._names.get(name) or len(self._open) == 1:
            return
        while len(self._open) > 1:
            node = self._open.pop()
            self._names[self.name[node]] -= 1
            if self.name[node] in BLOCK:
                self.content.append((node, None))
            if self.name[node] == name:
                return

    def _unmark_wrappers(self) -> None:
        """Ignore marks, as in class=no-sidebar, on elements with most of the page's text outside links."""
        n = len(self.parent)
        apart, chars = [False] * n, [0] * n
        for node in range(1, n):
            apart[node] = apart[self.parent[node]] or self.furniture[node] or self.name[node] == "a"
        for node, text in self.content:
            if text and not apart[node]:
                chars[node] += len("".join(text.split()))
        for node in range(n - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
        for node in range(1, n):
            if self.marked[node] and 4 * chars[node] > 3 * chars[0] and (
                    not self.comments[node] or chars[node] == chars[0]):
                self.marked[node] = False

    def _finish(self) -> None:
        """Settle what is furniture, and where each element's part of the page ends."""
        n = len(self.parent)
        self._unmark_wrappers()
        holds_main = [a and not b for a, b in zip(self.main, self.marked)]
        self.end = list(range(1, n + 1))
        for node in range(n - 1, 0, -1):
            outer = self.parent[node]
            self.end[outer] = max(self.end[outer], self.end[node])
            holds_main[outer] = holds_main[outer] or holds_main[node]
        inside = [False] * n
        for node in range(1, n):
            outer = self.parent[node]
            inside[node] = inside[outer] or (self.main[node] and not self.marked[node])
            heading = self.name[node] == "header" and not inside[node] and not holds_main[node]
            self.furniture[node] = (self.furniture[node] or self.furniture[outer] or heading
                                    or self.marked[node] and not holds_main[node]
                                    and self.name[node] not in ("body", "html"))

    def block_text(self, root: int) -> str:
        blocks, own = [], []
        for node, text in [*self.content, (0, None)]:
            if text is None:
                if own and (block := " ".join(unescape("".join(own)).split())):
                    blocks.append(block)
                own = []
            elif root <= node < self.end[root] and not self.furniture[node]:
                own.append(text)
        return "\n\n".join(blocks)

    def _sole_article(self) -> int:
        """The page's only article element outside others, or 0: several are more often teasers."""
        outer = [node for node, name in enumerate(self.name) if name == "article" and not self.furniture[node]]
        first = outer[0] if outer else 0
        return first if all(node < self.end[first] for node in outer) else 0

    def article(self) -> int:
        """The element that holds the article; lists of links beside its parts become furniture."""
        n = len(self.parent)
        chars, tags, link_chars, link_tags = ([0] * n for _ in range(4))
        runs: list[tuple[int, int]] = []
        for node, text in self.content:
            if text and not self.furniture[node] and (length := len("".join(text.split()))):
                chars[node] += length
                runs.append((node, length))
        for node in range(n - 1, 0, -1):
            outer = self.parent[node]
            if self.furniture[node]:
                continue
            if self.name[node] == "a":
                link_chars[node], link_tags[node] = chars[node], tags[node] + 1
            chars[outer] += chars[node]
            tags[outer] += tags[node] + 1
            link_chars[outer] += link_chars[node]
            link_tags[outer] += link_tags[node]

        def density(c: int, t: int, lc: int, lt: int) -> float:
            if not c:
                return 0.0
            t, linked = max(t, 1), max(lc, 1)
            base = c / max(c - lc, 1) * linked + link_chars[0] / chars[0] * c + math.e
            return c / t * max(math.log(c / linked * t / max(lt, 1)), 0.0) / math.log(math.log(base))

        own = [density(*counts) for counts in zip(chars, tags, link_chars, link_tags)]
        sums = [0.0] * n
        for node, length in runs:
            sums[node] += density(length, 1, length if self.name[node] == "a" else 0, 1)
        for node in range(1, n):
            if not self.furniture[node]:
                sums[self.parent[node]] += own[node]

        within = [False] * n
        for node in range(1, n):
            within[node] = within[self.parent[node]] or self.main[node]
        sole = self._sole_article()
        in_sole = range(sole, self.end[sole]) if sole else range(0)
        best = max((node for node in range(n) if not self.furniture[node]),
                   key=lambda node: (sums[node] * (SOLE_ARTICLE if node in in_sole else 1), within[node]), default=0)
        path = [best]
        while path[-1]:
            path.append(self.parent[path[-1]])
        threshold = min(own[node] for node in path) * NEAR
        on_path, root = set(path), best
        aside = [node for node in range(1, n)
                 if node not in on_path and not self.furniture[node] and self.parent[node] in on_path]
        beside = {self.parent[node] for node in aside
                  if (chars[node] > link_chars[node] if within[node] else own[node] >= threshold > 0)}
        for node in path:
            if node in beside and (best not in in_sole or node in in_sole):
                root = node
        for node in aside:
            # Lists of links between the parts of a divided article.
            if self.parent[node] != best and not within[node] and link_tags[node] > 1 and chars[node] == link_chars[node]:
                self.furniture[node:self.end[node]] = [True] * (self.end[node] - node)
        return root


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by an empty line."""
    page = Page(html or "")
    return page.block_text(page.article())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` of the main text in place of ``html``.

    The text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms, scripts, styles and reader comments; a null or empty page gives an
    empty text.  A page's only article element weighs more but does not limit the search;
    inside elements named article or main, all text beside the densest part that is not
    only links belongs to it, headings too.
    Other columns stay, but earlier ones called text or n_chars are replaced.
    """
    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return (pages.withColumn("text", text_of(F.col("html").cast("string")))
            .withColumn("n_chars", F.length("text").cast("long")).drop("html"))
