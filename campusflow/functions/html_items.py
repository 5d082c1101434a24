"""Per-page HTML helper: a lenient element index and selector matching.

This is the only per-row Python in extraction. It is called once per page from
an Arrow-batched ``mapInArrow`` pass (see ``operators.extract``); everything
before and after it is Spark.

Parsing is lenient in the way browsers and tree builders are: unclosed
elements end with their parent, stray end tags are ignored, void elements
never hold children, and comments and script or style content hold neither
elements nor text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# HTML void elements: they never have content or an end tag.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "keygen", "command", "basefont", "frame",
})
# Elements whose content is raw text that never counts as element text.
RAW_TEXT_TAGS = frozenset({"script", "style"})


class ElementIndex(HTMLParser):
    """Flat index of the elements of one page, in document order.

    For element ``i``: ``tags[i]``, ``attrs[i]`` (first value of each
    attribute), ``last[i]`` (index of its last descendant, so descendants are
    ``i+1 .. last[i]``), and its text span ``chunks[start[i]:end[i]]``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags: list[str] = []
        self.attrs: list[dict] = []
        self.last: list[int] = []
        self.start: list[int] = []
        self.end: list[int] = []
        self.chunks: list[str] = []
        self._open: list[int] = []
        self.feed(html)
        self.close()
        while self._open:
            self._finish(self._open.pop())

    def parse_html_declaration(self, i: int) -> int:
        """Read a marked section other than CDATA as a comment that ends at the next '>'."""
        if self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def _begin(self, tag: str, attrs) -> int:
        i = len(self.tags)
        first: dict = {}
        for k, v in attrs:
            if k not in first:
                first[k] = "" if v is None else v
        self.tags.append(tag)
        self.attrs.append(first)
        self.last.append(i)
        self.start.append(len(self.chunks))
        self.end.append(len(self.chunks))
        return i

    def _finish(self, i: int) -> None:
        self.end[i] = len(self.chunks)
        self.last[i] = len(self.tags) - 1

    def handle_starttag(self, tag, attrs):
        i = self._begin(tag, attrs)
        if tag in VOID_TAGS:
            self._finish(i)
        else:
            self._open.append(i)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for depth in range(len(self._open) - 1, -1, -1):
            if self.tags[self._open[depth]] == tag:
                while len(self._open) > depth:
                    self._finish(self._open.pop())
                return

    def handle_data(self, data):
        if self._open and self.tags[self._open[-1]] in RAW_TEXT_TAGS:
            return
        self.chunks.append(data)

    def text(self, i: int) -> str:
        return "".join(self.chunks[self.start[i]:self.end[i]])

    def first_descendant(self, i: int, names) -> int | None:
        for j in range(i + 1, self.last[i] + 1):
            if self.tags[j] in names:
                return j
        return None


def link_targets(html: str) -> list[str]:
    """The different hrefs of a page's anchors, raw, in document order."""
    doc = ElementIndex(html)
    return list(dict.fromkeys(a["href"] for tag, a in zip(doc.tags, doc.attrs) if tag == "a" and "href" in a))


_REGEX_CACHE: dict[str, re.Pattern] = {}


def _regex(pattern: str) -> re.Pattern:
    got = _REGEX_CACHE.get(pattern)
    if got is None:
        got = re.compile(pattern)
        _REGEX_CACHE[pattern] = got
    return got


def match_selector(doc: ElementIndex, selector: dict) -> list[int]:
    """Indices of the elements a selector matches, in document order.

    Tag names compare case-insensitively; a class token must be a whole,
    case-sensitive token of the class attribute; an href pattern is an
    unanchored search on the raw (entity-decoded) href.
    """
    tag = (selector.get("tag") or "").lower()
    token = selector.get("class_token")
    pattern = selector.get("href_regex")
    rx = _regex(pattern) if pattern is not None else None
    hits = []
    for i, t in enumerate(doc.tags):
        if tag and t != tag:
            continue
        a = doc.attrs[i]
        if token is not None:
            cls = a.get("class")
            if cls is None or token not in cls.split():
                continue
        if rx is not None:
            href = a.get("href")
            if href is None or rx.search(href) is None:
                continue
        hits.append(i)
    return hits


ANCHOR = frozenset({"a"})


def item_fields(doc: ElementIndex, i: int, heading_tags: frozenset,
                with_text: bool = True) -> tuple:
    """Fields of one matched item.

    Returns (tag, item_text, own_href, anchor_present, anchor_text, anchor_href,
    heading_text, first_a_present, first_a_href). The anchor is the item itself
    when it is an ``a``, else its first descendant ``a``; the heading is the
    first descendant whose tag is listed, whatever its level. ``item_text`` is
    NULL unless ``with_text``.
    """
    tag = doc.tags[i]
    own_href = doc.attrs[i].get("href")
    first_a = doc.first_descendant(i, ANCHOR)
    anchor = i if tag == "a" else first_a
    heading = doc.first_descendant(i, heading_tags) if heading_tags else None
    return (
        tag,
        doc.text(i) if with_text else None,
        own_href,
        anchor is not None,
        doc.text(anchor) if anchor is not None else None,
        doc.attrs[anchor].get("href") if anchor is not None else None,
        doc.text(heading) if heading is not None else None,
        first_a is not None,
        doc.attrs[first_a].get("href") if first_a is not None else None,
    )
