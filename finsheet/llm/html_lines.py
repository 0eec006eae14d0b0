"""Extract text lines from an HTML page, one per block, and classify each line by its markup."""

from __future__ import annotations

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

MAX_LINK_DENSITY = 0.6

_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "address article body details div dl fieldset figure main ol section summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"center", "hr"}
_IGNORED_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "tr": {"tr"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class or id keywords that indicate boilerplate. Modifiers such as "has-sidebar" are excluded.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:ad|advert(?:isement)?|banner|breadcrumb|comment"
    r"|consent|cookie|footer|header|masthead|menu|nav(?:bar|igation)?|newsletter|notice|popup|promo|related|share"
    r"|sidebar|sponsor(?:ed)?)s?(?![a-z])"
)


class LineRole(IntEnum):
    CHROME = 0
    """Boilerplate: marked up as a menu, advert or similar, or outside the page's main content element."""
    UNDECIDED = 1
    PROSE = 2
    """A paragraph, heading, list item or table cell inside the main content element."""


class _ElementContext(NamedTuple):
    tag: str = ""
    unseen: bool = False
    chrome: bool = False
    heading_only: bool = False
    prose: bool = False
    link: bool = False
    closeness: int = 0
    """Content level: 2 inside an article element, 1 inside the main element, otherwise 0."""


def extract_page_lines(html: str) -> tuple[str, list[tuple[str, LineRole]]]:
    """Return the title and non-empty (text, role) lines in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    # Treat marked sections as comments, as browsers do, because HTMLParser raises on some of them.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_line()
    content_level = max(
        (context.closeness for _, context, _ in parser.lines if not context.chrome),
        default=0,
    )

    def classify_line(context: _ElementContext, link_density: float) -> LineRole:
        if context.chrome or context.heading_only or context.closeness < content_level:
            return LineRole.CHROME
        if content_level and context.prose:
            return LineRole.PROSE
        return (
            LineRole.CHROME if link_density > MAX_LINK_DENSITY else LineRole.UNDECIDED
        )

    return parser.title, [
        (text, classify_line(context, link_density))
        for text, context, link_density in parser.lines
    ]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.lines = "", []
        self._open = [_ElementContext()]
        self._open_blocks = [_ElementContext()]
        self._open_tags = Counter()
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                innermost := self._open_blocks[-1].tag, ()
            ):
                self.handle_endtag(innermost)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(_get_child_context(self._open[-1], tag, dict(attrs)))
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if context.tag == "title":
            self.title = self.title or data
        elif not context.unseen:
            self._parts.append(data)
            self._linked += len(data.strip()) * context.link

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append((text, self._open_blocks[-1], self._linked / len(text)))
        self._parts, self._linked = [], 0


def _get_child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str | None]
) -> _ElementContext:
    """Derive an element's context from its parent context, tag and attributes."""
    role = attributes.get("role")
    boilerplate_markers = set()
    is_hidden = "hidden" in attributes
    if attributes and tag not in ("html", "body", "main"):
        boilerplate_markers = set(
            _BOILERPLATE_NAME_PATTERN.findall(
                f"{attributes.get('class')} {attributes.get('id')}".lower()
            )
        )
        is_hidden = is_hidden or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
    boilerplate_markers |= {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    is_main = "main" in (tag, role)
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    is_article_header = parent.closeness > 0 and boilerplate_markers == {"header"}
    is_boilerplate = bool(boilerplate_markers) and not is_article_header
    return _ElementContext(
        tag,
        parent.unseen
        or is_hidden
        or tag in _IGNORED_TAGS
        or (is_boilerplate and tag not in _BLOCK_TAGS),
        is_boilerplate or (parent.chrome and not is_main),
        (parent.heading_only or is_article_header) and tag not in ("h1", "h2"),
        parent.prose or tag in _PROSE_TAGS,
        parent.link or (tag == "a" and "href" in attributes),
        max(parent.closeness, 2 * is_article, is_main),
    )
