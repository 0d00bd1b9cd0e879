"""Parse a web page into text blocks annotated with metadata from the markup.

Like a browser, the parser tolerates missing end tags, unmatched end tags and truncated pages.
It runs in time linear in the page size, regardless of nesting depth.
"""

import re
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from enum import Enum, auto
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Void elements, inline elements, and elements skipped because they have no readable text.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    """a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture
    q rp rt ruby s samp select small span strike strong sub sup svg time tt u var""".split()
)
UNREAD = set(
    "audio button canvas datalist label object select svg template video".split()
)

# Elements that structure body text. Every other block element is treated as a container, including
# table cells, which may be used as page layout columns.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tr th".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright crumbs disqus foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
ARTICLE_KEYWORDS = {"article", "content", "entry", "post", "story"}

# Class names with these prefixes describe an element's features or topic rather than its role.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"\d[a-zA-Z]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A run of text between block-level tags, with whitespace collapsed to single spaces.

    ``place`` and ``layout`` are hashes of the DOM paths (tags and classes) to the block and to its
    container. The container spans the blocks from ``first`` to ``end`` (exclusive). ``furniture``
    flags boilerplate, and ``declared`` flags blocks in the element marked up as the page's article.
    """

    text: str
    place: int
    layout: int
    first: int
    end: int
    furniture: bool
    headline: bool
    declared: bool


class _Role(Enum):
    PLAIN = auto()
    UNREAD = auto()
    FURNITURE = auto()
    LIKELY_FURNITURE = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()


@dataclass(slots=True, eq=False)
class _Element:
    tag: str = ""
    place: int = 0
    first: int = 0
    end: int = 0
    block_depth: int = 0
    container: "_Element | None" = None
    article: "_Element | None" = None
    in_main: bool = False
    unread: bool = False


class _TextRun(NamedTuple):
    text: str
    linked: int
    element: _Element
    headline: bool


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, skipping scripts, styles, form controls and hidden text."""
    parser = _BlockParser()
    parts = iter(_MARKUP_PATTERN.split(html))
    parser.add_text(next(parts))
    for _, closing, tag, attributes, text in zip(
        *[parts] * (_MARKUP_PATTERN.groups + 1)
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.finish()
    runs = parser.runs
    boilerplate_flags = _flag_boilerplate_runs(runs, parser.furniture)
    article_path = _find_main_article_path(
        [
            run
            for run, is_boilerplate in zip(runs, boilerplate_flags)
            if not is_boilerplate
        ]
    )
    blocks = []
    for (text, link_length, element, is_headline), is_boilerplate in zip(
        runs, boilerplate_flags
    ):
        in_article = (
            element.article is not None and element.article.place == article_path
        )
        is_prose = (
            is_headline
            or in_article
            and (element.tag == "p" or element.tag in HEADING_TAGS)
        )
        is_boilerplate = (
            is_boilerplate or 3 * link_length > 2 * len(text) and not is_prose
        )
        container = element.container
        blocks.append(
            Block(
                text,
                element.place,
                container.place,
                container.first,
                container.end,
                is_boilerplate,
                is_headline,
                in_article,
            )
        )
    return blocks


class _BlockParser:
    """Tracks element nesting and collects the text between block-level tags."""

    def __init__(self):
        root = _Element()
        root.container = root
        self.runs: list[_TextRun] = []
        self.furniture: list[tuple[_Element, _Role]] = []
        self._stack = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unread:
            if "&" in text:
                text = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
            self._pieces.append(text)
            if self._depths["a"]:
                self._linked += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.add_text(" ")
            return
        if tag == "a":
            self.close(tag)
        elif tag not in INLINE_TAGS and self._stack[-1].unread == self._block().unread:
            self._end_run()
            while (block := self._block()).tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._close_from(block.block_depth)
        self._push(tag, *_classify_element(tag, attributes))
        if attributes[-2:] in ("/", " /", '"/', "'/"):
            self.close(tag)

    def close(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag not in INLINE_TAGS:
            self._end_run()
        if depths and (
            tag not in INLINE_TAGS or depths[-1] > self._stack[-1].block_depth
        ):
            self._close_from(depths[-1])
        elif depths and (tag == "a" or self._stack[depths[-1]].unread):
            self._end_run()
            self._close_from(depths[-1])

    def finish(self) -> None:
        self._close_unread()
        self._end_run()
        self._close_from(1)
        self._stack[0].end = len(self.runs)

    def _block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _push(self, tag: str, role: _Role, signature: bytes) -> None:
        parent = self._stack[-1]
        depth = len(self._stack)
        is_inline = tag in INLINE_TAGS
        if role is _Role.HEADER:
            role = _Role.PLAIN if parent.article or parent.in_main else _Role.FURNITURE
        elif role is _Role.ARTICLE and parent.article:
            role = _Role.LIKELY_FURNITURE
        elif role is _Role.LIKELY_FURNITURE and (
            self._depths["pre"] or self._depths["code"]
        ):
            role = _Role.PLAIN
        is_boilerplate = role is _Role.FURNITURE or role is _Role.LIKELY_FURNITURE
        element = _Element(
            tag=tag,
            place=parent.place if is_inline else zlib.crc32(signature, parent.place),
            first=len(self.runs),
            block_depth=parent.block_depth if is_inline else depth,
            in_main=parent.in_main or role is _Role.MAIN,
            unread=parent.unread
            or role is _Role.UNREAD
            or is_inline
            and is_boilerplate,
        )
        element.container = (
            parent.container if is_inline or tag in TEXT_TAGS else element
        )
        element.article = parent.article or (element if role is _Role.ARTICLE else None)
        if is_boilerplate and not is_inline:
            self.furniture.append((element, role))
        self._depths[tag].append(depth)
        self._stack.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            element = self._stack[-1]
            if element.tag not in INLINE_TAGS:
                self._end_run()
            element.end = len(self.runs)
            self._depths[self._stack.pop().tag].pop()

    def _close_unread(self) -> None:
        while self._stack[-1].unread:
            self._close_from(len(self._stack) - 1)

    def _end_run(self) -> None:
        """Flush the buffered text as a run.

        Tags inside a skipped element, such as an SVG, do not split the surrounding text.
        """
        if self._pieces and not self._stack[-1].unread:
            if text := " ".join("".join(self._pieces).split()):
                self.runs.append(
                    _TextRun(
                        text, self._linked, self._block(), bool(self._depths["h1"])
                    )
                )
            self._pieces, self._linked = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[_Role, bytes]:
    """Return an element's role and signature (tag name and first class) from its start tag."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    aria_role = attrs.get("role", "").lower()
    # Ignore heading ids, which are usually generated from the heading text.
    names = classes if tag in HEADING_TAGS else [*classes, attrs.get("id", "")]
    words = {
        word.lower()
        for name in names
        if not name.startswith(DESCRIPTIVE_PREFIXES)
        and not _GENERATED_NAME_PATTERN.search(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if tag in ("html", "body"):
        role = _Role.PLAIN
    elif (
        tag in UNREAD
        or is_hidden
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        role = _Role.UNREAD
    elif tag in BOILERPLATE_TAGS or aria_role in BOILERPLATE_ROLES:
        role = _Role.FURNITURE
    elif "main" in (tag, aria_role):
        role = _Role.MAIN
    elif tag == "form" or words & BOILERPLATE_KEYWORDS:
        role = _Role.LIKELY_FURNITURE
    elif "article" in (tag, aria_role):
        role = _Role.ARTICLE
    elif (tag == "header" or "header" in words) and not words & ARTICLE_KEYWORDS:
        role = _Role.HEADER
    else:
        role = _Role.PLAIN
    return role, "/".join(["", tag, *classes[:1]]).encode()


def _flag_boilerplate_runs(
    runs: list[_TextRun], elements: list[tuple[_Element, _Role]]
) -> list[bool]:
    """Flag runs that are inside boilerplate, or outside the main element if the page has one.

    A form tag or a class or id keyword is only a hint, and is ignored for page wrappers. A wrapper
    contains either the headline and most of the page's text or, on a page with no headline, nearly
    all of the text plus definite boilerplate such as a menu.
    """
    cumulative_prose = [0, *accumulate(len(run.text) - run.linked for run in runs)]
    cumulative_headlines = [0, *accumulate(run.headline for run in runs)]
    boilerplate_starts = [
        element.first for element, role in elements if role is _Role.FURNITURE
    ]
    depth_deltas = [0] * (len(runs) + 1)
    for element, role in elements:
        first, end = element.first, element.end
        prose_ratio = (cumulative_prose[end] - cumulative_prose[first]) / max(
            cumulative_prose[-1], 1
        )
        has_headline = cumulative_headlines[end] > cumulative_headlines[first]
        has_boilerplate = bisect_left(boilerplate_starts, end) > bisect_left(
            boilerplate_starts, first
        )
        is_wrapper = (prose_ratio > 0.5 and has_headline) or (
            prose_ratio > 0.9 and has_boilerplate and not cumulative_headlines[-1]
        )
        if role is _Role.FURNITURE or not is_wrapper:
            depth_deltas[first] += 1
            depth_deltas[end] -= 1
    boilerplate_flags = [depth > 0 for depth in accumulate(depth_deltas[:-1])]
    has_main = any(
        run.element.in_main and not is_boilerplate
        for run, is_boilerplate in zip(runs, boilerplate_flags)
    )
    return [
        is_boilerplate or has_main and not (run.element.in_main or run.headline)
        for run, is_boilerplate in zip(runs, boilerplate_flags)
    ]


def _find_main_article_path(runs: list[_TextRun]) -> int | None:
    """Return the DOM path hash of the main article element (not a teaser or comment), if any."""
    text_lengths, with_headline = Counter(), set()
    for run in runs:
        text_lengths[run.element.article] += len(run.text) - run.linked
        if run.headline:
            with_headline.add(run.element.article)
    non_article_length = text_lengths.pop(None, 0)
    best = max(
        text_lengths,
        key=lambda article: (article in with_headline, text_lengths[article]),
        default=None,
    )
    return (
        best.place
        if best
        and (best in with_headline or 2 * text_lengths[best] >= non_article_length)
        else None
    )
