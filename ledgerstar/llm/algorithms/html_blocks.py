"""Parse the visible text of an HTML page into blocks annotated with their markup context."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

# Sets of HTML element names.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_CONTAINER_TAGS = frozenset(
    "article body center details div dl fieldset figure html main ol section table ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption figcaption h1 h2 h3 h4 h5 h6 hr p pre summary".split()
)
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _IMPLICITLY_CLOSED_TAGS
    | _CONTAINER_TAGS
    | _PARAGRAPH_TAGS
    | {"header"}
)

# Keywords in a class, id, role or itemprop attribute that mark an element as non-article content.
_COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments disqus replies reply".split()
)
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu menubar modal nav navbar navigation
    newsletter notice pagination popup promo related share sidebar social sponsor sponsored subscribe""".split()
)
# Classes that describe a layout, a topic or a state, such as "has-sidebar", say nothing about the element itself.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:\S*\b(?:has|with|no|tag|category)[-_]|comments[-_](?:open|closed))\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Fast path: most tags are simple enough to skip the general parser. Tags that open raw text still need it.
_SIMPLE_START_TAG = re.compile(
    r"<(?!script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)"
    r'([a-z][a-z0-9]*)(?: ([a-z]+)="([^"&<>]*)")?>'
)
_SIMPLE_END_TAG = re.compile(r"</([a-z][a-z0-9]*)>")
_TRUNCATED_TAG = re.compile(r"<[A-Za-z/!?]")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

UNMARKED, MAIN, ARTICLE = range(3)
CONTENT, HEADER, FURNITURE = range(3)


class ElementContext(NamedTuple):
    """Context of an open element. ``slot`` hashes its path of tags and classes, which is stable within a template.

    ``number`` is the element's 1-based index in the page. ``article`` is the index of the enclosing article, or 0.
    """

    tag: str = ""
    number: int = 0
    slot: int = 0
    article: int = 0
    mark: int = UNMARKED
    zone: int = CONTENT
    is_headline: bool = False
    is_unseen: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A paragraph-level block of text with normalized whitespace.

    ``lead`` holds the block-level tags since the previous block. ``shared_depth`` counts their common ancestors.
    """

    text: str
    lead: str
    place: ElementContext
    is_link: bool
    shared_depth: int


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(_DESCRIPTIVE_CLASS.sub("", names))
    )


def _get_element_id(tag: str, attributes: dict[str, str]) -> str:
    """Return the id attribute, ignoring it on headings and similar tags, where it usually derives from the text."""
    return "" if tag in _PARAGRAPH_TAGS and tag != "p" else attributes.get("id", "")


def _extract_attribute_tokens(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the tokens in an element's class, role, itemprop and id attributes."""
    if tag in ("html", "body", "main"):
        return frozenset()
    values = (attributes.get(name, "") for name in ("class", "role", "itemprop"))
    return _tokenize_names(" ".join([*values, _get_element_id(tag, attributes)]))


def _classify_zone(
    parent: ElementContext, tag: str, role: str | None, names: frozenset[str]
) -> int:
    """Classify an element as content, header or boilerplate (``FURNITURE``).

    Nested articles are boilerplate because the HTML standard treats them as comments or other related content.
    """
    if (
        tag in _BOILERPLATE_TAGS
        or role == "search"
        or names & _BOILERPLATE_KEYWORDS
        or (tag == "article" and parent.article)
    ):
        return FURNITURE
    return HEADER if tag == "header" or "header" in names else CONTENT


def _build_element_context(
    parent: ElementContext, tag: str, index: int, attributes: dict[str, str], zone: int
) -> ElementContext:
    is_hidden = parent.is_unseen or tag in _HIDDEN_TAGS
    slot_name = tag
    landmark = ARTICLE if tag == "article" else MAIN if tag == "main" else UNMARKED
    if attributes:
        is_hidden = (
            is_hidden
            or "hidden" in attributes
            or bool(_INVISIBLE_STYLE.search(attributes.get("style", "")))
        )
        is_main = attributes.get("role") == "main"
        landmark = (
            ARTICLE
            if attributes.get("itemprop") == "articleBody"
            else landmark or MAIN * is_main
        )
        classes = attributes.get("class", "").split() or _NAME_TOKEN_PATTERN.findall(
            _get_element_id(tag, attributes)
        )
        slot_name = " ".join([tag, *classes])
    if tag not in _BLOCK_TAGS:
        return ElementContext(tag, index, *parent[2:-1], is_hidden or zone == FURNITURE)
    # Some sites wrap the whole page in a form, and an article's own header contains its headline.
    zone = zone if landmark == MAIN else max(zone, parent.zone)
    is_title = tag == "h1" or (
        tag == "h2" and zone == HEADER and parent.mark == ARTICLE
    )
    is_headline = is_title and parent.mark != UNMARKED and zone != FURNITURE
    slot = crc32(slot_name.encode(), parent.slot)
    article = parent.article or index * (tag == "article")
    zone = CONTENT if is_headline else zone
    return ElementContext(
        tag,
        index,
        slot,
        article,
        max(landmark, parent.mark),
        zone,
        is_headline,
        is_hidden,
    )


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks.

    ``wrappers`` lists the indices of elements that contain the article, regardless of their tags or attributes.
    """

    def __init__(self, html: str, wrappers: Collection[int] = ()):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [ElementContext()]
        self._open_tags = defaultdict(int)
        self._elements = 0
        self._lead = []
        self._pieces = []
        self._link_chars = 0
        self._after_break, self._shared_depth = False, 0
        # Block offsets at which each candidate wrapper starts and each closed element ends.
        self._wrappers = wrappers
        self._starts = {}
        self._ends = {}
        self.feed(html)
        if not _TRUNCATED_TAG.match(self.rawdata):
            self.close()
        self.end_block()

    def misnamed_wrappers(self) -> set[int]:
        """Find elements classified as boilerplate that contain an article or headline and most of the non-link text."""
        if any(
            block.place.zone == CONTENT and block.place.mark == ARTICLE
            for block in self.blocks
        ):
            return set()
        cum_chars = [
            0,
            *accumulate(
                0 if block.is_link else len(block.text) for block in self.blocks
            ),
        ]
        cum_signals = [
            0,
            *accumulate(
                block.place.tag == "h1" or block.place.mark == ARTICLE
                for block in self.blocks
            ),
        ]
        spans = (
            (index, start, self._ends.get(index, -1))
            for index, start in self._starts.items()
        )
        return {
            index
            for index, start, end in spans
            if cum_signals[end] > cum_signals[start]
            and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        }

    def open_element(self, tag: str, attributes: dict[str, str]) -> None:
        self._elements += 1
        parent, index = self._open[-1], self._elements
        # In a code listing, a class such as "comment" is only used for syntax highlighting.
        is_highlighting = tag == "span" and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        names = (
            frozenset()
            if is_highlighting or not attributes
            else _extract_attribute_tokens(tag, attributes)
        )
        zone = (
            CONTENT
            if index in self._wrappers
            else _classify_zone(parent, tag, attributes.get("role"), names)
        )
        if (
            zone == FURNITURE
            and (tag in _CONTAINER_TAGS or tag == "form")
            and not names & _COMMENT_KEYWORDS
        ):
            self._starts[index] = len(self.blocks)
        self._open.append(_build_element_context(parent, tag, index, attributes, zone))
        self._open_tags[tag] += 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._open_tags["p"]:
                self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self.handle_endtag(tag)
            self._lead.append(f"<{tag}>")
        if tag == "br":
            # Treat one line break as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self.open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open[-1].tag
            if closed_tag in _BLOCK_TAGS:
                # A misnested inline end tag, such as </b> or </a>, does not close blocks opened inside it.
                if tag not in _BLOCK_TAGS and not self._open[-1].is_unseen:
                    return
                self.end_block()
                self._lead.append(f"</{closed_tag}>")
            self._ends[self._open.pop().number] = len(self.blocks)
            self._open_tags[closed_tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._open) - 1)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_starttag(self, start: int) -> int:
        if not (match := _SIMPLE_START_TAG.match(self.rawdata, start)):
            return super().parse_starttag(start)
        tag, name, value = match.groups()
        self.handle_starttag(tag, [(name, value)] if name else [])
        return match.end()

    def parse_endtag(self, start: int) -> int:
        if self.cdata_elem or not (match := _SIMPLE_END_TAG.match(self.rawdata, start)):
            return super().parse_endtag(start)
        self.handle_endtag(match[1])
        return match.end()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused."""
        return end

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_link = 2 * self._link_chars > len(text)
            self.blocks.append(
                Block(
                    text,
                    " ".join(self._lead),
                    self._open[-1],
                    is_link,
                    self._shared_depth,
                )
            )
            self._lead, self._shared_depth = [], len(self._open) - 1
        self._pieces, self._link_chars = [], 0


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in page order, with character references decoded. Parsing malformed HTML is best-effort."""
    parser = _BlockParser(html)
    if wrappers := parser.misnamed_wrappers():
        parser = _BlockParser(html, wrappers)
    return parser.blocks
