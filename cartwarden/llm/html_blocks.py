"""Fault-tolerant HTML parsing of a single page into a token stream and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from string import digits
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <[!?][^>]*>?
      | <(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMERIC_SUFFIX = re.compile(r"[-_]\d+$")
_LAYOUT_LABEL = re.compile(r"\b(?:has|no|with|without)[-_]\S+", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Void elements, inline elements, and elements that are implicitly closed by a sibling.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_LABELS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_NON_BOILERPLATE_TAGS = frozenset("body html main".split())
_ARTICLE_TAGS = frozenset("article main".split())

# Pages of a site reuse the same start tags, so cache the classification of short ones.
_MAX_CACHED_TAG_CHARS = 200
_MAX_TAG_CACHE_SIZE = 20_000
_tag_cache: dict[tuple[str, str, int, bool], tuple[str, int, bool, bool]] = {}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the blocks from index ``first`` to ``end`` (exclusive).

    ``slot`` is a hash of its tag and class path from the root, which identifies its position in the site's template.
    ``furniture`` and ``article`` are the nearest elements (self or ancestor) marked up as boilerplate and as an
    article, respectively.
    """

    name: str
    parent: "Element | None"
    slot: int
    first: int
    end: int = 0
    in_link: bool = False
    box: "Element | None" = None
    furniture: "Element | None" = None
    article: "Element | None" = None


class Block(NamedTuple):
    """Text between two block-level tags, spanning ``n_words`` page tokens starting at ``first_token``."""

    text: str
    box: Element
    first_token: int
    n_words: int
    is_link: bool


@dataclass
class Page:
    """A parsed page: its blocks in document order and its token stream of words, block-level tags and their classes."""

    blocks: list[Block] = field(default_factory=list)
    tokens: list[str] = field(default_factory=list)


class _PageParser:
    def __init__(self) -> None:
        self.page = Page()
        self.current = Element("", None, 0, 0)
        self.current.box = self.current
        self.open_names: defaultdict[str, int] = defaultdict(int)
        self.pending: list[str] = []
        self.is_linked: set[bool] = set()

    def text(self, text: str) -> None:
        if self.current.furniture is self.current.box.furniture:
            if "&" in text:
                text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
            self.pending.append(text)
            if any(map(str.isalnum, text)):
                self.is_linked.add(self.current.in_link)

    def end_block(self) -> None:
        if words := "".join(self.pending).split():
            page = self.page
            is_link = self.is_linked == {True}
            page.blocks.append(
                Block(
                    " ".join(words),
                    self.current.box,
                    len(page.tokens),
                    len(words),
                    is_link,
                )
            )
            page.tokens += words
        self.pending, self.is_linked = [], set()

    def close(self, name: str) -> None:
        while self.open_names[name]:
            if self.pending and self.current.box is self.current:
                self.end_block()
            closed, self.current = self.current, self.current.parent
            closed.end = len(self.page.blocks)
            self.open_names[closed.name] -= 1
            if closed.name == name:
                break

    def tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        if name not in _INLINE_TAGS:
            if self.pending:
                self.end_block()
            self.page.tokens.append(f"<{tag}>")
        if name != tag:
            self.close(name)
        elif name not in _VOID_TAGS and not (
            name in _BOILERPLATE_TAGS and attributes.endswith("/")
        ):
            block_tag = self.current.box.name
            if (
                name not in _INLINE_TAGS
                and block_tag == "p"
                or name == block_tag
                and name in _CLOSED_BY_SIBLING
            ):
                self.close(block_tag)
            self.open(name, attributes)

    def open(self, name: str, attributes: str) -> None:
        parent = self.current
        in_article = parent.article is not None and parent.article.name == "article"
        classify = (
            _classify_and_cache_tag
            if len(name) + len(attributes) <= _MAX_CACHED_TAG_CHARS
            else _classify_tag
        )
        selector, slot, is_article, is_boilerplate = classify(
            name, attributes, parent.box.slot, in_article
        )
        element = self.current = Element(name, parent, slot, len(self.page.blocks))
        element.in_link = name == "a" or parent.in_link
        element.box = parent.box if name in _INLINE_TAGS else element
        element.article = element if is_article else parent.article
        if name not in _NON_BOILERPLATE_TAGS:
            element.furniture = element if is_boilerplate else parent.furniture
        self.open_names[name] += 1
        if selector and name not in _INLINE_TAGS:
            self.page.tokens.append(f"<.{selector}>")


def _classify_tag(
    name: str, markup: str, outer_slot: int, in_article: bool
) -> tuple[str, int, bool, bool]:
    """Return a start tag's class or id selector, its slot hash, and its article and boilerplate flags.

    The slot hash is deterministic across processes.
    """
    attributes = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(markup)
    }
    first_class, element_id = (
        "".join(attributes.get(key, "").split()[:1]) for key in ("class", "id")
    )
    selector = _NUMERIC_SUFFIX.sub("", first_class) or element_id.rstrip(digits)
    slot = (
        xxh3_64_intdigest(
            f"{outer_slot} {name} {selector}".encode(errors="surrogatepass")
        )
        >> 1
    )
    is_article = name in _ARTICLE_TAGS or attributes.get("role") in _ARTICLE_TAGS
    return (
        selector,
        slot,
        is_article,
        _is_boilerplate_element(name, attributes, in_article),
    )


def _classify_and_cache_tag(*tag: str | int | bool) -> tuple[str, int, bool, bool]:
    if (classification := _tag_cache.get(tag)) is None:
        if len(_tag_cache) >= _MAX_TAG_CACHE_SIZE:
            _tag_cache.clear()
        classification = _tag_cache[tag] = _classify_tag(*tag)
    return classification


def _is_boilerplate_element(
    name: str, attributes: dict[str, str], in_article: bool
) -> bool:
    labels = _LAYOUT_LABEL.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    markers = _BOILERPLATE_LABELS.intersection(
        map(str.lower, _LABEL_WORD.findall(labels))
    ) | _BOILERPLATE_TAGS & {name}
    if in_article:
        markers -= {"header"}
    return bool(
        markers
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def read_page(html: str) -> Page:
    """Parse HTML, dropping scripts, styles and comments, decoding character references and collapsing whitespace."""
    # The split yields each text segment followed by three capture groups, except for the trailing text.
    parser, parts = _PageParser(), _MARKUP.split(html)
    for text, tag, attributes in zip(
        parts[:-1:4], parts[2::4], parts[3::4], strict=True
    ):
        if text:
            parser.text(text)
        if tag:
            parser.tag(tag.lower(), attributes)
    parser.text(parts[-1])
    parser.end_block()
    unclosed = parser.current
    while unclosed:
        unclosed.end, unclosed = len(parser.page.blocks), unclosed.parent
    return parser.page
