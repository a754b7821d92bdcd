"""Parse a web page into element and text block tokens for template inference.

A token is a hash of a node's DOM path and, for a text block, its content. Identical tags at
different paths therefore produce different tokens.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# HTML tags, grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Keywords in a class, id or role attribute that mark an element as likely boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PAGE_NUMBER_PATTERN = re.compile("[-_][0-9]{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# The standard library parser raises on numeric character references with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
# Siblings with no class, id or role are distinguished by position, up to this limit.
_NUMBERED_SIBLINGS = 6


def _hash_token(parent_token: int, label: str) -> int:
    return xxh3_64_intdigest(label.encode(), parent_token) >> 1


@dataclass(eq=False)
class Element:
    """A block-level element. ``box`` is its container: the nearest non-prose element, possibly itself."""

    tag: str
    label: str
    parent: Element | None
    token: int
    # Boilerplate flags: definite (from the tag) or suspected (a form, or a class, id or role keyword).
    is_furniture: bool = False
    seems_furniture: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    # Indices into the page's items: this element, and the last block that has it as its container.
    start: int = 0
    last_block: int = 0
    box: Element | None = None
    children: Counter = field(default_factory=Counter)

    @property
    def is_link_list(self) -> bool:
        return (
            self.tag in ("div", "section", "ul", "ol")
            and self.link_chars > 0.7 * self.chars
        )

    def like_tokens(self) -> list[int]:
        """Return all possible tokens for this element and its siblings with the same tag and name."""
        return [
            _hash_token(self.parent.token, f"{self.label}{ordinal}")
            for ordinal in range(_NUMBERED_SIBLINGS + 1)
        ]


@dataclass(eq=False)
class Block:
    """The text between two block boundaries, with whitespace collapsed."""

    text: str
    parent: Element
    token: int
    link_chars: int

    @property
    def weight(self) -> int:
        """The block's contribution to its container's main-content score. Link text is penalized."""
        return (
            0
            if self.parent.is_furniture
            else max(len(self.text) - 2 * self.link_chars, 0)
        )


def parse_page(html: str | None) -> list[Element | Block]:
    """Parse HTML into elements and text blocks in document order, root first. Tolerates malformed input."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html or ""))
    parser.close()
    elements = [item for item in parser.items if isinstance(item, Element)]
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_title |= element.has_title
    for element in elements[1:]:
        # A page-level wrapper, such as <div class="with-sidebar"> or an enclosing form, is not boilerplate.
        wraps_page = element.chars > elements[0].chars * (
            0.5 if element.has_title else 0.99
        )
        element.is_furniture |= element.parent.is_furniture or (
            element.seems_furniture and not wraps_page
        )
    return parser.items


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._element = Element("", "", None, 0)
        self._element.box = self._element
        self.items: list[Element | Block] = [self._element]
        # Stack of open tags as (tag, is_block, is_hidden).
        self._open: list[tuple[str, bool, bool]] = []
        self._depths: Counter = Counter()
        self._hidden = 0
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        is_block = tag not in _INLINE_TAGS and tag not in _IGNORED_TAGS
        if is_block:
            self._close("p")
            while self._element.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._element.tag)

        attr_map = (
            {name: value or "" for name, value in attrs}
            if tag not in ("html", "body")
            else {}
        )
        names = " ".join(
            attr_map[name] for name in ("class", "id", "role") if name in attr_map
        )
        maybe_boilerplate = tag == "form" or any(
            word.lower() in _BOILERPLATE_KEYWORDS
            for word in _NAME_WORD_PATTERN.findall(names)
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        is_hidden |= maybe_boilerplate and not is_block
        if is_block:
            self._begin_element(
                tag,
                _PAGE_NUMBER_PATTERN.sub("", "".join(names.split()[:1])),
                maybe_boilerplate,
            )
        self._open.append((tag, is_block, is_hidden))
        self._depths[tag] += 1
        self._hidden += is_hidden

    def _begin_element(self, tag: str, name: str, maybe_boilerplate: bool) -> None:
        self._end_block()
        parent, label = self._element, f"<{tag} {name}>"
        parent.children[label] += 1
        ordinal = (
            0
            if name or tag in _PROSE_TAGS
            else min(parent.children[label], _NUMBERED_SIBLINGS)
        )
        token = _hash_token(parent.token, f"{label}{ordinal}")
        element = Element(
            tag,
            label,
            parent,
            token,
            tag in _BOILERPLATE_TAGS,
            maybe_boilerplate,
            tag in ("h1", "main"),
        )
        element.box = parent.box if tag in _PROSE_TAGS else element
        element.start = len(self.items)
        self.items.append(element)
        self._element = element

    def handle_endtag(self, tag: str) -> None:
        # A misnested inline end tag, as in <b><p></b>, must not close the enclosing block.
        if tag not in _INLINE_TAGS or not self._open or not self._open[-1][1]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            closed_tag, is_block, is_hidden = self._open.pop()
            self._depths[closed_tag] -= 1
            self._hidden -= is_hidden
            if is_block:
                self._end_block()
                self._element = self._element.parent

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            parent = self._element
            self.items.append(
                Block(
                    text,
                    parent,
                    _hash_token(parent.token, f" {text}"),
                    self._link_chars,
                )
            )
            parent.box.last_block = len(self.items) - 1
            parent.chars += len(text)
            parent.link_chars += self._link_chars
        self._text, self._link_chars = [], 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a bogus comment, as browsers do. The base parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
