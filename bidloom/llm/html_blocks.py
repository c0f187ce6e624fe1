"""Parse possibly malformed HTML into leaf blocks of visible text, each with its ancestor tag path."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Hint flags derived from markup. A path bitmask combines the flags of all its elements with their hashed names.
ARTICLE, MAIN, FURNITURE, HEADER, FORM, NAMED_CONTENT, NESTED = (
    1 << bit for bit in range(7)
)
HINT_BITS, PATH_BITS = 8, 128

# Keywords in a class, id or role that indicate boilerplate, headers and main content.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising promo promotion sponsor sponsored "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "footer foot contentinfo copyright legal "
    "sidebar side aside complementary widget widgets related recommended popular trending tags "
    "cookie cookies consent gdpr notice alert banner modal popup dialog "
    "newsletter subscribe signup login search share sharing social "
    "comment comments reply replies responses discussion".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

_TAG_HINTS = {"article": ARTICLE, "main": MAIN, "header": HEADER, "form": FORM}
_TAG_HINTS |= dict.fromkeys("nav menu aside footer dialog".split(), FURNITURE)
# Some sites wrap the whole page in a form or a "sidebar" layout. These tags clear such inherited hints.
_OVERRIDDEN_HINTS = {"main": FORM | FURNITURE | HEADER, "article": FORM}
_STATE_NAMES = frozenset("has with without no tag category".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)
# Each of these start tags implicitly closes the listed open elements. Any block tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_IMPLIED_END_TAGS = {
    tag: frozenset(["p", *end_tags.split()])
    for tag, end_tags in _IMPLIED_END_TAGS.items()
}
_NON_CONTENT_TAGS = (
    "script|style|title|textarea|noscript|template|svg|iframe|select|button"
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_NON_CONTENT_TAGS})(?![\w-]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?=\s*(?:=|$|[\w-]+=))|display\s*:\s*none|visibility\s*:\s*hidden""",
    re.IGNORECASE,
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TAG_CACHE_SIZE = 50_000


class Block(NamedTuple):
    """A leaf block's text, innermost tag, path bitmask, depth and link density (``linked``).

    ``shared_depth`` is the length of the path prefix shared with the previous block.
    """

    text: str
    tag: str
    path: int
    depth: int
    shared_depth: int
    linked: float


class BlockParser:
    """Parses pages into blocks. Start tags repeat often, so their flags are kept in a bounded cache."""

    def __init__(self) -> None:
        self._known: dict[tuple[str, str], int] = {}

    def blocks(self, html: str | None) -> list[Block]:
        """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
        # Each match yields four capture groups and the text after it. A sentinel tag flushes the last block.
        parts = [*_MARKUP.split(html or ""), None, "", "hr", "", ""]
        blocks = []
        stack = [("", 0)]
        open_tags = Counter()
        texts = [parts[0]]
        link_chars = 0
        in_link = False
        shared_depth = 0
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            tag = tag and tag.lower()
            if tag == "br":
                texts.append(" ")
            elif tag == "a":
                in_link = not closing
            elif tag and tag not in _INLINE_TAGS:
                raw = "".join(texts)
                if raw and (visible := " ".join(unescape(raw).split())):
                    blocks.append(
                        Block(
                            visible,
                            *stack[-1],
                            len(stack) - 1,
                            shared_depth,
                            link_chars / len(raw),
                        )
                    )
                    shared_depth = len(stack) - 1
                texts, link_chars = [], 0
                for _ in range(_count_closed_elements(stack, open_tags, tag, closing)):
                    open_tags[stack.pop()[0]] -= 1
                shared_depth = min(shared_depth, len(stack) - 1)
                if not closing and tag not in _IGNORED_TAGS:
                    nested_flag = NESTED * (tag == "article" and open_tags[tag] > 0)
                    inherited_flags = stack[-1][1] & ~_OVERRIDDEN_HINTS.get(tag, 0)
                    stack.append(
                        (
                            tag,
                            inherited_flags | self._bits(tag, attributes) | nested_flag,
                        )
                    )
                    open_tags[tag] += 1
            texts.append(text)
            link_chars += in_link * len(text)
        return blocks

    def _bits(self, tag: str, attributes: str) -> int:
        if (tag, attributes) not in self._known:
            if len(self._known) >= _TAG_CACHE_SIZE:
                self._known.clear()
            self._known[tag, attributes] = _element_flags(tag, attributes)
        return self._known[tag, attributes]


def _count_closed_elements(
    stack: list[tuple[str, int]], open_tags: Counter, tag: str, closing: str
) -> int:
    """Return the number of open elements that a tag closes. Unmatched closing tags are ignored."""
    count = 0
    if not closing:
        while stack[-1 - count][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            count += 1
    elif open_tags[tag]:
        count = 1
        while stack[-count][0] != tag:
            count += 1
    return count


def _element_flags(tag: str, attributes: str) -> int:
    raw_names = " ".join(_NAME_ATTRIBUTE.findall(attributes)).split()
    tokenized_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in raw_names
    ]
    # Skip classes such as "has-sidebar", which describe an element's state rather than its role.
    names = {
        word
        for words in tokenized_names
        if _STATE_NAMES.isdisjoint(words)
        for word in words
    }
    flags = _TAG_HINTS.get(tag, 0)
    if (
        not names.isdisjoint(BOILERPLATE_NAMES)
        and tag != "main"
        or _HIDDEN_ATTRIBUTE.search(attributes)
    ):
        flags |= FURNITURE
    elif not names.isdisjoint(HEADER_NAMES):
        flags |= HEADER
    elif not names.isdisjoint(CONTENT_NAMES):
        flags |= NAMED_CONTENT
    for name in (f"<{tag}", *names):
        flags |= 1 << (HINT_BITS + zlib.crc32(name.encode()) % (PATH_BITS - HINT_BITS))
    return flags
