"""Generate training examples for the block labeller without manual labelling.

Weak labels come from pages whose markup identifies the article. To help the labeller generalise to other sites and
to uninformative markup, text from the pages is also rendered in synthetic layouts with known labels.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from html import escape

from bidloom.llm.html_blocks import (
    ARTICLE,
    CONTENT_NAMES,
    FORM,
    FURNITURE,
    BOILERPLATE_NAMES,
    HEADER,
    MAIN,
    NESTED,
    Block,
    BlockParser,
)

Example = tuple[list[Block], list[float]]

# Private-use character that prefixes article text in synthetic pages. It is stripped after parsing and labelling.
_MAIN_TEXT_MARKER = "\ue000"
_FURNITURE_NAMES = sorted(BOILERPLATE_NAMES)
_CONTENT_NAMES = sorted(CONTENT_NAMES)
_STYLE_WEIGHTS = {
    "tags": 20,
    "names": 20,
    "mute": 22,
    "mixed": 22,
    "table": 10,
    "bare": 6,
}
# Article elements other than plain paragraphs: (outer tags, inner tag, max inner elements, max words per element).
_PASSAGES = (
    ("", "h2", 1, 9),
    ("", "h3", 1, 9),
    ("", "pre", 1, 60),
    ("", "blockquote", 1, 80),
    ("blockquote", "p", 2, 80),
    ("ul", "li", 5, 25),
    ("ol", "li", 5, 25),
    ("table tr", "td", 6, 8),
    ("table tbody tr", "th", 3, 3),
    ("dl", "dd", 3, 20),
    ("figure", "figcaption", 1, 15),
    ("section", "p", 3, 400),
)


def labels_from_markup(blocks: Sequence[Block]) -> list[float]:
    """Label blocks from their markup: 1 for main text, 0 for boilerplate and NaN if ambiguous.

    An ``article`` or ``main`` element is trusted only if it contains most of the prose, because teasers and comments
    also use ``article``.
    """

    def prose_length(hint: int) -> float:
        return sum(
            len(block.text) * (1 - block.linked)
            for block in blocks
            if block.path & (hint | FURNITURE) == hint
        )

    content_flag = next(
        (hint for hint in (ARTICLE, MAIN) if 2 * prose_length(hint) > prose_length(0)),
        0,
    )

    def label_block(block: Block) -> float:
        if (
            block.path & FURNITURE
            or content_flag
            and (block.path & FORM or not block.path & (ARTICLE | MAIN))
        ):
            return 0.0
        is_ambiguous = block.path & (HEADER | NESTED) or block.linked > 0.5
        return 1.0 if block.path & content_flag and not is_ambiguous else math.nan

    return [label_block(block) for block in blocks]


class LayoutGenerator:
    """Renders texts in random layouts: semantic tags, descriptive or random class names, tables, or bare content."""

    def __init__(self, texts: Sequence[str], rng: random.Random) -> None:
        self._texts = texts
        self._rng = rng
        self._reader = BlockParser()
        self._style = self._paragraph = ""

    def example(self) -> Example:
        """Generate a synthetic page and return its blocks and labels (1 for article text, 0 otherwise)."""
        (self._style,) = self._rng.choices(
            list(_STYLE_WEIGHTS), list(_STYLE_WEIGHTS.values())
        )
        self._paragraph = "div" if self._chance(0.15) else "p"
        blocks = self._reader.blocks(self._page())
        labels = [float(_MAIN_TEXT_MARKER in block.text) for block in blocks]
        return [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ], labels

    def _page(self) -> str:
        if self._style == "bare":
            return self._wrapped(self._article())
        body = self._some(0.2, self._menu, self._advert) + self._article()
        body += self._some(
            0.35, self._comments, self._teasers, self._advert, self._form
        )
        if self._chance(0.4):
            body = self._box("main", "main", body)
        body = self._wrapped(
            self._some(0.25, self._sidebar) + body + self._some(0.35, self._sidebar)
        )
        header = self._some(0.3, self._notice) + self._some(
            0.65, self._masthead, self._menu
        )
        header += self._some(0.3, self._advert)
        page = (
            header
            + body
            + self._some(0.75, self._footer)
            + self._some(0.15, self._notice)
        )
        return self._wrapped(
            self._tag("table", page) if self._style == "table" else page
        )

    def _article(self) -> str:
        title = self._tag(
            self._rng.choice(("h1", "h1", "h2")), _MAIN_TEXT_MARKER + self._words(12)
        ) * self._chance(0.85)
        if self._chance(0.25):
            title = self._box("header", "header", title)
        parts = []
        for _ in range(self._rng.choice((1, 2, 3, 4, 6, 9, 14))):
            parts.append(self._passage())
            # Inside an article, only markup distinguishes boilerplate from a short paragraph.
            if self._style in ("tags", "names") and self._chance(0.12):
                boilerplate_builders = (
                    self._advert,
                    self._teasers,
                    self._form,
                    self._comments,
                    self._footer,
                )
                parts.append(self._rng.choice(boilerplate_builders)())
        body = (
            self._box("section", "content", "".join(parts))
            if self._chance(0.3)
            else "".join(parts)
        )
        if self._style == "bare" or self._chance(0.08):
            return title + body
        return self._box("article", self._rng.choice(_CONTENT_NAMES), title + body)

    def _passage(self) -> str:
        def sample_text(max_words: int) -> str:
            return (
                _MAIN_TEXT_MARKER
                + self._words(max_words)
                + f" {self._link(3)} {self._words(9)}" * self._chance(0.15)
            )

        if self._chance(0.75):
            return self._tag(self._paragraph, sample_text(400))
        outer_tags, inner_tag, max_elements, max_words = self._rng.choice(_PASSAGES)
        passage = "".join(
            self._tag(inner_tag, sample_text(max_words))
            for _ in range(self._rng.randint(1, max_elements))
        )
        for tag in reversed(outer_tags.split()):
            passage = self._tag(tag, passage)
        return passage

    def _menu(self) -> str:
        return self._box("nav", "menu", self._links(2))

    def _masthead(self) -> str:
        name = self._tag(
            self._rng.choice(("h1", "div", "p")),
            self._rng.choice((self._link, self._words))(4),
        )
        return self._box(
            "header",
            "header",
            name + self._line(10) * self._chance(0.3) + self._some(0.6, self._menu),
        )

    def _advert(self) -> str:
        ad_content = self._rng.choice((self._words, self._line, self._link))(
            self._rng.choice((12, 30, 80))
        )
        return self._box(
            self._rng.choice(("div", "aside")),
            self._rng.choice(_FURNITURE_NAMES),
            ad_content,
        )

    def _notice(self) -> str:
        notice = self._tag(
            self._rng.choice(("p", "span")), f"{self._words(35)} {self._link(2)}"
        )
        return self._box("div", "cookie-notice", notice)

    def _form(self) -> str:
        return self._tag(
            "form",
            self._line(20) * self._chance(0.5) + self._tag("label", self._words(3)),
        )

    def _teasers(self) -> str:
        return self._box("aside", "related", self._heading() + self._links(9))

    def _sidebar(self) -> str:
        count = self._rng.randint(1, 2)
        widgets = (
            self._heading() + self._rng.choice((self._links(7), self._line(60)))
            for _ in range(count)
        )
        return self._box("aside", "sidebar", "".join(map(self._wrapped, widgets)))

    def _comments(self) -> str:
        tag = self._rng.choice(("div", "li", "article"))
        build_author = self._rng.choice((self._link, self._words))
        posts = (
            self._tag(tag, self._tag("div", build_author(3)) + self._line(90))
            for _ in range(self._rng.randint(1, 4))
        )
        return self._box(
            self._rng.choice(("div", "section")),
            "comments",
            self._heading() + "".join(posts),
        )

    def _footer(self) -> str:
        links = self._links(2) * self._chance(0.4)
        return self._box(
            "footer", "footer", links + self._rng.choice((self._words, self._line))(30)
        )

    def _box(self, tag: str, class_name: str, content: str) -> str:
        style = (
            self._rng.choice(("tags", "names", "mute"))
            if self._style == "mixed"
            else self._style
        )
        if style == "tags":
            return self._tag(
                tag, content, class_name if tag in ("div", "section") else ""
            )
        if style == "table":
            return self._tag(
                "tr",
                self._tag(
                    "td", self._tag("table", content) if "<tr" in content else content
                ),
            )
        return self._tag("div", content, class_name if style == "names" else "")

    def _tag(self, tag: str, content: str, class_name: str = "") -> str:
        noise = (
            "".join(self._rng.choices("bcdfgkqxz", k=3))
            if self._chance(0.6 if tag == "div" else 0.15)
            else ""
        )
        return f'<{tag} class="{class_name} {noise}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            self._wrapped(self._tag("div", content)) if self._chance(0.35) else content
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._rng.randint(2, 6))]
        items = "".join(f"<li>{link}</li>" for link in links)
        return self._tag("ul", items) if self._chance(0.7) else " | ".join(links)

    def _heading(self) -> str:
        return self._tag(
            self._rng.choice(("h2", "h3", "h4")), self._words(3)
        ) * self._chance(0.7)

    def _line(self, max_words: int) -> str:
        return self._tag("p", self._words(max_words))

    def _link(self, max_words: int) -> str:
        return f"<a>{self._words(max_words)}</a>"

    def _words(self, max_words: int) -> str:
        count = self._rng.randint((max_words + 2) // 3, max_words)
        return escape(" ".join(self._rng.choice(self._texts).split(" ", count)[:count]))

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder()
            for builder in self._rng.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
