"""Generate synthetic training pages in varied layouts from sample texts, with a known label for every block.

A crawl sample may contain only a few site templates. These pages expose the block classifier to
other common layouts, both with and without semantic tags and class names.
"""

import html
import random
from collections.abc import Sequence

from prevalens.llm.html_blocks import ROLE_TAGS, ROLE_WORDS, Block, extract_leaf_blocks

# Typical text for each boilerplate role.
_BOILERPLATE_TEXT = {
    "menu": ["Home", "News", "About us", "Contact", "Next page"],
    "header": ["Sign in", "Skip to content", "Your daily source of news"],
    "footer": ["© Copyright. All rights reserved.", "Privacy policy", "Terms of use"],
    "sidebar": ["Related articles", "Most read", "Share this"],
    "notice": [
        "We use cookies to improve your experience. By continuing you accept our cookie policy."
    ],
    "advert": ["Advertisement", "Sponsored: buy now and save"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search"],
    "comments": ["Comments", "Leave a reply"],
}
_ROLES_BEFORE_ARTICLE = ["notice", "header", "menu", "advert", "sidebar"]
_ROLES_AFTER_ARTICLE = [
    "comments",
    "advert",
    "sidebar",
    "form",
    "menu",
    "footer",
    "notice",
]
_WRAPPERS = ["<div>{}</div>"] * 3 + [
    "<section>{}</section>",
    "<table><tr><td>{}</table>",
]
# Article elements other than paragraphs. The empty string means text with no enclosing tag.
_NON_PARAGRAPH_TAGS = [
    "h2",
    "h3",
    "h4",
    "h5",
    "ul",
    "ol",
    "table",
    "blockquote",
    "pre",
    "figcaption",
    "dd",
    "div",
    "",
]
# Sentinel prepended to the text of article blocks and stripped after the page is parsed.
_LABEL_MARKER = "\ue000"


class SyntheticPageGenerator:
    """Seeded random page generator. All blocks sample the same texts, so the topic does not leak the label."""

    def __init__(self, texts: Sequence[str], seed: int = 0):
        self.random = random.Random(seed)
        self.words = " ".join(texts).replace(_LABEL_MARKER, "").split()
        # Pad small samples with randomly generated words.
        while len(self.words) < 2000:
            word = "".join(
                self.random.choices("etaoinshrdlu", k=self.random.randint(1, 9))
            )
            self.words.append(
                word + self.random.choice(["", "", "", "", "", "", ",", "."])
            )

    def page(self) -> tuple[list[Block], list[bool]]:
        """Generate a page's blocks and their labels (True for article content). A few pages have no article."""
        markup_prob = self.random.choice([0.0, 0.5, 0.7, 1.0, 1.0])
        has_container = self._chance(0.8 * markup_prob)
        boilerplate_prob = self.random.choice([0.0, 0.3, 0.6, 0.6, 0.9])
        before = "".join(
            self._furniture(role, markup_prob, has_container)
            for role in _ROLES_BEFORE_ARTICLE
            if self._chance(boilerplate_prob)
        )
        after = "".join(
            self._furniture(role, markup_prob, has_container)
            for role in _ROLES_AFTER_ARTICLE
            if self._chance(boilerplate_prob)
        )
        body = (
            self._contained_article(markup_prob)
            if has_container
            else self._article(is_marked=False)
        )
        if self._chance(0.04):
            before = ""
            body = self._furniture(
                self.random.choice(_ROLES_BEFORE_ARTICLE + _ROLES_AFTER_ARTICLE), 1.0
            )
            after = ""
        blocks = extract_leaf_blocks(self._nested(before + body + after))
        labels = [block.text.startswith(_LABEL_MARKER) for block in blocks]
        return [
            block._replace(text=block.text.removeprefix(_LABEL_MARKER))
            for block in blocks
        ], labels

    def _contained_article(self, markup_prob: float) -> str:
        if self._chance(0.2):
            return self._wrapped("main", self._article(is_marked=False))
        article = self._wrapped("article", self._article(is_marked=True))
        if self._chance(0.4):
            return self._wrapped(
                "main",
                article
                + self._furniture(
                    self.random.choice(_ROLES_AFTER_ARTICLE), markup_prob
                ),
            )
        return article

    def _article(self, is_marked: bool) -> str:
        parts = (
            [f"<h1>{_LABEL_MARKER}{self._text(1, 12)}</h1>"]
            if self._chance(0.8)
            else []
        )
        if parts and is_marked and self._chance(0.2):
            parts = [self._wrapped("header", f"{parts[0]}<p>{self._text(2, 8)}</p>")]
        paragraph_tag = self.random.choice(["p", "p", "p", "div"])
        for _ in range(self.random.choice([1, 1, 2, 3, 5, 8, 12, 20])):
            parts.append(self._article_part(paragraph_tag, is_marked))
            if self._chance(0.1):
                parts.append(
                    self._furniture(self.random.choice(_ROLES_AFTER_ARTICLE), 1.0)
                )
        return self._nested("".join(parts))

    def _article_part(self, paragraph_tag: str, is_marked: bool) -> str:
        tag = self.random.choice([paragraph_tag] * 16 + _NON_PARAGRAPH_TAGS)
        if tag in ("ul", "ol"):
            return f"<{tag}>{''.join(f'<li>{_LABEL_MARKER}{self._text(1, 25)}' for _ in range(3))}</{tag}>"
        if tag == "table":
            return f"<table><tr>{''.join(f'<td>{_LABEL_MARKER}{self._text(1, 6)}' for _ in range(3))}</table>"
        text = self._text(
            1, 8 if tag.startswith("h") else self.random.choice([3, 30, 60, 120, 300])
        )
        if self._chance(0.15):
            text = (
                f"<a>{text}</a>"
                if is_marked and self._chance(0.3)
                else f"{text} <a>{self._text(1, 3)}</a>"
            )
        return (
            f"<{tag}>{_LABEL_MARKER}{text}</{tag}>"
            if tag
            else f"<hr>{_LABEL_MARKER}{text}<hr>"
        )

    def _furniture(
        self, role: str, markup_prob: float, has_article_container: bool = False
    ) -> str:
        """Generate boilerplate HTML. It can be article-length only if its own or the article's markup distinguishes them."""
        is_marked = self._chance(markup_prob)
        parts = []
        if self._chance(0.5):
            parts.append(
                self._leaf(
                    self.random.choice(_BOILERPLATE_TEXT[role]),
                    ["div", "p", "h2", "h3"],
                )
            )
        if role == "menu" or self._chance(0.3):
            links = "".join(
                f"<li><a>{self._text(1, 3)}</a>"
                for _ in range(self.random.randint(2, 7))
            )
            parts.append(f"<ul>{links}</ul>")
        if role == "header" and is_marked and self._chance(0.5):
            parts.append(self._leaf(self._text(1, 6), ["h1"]))
        if not parts or role == "comments" or self._chance(0.3):
            max_words = (
                self.random.choice([12, 40, 150])
                if is_marked or has_article_container
                else 15
            )
            for _ in range(self.random.randint(1, 4 if role == "comments" else 1)):
                text = self._leaf(self._text(2, max_words), ["", "", "div", "p", "p"])
                is_teaser = is_marked and role != "form" and self._chance(0.1)
                parts.append(f"<article>{text}</article>" if is_teaser else text)
        content = self._nested("".join(parts))
        return (
            self._wrapped(role, content)
            if is_marked
            else self.random.choice(_WRAPPERS).format(content)
        )

    def _wrapped(self, role: str, content: str) -> str:
        if role in ROLE_TAGS and self._chance(0.5):
            return self._leaf(content, ROLE_TAGS[role].split())
        tag = self.random.choice(["div", "div", "section"])
        return f'<{tag} class="{ROLE_WORDS[role].split()[0]}">{content}</{tag}>'

    def _nested(self, content: str) -> str:
        while self._chance(0.3):
            content = self.random.choice(_WRAPPERS).format(content)
        return content

    def _leaf(self, content: str, tags: Sequence[str]) -> str:
        tag = self.random.choice(tags)
        return f"<{tag}>{content}</{tag}>" if tag else content

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words) - max_words)
        return html.escape(
            " ".join(
                self.words[start : start + self.random.randint(min_words, max_words)]
            )
        )

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
