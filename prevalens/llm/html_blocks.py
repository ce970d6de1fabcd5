"""Parse HTML into leaf text blocks, each with its path of enclosing elements."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements that delimit a text block. All others are inline, and their text belongs to the enclosing block.
BLOCK_TAGS = (
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav ol option p pre section select summary "
    "table td th tr ul"
).split()
# Raw text elements, whose content is neither parsed nor extracted, and elements that hide all their descendants.
_RAW_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_HIDDEN_TAGS = {"template", "svg", "object", "canvas", "video", "audio"}
# Elements, in addition to <p>, that a start tag implicitly closes when they are on top of the stack.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Semantic roles, inferred from an element's tag or from keywords in its class, id and role attributes.
ROLE_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form button select label",
}
ROLE_WORDS = {
    "article": "article post entry story",
    "main": "main content",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead banner topbar",
    "footer": "footer contentinfo copyright colophon",
    "sidebar": "sidebar side aside complementary widget related recommended share social",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion",
}
CONTENT_ROLES = frozenset({"article", "main"})
_TAG_TO_ROLE = {tag: role for role, tags in ROLE_TAGS.items() for tag in tags.split()}
_WORD_TO_ROLE = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_BLOCK_TAGS = frozenset(BLOCK_TAGS)

# Splitting on this pattern yields repeating groups of (text, raw tag, slash, tag, attributes). Backtracking is limited.
_MARKUP_PATTERN = re.compile(
    rf"<(?:({'|'.join(_RAW_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Class names such as "has-sidebar" or "tag-social" describe an element's content or state, not its role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Path(NamedTuple):
    """A block's enclosing elements: the innermost tag, all tags and roles, nesting depth, and whether any is hidden."""

    leaf: str = ""
    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    depth: int = 0
    hidden: bool = False


class Block(NamedTuple):
    """A text block. ``linked`` is its link density; ``climb`` counts the levels ascended since the previous block."""

    text: str
    path: Path
    linked: float
    climb: int


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the visible, non-blank blocks in document order, with entities decoded and whitespace collapsed.

    Tolerates malformed HTML: unmatched end tags are ignored, and an end tag closes all open descendants.
    """
    parser = _BlockParser()
    parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self.stack = [Path()]
        self.open_tags = Counter()
        self.parts: list[str] = []
        self.in_link = False
        self.linked = self.lowest = self.last_depth = 0

    def add_text(self, text: str) -> None:
        if text and not self.stack[-1].hidden:
            self.parts.append(text := html.unescape(text))
            self.linked += self.in_link * len(text.strip())

    def end_block(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            path = self.stack[-1]
            self.blocks.append(
                Block(
                    text,
                    path,
                    min(1.0, self.linked / len(text)),
                    self.last_depth - self.lowest,
                )
            )
            self.lowest = self.last_depth = path.depth
        self.parts, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.stack[-1].leaf == "p" or self.stack[
                -1
            ].leaf in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(_child_path(self.stack[-1], tag, attributes))
        elif tag in _HIDDEN_TAGS and not attributes.endswith("/"):
            self._push(self.stack[-1]._replace(leaf=tag, hidden=True))
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self.end_block()

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags.get(tag):
            if tag in _BLOCK_TAGS:
                self.end_block()
                self.in_link = False
            while self._pop() != tag:
                pass

    def _push(self, path: Path) -> None:
        self.stack.append(path)
        self.open_tags[path.leaf] += 1

    def _pop(self) -> str:
        tag = self.stack.pop().leaf
        self.open_tags[tag] -= 1
        self.lowest = min(self.lowest, self.stack[-1].depth)
        return tag


def _child_path(parent: Path, tag: str, attributes: str) -> Path:
    """Return the path of an element opened inside ``parent``."""
    roles = {_TAG_TO_ROLE[tag]} if tag in _TAG_TO_ROLE else set()
    hidden = parent.hidden
    if attributes:
        attrs = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = _MODIFIER_NAME_PATTERN.sub(
            "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        )
        roles.update(
            filter(
                None,
                (
                    _WORD_TO_ROLE.get(word.lower())
                    for word in _NAME_WORD_PATTERN.findall(names)
                ),
            )
        )
        hidden |= (
            "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "").lower()
        )
    # Page-level wrappers are often forms or named after a sidebar, so their roles don't apply to the main content.
    inherited = (
        frozenset()
        if tag == "main"
        else parent.roles - {"form"} if tag == "article" else parent.roles
    )
    return Path(tag, parent.tags | {tag}, inherited | roles, parent.depth + 1, hidden)
