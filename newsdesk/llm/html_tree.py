"""A lenient HTML parser that produces a tree of block-level elements and their text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Page zones inferred from markup, from least to most article-like. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Elements nested deeper than this are merged into their ancestor's node but keep their text and zone.
MAX_DEPTH = 48

# Elements that start a new text block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements that can repeat any number of times as consecutive siblings.
_REPEATED_TAGS = frozenset("p li dt dd tr".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>])[^>]*?
      (?:/>|\Z|>.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Skip names like "has-sidebar" or "tag-cookies", which describe the content, not the element.
_ATTRIBUTE_WORD_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]\S*|([a-z]+)")

# A tree node as (label, children). Consecutive identical repeatable children are collapsed into one.
Shape = tuple[str, tuple]


class Block(NamedTuple):
    """A text block with its node's preorder index, its zone and its link character count."""

    text: str
    node: int
    zone: int
    linked_chars: int


class Outline(NamedTuple):
    shape: Shape
    blocks: list[Block]


class _Element:
    __slots__ = ("tag", "label", "zone", "children", "blocks", "nodes", "last_child")

    def __init__(self, tag: str, label: str, zone: int):
        self.tag, self.label, self.zone = tag, label, zone
        self.children = []
        self.blocks = []
        self.nodes = 1
        self.last_child = 0

    def adopt(self, child: _Element) -> None:
        """Attach a closed child element, skipping it if it contains no text."""
        if not child.blocks:
            return
        shape = (child.label, tuple(child.children))
        is_repeatable = child.tag in _REPEATED_TAGS or child.label != child.tag
        if not (is_repeatable and self.children and self.children[-1] == shape):
            self.children.append(shape)
            self.last_child, self.nodes = self.nodes, self.nodes + child.nodes
        for block in child.blocks:
            block[1] += self.last_child
        self.blocks += child.blocks


class _OutlineParser:
    """Parser state for one page: the open element stack and the current block's buffered text."""

    def __init__(self):
        self.open = [_Element("", "", UNMARKED)]
        self.open_tags = dict.fromkeys(_BLOCK_TAGS, 0)
        self.pieces, self.linked_chars = [], 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                parent = self.open[-1]
                linked_chars = (
                    0 if parent.tag == "h1" else min(self.linked_chars, len(text))
                )
                parent.blocks.append([text, 0, parent.zone, linked_chars])
            self.pieces, self.linked_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        while self.open[-1].tag == "p" or self.open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self.close_from(len(self.open) - 1)
        keywords = []
        if attributes:
            attribute_values = " ".join(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
            keywords = sorted(
                set(_ATTRIBUTE_WORD_PATTERN.findall(attribute_values)) - {""}
            )
        zone = _classify_zone(tag, keywords, self.open[-1].zone)
        element = _Element(tag, " ".join([tag, *keywords]), zone)
        if len(self.open) > MAX_DEPTH:
            element.blocks = self.open[-1].blocks
        self.open.append(element)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_from(depth)
                return

    def close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.open_tags[element.tag] -= 1
            if len(self.open) <= MAX_DEPTH:
                self.open[-1].adopt(element)


def parse_outline(page: str | None) -> Outline:
    """Parse a page into its tree and ordered blocks, decoding entities and normalizing whitespace."""
    parser, in_link = _OutlineParser(), False
    parts = _MARKUP_PATTERN.split(page or "") + [None] * _MARKUP_PATTERN.groups
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.pieces.append(html.unescape(text))
            parser.linked_chars += in_link * len(text)
        tag = tag and tag.lower()
        if tag in _BLOCK_TAGS:
            parser.end_block()
            if closing:
                parser.end(tag)
                in_link = False
            else:
                parser.start(tag, attributes)
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            parser.end_block()
    parser.end_block()
    parser.close_from(1)
    [root] = parser.open
    return Outline(("", tuple(root.children)), list(map(Block._make, root.blocks)))


def _classify_zone(tag: str, keywords: list[str], parent_zone: int) -> int:
    # <main> overrides a boilerplate ancestor, since an entire page may be nested in a form or in
    # a container named after its sidebar.
    if tag == "main":
        return max(parent_zone, MAIN)
    if parent_zone == FURNITURE:
        return FURNITURE
    boilerplate_markers = _BOILERPLATE_KEYWORDS.intersection(
        keywords
    ) | _BOILERPLATE_TAGS.intersection([tag])
    # Keep a header inside an article, since it contains the title.
    if boilerplate_markers and not (
        boilerplate_markers == {"header"} and parent_zone == ARTICLE
    ):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone


def preorder(
    shape: Shape, path: tuple[int, ...] = ()
) -> Iterator[tuple[tuple[int, ...], str]]:
    """Yield each node's path (child indices from the root) and label in preorder."""
    yield path, shape[0]
    for index, child in enumerate(shape[1]):
        yield from preorder(child, (*path, index))
