"""Parse an HTML page into blocks of visible text, each linked to its position in the element tree."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | {"p", "pre"}
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup html legend li main menu nav ol search section summary table tbody td tfoot th thead
    tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)

# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Valid code points have at most seven significant digits, so truncating a reference to eight decodes the same way.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element with totals for its subtree. ``holder_depth`` is the depth of the nearest block-level element."""

    tag: str
    names: str
    parent: "Element | None"
    depth: int
    holder_depth: int
    is_hidden: bool
    is_link: bool
    first_block: int
    blocks: int = 0
    link_blocks: int = 0
    length: int = 0
    link_length: int = 0
    tags: int = 1


class Block(NamedTuple):
    """A text block. ``holder`` is its enclosing block-level element and ``inner`` the deepest one containing all its text."""

    text: str
    link_length: int
    holder: Element
    inner: Element

    @property
    def container(self) -> Element:
        """The element that contains this block and its siblings."""
        return (
            self.holder if self.holder.blocks > 1 else self.holder.parent or self.holder
        )


class Page(NamedTuple):
    """A parsed page. Both lists are in document order, so parents precede children. The first element is the page root."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace. Inline elements never end a block."""
    parser = _PageParser()
    # HTMLParser raises on unknown marked sections and on character references with thousands of digits.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    for element in reversed(parser.elements):
        if parent := element.parent:
            parent.blocks += element.blocks
            parent.link_blocks += element.link_blocks
            parent.length += element.length
            parent.link_length += element.link_length
            parent.tags += element.tags
    return Page(
        parser.blocks, [element for element in parser.elements if element.blocks]
    )


def common_ancestor(left: Element, right: Element) -> Element:
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("", "", None, 0, 0, False, False, 0)]
        self._stack = self.elements.copy()
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._inner: Element | None = None
        self._link_length = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        stack = self._stack
        if tag in VOID_TAGS:
            if tag in ("br", "hr") and not stack[-1].is_hidden:
                self.end_block()
            return
        while (
            tag in IMPLICITLY_CLOSED_BY.get(stack[stack[-1].holder_depth].tag, ())
            and stack[-1].tag not in NON_TEXT_TAGS
        ):
            self._close_from(stack[-1].holder_depth)

        parent = stack[-1]
        names = ""
        is_hidden = tag in NON_TEXT_TAGS
        is_link = False
        for name, value in attrs:
            if name in NAMING_ATTRIBUTES and value:
                names += f" {value}"
            is_hidden |= name == "hidden" or (
                name == "style" and bool(_HIDDEN_STYLE.search(value or ""))
            )
            is_link |= name == "href"
        is_hidden = is_hidden or parent.is_hidden
        is_link = is_link or parent.is_link
        block_depth = parent.holder_depth
        if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS:
            block_depth = len(stack)
            if not is_hidden:
                self.end_block()
        self._places[tag].append(len(stack))
        stack.append(
            Element(
                tag,
                names,
                parent,
                len(stack),
                block_depth,
                is_hidden,
                is_link,
                len(self.blocks),
            )
        )
        self.elements.append(stack[-1])

    def handle_endtag(self, tag: str) -> None:
        if open_depths := self._places.get(tag):
            depth = open_depths[-1]
            if self._stack[depth].holder_depth in (depth, self._stack[-1].holder_depth):
                self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.is_hidden:
            return
        self._parts.append(data)
        if not data.isspace():
            inner = self._inner or element
            while inner.depth > element.depth or self._stack[inner.depth] is not inner:
                inner = inner.parent
            self._inner = inner
            if element.is_link:
                self._link_length += len(" ".join(data.split()))

    def end_block(self) -> None:
        if (inner := self._inner) and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                Block(text, self._link_length, self._stack[inner.holder_depth], inner)
            )
            inner.blocks += 1
            inner.link_blocks += 2 * self._link_length > len(text)
            inner.length += len(text)
            inner.link_length += self._link_length
        self._parts, self._inner, self._link_length = [], None, 0

    def _close_from(self, depth: int) -> None:
        stack = self._stack
        if not stack[depth].is_hidden and stack[depth].holder_depth == depth:
            self.end_block()
        while len(stack) > depth:
            self._places[stack.pop().tag].pop()
