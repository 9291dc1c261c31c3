"""Parse a web page into visible text blocks and the tree of elements that contain them."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Void elements have no end tag, inline elements do not break a line, and non-text elements are not seen as page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp small span
    strike strong sub sup time tt u var
    """.split())
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "body": ("head",),
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Boilerplate keywords that are also matched inside compound names, such as "mainmenu".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|banner|comment(?!ary)|cookie|footer|header|menu|nav\b|sidebar"
)
_WHITE_SPACE = re.compile(r"\s{2,}|[^\S ]", re.ASCII)


class Element(NamedTuple):
    """A block-level element with its tag, its parent's index, and the lowercase tokens of its id, classes and role.

    `is_anchor` is true if the element has an id but no class or role.
    """

    tag: str
    parent: int
    depth: int
    names: frozenset[str] = frozenset()
    is_anchor: bool = False


class Block(NamedTuple):
    """A text block with its element's index, its link density, and its tree distance from the previous block.

    `names` holds the id, class and role tokens of the inline elements that cover most of the text.
    """

    text: str
    element: int
    link_share: float
    distance: int
    names: frozenset[str]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements and non-blank blocks in document order. Element 0 is the root. Accepts any string."""
    parser = _BlockParser()
    # Some Python versions raise on a malformed marked section, which browsers read as a comment.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _OpenTag(NamedTuple):
    """An open tag, the index of its innermost block-level element, and whether its text is hidden or inside a link.

    `names` holds the tokens of the innermost named inline element within that block-level element.
    """

    tag: str
    element: int
    unseen: bool
    linked: bool
    names: frozenset[str] = frozenset()


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", 0, 0)]
        self.blocks = []
        self._open = [_OpenTag("", 0, False, False)]
        self._open_counts = Counter()
        self._pieces = []
        self._link_chars = 0
        self._named_chars = Counter()
        self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_block = not (
            self._open[-1].unseen or tag in INLINE_TAGS or tag in NON_TEXT_TAGS
        )
        element = (
            self._start_element(tag, attributes) if is_block else self._open[-1].element
        )
        hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        parent = self._open[-1]
        names = frozenset() if is_block else _names(attributes) or parent.names
        self._open.append(
            _OpenTag(
                tag,
                element,
                parent.unseen or hidden,
                parent.linked or "href" in attributes,
                names,
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the tag and any unclosed descendants. An unmatched end tag closes nothing."""
        if not self._open_counts[tag]:
            if tag == "p":
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].element != self._open[-2].element:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1
        self._least_depth = min(self._least_depth, self._innermost.depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].linked else 0
            for name in self._open[-1].names:
                self._named_chars[name] += len(data.strip())

    def end_block(self) -> None:
        """Flush the text buffered since the last block-level tag into a block."""
        if not self._pieces:
            return
        text = _WHITE_SPACE.sub(" ", "".join(self._pieces)).strip(" ")
        if text.strip():
            distance = self._last_depth + self._innermost.depth - 2 * self._least_depth
            link_density = min(self._link_chars / len(text), 1)
            names = frozenset(
                name
                for name, n_chars in self._named_chars.items()
                if 2 * n_chars > len(text)
            )
            self.blocks.append(
                Block(text, self._open[-1].element, link_density, distance, names)
            )
            self._last_depth = self._least_depth = self._innermost.depth
        self._pieces, self._link_chars, self._named_chars = [], 0, Counter()

    @property
    def _innermost(self) -> Element:
        return self.elements[self._open[-1].element]

    def _start_element(self, tag: str, attributes: dict[str, str]) -> int:
        self.end_block()
        while self._innermost.tag in IMPLIED_END_TAGS.get(tag, ("p",)):
            self.handle_endtag(self._innermost.tag)
        is_anchor = (
            "id" in attributes
            and "class" not in attributes
            and "role" not in attributes
        )
        element = Element(
            tag,
            self._open[-1].element,
            self._innermost.depth + 1,
            _names(attributes),
            is_anchor,
        )
        self.elements.append(element)
        return len(self.elements) - 1


def _names(attributes: dict[str, str]) -> frozenset[str]:
    values = " ".join(
        attributes[name] for name in ("id", "class", "role") if name in attributes
    )
    return frozenset(
        map(
            str.lower,
            _NAME_WORD_PATTERN.findall(values)
            + _BOILERPLATE_NAME_PATTERN.findall(values),
        )
    )
