"""Parse an HTML page into blocks of visible text, each linked to its node in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# HTML tags grouped by layout and parsing behavior.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as `has-comments` and `tag-social` describe an element's content or topic rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![\w-])(?:category|has|no|tag|with|without)[-_][\w-]*+"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `names` holds its class, id, role and itemprop words; `box` is the nearest block element."""

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    hidden: bool = False
    in_link: bool = False
    box: Element | None = None


@dataclass(slots=True)
class Block:
    """The text between block-level tags, with its innermost enclosing element and its link density."""

    text: str
    element: Element
    link_share: float


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements (root first) and non-empty blocks in document order. Accepts any input, even malformed."""
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _RAW_TEXT_END:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _PageParser:
    def __init__(self):
        self._current = Element("html", None)
        self._current.box = self._current
        self._open = Counter()
        self._pieces: list[tuple[str, Element]] = []
        self.elements = [self._current]
        self.blocks: list[Block] = []

    def add_text(self, text: str) -> None:
        if not self._current.hidden:
            self._pieces.append((_decode_character_references(text), self._current))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.box.tag, ()):
                self.close(self._current.box.tag)
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        names, hidden = _read_attributes(attributes)
        parent = self._current
        hidden = hidden or parent.hidden or tag in _INVISIBLE_TAGS
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self._current = Element(tag, parent, names, hidden, in_link)
        self._current.box = self._current if tag in _BLOCK_TAGS else parent.box
        self._open[tag] += 1
        self.elements.append(self._current)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (words := "".join(text for text, _ in fragments).split()):
            spans = [
                (length, element)
                for text, element in fragments
                if (length := len(text.strip()))
            ]
            link_length = sum(length for length, element in spans if element.in_link)
            first_element = spans[0][1]
            container = (
                first_element
                if all(element is first_element for _, element in spans)
                else first_element.box
            )
            self.blocks.append(
                Block(
                    " ".join(words),
                    container,
                    link_length / sum(length for length, _ in spans),
                )
            )


@lru_cache(maxsize=256)
def _read_attributes(source: str) -> tuple[frozenset[str], bool]:
    """Return the words in an element's class, id, role and itemprop attributes, and whether it is hidden."""
    attributes = {name.lower(): value for name, value in _ATTRIBUTE.findall(source)}
    name_text = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    hidden = (
        "hidden" in attributes
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
    return (
        frozenset(
            map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", name_text)))
        ),
        hidden,
    )


def _decode_character_references(text: str) -> str:
    # `unescape` fails on numbers with thousands of digits. Truncate to nine digits, which is still out of range.
    return unescape(
        re.sub(r"&#0*(\d{1,9})\d*", r"&#\1", text) if "&#" in text else text
    )
