"""A lenient HTML parser that produces tag and text tokens, each linked to its element."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple, Self

# HTML element names, grouped by how their contents are rendered.
INLINE_ELEMENTS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr "
    "picture q ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_ELEMENTS = frozenset(
    "iframe noembed noframes noscript script style template textarea title".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "option": ("option",),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th", "tr", "tbody", "tfoot")),
    "tr": ("tr", "tbody", "tfoot"),
    **dict.fromkeys(("thead", "tbody"), ("tbody", "tfoot")),
}

_TAG_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Attributes that list labels, and attributes whose value, or its last path segment, is one label.
_NAMING_ATTRIBUTES = frozenset("class id itemprop role".split())
_DESCRIBING_ATTRIBUTES = frozenset(
    "aria-label data-component data-testid itemtype".split()
)
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?![\w-])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_ELEMENTS
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, whose tags and contents span the token range [``first``, ``end``).

    ``labels`` holds its classes, id, role and similar values, plus "hidden" for a hidden element.
    ``anchor`` is its id, and ``block`` is the name of the nearest block element, itself included.
    """

    name: str
    labels: tuple[str, ...]
    anchor: str
    parent: Self | None = field(repr=False)
    block: str
    in_link: bool
    first: int
    end: int


class Token(NamedTuple):
    """A run of ``text`` in an element, or its start or end ``tag``, such as "p" or "/p"."""

    element: Element
    tag: str
    text: str = ""
    n_words: int = 0


class Page(NamedTuple):
    """A parsed page: its ``tokens`` and ``elements`` in document order, and an unnamed ``root``."""

    root: Element
    elements: list[Element]
    tokens: list[Token]


def parse_html(html: str) -> Page:
    """Parse HTML into text and tag tokens in document order, decoding character references.

    Comments, scripts and styles are skipped. An end tag also closes any unclosed descendants of
    its element, and is ignored if that element is not open.
    """
    parser, position = _HtmlParser(), 0
    while tag_match := _TAG_PATTERN.search(html, position):
        parser.add_text(html[position : tag_match.start()])
        position = tag_match.end()
        slash, name, attributes = tag_match.groups("")
        name = name.lower()
        if slash:
            parser.close(name)
        elif name in _NON_RENDERED_ELEMENTS and not _is_self_closing(attributes):
            position = _END_TAG_PATTERNS[name].search(html, position).end()
        elif name:
            parser.open(name, attributes)
    parser.add_text(html[position:])
    return parser.finish()


class _HtmlParser:
    """Builds a page incrementally, tracking the stack of open elements."""

    def __init__(self) -> None:
        self._tokens: list[Token] = []
        self._elements: list[Element] = []
        self._stack = [Element("", (), "", None, "body", False, 0, 0)]
        self._depths: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        if text := _decode_entities(text):
            self._tokens.append(Token(self._stack[-1], "", text, len(text.split())))

    def open(self, name: str, attributes: str) -> None:
        while self._ends_open_block(name):
            self.close(self._stack[-1].block)
        parent = self._stack[-1]
        token_index = len(self._tokens)
        block = parent.block if name in INLINE_ELEMENTS else name
        in_link = parent.in_link or name == "a"
        element = Element(
            name,
            *_parse_labels(attributes),
            parent,
            block,
            in_link,
            token_index,
            token_index + 1,
        )
        self._elements.append(element)
        self._tokens.append(Token(element, name))
        if name not in _VOID_ELEMENTS and not _is_self_closing(attributes):
            self._stack.append(element)
            self._depths[name] += 1

    def close(self, name: str) -> None:
        if not self._depths[name] and name in ("br", "p"):
            self.open("br", "")
        target_depth = self._depths[name] - 1
        while self._depths[name] > max(target_depth, 0):
            element = self._stack.pop()
            self._depths[element.name] -= 1
            self._tokens.append(Token(element, f"/{element.name}"))
            element.end = len(self._tokens)

    def finish(self) -> Page:
        for element in self._stack:
            element.end = len(self._tokens)
        return Page(self._stack[0], self._elements, self._tokens)

    def _ends_open_block(self, name: str) -> bool:
        if (block := self._stack[-1].block) == "p":
            return (
                name not in INLINE_ELEMENTS
                and name not in _VOID_ELEMENTS
                and not self._depths["svg"]
            )
        return name in _IMPLIED_END_TAGS.get(block, ())


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits, which are invalid code points anyway.
        return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes == "/" or attributes.endswith((" /", "\n/", '"/', "'/"))


def _parse_labels(attributes: str) -> tuple[tuple[str, ...], str]:
    """Extract an element's labels and id from its attribute string."""
    if not attributes:
        return (), ""
    labels, element_id = [], ""
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in _NAMING_ATTRIBUTES:
            labels += value.split()
            element_id = value if name == "id" else element_id
        elif name in _DESCRIBING_ATTRIBUTES:
            labels.append(value.rpartition("/")[2])
        elif name == "hidden" or (
            name == "style" and _DISPLAY_NONE_PATTERN.search(value)
        ):
            labels.append("hidden")
    return tuple(labels), element_id
