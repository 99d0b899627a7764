"""Build an element tree from possibly malformed HTML using the standard library's parser."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Container elements group blocks of text; block elements start a new block.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
_ANY_BLOCK = "*"
# Elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, {_ANY_BLOCK}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Formatting elements, whose end tag may appear in a later block without closing that block.
_FORMATTING_TAGS = frozenset(
    "a b big code em font i s small span strike strong tt u".split()
)
_OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with character counts for its direct text and the linked part of it."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)
    own_chars: int = 0
    own_link_chars: int = 0

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS

    @property
    def is_hidden(self) -> bool:
        style = self.attributes.get("style")
        return "hidden" in self.attributes or bool(
            style and _HIDDEN_STYLE_PATTERN.search(style)
        )


class Page(HTMLParser):
    """A parsed HTML page. Parsing is iterative, so nesting depth is unlimited.

    Attributes:
        elements: Elements in document order. The first is the body, which also represents `html`
            and `head`.
        runs: (element, text) pairs in document order. A space with no element is inserted at
            every block boundary and line break.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", {}, None)]
        self.runs: list[tuple[Element | None, str]] = []
        self._open = self.elements[:]
        # Per-tag stack of indices into `_open`, starting with a sentinel 0 for "none open".
        self._depths = defaultdict(lambda: [0])
        self._link: Element | None = None
        # HTMLParser raises on overlong numeric references and on marked sections (really comments).
        html = _OVERLONG_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html
        ).replace("<![", "<!-[")
        # The trailing space flushes buffered text. Truncated markup is dropped, as in a browser.
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}") + " ")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._close({"p"}, {_ANY_BLOCK})
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS or tag == "br":
            self.runs.append((None, " "))
        element = Element(tag, dict(attrs), self._open[-1])
        element.parent.children.append(element)
        self.elements.append(element)
        if tag not in _VOID_TAGS:
            for key in (tag, _ANY_BLOCK) if element.is_block else (tag,):
                self._depths[key].append(len(self._open))
            self._open.append(element)
        if tag == "a" and "href" in element.attributes:
            self._link = element

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.runs.append((None, " "))
        if tag == "a":
            self._link = None
        self._close({tag}, {_ANY_BLOCK} if tag in _FORMATTING_TAGS else None)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        self.runs.append((element, data))
        n_chars = len(data.strip())
        element.own_chars += n_chars
        if self._link:
            element.own_link_chars += n_chars

    def _innermost(self, tags: set[str]) -> int:
        return max(self._depths[tag][-1] for tag in tags)

    def _close(self, tags: set[str], boundary_tags: set[str] | None = None) -> None:
        """Close the innermost open element in `tags`, unless a boundary tag is open inside it."""
        depth = self._innermost(tags)
        if depth == 0 or (boundary_tags and self._innermost(boundary_tags) > depth):
            return
        for element in self._open[depth:]:
            self._depths[element.tag].pop()
            if element.is_block:
                self._depths[_ANY_BLOCK].pop()
            if element is self._link:
                self._link = None
        del self._open[depth:]
