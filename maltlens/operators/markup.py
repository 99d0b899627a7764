"""Extract selected elements of HTML pages into nested columns.

Spark has no HTML reader, so this step runs in Python. It only extracts raw text and attributes;
downstream DataFrame expressions interpret them. An `Extractor` defines what to extract and the
data type of the result:

    every("div.menu a", fields(href=attribute("href"), text=TEXT))
"""

import re
from collections.abc import Callable, Iterator, Mapping
from html import unescape
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

# Matches all non-text markup. Only regular tags capture `slash`, `tag` and `attributes`.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (?P<raw>script|style)(?=[\s/>]) .*? (?:</(?P=raw)\s*>|\Z)
           | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REF_PATTERN = re.compile(r"&(?:#[0-9A-Za-z]+;?|(?P<name>[0-9A-Za-z]+[;=]?))")
# HTML void elements, which cannot have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the table elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {"tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}


def _decode_attribute_char_ref(reference: re.Match) -> str:
    """Decode a character reference in an attribute value.

    A named reference without `;` is left unchanged when followed by `=`, a letter or a digit, as
    in `&region=CA`.
    """
    name = reference["name"]
    return unescape(reference[0]) if name is None else html5.get(name, reference[0])


class _Page:
    """A parsed HTML page, stored as parallel lists.

    Element `i` contains the text nodes `texts[i:ends[i]]`. Element 0 is the document root.
    """

    def __init__(self, html: str):
        tokens = _MARKUP_PATTERN.split(html)
        self.texts = [unescape(text) if "&" in text else text for text in tokens[::5]]
        self.attributes = ["", *tokens[4::5]]
        self.classes: dict[str, list[str]] = {}
        self.tags: list[str | None] = [None] * len(self.texts)
        self.ends = [len(self.texts)] * len(self.texts)
        tags, ends, stack = self.tags, self.ends, [0]
        for pos, (slash, tag) in enumerate(zip(tokens[2::5], tokens[3::5]), 1):
            if tag is None:
                continue
            tag = tag.lower()
            if slash:
                # An end tag also closes any open descendants. Unmatched end tags are ignored.
                if tags[stack[-1]] == tag or any(
                    tags[ancestor] == tag for ancestor in stack
                ):
                    while tags[stack[-1]] != tag:
                        ends[stack.pop()] = pos
                    ends[stack.pop()] = pos
            elif tag in _VOID_TAGS:
                tags[pos], ends[pos] = tag, pos
            else:
                while (
                    tag in _IMPLIED_END_TAGS
                    and tags[stack[-1]] in _IMPLIED_END_TAGS[tag]
                ):
                    ends[stack.pop()] = pos
                tags[pos] = tag
                stack.append(pos)

    def attribute(self, element: int, name: str) -> str | None:
        for attr_name, *value_groups in _ATTRIBUTE_PATTERN.findall(
            self.attributes[element]
        ):
            if attr_name.lower() == name:
                return _CHAR_REF_PATTERN.sub(
                    _decode_attribute_char_ref, "".join(value_groups)
                )
        return None

    def select(self, element: int, selector: str) -> Iterator[int]:
        """Yield each descendant of `element` that matches `selector` once, in document order."""
        head, _, rest = selector.partition(" ")
        tag, _, css_class = head.partition(".")
        pos, end = element, self.ends[element]
        while True:
            try:
                pos = self.tags.index(tag, pos + 1, end)
            except ValueError:
                return
            if css_class and css_class not in self._classes(pos):
                continue
            if rest:
                yield from self.select(pos, rest)
                pos = max(pos, self.ends[pos] - 1)
            else:
                yield pos

    def _classes(self, element: int) -> list[str]:
        raw_attrs = self.attributes[element]
        if raw_attrs not in self.classes:
            self.classes[raw_attrs] = (self.attribute(element, "class") or "").split()
        return self.classes[raw_attrs]

    def text_nodes(self, element: int) -> list[str]:
        return [text for text in self.texts[element : self.ends[element]] if text]

    def text(self, element: int) -> str:
        return "".join(self.texts[element : self.ends[element]])

    def lines(self, element: int) -> list[str]:
        bounds = [element, *self.select(element, "br"), self.ends[element]]
        return [
            "".join(self.texts[start:end]) for start, end in zip(bounds, bounds[1:])
        ]


class Extractor(NamedTuple):
    """A function that reads a value from an element, paired with the value's Arrow type."""

    type: pa.DataType
    read: Callable[[_Page, int], object]


TEXT = Extractor(pa.string(), _Page.text)
TEXT_NODES = Extractor(pa.list_(pa.string()), _Page.text_nodes)
# The element's text, split on `br` tags.
LINES = Extractor(pa.list_(pa.string()), _Page.lines)


def attribute(name: str) -> Extractor:
    """Return an extractor for the decoded value of an attribute, or null if it is missing."""
    return Extractor(pa.string(), lambda page, element: page.attribute(element, name))


def fields(**extractors: Extractor) -> Extractor:
    """Combine several extractors on the same element into one that returns a struct."""

    def read(page: _Page, element: int) -> dict[str, object]:
        return {
            name: extractor.read(page, element)
            for name, extractor in extractors.items()
        }

    return Extractor(
        pa.struct({name: extractor.type for name, extractor in extractors.items()}),
        read,
    )


def every(selector: str, extractor: Extractor) -> Extractor:
    """Apply `extractor` to each descendant matching `selector`, e.g. `"td"` or `"div.menu a"`."""

    def read(page: _Page, element: int) -> list[object]:
        return [extractor.read(page, match) for match in page.select(element, selector)]

    return Extractor(pa.list_(extractor.type), read)


def first(selector: str, extractor: Extractor) -> Extractor:
    """Apply `extractor` to the first descendant matching `selector`; null if there is no match."""

    def read(page: _Page, element: int) -> object:
        match = next(page.select(element, selector), None)
        return None if match is None else extractor.read(page, match)

    return Extractor(extractor.type, read)


def extract_html_fields(
    pages_df: DataFrame, extractors: Mapping[str, tuple[str, Extractor]]
) -> DataFrame:
    """Replace the `html` column with one column per extractor, parsing each page once.

    Parsing is insensitive to tag case and attribute quoting. Comments and scripts are skipped, and
    unclosed elements are closed at the end of their parent or of the page.

    Args:
        pages_df: Pages with a non-null `html` column and a `kind` column.
        extractors: Maps each output column name to a `(page kind, extractor)` pair. The column is
            null for pages of any other kind.
    """
    passthrough_fields = [field for field in pages_df.schema if field.name != "html"]
    extracted_fields = [
        StructField(name, from_arrow_type(extractor.type))
        for name, (_, extractor) in extractors.items()
    ]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: [] for name in extractors}
            for kind, html in zip(batch["kind"].to_pylist(), batch["html"]):
                page = _Page(html.as_buffer().to_pybytes().decode(errors="replace"))
                for name, (target_kind, extractor) in extractors.items():
                    columns[name].append(
                        extractor.read(page, 0) if kind == target_kind else None
                    )
            result = batch.drop_columns("html")
            for name, (_, extractor) in extractors.items():
                result = result.append_column(
                    name, pa.array(columns[name], extractor.type)
                )
            yield result

    return pages_df.mapInArrow(
        parse_batches, StructType(passthrough_fields + extracted_fields)
    )
