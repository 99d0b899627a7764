"""Main text extraction from web pages using composite text density (Sun, Song and Liao 2011).

Articles have many characters per tag and few links. Each element gets a density score that measures
this, and a density sum over its children. The container with the largest sum is selected as the
article, along with adjacent text of low link density, regardless of size or class. The minimum
density on the path from that container to the body is the threshold. Among elements that meet it,
more distant subtrees are added if they continue the article. Link lists below it are dropped.

Density cannot distinguish a long notice or comment from an article, so elements whose markup
identifies them as boilerplate are removed first.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from maltlens.llm import flat
from maltlens.llm.page_tree import CONTAINER_TAGS, Element, Page
from maltlens.operators.sizing import spread

# Elements that do not contain body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo rail recommended related replies "
    "reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar widget".split()
)
# A class with one of these prefixes, such as "has-sidebar", describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Fraction of the largest density sum a continuation needs when it has no class or shared wrapper.
_MIN_PART_RATIO = 0.25


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Extract the article text of each page, excluding boilerplate, without a shuffle.

    Character references are decoded, and whitespace within and between blocks is collapsed to a
    single space. Returns one row per input row, including duplicates, and preserves null ids and
    URLs. Null, empty and textless pages produce an empty string. Malformed HTML is repaired, and
    pages of any size or depth are parsed in full. Ties between containers go to the innermost,
    then the first. Other columns are ignored, and empty input produces an empty result.

    Args:
        pages_df: DataFrame with `page_id`, `url` and `html` columns.

    Returns:
        DataFrame with `page_id`, `url` and `text` columns.
    """
    html = make_valid_utf8(coalesce(col("html").cast("string"), lit("")))
    html_df = spread(pages_df.select("page_id", "url", html.alias("text")))
    return html_df.mapInArrow(_extract_batches, html_df.schema)


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in flat.slice_by_bytes(batch["text"], 4 << 20):
            texts = pa.array(
                map(main_text, batch["text"][row_slice].to_pylist()), pa.string()
            )
            yield batch[row_slice].drop_columns("text").append_column("text", texts)


@dataclass(slots=True)
class _SubtreeStats:
    """Statistics for an element's subtree; `best` is its container with the largest density sum."""

    chars: int
    link_chars: int
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: Element | None = None


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(html)
    stats = _compute_subtree_stats(_remove_boilerplate(page.elements))
    content = _select_content(stats, page.elements[0])
    text = "".join(
        run for element, run in page.runs if element is None or element in content
    )
    return " ".join(text.split())


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    """Return the elements outside boilerplate subtrees, in document order."""
    body = elements[0]
    char_counts = Counter()
    h1_ancestors = set()
    main_ancestors = set()
    for element in reversed(elements):
        if element.tag not in _NON_TEXT_TAGS:
            char_counts[element] += element.own_chars
            char_counts[element.parent] += char_counts[element]
        for tag, ancestors in (("h1", h1_ancestors), ("main", main_ancestors)):
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))

    retained, in_article = {body: None}, set()
    for element in elements[1:]:
        if (
            element.parent not in retained
            or element.tag in _NON_TEXT_TAGS
            or element.is_hidden
        ):
            continue
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)
        # Some sites wrap the whole page in a form, or name the wrapper after its sidebar.
        wraps_page = (
            element in h1_ancestors and 2 * char_counts[element] > char_counts[body]
        )
        contains_title = element in h1_ancestors and element.parent in in_article
        if (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
        ):
            should_keep = element in main_ancestors or (
                element.tag == "header" and contains_title
            )
        elif element.tag == "form" or (keywords := _find_boilerplate_keywords(element)):
            is_title = (
                element.tag != "form" and keywords == {"header"} and contains_title
            )
            should_keep = element in main_ancestors or wraps_page or is_title
        else:
            should_keep = True
        if should_keep:
            retained[element] = None
    return list(retained)


def _find_boilerplate_keywords(element: Element) -> set[str]:
    names = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    keywords = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
        if words and words[0] not in _MODIFIER_WORDS:
            keywords.update(_BOILERPLATE_KEYWORDS.intersection(words))
    return keywords


def _composite_density(stats: _SubtreeStats, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that grows as link density falls.

    Zero tag and link counts are treated as one.
    """
    if stats.chars == 0:
        return 0.0
    chars = stats.chars
    link_chars = max(stats.link_chars, 1)
    tags = max(stats.tags, 1)
    links = max(stats.links, 1)
    link_weight = (
        chars / max(chars - stats.link_chars, 1) * link_chars + page_link_ratio * chars
    )
    return (
        chars
        / tags
        * math.log(chars / link_chars * tags / links, math.log(link_weight + math.e))
    )


def _compute_subtree_stats(elements: list[Element]) -> dict[Element, _SubtreeStats]:
    """Aggregate counts and densities bottom-up. The result preserves document order."""
    stats = {e: _SubtreeStats(e.own_chars, e.own_link_chars) for e in elements}
    link_chars = sum(element.own_link_chars for element in elements)
    link_ratio = link_chars / max(sum(element.own_chars for element in elements), 1)
    for element in reversed(elements):
        subtree = stats[element]
        subtree.density = _composite_density(subtree, link_ratio)
        # Text directly inside a container counts as an additional child.
        direct_text_stats = _SubtreeStats(element.own_chars, element.own_link_chars)
        subtree.density_sum += _composite_density(direct_text_stats, link_ratio)
        if element.tag in CONTAINER_TAGS:
            if (
                subtree.best is None
                or subtree.density_sum > stats[subtree.best].density_sum
            ):
                subtree.best = element
        if parent := stats.get(element.parent):
            parent.chars += subtree.chars
            parent.link_chars += subtree.link_chars
            parent.tags += subtree.tags + 1
            parent.links += subtree.links + (element.tag == "a")
            parent.density_sum += subtree.density
            candidates = [best for best in (subtree.best, parent.best) if best]
            parent.best = max(
                candidates, key=lambda best: stats[best].density_sum, default=None
            )
    return stats


def _select_content(stats: dict[Element, _SubtreeStats], body: Element) -> set[Element]:
    """Return the elements of the main content subtrees, excluding link lists inside them."""
    path = [stats[body].best]
    while path[-1] is not body:
        path.append(path[-1].parent)
    threshold = min(stats[element].density for element in path)

    # An `article` enclosing the densest container defines the exact content boundary.
    articles = [element for element in path if element.tag == "article"]
    roots = {articles[0]} if articles else {path[0], _find_content_root(path, stats)}
    dense_elements = (
        set() if articles else {next((e for e in path if e.tag == "main"), body)}
    )
    on_path, link_heavy_siblings = set(path), set()
    wrappers = set() if articles else set(path[1:-1])
    for element, subtree in stats.items():
        is_adjacent = element.parent in wrappers and element not in on_path
        has_low_link_density = 2 * subtree.link_chars <= subtree.chars
        if is_adjacent and element.parent in on_path and not has_low_link_density:
            if element.is_block or not element.parent.own_chars:
                link_heavy_siblings.add(element)
        if element.parent in dense_elements and subtree.density >= threshold:
            dense_elements.add(element)
            if is_adjacent:
                (roots if has_low_link_density else wrappers).add(element)
            if subtree.best and _is_continuation(path[0], subtree.best, stats):
                roots.add(subtree.best)
            elif not subtree.best and element.parent is path[0].parent is not body:
                roots.add(element)
        if (
            element.tag == "h1"
            and element.parent in dense_elements
            and element.parent in path
        ):
            roots.add(element)

    content = set()
    for element, subtree in stats.items():
        if element in roots or (
            element.parent in content and element not in link_heavy_siblings
        ):
            is_mostly_links = (
                subtree.links > 1 and subtree.link_chars > 0.8 * subtree.chars
            )
            is_link_list = element.is_block and element.tag != "p" and is_mostly_links
            if not (is_link_list and subtree.density <= threshold):
                content.add(element)
    return content


def _find_content_root(
    path: list[Element], stats: dict[Element, _SubtreeStats]
) -> Element:
    """Return the densest container's enclosing `main`, or else the ancestor holding its siblings.

    Sections, and wrappers that add at most a heading, are skipped. The body is not considered as
    an ancestor because it contains the whole page.
    """
    if main := next((element for element in path if element.tag == "main"), None):
        return main
    root = path[0]
    for child, root in pairwise(path[:-1]):
        headings = (e for e in root.children if e.tag in _HEADING_TAGS and e in stats)
        covered_chars = sum(stats[element].chars for element in {child, *headings})
        if root.tag != "section" and stats[root].chars > covered_chars:
            break
    return root


def _is_continuation(
    article: Element, candidate: Element, stats: dict[Element, _SubtreeStats]
) -> bool:
    """Return whether `candidate` continues the article, based on a matching tag and class."""
    class_name = article.attributes.get("class")
    if (candidate.tag, candidate.attributes.get("class")) != (article.tag, class_name):
        return False
    return (
        bool(class_name)
        or stats[candidate].density_sum >= _MIN_PART_RATIO * stats[article].density_sum
    )
