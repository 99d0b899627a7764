"""URL structure of the review site and the selectors for each kind of page."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from maltlens.operators.markup import (
    LINES,
    TEXT,
    TEXT_NODES,
    attribute,
    every,
    fields,
    first,
)

BASE_URL = "https://reviews.example"
# A page's kind is the first segment of its URL path.
PAGE_KINDS = ("home", "directory", "list", "brewery", "beer")
# Paginated review URLs are the beer URL, this query string, and the number of preceding reviews.
OFFSET_QUERY = "?view=beer&sort=&start="
REVIEWS_PER_PAGE = 25
# Brewery and beer tables start with a title, pagination links and column headings.
HEADER_ROWS = 3
# Text after this marker is the site's "helpful?" prompt, not part of the review.
END_OF_REVIEW_MARKER = "\N{BLACK STAR}"

_HREF = attribute("href")
_LINK = fields(href=_HREF, text=TEXT)
_LISTING_ROW = fields(
    links=every("a", _LINK), address=first("td.hr_bottom_dark", TEXT_NODES)
)
_BEER_ROW = fields(href=first("a", _HREF), cells=every("td", TEXT))
_REVIEW_BLOCK = fields(score=first("span.BAscore_norm", TEXT), lines=LINES)

# Maps each output column name to a (page kind, selector) pair.
PAGE_SELECTORS = {
    "home_links": ("home", every("div.break a", _LINK)),
    "category_link": ("directory", first("table", first("table", first("a", _LINK)))),
    "listing_rows": ("list", first("table", every("tr", _LISTING_ROW))),
    "brewery_figures": ("brewery", every("div.break span", TEXT)),
    "beer_rows": ("brewery", first("table", every("tr", _BEER_ROW))),
    "score_boxes": ("beer", every("div.break", every("span", TEXT))),
    "review_blocks": ("beer", every("div.user-comment", _REVIEW_BLOCK)),
}


def is_page_kind(url: Column, kind: str) -> Column:
    """Check whether the URL is of the given kind, using a prefix match for predicate pushdown."""
    return url.startswith(f"{BASE_URL}/{kind}/")


def page_kind(url: Column) -> Column:
    """Classify the URL as one of `PAGE_KINDS`, or 'other'."""
    return coalesce(
        *(when(is_page_kind(url, kind), kind) for kind in PAGE_KINDS), lit("other")
    )


def is_first_page(url: Column) -> Column:
    """Check whether the URL is a beer's first page, which has no query string."""
    return is_page_kind(url, "beer") & ~url.contains("?")


def resolve_href(href: Column) -> Column:
    """Convert an href to an absolute URL. All of the site's hrefs are root-relative paths."""
    return concat(lit(BASE_URL), href)


def review_page_url(beer_url: Column, offset: Column) -> Column:
    """Build the URL of a beer's review page at a positive offset."""
    return concat(beer_url, lit(OFFSET_QUERY), offset.cast("string"))
