"""Extract states, breweries and beers from the fields parsed by `pages.parse_pages`.

Duplicate entries within a page are deduplicated by keeping the last occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    regexp_substr,
    struct,
    transform,
    try_element_at,
    when,
)

from maltlens.functions.numbers import parse_plain_decimal
from maltlens.functions.text import drop_last, trim_whitespace
from maltlens.operators.ranking import keep_last
from maltlens.plans.crawl.site import HEADER_ROWS, is_first_page, resolve_href

# Columns of a brewery's beer table, in order.
BEER_ROW_FIELDS = (
    "beer_name",
    "beer_style",
    "abv",
    "avg_rating",
    "num_ratings",
    "bros",
)
# Statistics at the top of a brewery's page, identified only by position.
BREWERY_STAT_FIELDS = (
    "beer_avg",
    "num_beers",
    "num_place_reviews",
    "num_place_ratings",
    "place_avg",
)


def _parse_numbers(texts: Column) -> Column:
    return array_compact(
        transform(texts, lambda text: parse_plain_decimal(trim_whitespace(text)))
    )


def region_links(pages: DataFrame) -> DataFrame:
    """Extract `home_url`, `state` and `region_url` per US directory link. Requires `home_links`."""
    links = pages.select("url", posexplode("home_links").alias("place", "link"))
    href = col("link.href")
    regions = links.filter(href.contains("directory") & href.contains("US")).select(
        col("url").alias("home_url"),
        col("link.text").alias("state"),
        resolve_href(href).alias("region_url"),
        "place",
    )
    return keep_last(regions, ["home_url", "state"], ["place"]).drop("place")


def category_links(pages: DataFrame) -> DataFrame:
    """Extract `region_url`, `category` and its first `listing_url`. Requires `category_link`."""
    first_word = regexp_substr("category_link.text", lit(r"\P{IsWhite_Space}+"))
    return pages.filter(col("category_link.href").isNotNull()).select(
        col("url").alias("region_url"),
        first_word.alias("category"),
        resolve_href(col("category_link.href")).alias("listing_url"),
    )


def extract_next_links(pages: DataFrame) -> DataFrame:
    """Return each `listing_url` with its `next_url`, or null if none. Requires `listing_rows`.

    Pagination is in the second row and ends with "next | last", so the second-to-last link is used.
    """
    pagination_links = get("listing_rows", 1)["links"]
    return pages.filter(col("kind") == "list").select(
        col("url").alias("listing_url"),
        resolve_href(try_element_at(pagination_links, lit(-2))["href"]).alias(
            "next_url"
        ),
    )


def breweries(pages: DataFrame) -> DataFrame:
    """Extract the breweries and their addresses from each listing page. Requires `listing_rows`.

    Name rows and address rows alternate between the header and the footer row.
    """
    tables = pages.select("url", drop_last(col("listing_rows"), 1).alias("rows"))
    entries = transform(
        "rows",
        lambda row, row_no: struct(
            resolve_href(get(row.links, 0).href).alias("brewery_url"),
            row_no.alias("row_no"),
            get(row.links, 0).text.alias("brewery_name"),
            array_join(get("rows", row_no + 1).address, " ").alias("address"),
        ),
    )
    body_row_no = col("row_no") - HEADER_ROWS
    name_rows = tables.select(col("url").alias("listing_url"), inline(entries)).filter(
        (body_row_no >= 0) & (body_row_no % 2 == 0) & col("brewery_url").isNotNull()
    )
    return keep_last(name_rows, ["listing_url", "brewery_url"], ["row_no"])


def extract_brewery_directory(pages: DataFrame) -> DataFrame:
    """Return one row of stats per listed brewery. Requires `listing_rows` and `brewery_figures`."""
    unique_breweries = keep_last(breweries(pages), ["brewery_url"], ["listing_url"])
    stats = pages.filter(col("kind") == "brewery").select(
        col("url").alias("brewery_url"),
        _parse_numbers(col("brewery_figures")).alias("figures"),
    )
    stat_cols = (
        get("figures", i).alias(name) for i, name in enumerate(BREWERY_STAT_FIELDS)
    )
    directory = unique_breweries.join(stats, "brewery_url", "left")
    return directory.select("brewery_url", "brewery_name", "address", *stat_cols)


def beers(pages: DataFrame) -> DataFrame:
    """Extract `brewery_url`, `beer_url` and `BEER_ROW_FIELDS` as strings. Requires `beer_rows`."""
    rows = pages.select("url", posexplode("beer_rows").alias("row_no", "row"))
    cells = {name: get("row.cells", i) for i, name in enumerate(BEER_ROW_FIELDS)}
    beer_rows = rows.filter(
        (col("row_no") >= HEADER_ROWS) & col("row.href").isNotNull()
    ).select(
        col("url").alias("brewery_url"),
        resolve_href(col("row.href")).alias("beer_url"),
        *(trim_whitespace(cell).alias(name) for name, cell in cells.items()),
        "row_no",
    )
    return keep_last(beer_rows, ["brewery_url", "beer_url"], ["row_no"]).drop("row_no")


def detect_beer_changes(pages: DataFrame) -> DataFrame:
    """Find added, removed or changed beers. Requires `beer_rows` from the last two captures."""

    def get_snapshot(age: int, alias: str) -> DataFrame:
        rows = beers(pages.filter(col("age") == age))
        return rows.select(
            "brewery_url", "beer_url", struct(*BEER_ROW_FIELDS).alias(alias)
        )

    recaptured = pages.filter(col("age") == 2).select(col("url").alias("brewery_url"))
    joined = get_snapshot(1, "new").join(
        get_snapshot(2, "old"), ["brewery_url", "beer_url"], "full"
    )
    old, new = col("old"), col("new")
    changed = joined.filter(~old.eqNullSafe(new)).join(
        recaptured, "brewery_url", "left_semi"
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return changed.select(
        "brewery_url",
        "beer_url",
        change_type.alias("change"),
        coalesce(new, old)["beer_name"].alias("beer_name"),
        old["avg_rating"].alias("old_avg_rating"),
        new["avg_rating"].alias("new_avg_rating"),
    )


def extract_beer_scores(pages: DataFrame) -> DataFrame:
    """Extract `beer_url`, `weighted_ba_score` and `stats` from each beer's first page.

    Requires `score_boxes`. The last two spans of each box are skipped as they aren't beer statistics.
    """
    stats = flatten(
        transform("score_boxes", lambda spans: _parse_numbers(drop_last(spans, 2)))
    )
    return pages.filter(is_first_page(col("url"))).select(
        col("url").alias("beer_url"),
        get(get("score_boxes", 0), 0).alias("weighted_ba_score"),
        stats.alias("stats"),
    )
