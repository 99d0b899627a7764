"""Traverse the captured site from its home pages to the reviews, with one join per level."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by

from maltlens.operators.graphs import find_reachable_nodes
from maltlens.operators.joins import join_dimension
from maltlens.plans.crawl import listings, review_blocks, site
from maltlens.plans.crawl.pages import is_usable, parse_pages, recency_key
from maltlens.sources.formats import PARQUET, FileFormat
from maltlens.sources.schemas import REVIEW_FIELDS
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import SnapshotTable, publish

LISTING_SELECTORS = ("home_links", "category_link", "listing_rows")


def _get_listing_seeds(pages: DataFrame) -> DataFrame:
    regions = listings.region_links(pages).select("state", "region_url").distinct()
    return regions.join(listings.category_links(pages), "region_url").select(
        "state", "listing_url"
    )


def find_reachable_listings(pages: DataFrame) -> DataFrame:
    """Return each `listing_url` reachable by pagination per `state`, with `depth` and `next_url`.

    Args:
        pages: materialized pages with the `LISTING_SELECTORS` columns.
    """
    next_links = materialize(listings.extract_next_links(pages))
    seeds = _get_listing_seeds(pages).toDF("origin", "node")
    reachable = find_reachable_nodes(seeds, next_links.toDF("node", "next").dropna())
    captured = join_dimension(
        reachable.toDF("state", "listing_url", "depth"),
        next_links,
        "listing_url",
        "inner",
    )
    return captured.select("state", "listing_url", col("depth").cast("int"), "next_url")


@dataclass(frozen=True)
class SiteWalk:
    """The content reachable from the home pages, by level. Traversal stops at missing pages."""

    captures: DataFrame
    pages: DataFrame
    lists: DataFrame
    breweries: DataFrame
    beers: DataFrame
    runs: DataFrame

    @classmethod
    def of(cls, captures: DataFrame) -> "SiteWalk":
        """Parse the latest version of each page once and follow the links between pages."""
        selectors = (*LISTING_SELECTORS, "beer_rows", "score_boxes", "review_blocks")
        pages = materialize(parse_pages(captures, *selectors))
        listing_pages = find_reachable_listings(pages)
        listed_breweries = listings.breweries(pages).join(listing_pages, "listing_url")
        breweries = materialize(
            listed_breweries.select("state", "brewery_url", "brewery_name").distinct()
        )
        listed_beers = join_dimension(
            listings.beers(pages), breweries, "brewery_url", "inner"
        )
        beers = materialize(
            join_dimension(
                listed_beers,
                listings.extract_beer_scores(pages).drop("stats"),
                "beer_url",
            )
        )
        review_pages = materialize(
            join_dimension(
                review_blocks.get_contiguous_pages(pages), beers, "beer_url", "inner"
            )
        )
        return cls(captures, pages, listing_pages, breweries, beers, review_pages)

    def review_records(self) -> DataFrame:
        """Return one flat record per reachable review and per state and name listing its brewery.

        `runs` already includes the beer attributes, so review text is shuffled at most once. The
        join key is `page_url`, which avoids skew from popular beers.
        """
        records = review_blocks.reviews(self.pages).join(self.runs, "page_url")
        source_cols = ("brewery_url", "page_url", "block_no")
        return records.select(*source_cols, *REVIEW_FIELDS, "other_subscores")

    def rejected_blocks(self) -> DataFrame:
        """Return the invalid review blocks on reachable pages."""
        return review_blocks.rejected_blocks(self.pages).join(
            self.runs, "page_url", "left_semi"
        )

    def frontier(self) -> DataFrame:
        """Return the discovered URLs with no usable capture, with `stage` and fetch history."""
        last_pages = self.runs.groupBy("beer_url").agg(
            F.max("page_offset").alias("last")
        )
        next_page_url = site.review_page_url(
            col("beer_url"), col("last") + site.REVIEWS_PER_PAGE
        )

        def build_requests(stage: str, df: DataFrame, url: Column | str) -> DataFrame:
            return df.select(url, lit(stage)).toDF("url", "stage")

        requests = [
            build_requests("region", listings.region_links(self.pages), "region_url"),
            build_requests("listing", _get_listing_seeds(self.pages), "listing_url"),
            build_requests("listing", self.lists, "next_url"),
            build_requests("brewery", self.breweries, "brewery_url"),
            build_requests("beer", self.beers, "beer_url"),
            build_requests("reviews", last_pages, next_page_url),
        ]
        fetch_history = self.captures.groupBy("url").agg(
            count("*").alias("attempts"),
            max_by("http_status", recency_key()).alias("last_status"),
            bool_or(is_usable()).alias("has_page"),
        )
        requested_urls = reduce(DataFrame.union, requests).dropna().distinct()
        with_history = requested_urls.join(fetch_history, "url", "left").fillna(
            {"attempts": 0, "has_page": False}
        )
        return with_history.filter(~col("has_page")).drop("has_page")


def store_crawled_reviews(
    captures: DataFrame,
    output_path: str,
    file_format: FileFormat = PARQUET,
    tag: str = "crawl",
) -> DataFrame:
    """Overwrite `reviews` and `quarantine` under `output_path` and return the stored reviews."""
    walk = SiteWalk.of(captures)
    publish(walk.rejected_blocks(), f"{output_path}/quarantine")
    reviews_table = SnapshotTable(
        captures.sparkSession, f"{output_path}/reviews", file_format
    )
    return reviews_table.publish(walk.review_records(), tag)


def write_frontier(captures: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the table at `output_path` with the URLs that a resumed crawl has to fetch."""
    return publish(SiteWalk.of(captures).frontier(), output_path)
