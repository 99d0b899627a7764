"""Extraction jobs for the crawled site that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, size

from maltlens.plans.crawl import listings, pages, review_blocks, site, walk
from maltlens.sources.scratch import materialize, create_scratch_folder
from maltlens.sources.tables import read_table


def _pages(
    spark: SparkSession, data_dir: str, *parts: str, versions: int = 1
) -> DataFrame:
    return pages.parse_pages(
        read_table(spark, data_dir, "site_pages"), *parts, versions=versions
    )


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched URL with its latest usable page."""
    return pages.get_latest_pages(read_table(spark, data_dir, "site_pages"))


def extract_region_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each state's directory link from the home pages."""
    return listings.region_links(_pages(spark, data_dir, "home_links"))


def extract_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link to the first page of each state's brewery listing."""
    return listings.category_links(_pages(spark, data_dir, "category_link"))


def extract_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-page link of every listing page, including pages unreachable from any state."""
    return listings.extract_next_links(_pages(spark, data_dir, "listing_rows"))


def follow_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages reachable by following each state's next-page links."""
    return walk.find_reachable_listings(
        materialize(_pages(spark, data_dir, *walk.LISTING_SELECTORS))
    )


def extract_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract brewery names, links and addresses from the listing pages."""
    return listings.breweries(_pages(spark, data_dir, "listing_rows"))


def build_brewery_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed brewery with its name, address and five statistics."""
    parsed = _pages(spark, data_dir, "listing_rows", "brewery_figures")
    return listings.extract_brewery_directory(materialize(parsed))


def extract_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each brewery's beers with their six listed attributes."""
    return listings.beers(_pages(spark, data_dir, "beer_rows"))


def beer_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the beer listings in the last two captures of each brewery's page."""
    return listings.detect_beer_changes(
        materialize(_pages(spark, data_dir, "beer_rows", versions=2))
    )


def extract_beer_page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site score and each numeric statistic from every beer's first page."""
    captures = read_table(spark, data_dir, "site_pages").filter(
        site.is_first_page(col("url"))
    )
    scores = listings.extract_beer_scores(pages.parse_pages(captures, "score_boxes"))
    stats = posexplode_outer("stats").alias("stat_no", "value")
    return scores.select("beer_url", stats, "weighted_ba_score")


def extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the score, sub-scores and text of every valid review block."""
    reviews = review_blocks.reviews(_pages(spark, data_dir, "review_blocks"))
    return reviews.withColumn("other_subscores", size("other_subscores"))


def rejected_review_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed review blocks with their rejection reasons."""
    return review_blocks.rejected_blocks(_pages(spark, data_dir, "review_blocks"))


def review_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beer's contiguous sequence of review pages."""
    return review_blocks.get_contiguous_pages(_pages(spark, data_dir, "review_blocks"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that an interrupted crawl still needs to fetch."""
    return walk.write_frontier(
        read_table(spark, data_dir, "site_pages"), create_scratch_folder(spark)
    )


def crawl_to_review_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review store by traversing the crawled site."""
    captures = read_table(spark, data_dir, "site_pages")
    return walk.store_crawled_reviews(captures, create_scratch_folder(spark)).drop(
        "other_subscores"
    )
