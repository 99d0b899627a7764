"""Queries that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from maltlens.plans.text.tokens import Tokenizer
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import Tables
from maltlens.streaming import reviews, site


def stream_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review dump and return one review per document id."""
    lines = Tables(spark, data_dir).stream("review_dump")
    return reviews.load_reviews(lines, create_scratch_folder(spark)).catch_up()


def stream_extract_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews from the latest capture of each beer page."""
    captures = Tables(spark, data_dir).stream("site_pages")
    return reviews.extract_reviews(captures, create_scratch_folder(spark)).catch_up()


def stream_beer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beer's running review count, mean rating and eligibility."""
    review_stream = Tables(spark, data_dir).stream("beer_reviews")
    return reviews.track_beer_stats(
        review_stream, create_scratch_folder(spark)
    ).catch_up()


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beer's running term counts."""
    tables = Tables(spark, data_dir)
    review_stream = tables.stream("beer_reviews")
    tokenizer = Tokenizer.for_lemmas(tables)
    return reviews.track_term_counts(
        review_stream, tokenizer, create_scratch_folder(spark)
    ).catch_up()


def stream_publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalog updates and return the resulting serving store."""
    tables = Tables(spark, data_dir)
    catalog = tables.read("beer_catalog")
    updates = tables.stream("catalog_updates")
    return site.publish_catalog(
        catalog, updates, create_scratch_folder(spark)
    ).catch_up()


def stream_hourly_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly recommendation counts per beer."""
    tables = Tables(spark, data_dir)
    requests = tables.stream("result_requests")
    catalog = tables.read("beer_catalog")
    return site.count_hourly_recommendations(
        requests, catalog, create_scratch_folder(spark)
    ).catch_up()


def stream_pick_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each picked suggestion to the result requests that followed it."""
    tables = Tables(spark, data_dir)
    searches = tables.stream("search_queries")
    requests = tables.stream("result_requests")
    catalog = tables.read("beer_catalog")
    return site.match_picks(
        searches, requests, catalog, create_scratch_folder(spark)
    ).catch_up()


def stream_search_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize keystrokes into search attempts."""
    searches = Tables(spark, data_dir).stream("search_queries")
    return site.fold_search_attempts(searches, create_scratch_folder(spark)).catch_up()
