"""Serving store jobs and reports that run on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from maltlens.plans.catalog import links, requests
from maltlens.plans.catalog.ids import assign_stable_ids
from maltlens.plans.catalog.store import upsert_catalog
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import read_table, read_tables


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all published updates and return the resulting serving store."""
    catalog, updates = read_tables(spark, data_dir, "beer_catalog", "catalog_updates")
    return upsert_catalog(catalog, updates, create_scratch_folder(spark)).drop(
        "published_at"
    )


def stable_beer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique id to every reviewed beer, reusing its catalog id if it has one."""
    reviews, catalog = read_tables(spark, data_dir, "beer_reviews", "beer_catalog")
    return assign_stable_ids(reviews, catalog, create_scratch_folder(spark))


def results_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested beer and the details of its recommendations for each results request."""
    return requests.build_results_pages(
        *read_tables(spark, data_dir, "result_requests", "beer_catalog")
    )


def requests_as_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record version that was current at the time of each request."""
    table_names = ("result_requests", "beer_catalog", "catalog_updates")
    return requests.join_requests_as_of(*read_tables(spark, data_dir, *table_names))


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inbound links, requests and impressions of each served beer."""
    return requests.compute_exposure(
        *read_tables(spark, data_dir, "beer_catalog", "result_requests")
    )


def demand_beside_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank served beers by requests and by impressions, and join the two rankings by position."""
    catalog, result_requests = read_tables(
        spark, data_dir, "beer_catalog", "result_requests"
    )
    return requests.compare_demand_and_exposure(catalog, result_requests)


def catalog_link_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendation links that are null, self-referencing, dangling or redundant."""
    return links.find_invalid_links(read_table(spark, data_dir, "beer_catalog"))


def mutual_recommendation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group served beers into connected components of mutual recommendations."""
    return links.find_mutual_groups(read_table(spark, data_dir, "beer_catalog"))


def recommendation_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each served beer in the recommendation graph."""
    return links.compute_centrality(read_table(spark, data_dir, "beer_catalog"))
