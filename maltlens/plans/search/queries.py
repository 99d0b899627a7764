"""Search queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from maltlens.plans.search import names, suggestions
from maltlens.plans.search.suggestions import apply_to_searches
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.snapshots import publish
from maltlens.sources.tables import read_table, read_tables

_INPUT_TABLES = ("search_queries", "beer_catalog")


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the narrow id-to-label table used by search."""
    index = names.name_index(read_table(spark, data_dir, "beer_catalog"))
    return publish(index, create_scratch_folder(spark))


def name_index_page(
    spark: SparkSession, data_dir: str, first: int = 0, count: int = 25
) -> DataFrame:
    """Return `count` records of the published name index, starting at position `first`."""
    return names.read_index_page(name_index(spark, data_dir), first, count)


def label_list_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List labels by id, flagging id ranges that are missing from the serving store."""
    return names.list_labels_with_gaps(read_table(spark, data_dir, "beer_catalog"))


def resolve_picked_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each picked suggestion to its catalog id."""
    return names.resolve_picks(*read_tables(spark, data_dir, *_INPUT_TABLES))


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates from the site's two range searches for each keystroke."""
    return apply_to_searches(
        suggestions.range_candidates, *read_tables(spark, data_dir, *_INPUT_TABLES)
    )


def suggest_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's ranked, highlighted suggestions for each keystroke."""
    return apply_to_searches(
        suggestions.site_suggestions, *read_tables(spark, data_dir, *_INPUT_TABLES)
    )


def suggest_from_label_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top substring matches across all labels for each keystroke."""
    searches, catalog = read_tables(spark, data_dir, *_INPUT_TABLES)
    return apply_to_searches(suggestions.full_list_suggestions, searches, catalog)


def missed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queries that get no suggestions from the range search despite a catalog match."""
    return suggestions.find_missed_searches(
        *read_tables(spark, data_dir, *_INPUT_TABLES)
    )
