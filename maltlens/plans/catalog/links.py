"""Graph analysis of served recommendations: invalid links, connected components and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from maltlens.functions.keys import beer_key
from maltlens.operators.graphs import connected_components, pagerank
from maltlens.operators.joins import join_dimension
from maltlens.sources.schemas import SIMILAR_ID_COLUMNS


def _extract_links(catalog: DataFrame) -> DataFrame:
    targets = explode(array_distinct(array(*SIMILAR_ID_COLUMNS))).alias("target_id")
    return catalog.select("beer_id", targets).filter(col("target_id") != col("beer_id"))


def get_valid_links(catalog: DataFrame) -> DataFrame:
    """Return distinct (`beer_id`, `target_id`) links, excluding self-links and dangling links."""
    existing_ids = catalog.select(col("beer_id").alias("target_id"))
    return join_dimension(
        _extract_links(catalog), existing_ids, "target_id", "left_semi"
    )


def find_invalid_links(catalog: DataFrame) -> DataFrame:
    """Return each invalid recommendation slot, with the first check it fails as `fault`."""
    targets = col("targets")
    target = col("target_id")
    slots = catalog.select(
        "beer_id", beer_key(), array(*SIMILAR_ID_COLUMNS).alias("targets")
    ).select("*", posexplode(targets).alias("earlier_slots", "target_id"))
    target_beers = catalog.select(
        col("beer_id").alias("target_id"), beer_key().alias("target_beer")
    )
    fault = (
        when(target.isNull(), "empty")
        .when(target == col("beer_id"), "self")
        .when(col("target_beer").isNull(), "dangling")
        .when(array_position(targets, target) <= col("earlier_slots"), "repeated")
        .when(col("target_beer") == col("beer"), "same_beer")
    )
    validated = join_dimension(slots, target_beers, "target_id").select(
        "beer_id",
        (col("earlier_slots") + 1).alias("slot"),
        target,
        fault.alias("fault"),
    )
    return validated.dropna(subset="fault")


def find_mutual_groups(catalog: DataFrame) -> DataFrame:
    """Return the lowest id and size of each record's connected component of mutual links."""
    edge_key = least("beer_id", "target_id").alias("a"), greatest(
        "beer_id", "target_id"
    ).alias("b")
    mutual = (
        _extract_links(catalog)
        .groupBy(*edge_key)
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )
    members = connected_components(mutual).toDF("beer_id", "component")
    groups = members.groupBy("component").agg(
        F.min("beer_id").alias("lowest"), count("*").alias("size")
    )
    return catalog.join(
        join_dimension(members, groups, "component"), "beer_id", "left"
    ).select(
        "beer_id",
        coalesce("lowest", "beer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def compute_centrality(catalog: DataFrame) -> DataFrame:
    """Compute each record's PageRank `score` in the recommendation graph."""
    targets = collect_list("target_id").alias("targets")
    nodes = catalog.join(
        get_valid_links(catalog).groupBy("beer_id").agg(targets), "beer_id", "left"
    )
    graph = nodes.select("beer_id", coalesce("targets", array())).toDF(
        "node", "targets"
    )
    return pagerank(graph).toDF("beer_id", "score")
