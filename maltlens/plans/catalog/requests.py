"""Answer results page requests from the serving store.

Redelivered requests are deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    make_valid_utf8,
    posexplode,
    struct,
    when,
)

from maltlens.functions.keys import beer_key
from maltlens.operators.joins import join_dimension
from maltlens.operators.ordered import add_prefix_max, zip_by_position
from maltlens.plans.catalog.links import get_valid_links
from maltlens.plans.catalog.store import with_null_update_metadata
from maltlens.sources.schemas import SIMILAR_ID_COLUMNS, TOP_TERM_COLUMNS
from maltlens.sources.scratch import materialize

PAGE_FIELDS = ("beer_name", "brewery_name", "beer_style", *TOP_TERM_COLUMNS)


def build_results_pages(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build each request's page: slot 0 for the requested beer, then one slot per recommendation.

    A null requested id, or any id missing from the catalog, keeps its slot with `found` false.
    """
    links = catalog.select("beer_id", *SIMILAR_ID_COLUMNS)
    unique_requests = requests.select("request_id", "beer_id").distinct()
    request_links = join_dimension(unique_requests, links, "beer_id", costly_facts=True)
    slots = request_links.select(
        "request_id",
        posexplode(array("beer_id", *SIMILAR_ID_COLUMNS)).alias("slot", "beer_id"),
    ).filter((col("slot") == 0) | col("beer_id").isNotNull())
    display_cols = (make_valid_utf8(name).alias(name) for name in PAGE_FIELDS)
    details = catalog.select("beer_id", lit(True).alias("found"), *display_cols)
    pages = join_dimension(slots, details, "beer_id", costly_facts=True).fillna(
        False, "found"
    )
    return pages.select("request_id", "slot", "beer_id", "found", *PAGE_FIELDS)


def compute_exposure(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each record's inbound links (`listed_by`), requests and impressions (`shown`)."""
    demand = requests.groupBy("beer_id").agg(
        count_distinct("request_id").alias("requested")
    )
    inbound = (
        get_valid_links(catalog)
        .join(demand, "beer_id", "left")
        .groupBy(col("target_id").alias("beer_id"))
        .agg(count("*").alias("listed_by"), F.sum("requested").alias("shown"))
    )
    counts = catalog.join(inbound, "beer_id", "left").join(demand, "beer_id", "left")
    return counts.select("beer_id", "listed_by", "requested", "shown").fillna(0)


def compare_demand_and_exposure(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Pair the nth most requested record with the nth most shown record.

    Comparing the two distributions shows whether recommendations spread exposure more evenly
    than visitors' own searches do.
    """
    counts = materialize(compute_exposure(catalog, requests))
    return zip_by_position(
        counts.select(col("beer_id").alias("requested_id"), "requested"),
        [desc("requested"), "requested_id"],
        counts.select(col("beer_id").alias("shown_id"), "shown"),
        [desc("shown"), "shown_id"],
    )


def join_requests_as_of(
    requests: DataFrame, catalog: DataFrame, updates: DataFrame
) -> DataFrame:
    """As-of join requests to record versions, flagging ids since reassigned to another beer.

    Requests and records are sorted into one timeline per id, and each request takes the latest
    preceding record. This avoids joining a request to every update of its id.
    """
    records = with_null_update_metadata(catalog).unionByName(updates)
    record = struct("beer_id", "published_at", "update_id", beer_key()).alias("record")
    versions = records.select(
        "beer_id", col("published_at").alias("time"), "update_id", record
    )
    events = requests.select(
        "beer_id", col("requested_at").alias("time"), "request_id"
    ).distinct()

    # Nulls sort first, so the initial catalog record precedes all timestamps and an update
    # precedes requests with the same timestamp.
    sort_keys = ["beer_id", "time", "request_id", "update_id"]
    timeline = versions.distinct().unionByName(events, allowMissingColumns=True)
    filled = add_prefix_max(timeline, sort_keys, col("record"), "before").dropna(
        subset="request_id"
    )
    served = when(col("before.beer_id") == col("beer_id"), col("before"))
    latest = versions.groupBy("beer_id").agg(
        F.max("record")["beer"].alias("final_beer")
    )
    source = when(served.isNull(), "none").when(served.update_id.isNull(), "catalog")
    return join_dimension(
        filled.select("request_id", "beer_id", "before"), latest, "beer_id"
    ).select(
        "request_id",
        "beer_id",
        source.otherwise("update").alias("source"),
        served.update_id.alias("update_id"),
        served.beer.beer_name.alias("beer_name"),
        served.beer.brewery_name.alias("brewery_name"),
        coalesce(served.beer != col("final_beer"), lit(False)).alias("reassigned"),
    )
