"""Autocomplete suggestions for the search box.

Many keystrokes produce the same query string, so results are computed once per distinct `q`.
`apply_to_searches` joins them back to the individual keystrokes.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    length,
    lit,
    lower,
    min_by,
    row_number,
)

from maltlens.functions.labels import (
    display_label,
    locate_ignore_case,
    highlight,
    match_tier,
)
from maltlens.operators.joins import join_dimension
from maltlens.operators.ranking import top_k
from maltlens.operators.text_search import range_search, substring_search
from maltlens.sources.scratch import materialize

# The site's limits: the minimum query length that triggers a search, the records fetched per
# name field (beer or brewery), and the suggestions displayed.
MIN_QUERY_LENGTH = 3
CANDIDATES_PER_BRANCH = 10
MAX_SUGGESTIONS = 10


def apply_to_searches(
    search_fn: Callable[[DataFrame, DataFrame], DataFrame],
    searches: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Join the result of `search_fn(searches, catalog)` to each distinct `query_id` and drop `q`."""
    results = materialize(search_fn(searches, catalog))
    return join_dimension(
        searches.select("query_id", "q").distinct(), results, "q", "inner"
    ).drop("q")


def range_candidates(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first records that sort at or after each `q`, by beer name and then brewery name.

    The range has no upper bound and is case-sensitive, so a candidate need not contain `q`. A record
    found by both branches appears twice.
    """
    branches = create_map(lit("beer"), "beer_name", lit("brewery"), "brewery_name")
    entries = catalog.select(
        explode(branches).alias("field", "value"),
        col("beer_id").alias("id"),
        display_label(),
    ).dropna(subset="value")
    queries = searches.filter(length("q") >= MIN_QUERY_LENGTH).select("q").distinct()
    probes = queries.select(explode(lit(["beer", "brewery"])), "q").toDF(
        "field", "value"
    )
    pos = row_number().over(Window.partitionBy("probe").orderBy("position"))
    hits = range_search(probes, entries, CANDIDATES_PER_BRANCH)
    candidates = hits.select("probe", pos, "field", "id", "label")
    return candidates.toDF("q", "pos", "branch", "beer_id", "label")


def _find_matching_candidates(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    label, query = col("label"), col("q")
    match_pos = locate_ignore_case(label, query)
    matches = range_candidates(searches, catalog).filter(match_pos > 0)
    return matches.withColumn("tier", match_tier(label, query, match_pos))


def site_suggestions(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the site's suggestions for each `q`: candidates containing it, ranked and highlighted.

    Picking a label submits the id of the first candidate with that label, so that id is used as
    the suggestion's `beer_id`.
    """
    submitted_id = min_by("beer_id", "pos").over(Window.partitionBy("q", "label"))
    matches = _find_matching_candidates(searches, catalog).withColumn(
        "beer_id", submitted_id
    )
    top_matches = top_k(matches, ["q"], ["tier", "pos"], MAX_SUGGESTIONS)
    highlighted = highlight(col("label"), col("q")).alias("highlighted")
    return top_matches.select("q", "rank", "tier", "beer_id", "label", highlighted)


def _find_label_matches(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return `q`, `tier` and `beer_id` for every case-insensitive substring match on a label."""
    queries = (
        searches.filter(col("q") != "")
        .select("q", lower("q").alias("needle"))
        .distinct()
    )
    labels = catalog.select(
        "beer_id", display_label(), lower(display_label()).alias("haystack")
    )
    tier = match_tier(col("label"), col("q"), col("found_at"))
    return substring_search(queries, labels).select("q", tier.alias("tier"), "beer_id")


def full_list_suggestions(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the top matches across all labels for each non-empty `q`, regardless of its length."""
    top_matches = top_k(
        _find_label_matches(searches, catalog),
        ["q"],
        ["tier", "beer_id"],
        MAX_SUGGESTIONS,
    )
    # Short queries match most labels. Join the labels after ranking to keep the sort cheap.
    with_labels = join_dimension(
        materialize(top_matches), catalog.select("beer_id", display_label()), "beer_id"
    )
    return with_labels.select("q", "rank", "tier", "beer_id", "label")


def find_missed_searches(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return queries that get no suggestions on the site even though a label contains them."""
    valid_searches = searches.filter(length("q") >= MIN_QUERY_LENGTH)
    query_counts = valid_searches.groupBy("q").agg(
        count_distinct("query_id").alias("searches")
    )
    site_matches = _find_matching_candidates(valid_searches, catalog)
    unmatched_queries = materialize(query_counts.join(site_matches, "q", "left_anti"))
    match_stats = (
        _find_label_matches(unmatched_queries, catalog)
        .groupBy("q", "tier")
        .agg(count("*").alias("records"), F.min("beer_id").alias("lowest_id"))
        .groupBy("q")
        .agg(
            F.sum("records").alias("matching_records"),
            min_by("lowest_id", "tier").alias("best_beer_id"),
        )
    )
    return unmatched_queries.join(match_stats, "q")
