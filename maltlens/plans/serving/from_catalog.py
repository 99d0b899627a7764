"""The end-to-end flow from search query to results page, backed by a serving table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    get,
    sort_array,
    struct,
    zeroifnull,
)

from maltlens.operators.joins import join_dimension
from maltlens.plans.catalog.requests import PAGE_FIELDS, build_results_pages
from maltlens.plans.search.suggestions import site_suggestions
from maltlens.sources.scratch import materialize


def search_to_results(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each search's suggestion count, chosen suggestion, and that beer's results page.

    The chosen suggestion is the first one with the picked label, falling back to the top-ranked
    one. A search with no suggestions yields a single row for slot 0.
    """
    ranked_suggestions = sort_array(
        collect_list(struct("rank", "label", "highlighted", "beer_id"))
    )
    suggestions_by_query = materialize(
        site_suggestions(searches, catalog)
        .groupBy("q")
        .agg(ranked_suggestions.alias("shown"))
    )
    distinct_searches = searches.select("query_id", "q", "picked_label").distinct()
    picked = get(
        F.filter("shown", lambda suggestion: suggestion.label == col("picked_label")), 0
    )
    selections = materialize(
        join_dimension(
            distinct_searches, suggestions_by_query, "q", costly_facts=True
        ).select(
            col("query_id").alias("request_id"),
            zeroifnull(array_size("shown")).alias("suggestions"),
            picked.isNotNull().alias("picked"),
            coalesce(picked, get("shown", 0)).alias("chosen"),
        )
    )
    pages = build_results_pages(
        selections.select("request_id", "chosen.beer_id"), catalog
    )
    return pages.join(selections, "request_id").select(
        col("request_id").alias("query_id"),
        *(
            "slot",
            "suggestions",
            "picked",
            "chosen.highlighted",
            "beer_id",
            *PAGE_FIELDS,
        ),
    )
