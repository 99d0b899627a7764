"""Per-beer review aggregates, model eligibility and id assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, trim

from maltlens.functions.keys import beer_key
from maltlens.functions.numbers import (
    RANKING_PRECISION,
    desc_rounded,
    parse_plain_decimal,
    valid_score_or_null,
)
from maltlens.operators.ordered import add_row_number
from maltlens.operators.ranking import top_k
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings


def site_rating() -> Column:
    """Parse the beer's site-wide rating stored with the review (not the review's own score)."""
    return parse_plain_decimal(trim("avg_rating"))


def beer_stats(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `review_count` (including duplicates), `mean_rating` and `extra_aggs` per `beer`."""
    return reviews.groupBy(beer_key()).agg(
        count("*").alias("review_count"),
        avg(site_rating()).alias("mean_rating"),
        *extra_aggs
    )


def is_eligible(settings: ModelSettings = PRODUCTION_SETTINGS) -> Column:
    """Check whether a `beer_stats` row meets the model's minimum review count and rating."""
    meets_min_rating = F.round("mean_rating", RANKING_PRECISION) >= settings.min_rating
    return (col("review_count") >= settings.min_reviews) & coalesce(
        meets_min_rating, lit(False)
    )


def assign_eligible_beer_ids(
    stats: DataFrame, settings: ModelSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Filter `beer_stats` to eligible beers and assign a zero-based `beer_id` in key order."""
    return add_row_number(stats.filter(is_eligible(settings)), ["beer"], "beer_id")


def assign_beer_ids_by_style(stats: DataFrame) -> DataFrame:
    """Assign a `beer_id` to every `beer_stats` row so that each style has a contiguous id range."""
    return add_row_number(stats, ["beer.beer_style", "beer"], "beer_id")


def get_top_beers_by_style(
    reviews: DataFrame, k: int = 10, settings: ModelSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Return the top `k` eligible beers per style by mean review score."""
    score = valid_score_or_null(col("ba_score"))
    stats = beer_stats(
        reviews, count(score).alias("scores"), avg(score).alias("mean_score")
    )
    scored = (
        assign_eligible_beer_ids(stats, settings)
        .filter(col("scores") > 0)
        .select("*", "beer.*")
    )
    top_beers = top_k(
        scored, ["beer_style"], [desc_rounded("mean_score"), "beer_id"], k
    )
    return top_beers.select(
        "beer_style",
        "rank",
        "beer_id",
        "beer_name",
        "brewery_name",
        "scores",
        "mean_score",
    )
