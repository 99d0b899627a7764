"""Data quality checks for the review store: numeric field validation and duplicate detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    nullif,
    replace,
    sha2,
    struct,
    trim,
    unhex,
    when,
)

from maltlens.functions.keys import beer_key
from maltlens.functions.numbers import is_plain_decimal, parse_plain_decimal
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.schemas import BEER_STAT_FIELDS, SUBSCORES
from maltlens.sources.snapshots import publish

NUMERIC_FIELDS = (*BEER_STAT_FIELDS, *SUBSCORES)
# Placeholders the site uses for missing values.
MISSING_VALUE_MARKERS = ("", "-", "?")


def _clean_value(field: Column, value: Column) -> Column:
    """Trim the value and, for `num_ratings`, remove thousands separators."""
    trimmed = trim(value)
    return when(field == "num_ratings", replace(trimmed, lit(","))).otherwise(trimmed)


def cast_numeric_fields(reviews: DataFrame) -> DataFrame:
    """Cast the numeric fields to double; values that are not plain decimals become null."""
    return reviews.withColumns(
        {
            name: parse_plain_decimal(_clean_value(lit(name), col(name)))
            for name in NUMERIC_FIELDS
        }
    )


def invalid_values(reviews: DataFrame) -> DataFrame:
    """Return `review_id`, `field` and raw `value` for values that are neither numeric nor missing."""
    cleaned = _clean_value(col("field"), col("value"))
    unpivoted = reviews.unpivot("review_id", list(NUMERIC_FIELDS), "field", "value")
    return unpivoted.filter(
        ~is_plain_decimal(cleaned) & ~cleaned.isin(*MISSING_VALUE_MARKERS)
    )


def validate_fields(reviews: DataFrame, output: str) -> DataFrame:
    """Publish the `reviews` and `invalid_values` tables in `output` and return per-field statistics."""
    typed = publish(cast_numeric_fields(reviews), f"{output}/reviews")
    invalid = publish(invalid_values(reviews), f"{output}/invalid_values")

    def summarize_field(name: str) -> Column:
        return struct(
            lit(name).alias("field"),
            count_if(isnull(name)).alias("n_other"),
            count(name).alias("n_numeric"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
        )

    summaries = typed.agg(array(*map(summarize_field, NUMERIC_FIELDS)).alias("fields"))
    invalid_counts = invalid.groupBy("field").agg(count("*").alias("n_invalid"))
    report = summaries.select(inline("fields")).join(invalid_counts, "field", "left")
    n_missing = (col("n_other") - col("n_invalid")).alias("n_missing")
    return report.fillna(0, "n_invalid").select(
        "field",
        n_missing,
        "n_numeric",
        "n_invalid",
        "min_value",
        "max_value",
        "mean_value",
    )


def count_duplicate_reviews(
    reviews: DataFrame, settings: ModelSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Return total and distinct review counts for beers with duplicate review texts.

    `passes_by_copies` flags beers that reach `min_reviews` only because of duplicates. Reviews
    without text can't be deduplicated, so each one counts as distinct.
    """
    text_hash = unhex(sha2(nullif("text", lit("")), 256)).alias("text")
    text_counts = reviews.groupBy(beer_key(), text_hash).count()
    deduplicated_count = when(col("text").isNull(), col("count")).otherwise(1)
    beer_counts = text_counts.groupBy("beer").agg(
        F.sum("count").alias("review_count"),
        F.sum(deduplicated_count).alias("distinct_count"),
    )
    review_count = col("review_count")
    distinct_count = col("distinct_count")
    passes_by_duplicates = (review_count >= settings.min_reviews) & (
        distinct_count < settings.min_reviews
    )
    return beer_counts.filter(distinct_count < review_count).select(
        "beer.*",
        review_count,
        distinct_count,
        passes_by_duplicates.alias("passes_by_copies"),
    )
