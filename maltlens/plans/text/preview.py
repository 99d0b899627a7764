"""A fast approximate vocabulary that shuffles fixed-size sketches instead of terms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from maltlens.functions.keys import beer_key
from maltlens.operators.joins import join_dimension
from maltlens.operators.sizing import spread, limit_partitions
from maltlens.plans.reviews.beers import beer_stats, is_eligible
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.scratch import materialize

# This capacity gives a sketch with 2^20 slots and an error of at most 3.5 / 2^20 of all tokens.
# Any term omitted as uncertain therefore accounts for fewer than 1 in 100,000 tokens.
_SKETCH_CAPACITY = 780_000
# Pre-aggregate sketches into this many groups to keep the final merge small on any cluster size.
_NUM_MERGE_GROUPS = 64


def estimate_vocabulary(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Return the eligible beers' top terms with an `estimated_count` from frequency sketches."""
    eligible_beers = materialize(
        beer_stats(reviews).filter(is_eligible(settings)).select("beer")
    )
    keyed_reviews = spread(reviews.select("review_id", beer_key(), "text"))
    texts = limit_partitions(
        join_dimension(keyed_reviews, eligible_beers, "beer", "left_semi")
    )
    grouped = texts.select(
        "text", pmod(spark_partition_id(), _NUM_MERGE_GROUPS).alias("group")
    )
    capacity = lit(_SKETCH_CAPACITY)
    vocabulary_size = lit(settings.vocabulary_size)
    sketches = (
        tokenizer.occurrences(grouped)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("term"), capacity).alias(
                "sketch"
            )
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    estimates = call_function(
        "approx_top_k_estimate", merged_sketch, vocabulary_size
    ).alias("terms")
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    top_terms = sketches.groupBy(lit(True)).agg(estimates)
    return top_terms.select(inline("terms")).toDF("term", "estimated_count")
