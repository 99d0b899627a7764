"""Review summary statistics, computed with mergeable sketches in one pass and one shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
)

from maltlens.functions import footers
from maltlens.functions.numbers import valid_score_or_null
from maltlens.operators.sizing import limit_partitions

# 2^14 registers give a standard error of 0.8%, and small counts are nearly exact.
_HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def summarize_reviews(reviews: DataFrame) -> DataFrame:
    """Roll up reviews by state and style, by state, and overall, as indicated by `level`.

    The `reviews` count is exact. The distinct reviewer count and score quantiles are approximate.
    """
    facts = limit_partitions(reviews).select(
        "state",
        "beer_style",
        footers.reviewer(col("text")).alias("reviewer"),
        valid_score_or_null(col("ba_score")).alias("score"),
        lit(1).alias("one"),
    )
    # A rollup of empty input has no grand total row. Add a zero-count placeholder to guarantee one.
    placeholder = reviews.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("one")
    )
    facts = facts.unionByName(placeholder, allowMissingColumns=True)
    quantiles = percentile_approx("score", [0.5, 0.9], _QUANTILE_ACCURACY)
    level = when(grouping("state") == 1, "all").when(
        grouping("beer_style") == 1, "state"
    )
    summary = facts.rollup("state", "beer_style").agg(
        level.otherwise("style").alias("level"),
        F.sum("one").alias("reviews"),
        hll_sketch_estimate(hll_sketch_agg("reviewer", _HLL_PRECISION_BITS)).alias(
            "reviewers"
        ),
        quantiles[0].alias("median_score"),
        quantiles[1].alias("p90_score"),
    )
    filtered = summary.filter((col("reviews") > 0) | (col("level") == "all"))
    return filtered.select("level", *summary.drop("level").columns)
