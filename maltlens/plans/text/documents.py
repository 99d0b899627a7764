"""Bag-of-words documents built from each beer's reviews, with one row per distinct term.

A beer's tokens are never collected into a single row, so a beer can have any number of reviews.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from maltlens.functions.keys import KEY_WITHOUT_STYLE, beer_key
from maltlens.operators.joins import join_and_colocate, join_dimension
from maltlens.operators.sizing import spread
from maltlens.plans.reviews.beers import beer_stats, assign_eligible_beer_ids
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.schemas import BEER_KEY, require_columns
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import publish

log = logging.getLogger(__name__)

MODEL_INPUT_COLUMNS = (*BEER_KEY, "avg_rating", "text")


def build_beer_index(reviews: DataFrame, key: Sequence[str] = BEER_KEY) -> DataFrame:
    """Return each `beer` with its `review_count` and a surrogate key, `beer_id`.

    The id is only valid for this materialized table. Counting words by a numeric id is much faster
    than by a composite string key.
    """
    beers = reviews.groupBy(beer_key(key)).agg(count("*").alias("review_count"))
    return materialize(beers.withColumn("beer_id", monotonically_increasing_id()))


def partition_texts_by_beer(reviews: DataFrame, beers: DataFrame) -> DataFrame:
    """Partition the reviews of `beers` by beer, keeping `beer_id`, `text` and `review_id` if present.

    Raw text is several times smaller than its exploded tokens. Shuffling it first lets partial
    aggregation combine nearly all repeated terms before the next shuffle. Skewed beers with many
    reviews are split across tasks.

    Args:
        beers: a materialized table of `beer`, `beer_id` and `review_count`.
    """
    key = beer_key(beers.schema["beer"].dataType.names)
    # When `review_id` is available, even duplicate texts can be split across tasks.
    id_cols = [name for name in ("review_id",) if name in reviews.columns]
    texts = reviews.filter(col("text") != "").select(key, "text", *id_cols)
    review_counts = beers.select("beer", col("review_count").alias("count"))
    beer_ids = beers.select("beer", "beer_id")
    return join_and_colocate(texts, beer_ids, "beer", review_counts, id_cols).drop(
        "beer"
    )


def count_terms(
    reviews: DataFrame, beers: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Count occurrences `n` per `beer_id` and `term` in the output of `partition_texts_by_beer`."""
    terms = tokenizer.occurrences(partition_texts_by_beer(reviews, beers))
    return terms.groupBy("beer_id", "term").agg(count("*").alias("n"))


def build_documents(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    output_path: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Publish the eligible beers' documents to `output_path` and return the published table.

    A beer with no terms gets a single row with a null `term` and `n` set to 0.
    """
    require_columns(reviews, MODEL_INPUT_COLUMNS, "reviews")
    beers = assign_eligible_beer_ids(beer_stats(reviews), settings)
    log.info("%d beers are eligible", beers.count())
    counts = count_terms(reviews, beers, tokenizer)
    documents = beers.join(counts, "beer_id", "left").fillna(0, "n")
    return publish(
        documents.select("beer.*", "term", "n", "review_count", "mean_rating"),
        output_path,
    )


def count_terms_across_styles(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count terms per brewery, beer name and state, regardless of style or review count."""
    beers = build_beer_index(reviews, KEY_WITHOUT_STYLE)
    counts = materialize(count_terms(reviews, beers, tokenizer))
    return join_dimension(counts, beers, "beer_id").select("beer.*", "term", "n")


def count_word_frequencies(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` the tokenizer keeps, with its `term` and total count `n`."""
    words = tokenizer.occurrences(spread(reviews.select("text")))
    return words.groupBy("word", "term").agg(count("*").alias("n"))
