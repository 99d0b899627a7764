"""Pre-deployment checks: holdout evaluation against a popularity baseline, and catalog diffs."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from maltlens.functions import footers
from maltlens.functions.keys import beer_key
from maltlens.operators.joins import join_dimension
from maltlens.operators.ordered import add_row_number
from maltlens.plans.latent.model import LatentModel
from maltlens.plans.learning.holdout import held_out
from maltlens.plans.recommend.newcomers import for_review_authors, is_liked
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.schemas import SIMILAR_ID_COLUMNS, TOP_TERM_COLUMNS
from maltlens.sources.snapshots import publish

log = logging.getLogger(__name__)


def evaluate(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Fit on the training split and compare the holdout hit rate with a popularity baseline.

    A target is a (reviewer, modelled beer) pair with a positive held-out review and no training
    review. Publishes and returns the `targets` table in `output`, which has each target's rank in
    the reviewer's recommendations and among the most reviewed beers they have not yet reviewed
    (null for a miss). The `summary` table has the hit rate of each method.
    """
    training = reviews.filter(~held_out())
    model = LatentModel(Corpus.from_reviews(training, tokenizer, settings))
    popular = add_row_number(
        model.corpus.beers, [desc("review_count"), "beer_id"], "place", start=1
    )

    reviewer = footers.reviewer(col("text")).alias("reviewer")
    interactions = reviews.groupBy(beer_key(), reviewer).agg(
        bool_or(~held_out()).alias("is_known"), bool_or(is_liked()).alias("likes")
    )
    with_popularity = join_dimension(
        interactions.dropna(subset="reviewer"),
        popular,
        "beer",
        "inner",
        costly_facts=True,
    )
    known_count = count_if("is_known").over(
        Window.partitionBy("reviewer").orderBy("place")
    )
    targets = with_popularity.withColumn("place", col("place") - known_count).filter(
        "likes AND NOT is_known"
    )

    recommendations = for_review_authors(model, training)
    popular_rank = when(col("place") <= settings.neighbours, col("place").cast("int"))
    ranked = targets.join(recommendations, ["reviewer", "beer_id"], "left").select(
        *("reviewer", "beer_id", "beer.beer_name"),
        col("rank").alias("model_rank"),
        popular_rank.alias("popular_rank"),
    )
    published = publish(ranked, f"{output}/targets")
    hit_rates = (
        try_divide(count(f"{name}_rank"), count("*")).alias(f"{name}_share")
        for name in ("model", "popular")
    )
    summary = publish(
        published.agg(count("*").alias("targets"), *hit_rates), f"{output}/summary"
    )
    log.info(
        "of %d targets, the model finds a share of %s and popularity of %s",
        *summary.first(),
    )
    return published


def diff_catalogs(served: DataFrame, new: DataFrame) -> DataFrame:
    """Compare the `served` and `new` serving tables, returning one row per beer in either.

    Ids differ between the tables, so records and neighbours are matched on the beer key. A beer
    with several records is represented by the one with the lowest id. `id_reassigned` is true when
    the served id refers to a different beer in `new`, which would break existing bookmarks.
    """
    joined = _get_records_by_beer(served, "old").join(
        _get_records_by_beer(new, "new"), "beer", "full"
    )
    new_keys = new.select("beer_id", beer_key().alias("heir"))
    reassigned = (
        served.select("beer_id", beer_key())
        .join(new_keys, "beer_id")
        .filter("beer != heir")
    )
    min_reassigned_ids = reassigned.groupBy("beer").agg(
        F.min("beer_id").alias("lowest_taken")
    )

    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("kept")
    )
    overlap_counts = (
        array_size(array_intersect(f"old.{name}", f"new.{name}")).alias(
            f"shared_{name}"
        )
        for name in ("terms", "neighbours")
    )
    is_reassigned = coalesce(col("lowest_taken") == col("old.beer_id"), lit(False))
    return joined.join(min_reassigned_ids, "beer", "left").select(
        "beer.*",
        change.alias("change"),
        col("old.beer_id").alias("served_id"),
        col("new.beer_id").alias("new_id"),
        *overlap_counts,
        is_reassigned.alias("id_reassigned"),
    )


def _get_records_by_beer(catalog: DataFrame, struct_name: str) -> DataFrame:
    """Return each `beer` with its lowest-id record as a (`beer_id`, `terms`, `neighbours`) struct."""
    links = catalog.select(
        "beer_id", explode(array(*SIMILAR_ID_COLUMNS)).alias("target_id")
    )
    targets = catalog.select(col("beer_id").alias("target_id"), beer_key())
    resolved = join_dimension(links, targets, "target_id", "inner")
    neighbours = resolved.groupBy("beer_id").agg(
        collect_list("beer").alias("neighbours")
    )
    record = struct(
        "beer_id",
        F.filter(array(*TOP_TERM_COLUMNS), lambda term: term != "").alias("terms"),
        coalesce("neighbours", array()).alias("neighbours"),
    )
    with_neighbours = catalog.join(neighbours, "beer_id", "left")
    return with_neighbours.groupBy(beer_key()).agg(
        min_by(record, "beer_id").alias(struct_name)
    )
