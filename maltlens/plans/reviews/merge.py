"""Upsert reviews from a new crawl into the review store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from maltlens.functions.keys import digest
from maltlens.operators.ranking import keep_last
from maltlens.plans.reviews.dump import (
    filter_accepted_lines,
    parse_dump,
    filter_rejected_lines,
)
from maltlens.sources.schemas import BEER_KEY
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import SnapshotTable, publish

# Columns to update when an incoming review matches a stored one.
REFRESHED_FIELDS = ("avg_rating", "num_ratings", "ba_score")


def _with_merge_key(reviews: DataFrame) -> DataFrame:
    """Add a hash of the beer key and text as the merge key, since the site has no review ids."""
    return reviews.withColumn("identity", digest(*BEER_KEY, "text"))


def refresh_reviews(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply updates from `latest` to the stored reviews and set `action` to "matched" or "kept".

    Each stored text is hashed once, and stored reviews are not shuffled if the updates are small
    enough to broadcast. Otherwise, adaptive query execution splits any partitions skewed by heavily
    duplicated reviews.
    """
    updates = latest.select(
        "identity", "line_id", struct(*REFRESHED_FIELDS).alias("new")
    )
    is_matched = col("line_id").isNotNull()
    updated_columns = {
        name: when(is_matched, col("new")[name]).otherwise(col(name))
        for name in REFRESHED_FIELDS
    }
    joined = _with_merge_key(stored.drop("line_id", "action")).join(
        updates, "identity", "left"
    )
    action = when(is_matched, "matched").otherwise("kept")
    return joined.withColumns({**updated_columns, "action": action}).drop(
        "identity", "new"
    )


def merge_dump(
    initial: DataFrame, lines: DataFrame, output: str, tag: str = "merge"
) -> DataFrame:
    """Upsert dump lines into the `reviews` table in `output` and return the published table.

    The table is initialized from `initial` if it doesn't exist. Incoming reviews are deduplicated
    by merge key, keeping the highest `line_id`; unmatched ones are added with `action` set to
    "inserted". Lines that are invalid or have no text to match on go to the `quarantine` table.
    """
    store = SnapshotTable(initial.sparkSession, f"{output}/reviews")
    parsed = parse_dump(lines, require_text=True)
    publish(filter_rejected_lines(parsed), f"{output}/quarantine")
    incoming = _with_merge_key(filter_accepted_lines(parsed).drop("doc_id"))
    latest = materialize(keep_last(incoming, ["identity"], ["line_id"]))

    def build_inserts(written: DataFrame) -> DataFrame:
        unmatched = latest.join(
            written.select("line_id").distinct(), "line_id", "left_anti"
        )
        inserts = unmatched.drop("identity").withColumn("action", lit("inserted"))
        return written.limit(0).unionByName(inserts, allowMissingColumns=True)

    return store.publish(
        refresh_reviews(store.read(default=initial), latest), tag, build_inserts
    )
