"""Upsert records into the serving store, keyed by `beer_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from maltlens.operators.ranking import keep_last
from maltlens.sources.schemas import CATALOG_FIELDS
from maltlens.sources.snapshots import SnapshotTable


def with_null_update_metadata(catalog: DataFrame) -> DataFrame:
    """Add a null `update_id` and `published_at` to catalog records so any update supersedes them."""
    return catalog.select(
        *CATALOG_FIELDS,
        lit(None).cast("long").alias("update_id"),
        lit(None).cast("timestamp_ntz").alias("published_at"),
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Return the latest published record per id, regardless of arrival order or duplicates."""
    return keep_last(records, ["beer_id"], ["published_at", "update_id"])


def upsert_catalog(
    initial: DataFrame, updates: DataFrame, output_path: str
) -> DataFrame:
    """Upsert into the table at `output_path`, seeded from `initial` if new, and read it back."""
    store = SnapshotTable(initial.sparkSession, output_path)
    current = (
        store.read()
        if store.current()
        else store.publish(with_null_update_metadata(initial))
    )
    return store.publish(
        newest_records(current.unionByName(updates, allowMissingColumns=True))
    )
