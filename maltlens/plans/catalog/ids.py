"""Stable beer ids: a beer keeps the id the site already serves it under across model refits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from maltlens.functions.keys import beer_key
from maltlens.operators.ordered import add_row_number
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import SnapshotTable


def get_served_ids(catalog: DataFrame) -> DataFrame:
    """Return each `beer` in the catalog with its lowest id as `catalog_id`."""
    return catalog.groupBy(beer_key()).agg(F.min("beer_id").alias("catalog_id"))


def fill_missing_ids(beers: DataFrame, id_col: str, used_ids: DataFrame) -> DataFrame:
    """Fill nulls in `id_col` with sequential ids in key order, after the max `used_ids.beer_id`."""
    beers = materialize(beers)
    max_id = used_ids.agg(greatest(F.max("beer_id"), lit(-1))).first()[0]
    missing = beers.filter(col(id_col).isNull()).drop(id_col)
    return beers.dropna(subset=id_col).unionByName(
        add_row_number(missing, ["beer"], id_col, max_id + 1)
    )


def assign_stable_ids(
    reviews: DataFrame, catalog: DataFrame, output_path: str
) -> DataFrame:
    """Assign ids to reviewed beers, save the id table to `output_path`, and return those beers.

    The catalog id takes precedence, then an id from a previous run unless the catalog has since
    reassigned it, and finally a new id. The table retains beers that no longer have any reviews.
    """
    table = SnapshotTable(reviews.sparkSession, output_path)
    previous_ids = table.read(default=catalog.limit(0)).select(beer_key(), "beer_id")
    reusable_ids = previous_ids.join(catalog, "beer_id", "left_anti")
    reviewed = reviews.select(beer_key(), lit(True).alias("is_reviewed")).distinct()
    beers = (
        reviewed.join(reusable_ids, "beer", "full")
        .join(get_served_ids(catalog), "beer", "left")
        .withColumn("beer_id", coalesce("catalog_id", "beer_id"))
    )
    used_ids = catalog.select("beer_id").union(previous_ids.select("beer_id"))
    ids = fill_missing_ids(beers, "beer_id", used_ids)
    published = table.publish(
        ids.select("beer.*", "catalog_id", "beer_id", "is_reviewed")
    )
    return published.filter("is_reviewed").drop("is_reviewed")
