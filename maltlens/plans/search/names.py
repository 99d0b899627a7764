"""Catalog labels: the name index, the label list by id, and label-to-id resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, upper, when

from maltlens.functions.labels import display_label
from maltlens.operators.joins import join_dimension
from maltlens.operators.ordered import add_prefix_max, add_row_number

# Placeholder shown in the label list for an id with no record.
GAP_LABEL = "error"
# Sentinel id for a label that matches no record.
UNKNOWN_ID = -1


def name_index(catalog: DataFrame) -> DataFrame:
    """Return each record's names and label, with a zero-based `pos` in id order for pagination."""
    indexed = add_row_number(
        catalog.select("beer_id", "beer_name", "brewery_name"), ["beer_id"], "pos"
    )
    label_upper = upper(display_label()).alias("label_upper")
    return indexed.select(
        "beer_id", "pos", "beer_name", "brewery_name", display_label(), label_upper
    )


def read_index_page(index: DataFrame, first: int, count: int = 1) -> DataFrame:
    """Read `count` records from position `first` of a stored `name_index`, skipping other files."""
    return index.filter(col("pos").between(first, first + count - 1))


def list_labels_with_gaps(catalog: DataFrame) -> DataFrame:
    """Return one row per record and one per range of missing ids between 0 and the maximum id."""
    beer_id = col("beer_id")
    records = add_prefix_max(
        catalog.select(beer_id, display_label()), [beer_id], beer_id, "previous"
    )
    gap_start = greatest(col("previous") + 1, lit(0))
    field_names = ("from_id", "to_id", "label", "is_gap")

    def make_entry(*values: object) -> Column:
        return struct(
            *(lit(value).alias(name) for value, name in zip(values, field_names))
        )

    record = make_entry(beer_id, beer_id, col("label"), False)
    gap = make_entry(gap_start, beer_id - 1, GAP_LABEL, True)
    entries = when(gap_start < beer_id, array(gap, record)).otherwise(array(record))
    return records.select(inline(entries))


def resolve_picks(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the number of exact catalog matches and the lowest matching id for each picked label."""
    picks = searches.select("query_id", "picked_label").dropna().distinct()
    label_lookup = catalog.groupBy(display_label().alias("picked_label")).agg(
        F.min("beer_id").alias("beer_id"), F.count("*").alias("matches")
    )
    resolved = join_dimension(picks, label_lookup, "picked_label").fillna(
        {"beer_id": UNKNOWN_ID, "matches": 0}
    )
    return resolved.select("query_id", "picked_label", "beer_id", "matches")
