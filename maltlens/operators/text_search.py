"""Match a table of search strings against a table of names using only sorts and equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    lit,
    position,
    sequence,
    substring,
)

from maltlens.operators.joins import join_dimension
from maltlens.operators.ordered import add_prefix_sum
from maltlens.operators.sizing import spread
from maltlens.sources.scratch import materialize

_ANCHOR_LENGTH = 3


def range_search(probes: DataFrame, entries: DataFrame, limit: int) -> DataFrame:
    """For each probe, return the first `limit` entries in its field with a value >= the probe's.

    Probes and entries are sorted together once. The number of entries before a probe gives the
    position of its first match, and the matches are then joined by position.

    Args:
        probes: distinct rows of `field` and `value`.
        entries: `field`, non-null `value`, an `id` that breaks ties, and any other columns.

    Returns:
        The entries' columns, the probe's value as `probe`, and the entry's `position` when
        ordered by field, value and id.
    """
    is_entry = col("id").isNotNull()
    combined = entries.unionByName(probes, allowMissingColumns=True)
    indexed = materialize(
        add_prefix_sum(
            combined, ["field", "value", "id"], is_entry.cast("long"), "position"
        )
    )
    start = col("position")
    lookup_keys = indexed.filter(~is_entry).select(
        "field",
        col("value").alias("probe"),
        explode(sequence(start, start + limit - 1)).alias("position"),
    )
    return join_dimension(
        lookup_keys, indexed.filter(is_entry), ["field", "position"], "inner"
    )


def substring_search(needles: DataFrame, haystacks: DataFrame) -> DataFrame:
    """Return one row for each (needle, haystack) pair where the haystack contains the needle.

    Needles are indexed by their first three characters and their length. At each haystack
    position, substrings are extracted only for the lengths of needles with a matching prefix, and
    are then equi-joined to the needles. The work per haystack is therefore bounded by its own
    length, regardless of the number of needles.

    Args:
        needles: a non-empty `needle` and any other columns.
        haystacks: a `haystack` and any other columns.

    Returns:
        The columns of both inputs, plus `found_at`, the 1-based position of the first occurrence.
    """
    needles = materialize(needles)
    anchors = materialize(
        needles.select(
            substring("needle", 1, _ANCHOR_LENGTH).alias("_anchor"),
            length("needle").alias("_length"),
        ).distinct()
    )
    haystack = col("haystack")
    pos = col("found_at")
    width = col("_width")
    ngrams = (
        spread(haystacks.filter(haystack != ""))
        .withColumn("found_at", explode(sequence(lit(1), length(haystack))))
        .withColumn("_room", length(haystack) - pos + 1)
        .withColumn(
            "_width", explode(sequence(lit(1), least("_room", lit(_ANCHOR_LENGTH))))
        )
        .withColumn("_anchor", haystack.substr(pos, width))
    )
    substrings = (
        join_dimension(ngrams, anchors, "_anchor", "inner")
        .filter(col("_length") <= col("_room"))
        .select(
            *haystacks.columns,
            pos,
            haystack.substr(pos, col("_length")).alias("needle")
        )
        .filter(position("needle", haystack) == pos)
    )
    return join_dimension(substrings, needles, "needle", "inner")
