"""Build search suggestion labels, and match, rank and highlight them against a query."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    position,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)


def display_label() -> Column:
    """Build `beer_name - brewery_name`, omitting a null name along with the separator."""
    return concat_ws(" - ", "beer_name", "brewery_name").alias("label")


def locate_ignore_case(label: Column, query: Column) -> Column:
    """Return the 1-based position of the first case-insensitive literal match, or 0 if none."""
    return position(lower(query), lower(label))


def match_tier(label: Column, query: Column, match_position: Column) -> Column:
    """Rank a match found by `locate_ignore_case`; lower is better.

    Returns 1 for a prefix match, 2 for a case-sensitive substring match, and 3 otherwise.
    """
    return when(match_position == 1, 1).when(label.contains(query), 2).otherwise(3)


def highlight(label: Column, query: Column) -> Column:
    """Wrap each case-insensitive match of `query` in `label` in `<strong>` tags.

    Matches are found from left to right without overlap, and the label's case is preserved.
    """
    escaped_query = regexp_replace(lower(query), r"\p{Punct}", r"\\$0")
    gap_lengths = transform(split(lower(label), escaped_query, -1), length)
    match_length = length(lower(query))

    def append_match_and_gap(acc: Column, gap_length: Column) -> Column:
        match = label.substr(acc.used + 1, match_length)
        gap_text = label.substr(acc.used + match_length + 1, gap_length)
        text = concat(acc.text, lit("<strong>"), match, lit("</strong>"), gap_text)
        return struct(
            (acc.used + match_length + gap_length).alias("used"), text.alias("text")
        )

    initial = struct(
        gap_lengths[0].alias("used"), left(label, gap_lengths[0]).alias("text")
    )
    return aggregate(
        F.slice(gap_lengths, 2, size(gap_lengths)), initial, append_match_and_gap
    ).text
