"""Join and deduplication keys for beers and reviews."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import sha2, struct, to_json, unhex

from maltlens.sources.schemas import BEER_KEY

KEY_WITHOUT_STYLE = ("brewery_name", "beer_name", "state")


def beer_key(columns: Sequence[str] = BEER_KEY) -> Column:
    """Combine the key columns into a struct named `beer`.

    Struct comparison is field by field and null-safe, with nulls ordered first. Regular joins,
    aggregations and sorts on `beer` therefore retain beers that have null key fields.
    """
    return struct(*columns).alias("beer")


def digest(*columns: str) -> Column:
    """Hash the columns with SHA-256, so long texts can be compared without shuffling them."""
    return unhex(sha2(to_json(struct(*columns)), 256))
