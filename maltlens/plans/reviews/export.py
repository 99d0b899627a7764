"""Export the review store as CSV, JSON lines or chunks of review texts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    isnull,
    sort_array,
    struct,
    when,
)

from maltlens.functions.keys import KEY_WITHOUT_STYLE, beer_key
from maltlens.operators.ordered import add_row_number_by_key, add_group_row_number
from maltlens.sources.formats import lossless_csv_format
from maltlens.sources.schemas import REVIEW_FIELDS
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.tables import REVIEW_FORMATS


def export_csv(reviews: DataFrame, output: str) -> DataFrame:
    """Overwrite the CSV table at `output` and return the exported table.

    The first column, `row_no`, is a zero-based index ordered by `review_id`. Any CSV reader that
    loads the folder sees each review exactly once, even after a rerun or a failed run.
    """
    indexed = add_row_number_by_key(reviews, "review_id", "row_no").select(
        "row_no", *reviews.columns
    )
    table = SnapshotTable(
        reviews.sparkSession, output, lossless_csv_format(indexed.schema)
    )
    return table.export(indexed)


def export_json_lines(reviews: DataFrame, output: str) -> DataFrame:
    """Overwrite the JSON-lines table at `output` with the scraped fields and read it back."""
    table = SnapshotTable(reviews.sparkSession, output, REVIEW_FORMATS["json"])
    return table.export(reviews.select(*REVIEW_FIELDS))


def chunk_review_texts(reviews: DataFrame, chunk_size: int = 25) -> DataFrame:
    """Split each beer's non-null texts into chunks of up to `chunk_size`, ordered by `review_id`.

    The grouping key excludes the style. A beer with only null texts gets one empty chunk.
    """
    texts = reviews.select(beer_key(KEY_WITHOUT_STYLE), "review_id", "text")
    indexed = add_group_row_number(
        texts, "beer", [isnull("text"), "review_id"], "place"
    )
    has_text = col("text").isNotNull()
    chunk_index = when(has_text, floor(col("place") / chunk_size)).otherwise(0)
    sorted_texts = sort_array(collect_list(when(has_text, struct("place", "text"))))
    chunks = indexed.groupBy("beer", chunk_index.alias("bundle_no")).agg(
        sorted_texts.alias("texts")
    )
    return chunks.select("beer.*", "bundle_no", col("texts.text").alias("reviews"))
