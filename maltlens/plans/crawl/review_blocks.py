"""Extract reviews from the `review_blocks` column of parsed beer pages."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_or,
    col,
    explode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    reverse,
    size,
    split,
    split_part,
    substring_index,
    transform,
    when,
)

from maltlens.functions.numbers import parse_plain_decimal
from maltlens.functions.text import trim_whitespace
from maltlens.operators.joins import join_dimension
from maltlens.plans.crawl.site import (
    END_OF_REVIEW_MARKER,
    OFFSET_QUERY,
    REVIEWS_PER_PAGE,
)
from maltlens.sources.schemas import SUBSCORES
from maltlens.sources.scratch import materialize

# Sub-score lines have the format `look: 4 | smell: 3.5`.
_SEGMENT_WITHOUT_COLON_PATTERN = r"(\A|\|)[^:|]*+(\||\z)"


def _blocks(pages: DataFrame, passthrough_cols: tuple[str, ...]) -> DataFrame:
    """Explode pages into one row per block, with `ba_score` and a rejection `reason` if invalid."""
    blocks = pages.select(
        col("url").alias("page_url"),
        posexplode("review_blocks").alias("block_no", "block"),
        *passthrough_cols,
    )
    score = parse_plain_decimal(trim_whitespace(col("block.score")))
    reason = (
        when(score.isNull(), "bad_score")
        .when(size("block.lines") < 3, "no_body")
        .when(
            get("block.lines", 1).rlike(_SEGMENT_WITHOUT_COLON_PATTERN), "bad_subscores"
        )
    )
    return blocks.withColumns({"ba_score": score, "reason": reason})


def rejected_blocks(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `page_url`, `block_no` and the first rejection `reason` for each invalid block.

    The reasons, in the order they are checked:
        bad_score: the score is not a plain decimal.
        no_body: the block ends before the review text.
        bad_subscores: a segment of the sub-score line has no colon.
    """
    rejected = _blocks(pages, passthrough_cols).dropna(subset="reason")
    return rejected.select("page_url", "block_no", *passthrough_cols, "reason")


def reviews(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each valid block into a row with its score, sub-scores, text and `passthrough_cols`.

    Unrecognized sub-scores go into the `other_subscores` map. If a sub-score name is repeated,
    its last value is used.
    """
    reversed_segments = reverse(split(get("block.lines", 1), r"\|"))

    def extract_segment_parts(part_number: int) -> Column:
        return transform(
            reversed_segments,
            lambda segment: trim_whitespace(
                split_part(segment, lit(":"), lit(part_number))
            ),
        )

    def get_subscore(name: Column) -> Column:
        return get("values", (array_position("names", name) - 1).cast("int"))

    valid_blocks = _blocks(pages, passthrough_cols).filter(col("reason").isNull())
    parsed = valid_blocks.withColumns(
        {"names": extract_segment_parts(1), "values": extract_segment_parts(2)}
    )
    other_names = array_except("names", lit(list(SUBSCORES)))
    body = array_join(F.slice("block.lines", 3, size("block.lines")), "")
    return parsed.select(
        "page_url",
        "block_no",
        *passthrough_cols,
        "ba_score",
        *(get_subscore(lit(name)).alias(name) for name in SUBSCORES),
        map_from_arrays(other_names, transform(other_names, get_subscore)).alias(
            "other_subscores"
        ),
        substring_index(body, END_OF_REVIEW_MARKER, 1).alias("text"),
    )


def get_contiguous_pages(pages: DataFrame) -> DataFrame:
    """Return each beer's consecutive pages from offset 0, stopping at a missing or empty page.

    The result has `beer_url`, `page_offset`, `page_url` and the page's number of `blocks`. The
    first gap is found by aggregation rather than iteration, so a beer may have any number of pages.
    """
    url, offset = col("url"), col("page_offset")
    offset_digits = regexp_extract(
        url, rf"\A[^?]*{re.escape(OFFSET_QUERY)}([1-9][0-9]{{0,17}})\z", 1
    )
    non_empty_pages = materialize(
        pages.filter(size("review_blocks") > 0)
        .select(
            substring_index(url, "?", 1).alias("beer_url"),
            when(url.contains("?"), offset_digits.try_cast("long"))
            .otherwise(0)
            .alias("page_offset"),
            url.alias("page_url"),
            size("review_blocks").alias("blocks"),
        )
        .filter(offset % REVIEWS_PER_PAGE == 0)
    )
    # Each page emits its own offset, offset 0 and the next offset. Those with no page are gaps.
    candidate_offset = explode(array(offset, lit(0), offset + REVIEWS_PER_PAGE)).alias(
        "mentioned"
    )
    gaps = (
        non_empty_pages.select("beer_url", offset, candidate_offset)
        .groupBy("beer_url", "mentioned")
        .agg(bool_or(col("mentioned") == offset).alias("is_filled"))
        .filter(~col("is_filled"))
    )
    first_gaps = gaps.groupBy("beer_url").agg(F.min("mentioned").alias("end"))
    return (
        join_dimension(non_empty_pages, first_gaps, "beer_url")
        .filter(offset < col("end"))
        .drop("end")
    )
