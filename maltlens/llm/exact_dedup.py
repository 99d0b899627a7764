"""Exact deduplication that avoids skew by resolving the largest groups before the shuffle.

Each partition builds a Misra-Gries summary of its digests. The summaries are merged into a short
list of heavy hitters, and an exact pass over those digests computes each group's size and the id
to keep. That list is broadcast, so duplicates of frequent texts are resolved map-side. Only the
remaining digests, none of which is frequent enough to skew a task, are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, sha2, unhex

from maltlens.functions.text import ascii_lower
from maltlens.llm.documents import (
    select_with_row_struct,
    doc_id,
    first_row_per_key,
    text_or_empty,
)
from maltlens.operators.sizing import target_parallelism, spread
from maltlens.sources.scratch import materialize

_COUNTERS_PER_TASK = 16
# Limits the broadcast table of digests, ids to keep and group sizes to 12 MB.
_MAX_COUNTERS = 250_000


def find_duplicate_groups(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Group texts that are identical ignoring ASCII case, and mark the largest id as kept.

    Returns one row per input row. Null texts are treated as empty, and texts are never truncated.
    Duplicate rows each count towards the group size, and every row with the retained id is marked
    `kept`. A null id is kept only if its group has no non-null id. Other columns are ignored, and
    empty input produces empty output.

    Args:
        counters: Size of each Misra-Gries summary, and the maximum number of digests to broadcast.
            A digest that occurs in more than 2 / `counters` of the rows is always broadcast. By
            default, that threshold is one eighth of the rows per task. Affects performance only,
            not the result.

    Returns:
        `doc_id`, `keep_id`, `group_size`, `kept` and the binary SHA-256 `digest`.
    """
    digests = _compute_digests(docs)
    joined_df = digests.join(
        broadcast(find_heavy_hitters(digests, counters)), "digest", "left"
    )
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.filter(col("group_size").isNull()).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved_df = joined_df.filter(col("group_size").isNotNull()).unionByName(
        infrequent_df
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return resolved_df.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the kept row of each group from `find_duplicate_groups`, preserving all columns.

    Exactly one row per group is kept, even if rows are identical or share an id.
    """
    heavy_hitters = broadcast(find_heavy_hitters(_compute_digests(docs), counters))
    rows = select_with_row_struct(docs, doc_id=doc_id(), digest=_text_digest()).join(
        heavy_hitters, "digest", "left"
    )
    is_candidate = col("group_size").isNull() | col("doc_id").eqNullSafe(col("keep_id"))
    return first_row_per_key(rows.filter(is_candidate), "digest", desc("doc_id"))


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each frequent `digest` with its exact `keep_id` and `group_size`.

    `digests` is scanned more than once, so it should already be materialized.
    """
    if counters is None:
        counters = min(
            _COUNTERS_PER_TASK * target_parallelism(digests.sparkSession), _MAX_COUNTERS
        )
    summarize = partial(_misra_gries, counters=counters)
    summaries = digests.select("digest").mapInArrow(
        summarize, "digest binary, count bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("count").alias("at_least"))
    # The estimates are lower bounds, so fewer than `counters` digests can exceed this threshold.
    frequent = merged.filter(col("at_least") > digests.count() / counters).select(
        "digest"
    )
    return materialize(
        digests.join(broadcast(frequent), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )


def _text_digest() -> Column:
    return unhex(sha2(ascii_lower(text_or_empty()), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    texts = spread(docs.select(doc_id(), "text"))
    return materialize(texts.select("doc_id", _text_digest().alias("digest")))


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Merge each batch into the summary, then decrement all counts until at most `counters` remain."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "count": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        sums = pa.concat_tables([summary, batch_counts]).group_by(
            "digest", use_threads=False
        )
        sums = sums.aggregate([("count", "sum")])
        counts = sums["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": sums["digest"], "count": counts}).filter(
            counts > 0
        )
    yield from summary.to_batches()
