"""Multinomial naive Bayes for any number of classes.

Feature counts are stored as one sparse row per class. These rows are broadcast in size-limited
blocks. Examples are scored against one block at a time and keep their best prediction so far.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode_outer, lit, size

from maltlens.functions.numbers import RANKING_PRECISION
from maltlens.operators.blocks import (
    InvertedIndex,
    SparseBlock,
    to_single_batch,
    iter_small_batches,
    iter_sparse_chunks,
)
from maltlens.operators.matrix import Matrix
from maltlens.operators.ordered import iter_blocks
from maltlens.sources.scratch import IterationCheckpointer, materialize

_BLOCK_CELLS = 1 << 20
_CHUNK_CELLS = 1 << 22
# Estimated size of the temporary arrays allocated for each feature of an example.
_CELLS_PER_FEATURE = 64
_SMOOTHING_CACHE_SIZE = 8


def count_features(examples_df: DataFrame, width: int) -> Matrix:
    """Count the examples that contain each feature in `indices`, per `target` class.

    Returns one sparse row per class, with the class as `id` and its number of examples as `count`.
    """
    features_df = examples_df.select("target", explode_outer("indices")).toDF(
        "id", "index"
    )
    cells_df = features_df.groupBy("id", "index").agg(
        count("*").cast("double").alias("value")
    )
    class_sizes_df = examples_df.groupBy(col("target").alias("id")).count()
    return Matrix(
        materialize(Matrix.from_cells(cells_df, width).rows.join(class_sizes_df, "id")),
        width,
    )


def classify(
    examples_df: DataFrame, counts: Matrix, block_cells: int = _BLOCK_CELLS
) -> DataFrame:
    """Add a `predicted` column with the most likely class, or null if there are no classes.

    Ties are broken by the lowest class id.

    Args:
        examples_df: Examples with distinct feature `indices` and an additive `smoothing` value.
    """
    spark = examples_df.sparkSession
    null_class = lit(None).cast(counts.rows.schema["id"].dataType)
    scored_df = examples_df.withColumns(
        {"predicted": null_class, "likelihood": lit(float("-inf"))}
    )
    checkpointer = IterationCheckpointer(spark)
    blocks = iter_blocks(counts.rows, ["id"], size("indices") + 1, block_cells)
    for block_index, block in enumerate(blocks):
        if len(block):
            classes_bc = spark.sparkContext.broadcast(
                to_single_batch(block.sort_by("id"))
            )
            update_fn = partial(
                _update_predictions, classes=classes_bc, width=counts.width
            )
            scored_df = (
                checkpointer.store(scored_df) if block_index else scored_df
            ).mapInArrow(update_fn, scored_df.schema)
    return scored_df.drop("likelihood")


def _update_predictions(
    batches: Iterator[pa.RecordBatch], classes: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    counts = SparseBlock.from_batch(classes.value)
    class_totals = np.bincount(counts.row_numbers(), counts.values, len(counts.lengths))
    log_priors = np.log(classes.value["count"].to_numpy())

    @lru_cache(maxsize=_SMOOTHING_CACHE_SIZE)
    def compute_log_probs(smoothing: float) -> tuple[np.ndarray, InvertedIndex]:
        """Return each class's unseen-feature log-probability and an index of seen-feature offsets.

        A seen feature's log-probability is the unseen baseline plus its offset.
        """
        offsets = counts._replace(values=np.log1p(counts.values / smoothing))
        return np.log(smoothing / (class_totals + smoothing * width)), InvertedIndex(
            offsets, width
        )

    for batch in iter_small_batches(batches):
        mean_features = 1 + len(batch["indices"].flatten()) // len(batch)
        chunk_rows = max(
            1, _CHUNK_CELLS // max(len(log_priors), _CELLS_PER_FEATURE * mean_features)
        )
        for smoothing in batch["smoothing"].unique().to_pylist():
            unseen_log_probs, seen_offsets = compute_log_probs(smoothing)
            smoothing_group = batch.filter(pc.equal(batch["smoothing"], smoothing))
            for start, features in iter_sparse_chunks(smoothing_group, chunk_rows):
                scores = (
                    log_priors
                    + np.outer(features.lengths, unseen_log_probs)
                    + seen_offsets.dot(features)
                )
                scores = scores.round(RANKING_PRECISION)
                chunk = smoothing_group.slice(start, len(scores))
                best_scores = scores.max(axis=1)
                previous_scores = chunk["likelihood"].to_numpy()
                best_classes = classes.value["id"].take(scores.argmax(axis=1))
                predicted = pc.if_else(
                    best_scores > previous_scores, best_classes, chunk["predicted"]
                )
                yield (
                    chunk.drop_columns(["predicted", "likelihood"])
                    .append_column("predicted", predicted)
                    .append_column(
                        "likelihood", pa.array(np.maximum(best_scores, previous_scores))
                    )
                )
