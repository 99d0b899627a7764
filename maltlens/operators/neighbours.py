"""Cosine similarity search between the rows of two matrices, without materializing all pairs.

If the measured size of the candidates is small enough, they are broadcast to the query tasks.
Otherwise, both sides are partitioned into large blocks that are scored pairwise. Both strategies
return the same rows. With hundreds of dimensions an index cannot prune many candidates, so only
the approximate search uses one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from maltlens.functions.numbers import desc_rounded
from maltlens.functions.vectors import NORM_EPSILON, length
from maltlens.operators.block_pairs import Scorer, score_cross_pairs, score_self_pairs
from maltlens.operators.blocks import to_single_batch
from maltlens.operators.cell_index import CellIndex
from maltlens.operators.joins import join_dimension
from maltlens.operators.matrix import Matrix
from maltlens.operators.ranking import top_k
from maltlens.operators.scoring import best_for_sums, best_matches, matches_above
from maltlens.operators.sizing import map_small_batches, target_parallelism
from maltlens.sources.scratch import materialize

_RECALL_SAMPLE_SIZE = 512
# Per-candidate overhead for its id and offsets.
_ROW_BYTES = 64
# Size of an id stored in both of a query's lists (`parts` and `barred`).
_LINK_BYTES = 16


@dataclass(frozen=True)
class SearchLimits:
    """Memory and disk limits for a search. They affect the execution plan, never the result.

    Attributes:
        broadcast_bytes: maximum size of the candidates broadcast to every task's memory.
        block_bytes: approximate maximum block size; a task keeps two on its executor's disk.
        group_rows: approximate maximum rows per group within a cell in an approximate search.
        block_rows: approximate maximum rows per block; a task holds their ids and top matches.
    """

    broadcast_bytes: int = 32 << 20
    block_bytes: int = 2 << 30
    group_rows: int = 8_192
    block_rows: int = 1 << 19


DEFAULT_LIMITS = SearchLimits()


class _MatrixSize(NamedTuple):
    rows: int
    bytes: int

    def blocks(self, limits: SearchLimits) -> int:
        """Return the minimum number of blocks needed to stay within the row and byte limits."""
        return math.ceil(
            max(1, self.rows / limits.block_rows, self.bytes / limits.block_bytes)
        )


def knn_join(
    queries: Matrix,
    candidates: Matrix,
    k: int,
    excluded_pairs: DataFrame | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each query's `k` most similar candidates as `id`, `rank`, `neighbour_id` and `cosine`.

    Ties are broken by the lower id. Zero-norm vectors have cosine 0 with every vector.

    Args:
        candidates: read several times, so they should be materialized.
        excluded_pairs: (query `id`, candidate `neighbour_id`) pairs that must not be returned.
    """
    scorer = partial(best_matches, width=candidates.width, k=k)
    schema = _match_schema(queries, candidates)
    size = _measure_size(candidates)
    if size.bytes <= limits.broadcast_bytes:
        queries_df = _repartition_queries(queries)
        if excluded_pairs is not None:
            exclusions_df = excluded_pairs.groupBy("id").agg(
                collect_set("neighbour_id").alias("barred")
            )
            queries_df = queries_df.join(exclusions_df, "id", "left")
        return _score_against_all(queries_df, candidates, scorer, schema)

    grid = _choose_block_grid(queries.rows, _measure_size(queries), size, limits)
    return _top_k_matches(
        score_cross_pairs(
            queries.rows, candidates.rows, grid, scorer, schema, excluded_pairs
        ),
        k,
    )


def knn_join_on_sums(
    links: DataFrame,
    vectors: Matrix,
    k: int,
    scales: np.ndarray | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run `knn_join` on queries that are sums of materialized dense `vectors`, skipping zero sums.

    A list of ids is far smaller than a vector, so when the vectors fit in one block, the sums are
    computed by the tasks that score them and are neither materialized nor shuffled.

    Args:
        links: materialized, distinct (query `id`, `neighbour_id`) pairs that must not be
            returned; `is_part` indicates whether that vector is included in the query's sum.
        scales: positive per-column factors applied to both sides before computing the cosine.
    """
    size = _measure_size(vectors)
    width = vectors.width

    def apply_scales(matrix: Matrix) -> Matrix:
        return matrix if scales is None else matrix.scale_columns(scales)

    if size.blocks(limits) > 1:
        return knn_join(
            apply_scales(_sum_linked_vectors(links, vectors)),
            apply_scales(vectors),
            k,
            links,
            limits,
        )

    id_lists_df = links.groupBy("id").agg(
        collect_list(when(col("is_part"), col("neighbour_id"))).alias("parts"),
        collect_list("neighbour_id").alias("barred"),
    )
    queries = Matrix(id_lists_df.filter(F.size("parts") > 0), width)
    scorer = partial(
        best_for_sums, scales=np.ones(width) if scales is None else scales, k=k
    )
    schema = _match_schema(queries, vectors)
    if size.bytes <= limits.broadcast_bytes:
        return _score_against_all(
            _repartition_queries(queries), apply_scales(vectors), scorer, schema
        )
    grid = (
        _choose_query_block_count(
            links, _MatrixSize(0, _LINK_BYTES * links.count()), 1, limits
        ),
        1,
    )
    return score_cross_pairs(
        queries.rows, apply_scales(vectors).rows, grid, scorer, schema
    )


def knn_self_join(
    vectors: Matrix, k: int, limits: SearchLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Run `knn_join` of a materialized matrix against itself.

    Self-matches are excluded by id, so rows with duplicate vectors still match each other.
    """
    scorer = partial(best_matches, width=vectors.width, k=k)
    schema = _match_schema(vectors, vectors)
    size = _measure_size(vectors)
    queries = _exclude_self_matches(vectors)
    if size.bytes <= limits.broadcast_bytes:
        return _score_against_all(
            _repartition_queries(queries), vectors, scorer, schema
        )
    return _top_k_matches(
        score_self_pairs(
            queries.rows, _choose_block_count(vectors, size, limits), scorer, schema
        ),
        k,
    )


def approximate_knn_self_join(
    vectors: Matrix, k: int, recall: float, limits: SearchLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Approximate `knn_self_join` by probing only each row's closest cells. Cosines are exact.

    The number of probes needed depends on the data, so it is calibrated: a sample of rows is
    searched exhaustively, and enough cells are probed to reach the target `recall` on that sample.
    """
    scorer = partial(best_matches, width=vectors.width, k=k)
    schema = _match_schema(vectors, vectors)
    size = _measure_size(vectors)
    if size.rows == 0:
        return knn_self_join(vectors, k)
    candidates = _drop_excess_duplicates(vectors, k + 1)
    index = CellIndex.build(candidates, math.isqrt(size.rows), limits.group_rows)
    queries_df = _exclude_self_matches(vectors).rows

    def search(df: DataFrame, probes: int) -> DataFrame:
        routed_df = index.route_to_closest(df, probes, k + 1)
        grid = _choose_block_grid(
            routed_df, _measure_size(Matrix(routed_df, vectors.width)), size, limits
        )
        return _top_k_matches(index.visit(routed_df, grid, scorer, schema), k)

    sample_ids_df = (
        queries_df.select("id").orderBy(F.hash("id")).limit(_RECALL_SAMPLE_SIZE)
    )
    sample_df = queries_df.join(broadcast(sample_ids_df), "id")
    exact_matches_df = search(sample_df, probes=len(index.centres))
    return search(
        queries_df, index.probes_for_recall(sample_df, exact_matches_df, recall)
    )


def find_pairs_above_threshold(
    vectors: Matrix, threshold: float, limits: SearchLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the pairs with `cosine` at or above `threshold`, each with `id` < `neighbour_id`."""
    scorer = partial(matches_above, width=vectors.width, threshold=threshold)
    schema = StructType(
        [f for f in _match_schema(vectors, vectors) if f.name != "rank"]
    )
    size = _measure_size(vectors)
    if size.bytes <= limits.broadcast_bytes:
        return _score_against_all(
            _repartition_queries(vectors), vectors, scorer, schema
        )
    return score_self_pairs(
        vectors.rows, _choose_block_count(vectors, size, limits), scorer, schema
    )


def _measure_size(matrix: Matrix) -> _MatrixSize:
    """Return the row count and estimated in-memory size in bytes."""
    vector_bytes = 12 * F.size("indices") if matrix.is_sparse else lit(8 * matrix.width)
    total_bytes = zeroifnull(F.sum(vector_bytes + _ROW_BYTES))
    return _MatrixSize(*matrix.rows.agg(count("*"), total_bytes).first())


def _choose_block_count(
    vectors: Matrix, size: _MatrixSize, limits: SearchLimits
) -> int:
    """Return the smallest block count within the limits whose block pairs occupy every core."""
    num_cores = vectors.rows.sparkSession.sparkContext.defaultParallelism
    return max(size.blocks(limits), math.isqrt(2 * num_cores))


def _choose_query_block_count(
    df: DataFrame,
    query_size: _MatrixSize,
    num_candidate_blocks: int,
    limits: SearchLimits,
) -> int:
    """Return the smallest query block count that gives full task waves, as tasks take equal time."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    step = num_cores // math.gcd(num_cores, num_candidate_blocks)
    return step * math.ceil(query_size.blocks(limits) / step)


def _choose_block_grid(
    df: DataFrame,
    query_size: _MatrixSize,
    candidate_size: _MatrixSize,
    limits: SearchLimits,
) -> tuple[int, int]:
    """Return the (query, candidate) block counts that occupy every core and minimize data transfer."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    min_blocks = candidate_size.blocks(limits)
    grids = (
        (_choose_query_block_count(df, query_size, n, limits), n)
        for n in range(min_blocks, min_blocks + num_cores)
    )
    return min(
        grids,
        key=lambda grid: grid[0] * candidate_size.bytes + grid[1] * query_size.bytes,
    )


def _sum_linked_vectors(links: DataFrame, vectors: Matrix) -> Matrix:
    """Compute the query sums for `knn_join_on_sums` with a join and materialize them."""
    parts_df = links.filter(col("is_part") & lit(vectors.width > 0))
    joined_df = join_dimension(
        parts_df, vectors.rows.toDF("neighbour_id", "values"), "neighbour_id", "inner"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("values")))).alias(
        "values"
    )
    sums_df = materialize(joined_df.groupBy("id").agg(vector_sum))
    return Matrix(sums_df.filter(length(col("values")) >= NORM_EPSILON), vectors.width)


def _repartition_queries(queries: Matrix) -> DataFrame:
    """Repartition by target parallelism, not data size: scoring costs far more than shuffling."""
    return queries.rows.repartition(target_parallelism(queries.rows.sparkSession), "id")


def _score_against_all(
    queries_df: DataFrame, candidates: Matrix, scorer: Scorer, schema: StructType
) -> DataFrame:
    candidate_batch = to_single_batch(candidates.rows.toArrow().sort_by("id"))
    broadcast_candidates = queries_df.sparkSession.sparkContext.broadcast(
        candidate_batch
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if len(broadcast_candidates.value):
            yield from scorer(batches, broadcast_candidates.value)

    return map_small_batches(queries_df, score_batches, schema)


def _match_schema(queries: Matrix, candidates: Matrix) -> StructType:
    return (
        StructType()
        .add("id", queries.rows.schema["id"].dataType)
        .add("rank", "integer")
        .add("neighbour_id", candidates.rows.schema["id"].dataType)
        .add("cosine", "double")
    )


def _top_k_matches(matches_df: DataFrame, k: int) -> DataFrame:
    return top_k(matches_df, ["id"], [desc_rounded("cosine"), "neighbour_id"], k)


def _exclude_self_matches(vectors: Matrix) -> Matrix:
    return Matrix(vectors.rows.withColumn("barred", array("id")), vectors.width)


def _drop_excess_duplicates(candidates: Matrix, max_copies: int) -> Matrix:
    """Keep only the `max_copies` lowest ids for each distinct vector.

    Identical vectors tie, and ties are broken by the lower id, so the rest can never be returned.
    """
    lowest_ids_df = top_k(
        candidates.rows, candidates.vector_columns, ["id"], max_copies
    ).drop("rank")
    return Matrix(materialize(lowest_ids_df), candidates.width)
