"""Tests for broadcast and blocked cosine similarity search against a brute-force reference."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col
from pyspark.sql.types import StructType

from maltlens.operators.block_pairs import score_cross_pairs
from maltlens.operators.blocks import InvertedIndex, SparseBlock, to_list_array
from maltlens.operators.matrix import Matrix
from maltlens.operators.neighbours import (
    SearchLimits,
    knn_join,
    knn_self_join,
    knn_join_on_sums,
    find_pairs_above_threshold,
)
from maltlens.operators.scoring import best_matches
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.plain_model import l2_normalize
from tests.support.tables import dense_matrix, create_dataframe, records, sparse_matrix

BLOCKED_SEARCH_LIMITS = SearchLimits(broadcast_bytes=0, block_bytes=3000)
parametrize_search_limits = pytest.mark.parametrize(
    "limits", [SearchLimits(), BLOCKED_SEARCH_LIMITS], ids=["sent", "blocks"]
)


def generate_clustered_vectors(count):
    """Generate vectors around eight centroids; a third are identical and three are zero."""
    rng = np.random.default_rng(count)
    centroids = np.random.default_rng(0).standard_normal((8, 6))
    vectors = centroids[rng.integers(8, size=count)] + 0.1 * rng.standard_normal(
        (count, 6)
    )
    vectors[::3] = vectors[0]
    vectors[[1, 10, 20]] = 0
    return vectors


def brute_force_neighbours(queries, candidates, excluded_pairs):
    for query_id, cosines in enumerate(
        l2_normalize(queries) @ l2_normalize(candidates).T
    ):
        ranked_ids = np.argsort(-cosines.round(9), kind="stable").tolist()
        allowed_ids = (
            neighbour
            for neighbour in ranked_ids
            if (query_id, neighbour) not in excluded_pairs
        )
        yield from (
            (query_id, rank, neighbour, cosines[neighbour])
            for rank, neighbour in zip((1, 2, 3), allowed_ids)
        )


@parametrize_search_limits
@pytest.mark.parametrize("as_matrix", [dense_matrix, sparse_matrix])
def test_knn_self_join_matches_brute_force(spark, limits, as_matrix):
    vectors = generate_clustered_vectors(150)
    expected = brute_force_neighbours(vectors, vectors, {(n, n) for n in range(150)})
    assert_rows_equal(
        records(knn_self_join(as_matrix(spark, vectors), 3, limits)), expected
    )


def test_tie_breaking_and_exclusions_apply_across_chunks_within_task():
    vectors = generate_clustered_vectors(2500)
    ids = np.arange(2500)
    candidates = pa.record_batch({"id": ids, "values": to_list_array(vectors)})
    queries = candidates.append_column("barred", to_list_array(ids[:, None]))
    actual = pa.Table.from_batches(
        best_matches(queries, candidates, width=6, k=3)
    ).to_pylist()
    assert_rows_equal(
        actual, brute_force_neighbours(vectors, vectors, {(n, n) for n in range(2500)})
    )


@parametrize_search_limits
def test_knn_join_skips_any_number_of_excluded_pairs(spark, limits):
    queries = generate_clustered_vectors(30)
    candidates = generate_clustered_vectors(90)
    excluded = [
        (query_id, neighbour)
        for query_id in range(25)
        for neighbour in range(4 * query_id + 1)
        if neighbour < 90
    ]
    excluded_df = create_dataframe(spark, "id bigint, neighbour_id bigint", excluded)
    actual = knn_join(
        dense_matrix(spark, queries),
        dense_matrix(spark, candidates),
        3,
        excluded_df,
        limits,
    )
    assert_rows_equal(
        records(actual), brute_force_neighbours(queries, candidates, set(excluded))
    )


@parametrize_search_limits
def test_finds_pairs_above_threshold(spark, limits):
    vectors = generate_clustered_vectors(90)
    cosines = np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T, 1)
    expected = [(a, b, cosines[a, b]) for a, b in np.argwhere(cosines >= 0.5).tolist()]
    assert_rows_equal(
        records(find_pairs_above_threshold(dense_matrix(spark, vectors), 0.5, limits)),
        expected,
    )


@pytest.mark.parametrize("as_matrix", [dense_matrix, sparse_matrix])
def test_blocked_search_is_exact_with_500_components(spark, as_matrix):
    rng = np.random.default_rng(1)
    nonzero_mask = rng.random((700, 500)) < 8 / np.arange(1, 501)
    vectors = rng.standard_normal((700, 500)) * (
        nonzero_mask | (as_matrix is dense_matrix)
    )
    actual = knn_self_join(
        as_matrix(spark, vectors), 3, SearchLimits(0, block_bytes=500_000)
    )
    expected = brute_force_neighbours(vectors, vectors, {(n, n) for n in range(700)})
    assert_rows_equal(records(actual), expected)


def test_blocked_join_supports_same_dataframe_on_both_sides(spark):
    vectors = generate_clustered_vectors(60)
    candidates = dense_matrix(spark, vectors)
    actual = knn_join(
        Matrix(candidates.rows.filter("id < 9"), 6),
        candidates,
        3,
        limits=BLOCKED_SEARCH_LIMITS,
    )
    assert "hashpartitioning(task" not in get_query_plan(actual)
    assert_rows_equal(
        records(actual), brute_force_neighbours(vectors[:9], vectors, set())
    )


def test_ties_are_broken_by_lowest_id_regardless_of_batch_order():
    vectors = generate_clustered_vectors(1500)
    ids = np.random.default_rng(2).permutation(1500)
    table = pa.table(
        {
            "id": ids,
            "values": to_list_array(vectors[ids]),
            "barred": to_list_array(ids[:, None]),
        }
    )
    actual = best_matches(table.to_batches(700), table.to_batches(200), width=6, k=3)
    expected = brute_force_neighbours(vectors, vectors, {(n, n) for n in range(1500)})
    assert_rows_equal(pa.Table.from_batches(actual).to_pylist(), expected)


def test_task_peak_memory_is_below_half_the_block_size(spark):
    def create_vectors(count):
        values = array_repeat(col("id") + 1.0, 500)
        return spark.range(count).select("id", values.alias("values"))

    def measure_peak_memory(queries, candidates):
        tracemalloc.start()
        peak_bytes = max(
            pa.total_allocated_bytes()
            for _ in best_matches(queries, candidates, 500, 3)
        )
        peak_bytes += tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        yield pa.record_batch({"held": [peak_bytes]})

    schema = StructType().add("held", "long")
    (task_metrics,) = score_cross_pairs(
        create_vectors(10), create_vectors(30_000), (1, 1), measure_peak_memory, schema
    ).collect()
    assert task_metrics.held < 30_000 * 500 * 8 / 2


def test_sparse_dot_product_uses_bounded_memory_for_long_rows():
    rng = np.random.default_rng(5)

    def generate_vectors(count, density):
        dense = rng.random((count, 3000)) * (rng.random((count, 3000)) < density)
        lengths = np.count_nonzero(dense, axis=1)
        columns = dense.nonzero()[1]
        return dense, SparseBlock(lengths, columns, dense[dense != 0])

    (dense_queries, queries), (dense_candidates, candidates) = generate_vectors(
        256, 0.4
    ), generate_vectors(2048, 0.035)
    inverted_index = InvertedIndex(candidates, 3000)
    tracemalloc.start()
    products = inverted_index.dot(queries)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    np.testing.assert_allclose(products, dense_queries @ dense_candidates.T, rtol=1e-12)
    assert peak_bytes < 32 << 20


def test_cell_filter_applies_across_chunks_of_wide_sparse_rows():
    ids = np.arange(90)
    singleton_ids = to_list_array(ids[:, None].astype(np.int32))
    vectors = {"indices": singleton_ids, "values": to_list_array(np.ones((90, 1)))}
    batch = pa.record_batch(
        {"id": ids, "cells": singleton_ids, "cell": singleton_ids.flatten(), **vectors}
    )
    actual = pa.Table.from_batches(
        best_matches(batch, batch, width=100_000, k=3)
    ).to_pylist()
    assert_rows_equal(actual, [(n, 1, n, 1.0) for n in range(90)])


@pytest.mark.parametrize("scales", [None, np.arange(1.0, 7)], ids=["plain", "scaled"])
@pytest.mark.parametrize(
    "limits",
    [SearchLimits(), SearchLimits(0), BLOCKED_SEARCH_LIMITS],
    ids=["sent", "one_block", "blocks"],
)
def test_vector_sums_are_materialized_only_for_multiple_blocks(spark, limits, scales):
    vectors = generate_clustered_vectors(60)
    rng = np.random.default_rng(4)
    link_mask = rng.random((20, 60)) < 0.1
    sum_mask = link_mask & (rng.random((20, 60)) < 0.5)
    sum_mask[:2], link_mask[1, 10], sum_mask[1, 10] = False, True, True
    pairs = [
        (query_id, neighbour) for query_id, neighbour in np.argwhere(link_mask).tolist()
    ]
    rows = [
        (f"q{query_id}", neighbour, bool(sum_mask[query_id, neighbour]))
        for query_id, neighbour in pairs
    ]
    links = create_dataframe(
        spark, "id string, neighbour_id bigint, is_part boolean", rows
    )
    actual = knn_join_on_sums(links, dense_matrix(spark, vectors), 3, scales, limits)
    assert bool(actual.inputFiles()) == (limits is BLOCKED_SEARCH_LIMITS)

    scaled_vectors = vectors if scales is None else vectors * scales
    matches = brute_force_neighbours(
        sum_mask @ scaled_vectors, scaled_vectors, set(pairs)
    )
    expected = [
        (f"q{query_id}", *rest)
        for query_id, *rest in matches
        if (sum_mask[query_id] @ vectors).any()
    ]
    assert_rows_equal(records(actual), expected)
