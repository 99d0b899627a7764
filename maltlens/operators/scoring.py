"""Per-task scoring for cosine similarity search: score queries against a tile of candidates.

Both inputs are streamed in batches and may be in any order; only the ids of the full tile are kept
in memory. Scores are computed one chunk at a time, and the task emits only the selected matches.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from maltlens.functions.numbers import RANKING_PRECISION
from maltlens.functions.vectors import NORM_EPSILON
from maltlens.operators.blocks import (
    InvertedIndex,
    RecordBatches,
    SparseBlock,
    iter_dense_chunks,
    iter_small_batches,
    iter_sparse_chunks,
    to_dense,
    to_list_array,
    normalize_rows,
)

# Sentinel lower than any valid cosine similarity.
_NO_SCORE = -2.0
_TILE_CHUNK_ROWS = 512

# (ascending query row indices, consecutive candidate row indices, cosine similarity matrix)
_Chunk = tuple[np.ndarray, np.ndarray, np.ndarray]


def best_matches(
    queries: RecordBatches,
    tile: RecordBatches,
    width: int,
    k: int,
    both_ways: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` candidates per query, ranked by rounded cosine with ties broken by id.

    Args:
        queries: may include `barred`, a list of ids to exclude, and `cells`, which restricts the
            search to candidates whose `cell` is in that list.
        tile: the candidates, scanned once per query batch.
        both_ways: also yield the top queries per candidate, which requires reading `queries` twice.
    """
    tile_index = _IdIndex(tile)
    if both_ways:
        query_index = _IdIndex(queries)
        reverse_top_k = _TopKAccumulator(len(tile_index.ids), k)
    for start, batch in _iter_batches_with_offsets(queries):
        exclusions = _MembershipIndex(batch, "barred", tile_index.ids)
        forward_top_k = _TopKAccumulator(len(batch), k)
        for rows, columns, scores in _cosines(batch, tile, width):
            excluded_rows, excluded_cols = exclusions.between(columns[0], len(columns))
            in_chunk = np.isin(excluded_rows, rows)
            scores[
                np.searchsorted(rows, excluded_rows[in_chunk]), excluded_cols[in_chunk]
            ] = _NO_SCORE
            forward_top_k.offer(rows, tile_index.places[columns], scores)
            if both_ways:
                reverse_top_k.offer(columns, query_index.places[start + rows], scores.T)
        yield forward_top_k.matches(batch["id"], tile_index.in_order)
    if both_ways:
        yield from iter_small_batches(
            reverse_top_k.matches(tile_index.ids, query_index.in_order)
        )


def best_for_sums(
    queries: RecordBatches, tile: RecordBatches, scales: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Run `best_matches` on the sum of the candidate vectors listed in each query's `parts`.

    Args:
        scales: the scale factors applied to the tile's columns. A sum whose unscaled norm is near
            zero gets no matches.
    """
    width, ids = len(scales), _IdIndex(tile).ids

    def add_sum_vectors(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = _MembershipIndex(batch, "parts", ids)
        sums = np.zeros((len(batch), width))
        for start, candidates in _iter_batches_with_offsets(tile):
            rows, columns = parts.between(start, len(candidates))
            query_rows, lengths = np.unique(rows, return_counts=True)
            indicator_matrix = SparseBlock(
                lengths, columns[np.argsort(rows)], np.ones(len(rows))
            )
            sums[query_rows] += indicator_matrix.times(to_dense(candidates, width))
        is_nonzero = np.linalg.norm(sums / scales, axis=1) >= NORM_EPSILON
        return batch.append_column("values", to_list_array(sums)).filter(is_nonzero)

    return best_matches(
        map(add_sum_vectors, iter_small_batches(queries, 8 * width)), tile, width, k
    )


def matches_above(
    queries: RecordBatches,
    tile: RecordBatches,
    width: int,
    threshold: float,
    both_ways: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield pairs with a cosine of at least `threshold` where the query has the lower id.

    Args:
        both_ways: also yield pairs where the candidate has the lower id, with the ids swapped.
    """
    tile_index = _IdIndex(tile)
    for batch in iter_small_batches(queries):
        for rows, columns, scores in _cosines(batch, tile, width):
            hits = np.nonzero(scores >= threshold)
            ids = batch["id"].take(rows[hits[0]]), tile_index.ids.take(columns[hits[1]])
            for left_ids, right_ids in (ids, ids[::-1]) if both_ways else (ids,):
                pairs = {
                    "id": left_ids,
                    "neighbour_id": right_ids,
                    "cosine": scores[hits],
                }
                yield pa.record_batch(pairs).filter(pc.less(left_ids, right_ids))


def _iter_batches_with_offsets(
    batches: RecordBatches,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(row offset, batch)` for each small batch of the input."""
    start = 0
    for batch in iter_small_batches(batches):
        yield start, batch
        start += len(batch)


def _cosines(
    queries: pa.RecordBatch, tile: RecordBatches, width: int
) -> Iterator[_Chunk]:
    """Yield the cosine similarity matrix in chunks, without densifying sparse rows."""

    def with_indices(row_start: int, col_start: int, scores: np.ndarray) -> _Chunk:
        return (
            row_start + np.arange(len(scores)),
            col_start + np.arange(scores.shape[1]),
            scores,
        )

    if "cells" in queries.schema.names:
        yield from _cosines_by_cell(queries, tile, width)
    elif "indices" in queries.schema.names:
        query_chunks = [
            (i, rows.to_unit_length()) for i, rows in iter_sparse_chunks(queries, 256)
        ]
        for start, batch in _iter_batches_with_offsets(tile):
            for offset, rows in iter_sparse_chunks(batch, 4 * _TILE_CHUNK_ROWS):
                postings = InvertedIndex(rows.to_unit_length(), width)
                for query_start, chunk in query_chunks:
                    yield with_indices(query_start, start + offset, postings.dot(chunk))
    else:
        query_chunks = [
            (i, normalize_rows(vectors))
            for i, vectors in iter_dense_chunks(queries, width)
        ]
        for start, batch in _iter_batches_with_offsets(tile):
            for offset, vectors in iter_dense_chunks(batch, width, _TILE_CHUNK_ROWS):
                candidates = normalize_rows(vectors).T
                for query_start, chunk in query_chunks:
                    yield with_indices(query_start, start + offset, chunk @ candidates)


def _cosines_by_cell(
    queries: pa.RecordBatch, tile: RecordBatches, width: int
) -> Iterator[_Chunk]:
    """Score each contiguous run of candidates in one cell against the queries probing that cell."""
    for query_start, vectors in iter_dense_chunks(queries, width, len(queries)):
        normalized = normalize_rows(vectors)
        query_slice = queries.slice(query_start, len(vectors))
        cells = query_slice["cells"].flatten().unique()
        cell_index = _MembershipIndex(query_slice, "cells", cells)
        rows_by_cell = {
            cell: cell_index.between(i, 1)[0]
            for i, cell in enumerate(cells.to_pylist())
        }
        for start, batch in _iter_batches_with_offsets(tile):
            tile_cells = batch["cell"].to_numpy()
            for begin, end in pairwise(
                [0, *np.flatnonzero(np.diff(tile_cells)) + 1, len(tile_cells)]
            ):
                if (rows := rows_by_cell.get(tile_cells[begin])) is not None:
                    for offset, chunk in iter_dense_chunks(
                        batch[begin:end], width, _TILE_CHUNK_ROWS
                    ):
                        columns = start + begin + offset + np.arange(len(chunk))
                        yield query_start + rows, columns, normalized[
                            rows
                        ] @ normalize_rows(chunk).T


class _IdIndex:
    """Row ids in input order (`ids`) and sorted (`in_order`), plus each row's id rank (`places`)."""

    def __init__(self, batches: RecordBatches):
        # Copy the ids, since a column reference keeps its whole batch in memory.
        copies = [
            pa.concat_arrays([batch["id"]]) for batch in iter_small_batches(batches)
        ]
        self.ids = pa.concat_arrays(copies)
        order = pc.sort_indices(self.ids).to_numpy()
        self.in_order = self.ids.take(order)
        self.places = np.argsort(order)


class _MembershipIndex:
    """Maps each of `value_set` to the query rows whose optional list column `name` contains it."""

    def __init__(self, queries: pa.RecordBatch, name: str, value_set: pa.Array):
        self._rows = self._positions = np.zeros(0, int)
        if name in queries.schema.names:
            lists = queries[name]
            rows = np.arange(len(lists)).repeat(
                lists.value_lengths().fill_null(0).to_numpy()
            )
            positions = (
                pc.index_in(lists.flatten(), value_set=value_set)
                .fill_null(-1)
                .to_numpy()
            )
            order = np.argsort(positions, kind="stable")
            self._rows = rows[order]
            self._positions = positions[order].astype(int)

    def between(self, start: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Look up `count` values from `start`; return query rows and positions relative to `start`."""
        span = slice(*np.searchsorted(self._positions, [start, start + count]))
        return self._rows[span], self._positions[span] - start


class _TopKAccumulator:
    """Tracks the running top `k` cosines per row and the id ranks of the matching candidates."""

    def __init__(self, count: int, k: int):
        self._k = k
        self._cosines = np.full((count, k), _NO_SCORE)
        self._places = np.zeros((count, k), int)

    def offer(self, rows: np.ndarray, id_ranks: np.ndarray, scores: np.ndarray) -> None:
        """Merge a chunk of new candidates, re-ranking only the rows it can improve."""
        cutoff = _ranking_key(self._cosines[rows, -1], self._places[rows, -1])
        can_improve = _ranking_key(scores.max(axis=1), id_ranks.min()) > cutoff
        rows = rows[can_improve]
        scores = scores[can_improve]
        k = self._k
        cosines = self._cosines[rows]
        old_ranks = self._places[rows]
        top = _top_k_columns(
            np.hstack(
                [_ranking_key(cosines, old_ranks), _ranking_key(scores, id_ranks)]
            ),
            k,
        )
        row_idx = np.arange(len(rows))[:, None]
        is_new = top >= k
        old_cols = top.clip(max=k - 1)
        new_cols = (top - k).clip(min=0)
        self._places[rows] = np.where(
            is_new, id_ranks[new_cols], old_ranks[row_idx, old_cols]
        )
        self._cosines[rows] = np.where(
            is_new, scores[row_idx, new_cols], cosines[row_idx, old_cols]
        )

    def matches(
        self, row_ids: pa.Array, sorted_candidate_ids: pa.Array
    ) -> pa.RecordBatch:
        rows, ranks = np.nonzero(self._cosines > _NO_SCORE)
        return pa.record_batch(
            {
                "id": row_ids.take(rows),
                "rank": pa.array(ranks + 1, pa.int32()),
                "neighbour_id": sorted_candidate_ids.take(self._places[rows, ranks]),
                "cosine": self._cosines[rows, ranks],
            }
        )


def _ranking_key(cosines: np.ndarray, id_ranks: np.ndarray) -> np.ndarray:
    """Pack rounded cosines and id ranks into int64 keys: higher cosine wins, then lower id rank."""
    keys = np.rint(cosines * 10.0**RANKING_PRECISION).astype(np.int64)
    keys <<= 32
    keys -= id_ranks
    return keys


def _top_k_columns(keys: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the `k` largest keys per row, overwriting those keys in place."""
    top_columns = np.empty((len(keys), k), int)
    for rank in range(k):
        top_columns[:, rank] = keys.argmax(axis=1)
        keys[np.arange(len(keys)), top_columns[:, rank]] = np.iinfo(np.int64).min
    return top_columns
