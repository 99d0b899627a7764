"""Non-negative matrix factorization (NMF) of a distributed sparse matrix.

Approximates A as `coefficients @ components.T`. Components combine only additively, so each can be
interpreted as a topic. They are fitted by alternating least squares. Each iteration solves for the
row coefficients within each partition and aggregates the statistics needed to update the
components, whose size depends only on the matrix width and the number of components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from maltlens.operators.blocks import (
    SparseBlock,
    to_dense,
    to_list_array,
    normalize_rows,
)
from maltlens.operators.factorization import Factors, truncated_svd
from maltlens.operators.matrix import Matrix

_NUM_SWEEPS = 20


def fit_components(
    matrix: Matrix, num_rows: int, num_components: int, tolerance: float = 1e-5
) -> np.ndarray:
    """Fit up to `num_components` unit-norm components.

    Returns an array with one column per component and one row per column of `matrix`.

    Args:
        tolerance: Stop once the relative gain in explained sum of squares is at most this value.
    """
    components = _init_anchor_components(
        truncated_svd(matrix, num_rows, num_components, tolerance=1e-3)
    )
    prev_explained = 0.0
    while components.size:
        components, explained = _update_components(matrix, components)
        if explained - prev_explained <= tolerance * explained:
            break
        prev_explained = explained
    return components


def compute_coefficients(matrix: Matrix, components: np.ndarray) -> Matrix:
    """Return the non-negative component coefficients that best reconstruct each row."""
    projections = matrix.times(components)
    gram = components.T @ components

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coefficients = _solve_nonnegative(gram, to_dense(batch, len(gram)))
            yield pa.record_batch(
                {"id": batch["id"], "values": to_list_array(coefficients)}
            )

    return Matrix(
        projections.rows.mapInArrow(solve, projections.rows.schema), len(gram)
    )


def _init_anchor_components(factors: Factors) -> np.ndarray:
    """Initialize components deterministically, one per anchor column (Arora et al. 2013)."""
    residual = factors.right * factors.sigma
    anchors = []
    for _ in range(factors.rank):
        anchors.append(np.linalg.norm(residual, axis=1).round(9).argmax())
        direction = normalize_rows(residual[anchors[-1:]])
        residual = residual - residual @ direction.T @ direction
    components = (factors.right @ np.linalg.pinv(factors.right[anchors])).clip(min=0)
    return normalize_rows(components.T).T


def _update_components(
    matrix: Matrix, components: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return updated components and the sum of squares explained by the input components."""
    components_bc = matrix.rows.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(components)
    )
    (width, num_components), gram = components.shape, components.T @ components

    def add_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        block = SparseBlock.from_batch(batch)
        coefficients = _solve_nonnegative(gram, block.times(components_bc.value))
        total += np.vstack(
            [coefficients.T @ coefficients, block.transposed(width).times(coefficients)]
        ).ravel()

    try:
        sums = matrix.accumulate(
            add_batch, (num_components + width) * num_components
        ).reshape(-1, num_components)
    finally:
        components_bc.destroy()
    explained = 2 * np.sum(components * sums[num_components:]) - np.sum(
        gram * sums[:num_components]
    )
    return (
        normalize_rows(
            _solve_nonnegative(sums[:num_components], sums[num_components:]).T
        ).T,
        explained,
    )


def _solve_nonnegative(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent.

    For each row `t` of `targets`, find the `x >= 0` that minimizes `x @ gram @ x.T - 2 * t @ x.T`.
    """
    solution = np.zeros_like(targets)
    for _ in range(_NUM_SWEEPS):
        for coord in np.flatnonzero(gram.diagonal()):
            step = (targets[:, coord] - solution @ gram[coord]) / gram[coord, coord]
            solution[:, coord] = np.maximum(solution[:, coord] + step, 0)
    return solution
