"""Truncated singular value decomposition of a distributed sparse matrix.

The rows stay on the executors. Only matrices bounded by the width and the rank are collected or
broadcast, so the cost on the driver doesn't grow with the number of rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from maltlens.operators.blocks import SparseBlock, iter_dense_chunks
from maltlens.operators.lanczos import leading_eigenpairs
from maltlens.operators.matrix import Matrix
from maltlens.sources.scratch import materialize

# Singular values are computed from their squares, the Gram matrix's eigenvalues. Eigenvalues below
# this fraction of the largest lose too much precision, so they are recomputed after deflation.
_RELIABLE_EIGENVALUE_RATIO = 1e-6

_MIN_BLOCK_SIZE = 8
_MAX_GRAM_WIDTH = 8_192
_GRAM_PANEL_ROWS = 16
# Approximate maximum number of Gram matrix entries that a task accumulates at once (32 MB).
_GRAM_STRIPE_CELLS = 1 << 22


@dataclass(frozen=True)
class Factors:
    """Singular values `sigma` (descending) and vectors `right` of A = left * diag(sigma) * right'."""

    sigma: np.ndarray
    right: np.ndarray

    @property
    def rank(self) -> int:
        """The number of components."""
        return len(self.sigma)

    def leading(self, rank: int) -> "Factors":
        """Return the first `rank` components, or all of them if there are fewer."""
        return Factors(self.sigma[:rank], self.right[:, :rank])

    def project(self, matrix: Matrix, scaled: bool = False) -> Matrix:
        """Project rows with the same columns as the factored matrix into the latent space.

        For the factored matrix this gives the rows of `left`, times `sigma` if `scaled`. For other
        rows it is the fold-in of Deerwester et al. (1990).
        """
        return matrix.times(self.right if scaled else self.right / self.sigma)


def truncated_svd(
    matrix: Matrix,
    num_rows: int,
    rank: int,
    *,
    centred: bool = False,
    cutoff: float = 1e-9,
    tolerance: float = 1e-10,
    widest_gram: int | None = None,
    start: np.ndarray | None = None,
) -> Factors:
    """Compute the top `rank` components, each signed so that its largest loading is positive.

    The eigenproblem is solved on the smaller dimension. Up to `widest_gram`, the Gram matrix is
    computed explicitly in a few passes; above it, the solver uses repeated distributed products.

    Args:
        matrix: materialized sparse rows with ids from 0 to `num_rows`, exclusive.
        centred: subtract the column means, which gives principal components. Rows stay sparse.
        cutoff: drop components whose singular value is at most this fraction of the largest.
        tolerance: maximum relative residual of a component.
        widest_gram: maximum width of an explicit Gram matrix. Defaults to the width up to which
            computing it is the cheaper option for this rank.
        start: `right` of a similar matrix, used as a warm start to converge in far fewer products.
    """
    rank = min(rank, num_rows, matrix.width)
    if rank == 0:
        return Factors(np.zeros(0), np.zeros((matrix.width, 0)))
    if widest_gram is None:
        widest_gram = min(_MAX_GRAM_WIDTH, max(_MAX_GRAM_WIDTH // 2, 64 * rank))

    is_wide = num_rows < matrix.width
    tall = (
        Matrix(materialize(matrix.transposed(num_rows).rows), num_rows)
        if is_wide
        else matrix
    )
    gram = _compute_gram_matrix(tall) if tall.width <= widest_gram else None
    column_sums = _column_sums(tall) if centred and not is_wide else None

    def matmul(block: np.ndarray, gram: np.ndarray | None) -> np.ndarray:
        if centred and is_wide:
            block = block - block.mean(axis=0)
        product = _gram_times(tall, block) if gram is None else gram @ block
        if not centred:
            return product
        if is_wide:
            return product - product.mean(axis=0)
        return product - np.outer(column_sums, column_sums @ block) / num_rows

    if start is not None and is_wide:
        start = matrix.times(start).to_local(num_rows)
    # Local products are cheap, and narrow blocks converge within a smaller basis.
    block_size = 24 + (rank if start is not None else rank // 2 if gram is None else 0)
    if start is None and tall.width > _MAX_GRAM_WIDTH:
        # Every product column is collected to the driver, and narrow blocks need far fewer in total.
        block_size = max(_MIN_BLOCK_SIZE, rank // 10)
    eigenvalues, eigenvectors = leading_eigenpairs(
        partial(matmul, gram=gram), tall.width, rank, block_size, tolerance, start=start
    )
    is_ill_conditioned = eigenvalues[-1] <= _RELIABLE_EIGENVALUE_RATIO * eigenvalues[0]
    if is_ill_conditioned:
        distributed_matmul = partial(matmul, gram=None)
        eigenvalues, eigenvectors = _refine_small_eigenpairs(
            distributed_matmul, eigenvalues, eigenvectors, cutoff, tolerance
        )
    above_cutoff = eigenvalues > eigenvalues.max(initial=0.0) * cutoff**2
    sigma = np.sqrt(eigenvalues[above_cutoff])
    eigenvectors = eigenvectors[:, above_cutoff]
    right = (
        tall.times(eigenvectors / sigma).to_local(matrix.width)
        if is_wide
        else eigenvectors
    )
    return Factors(
        sigma, _normalize_signs(np.linalg.qr(right).Q if is_ill_conditioned else right)
    )


def _refine_small_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    eigenvalues: np.ndarray,
    eigenvectors: np.ndarray,
    cutoff: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Repeatedly deflate the reliable eigenpairs and solve for the rest, until only noise remains."""
    (dim, rank), max_eigenvalue = eigenvectors.shape, max(eigenvalues[0], 0.0)
    accepted_eigenvalues, basis = np.zeros(0), np.zeros((dim, 0))

    def deflate(block: np.ndarray) -> np.ndarray:
        return block - basis @ (basis.T @ block)

    def deflated_matmul(block: np.ndarray) -> np.ndarray:
        return deflate(matmul(deflate(block)))

    while eigenvalues[0] > max_eigenvalue * cutoff**2:
        is_reliable = eigenvalues > _RELIABLE_EIGENVALUE_RATIO * eigenvalues[0]
        accepted_eigenvalues = np.append(accepted_eigenvalues, eigenvalues[is_reliable])
        basis = np.hstack([basis, deflate(eigenvectors[:, is_reliable])])
        # Estimate the trace of the deflated matrix with a single product (Hutchinson 1989).
        probes = np.random.default_rng(0).standard_normal((dim, 16))
        remaining_trace = np.mean(np.sum(probes * deflated_matmul(probes), axis=0))
        if (
            len(accepted_eigenvalues) == rank
            or remaining_trace < 0.1 * max_eigenvalue * cutoff**2
        ):
            break
        num_remaining = rank - len(accepted_eigenvalues)
        eigenvalues, eigenvectors = leading_eigenpairs(
            deflated_matmul,
            dim,
            num_remaining,
            24 + num_remaining // 2,
            tolerance,
            projected_out=max_eigenvalue,
        )
    return accepted_eigenvalues, basis


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry (the first, on ties) is positive."""
    magnitudes = np.abs(vectors)
    max_indices = np.argmax(magnitudes >= magnitudes.max(axis=0) * (1 - 1e-9), axis=0)
    return vectors * np.sign(vectors[max_indices, np.arange(vectors.shape[1])])


def _column_sums(matrix: Matrix) -> np.ndarray:
    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        block = SparseBlock.from_batch(batch)
        acc += np.bincount(block.indices, block.values, len(acc))

    return matrix.accumulate(add_batch, matrix.width)


def _compute_gram_matrix(matrix: Matrix) -> np.ndarray:
    """Compute A'A. It is symmetric, so tasks only sum and return row panels up to the diagonal.

    Each pass computes one stripe of panels, so task memory doesn't grow with the width.
    """
    width = matrix.width
    spans = pairwise([*range(0, width, _GRAM_PANEL_ROWS), width])
    gram = np.empty((width, width))
    for _, stripe in groupby(
        spans, lambda span: span[0] ** 2 // (2 * _GRAM_STRIPE_CELLS)
    ):
        for start, end, panel in _iter_gram_panels(matrix, list(stripe)):
            gram[start:end, :end] = panel
            gram[:end, start:end] = panel.T
    return gram


def _iter_gram_panels(
    matrix: Matrix, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (start, end, panel) per span, where the panel is those rows of A'A up to the diagonal.

    Panels are narrow, so most sparse rows have no entries in a given panel and can be skipped.
    """
    width = matrix.width
    end_offsets = np.cumsum([(end - start) * end for start, end in spans])

    def unpack_panels(packed: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        for (start, end), flat_panel in zip(spans, np.split(packed, end_offsets[:-1])):
            yield start, end, flat_panel.reshape(end - start, end)

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, chunk in iter_dense_chunks(batch, width, most_rows=256):
            for start, end, panel in unpack_panels(acc):
                nonzero_rows = chunk[chunk[:, start:end].any(axis=1), :end]
                panel += nonzero_rows[:, start:].T @ nonzero_rows

    return unpack_panels(matrix.accumulate(add_batch, int(end_offsets[-1])))


def _gram_times(matrix: Matrix, block: np.ndarray) -> np.ndarray:
    """Compute A'(A block) in a single pass over the sparse rows."""
    broadcast_block = matrix.rows.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(block)
    )
    width = matrix.width

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = SparseBlock.from_batch(batch)
        acc += rows.transposed(width).times(rows.times(broadcast_block.value)).ravel()

    try:
        return matrix.accumulate(add_batch, block.size).reshape(block.shape)
    finally:
        broadcast_block.destroy()
