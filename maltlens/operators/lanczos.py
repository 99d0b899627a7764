"""Matrix-free solver for the leading eigenpairs of a positive semi-definite matrix.

This drives the distributed passes in `factorization`, using block Lanczos with full
reorthogonalization and thick restarts (Golub and Underwood 1977; Wu and Simon 2000). Multiplying
a whole block per pass takes one or two dozen Spark jobs, versus hundreds for one vector per pass.
"""

from collections.abc import Callable

import numpy as np

_MAX_MATRIX_PRODUCTS = 2_000


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    dim: int,
    k: int,
    block_size: int,
    tolerance: float,
    start: np.ndarray | None = None,
    projected_out: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` largest eigenvalues in descending order, and their eigenvectors as columns.

    Args:
        matmul: multiplies a positive semi-definite `dim` x `dim` matrix by a block of vectors.
        block_size: number of columns per product.
        tolerance: maximum residual of an eigenpair, relative to its eigenvalue.
        start: initial eigenvector estimates, used as a warm start instead of random columns.
        projected_out: the largest eigenvalue deflated by `matmul`; it determines the rounding error.
    """
    rng = np.random.default_rng(0)
    max_basis_size = min(dim, 5 * k + 3 * block_size)
    basis = np.empty((dim, max_basis_size), order="F")
    projected = np.zeros((max_basis_size, max_basis_size))
    residual_block = rng.standard_normal((dim, block_size))
    if start is not None:
        residual_block[:, : start.shape[1]] = start[:, :block_size]
    basis_size, next_check = 0, 3 * k
    for _ in range(_MAX_MATRIX_PRODUCTS):
        new_block = _orthonormalize(
            residual_block[:, : dim - basis_size], basis[:, :basis_size], rng
        )
        offset = basis_size
        basis_size = basis_size + new_block.shape[1]
        basis[:, offset:basis_size] = new_block
        product = matmul(new_block)
        projected[offset:basis_size, :basis_size] = product.T @ basis[:, :basis_size]
        residual_block = (
            product
            - basis[:, :basis_size] @ projected[offset:basis_size, :basis_size].T
        )

        is_full = (
            basis_size == dim or min(basis_size + block_size, dim) > max_basis_size
        )
        if not is_full and basis_size < next_check:
            continue
        ritz_values, ritz_coeffs = np.linalg.eigh(
            projected[:basis_size, :basis_size], UPLO="L"
        )
        ritz_values = ritz_values[::-1]
        ritz_coeffs = np.ascontiguousarray(ritz_coeffs[:, ::-1])
        residual_norms = np.linalg.norm(
            residual_block @ ritz_coeffs[offset:, :k], axis=0
        )
        noise_floor = 1e-13 * np.sqrt(
            abs(ritz_values[0] * max(ritz_values[0], projected_out))
        )
        if basis_size == dim or np.all(
            residual_norms <= tolerance * ritz_values[:k] + noise_floor
        ):
            if block_size < k and _has_multiplicity(ritz_values[:k], block_size):
                options = tolerance, start, projected_out
                return leading_eigenpairs(matmul, dim, k, k, *options)
            return ritz_values[:k], basis[:, :basis_size] @ ritz_coeffs[:, :k]
        if is_full:
            restart_size = 2 * k
            basis[:, :restart_size] = (
                basis[:, :basis_size] @ ritz_coeffs[:, :restart_size]
            )
            projected[:restart_size, :restart_size] = np.diag(
                ritz_values[:restart_size]
            )
            basis_size = restart_size
        next_check = basis_size + k
    raise RuntimeError(
        f"the factorization did not converge in {_MAX_MATRIX_PRODUCTS} passes"
    )


def _orthonormalize(
    columns: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize `columns` against `basis`, adding slight noise to handle rank deficiency."""
    noise_scale = 1e-15 * (np.abs(columns).max() or 1.0)
    columns, _ = np.linalg.qr(
        columns + noise_scale * rng.standard_normal(columns.shape)
    )
    return np.linalg.qr(columns - basis @ (basis.T @ columns)).Q


def _has_multiplicity(eigenvalues: np.ndarray, multiplicity: int) -> bool:
    """Check whether any positive eigenvalue occurs at least `multiplicity` times.

    A block of that size can't detect further copies of the eigenvalue.
    """
    positive = eigenvalues[eigenvalues > 1e-13 * eigenvalues[0]]
    shifted = positive[multiplicity - 1 :]
    return bool(np.any(shifted >= positive[: len(shifted)] * (1 - 1e-9)))
