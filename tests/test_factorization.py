import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maltlens.operators import factorization
from maltlens.operators.factorization import truncated_svd
from maltlens.operators.lanczos import leading_eigenpairs
from maltlens.operators.matrix import Matrix
from tests.support.plain_model import compute_truncated_svd, l2_normalize
from tests.support.tables import sparse_matrix


@settings(max_examples=80, deadline=None, derandomize=True, database=None)
@given(st.data())
def test_leading_eigenpairs_handles_arbitrary_spectrum(data):
    size = data.draw(st.integers(1, 120))
    k = data.draw(st.integers(1, size))
    block_size = data.draw(st.integers(2, 12))
    eigenvalue_pool = data.draw(
        st.lists(st.integers(0, 200), min_size=1, max_size=size)
    )
    rng = np.random.default_rng(size)
    spectrum = np.sort(rng.choice(eigenvalue_pool, size).astype(float))[::-1]
    rotation = np.linalg.qr(rng.standard_normal((size, size))).Q
    matrix = rotation * spectrum @ rotation.T

    eigenvalues, eigenvectors = leading_eigenpairs(
        matrix.__matmul__, size, k, block_size, 1e-10
    )
    assert eigenvalues == pytest.approx(spectrum[:k], abs=1e-7)
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(k), abs=1e-9)
    assert matrix @ eigenvectors == pytest.approx(eigenvectors * eigenvalues, abs=1e-6)


@pytest.mark.parametrize("shape", [(90, 40), (40, 90)], ids=["tall", "flat"])
@pytest.mark.parametrize("widest_gram", [None, 0], ids=["one_pass", "many_passes"])
@pytest.mark.parametrize("centred", [False, True], ids=["plain", "centred"])
def test_truncated_svd_matches_numpy(spark, shape, widest_gram, centred):
    rng = np.random.default_rng(5)
    dense = rng.random(shape) * (rng.random(shape) < 0.2)
    dense[3], dense[:, 5], dense[7] = 0, 0, dense[8]
    factors = truncated_svd(
        sparse_matrix(spark, dense),
        len(dense),
        6,
        centred=centred,
        widest_gram=widest_gram,
    )
    sigma, right = compute_truncated_svd(dense - centred * dense.mean(axis=0), 6)
    assert factors.sigma == pytest.approx(sigma)
    assert factors.right == pytest.approx(right, abs=1e-8)


def test_wide_gram_matrix_is_aggregated_across_reducers(spark):
    rng = np.random.default_rng(6)
    dense = rng.random((1500, 1400)) * (rng.random((1500, 1400)) < 0.01)
    factors = truncated_svd(sparse_matrix(spark, dense), len(dense), 4)
    assert factors.sigma**2 == pytest.approx(
        np.linalg.eigvalsh(dense.T @ dense)[:-5:-1]
    )


def test_wide_gram_matrix_bounds_per_task_memory(spark, monkeypatch):
    rng = np.random.default_rng(9)
    dense = rng.random((60, 4000)) * (rng.random((60, 4000)) < 0.01)
    buffer_sizes = []
    original_accumulate = Matrix.accumulate

    def spy_accumulate(matrix, add, size):
        buffer_sizes.append(size)
        return original_accumulate(matrix, add, size)

    monkeypatch.setattr(Matrix, "accumulate", spy_accumulate)
    assert np.allclose(
        factorization._compute_gram_matrix(sparse_matrix(spark, dense)), dense.T @ dense
    )
    assert 8 * max(buffer_sizes) < 35e6


def test_drops_components_beyond_matrix_rank(spark):
    low_rank = np.tile([[1.0, 2, 0, 0, 1, 0], [0, 1, 3, 0, 0, 1]], (5, 1))
    assert truncated_svd(sparse_matrix(spark, low_rank), 10, 5).rank == 2
    assert truncated_svd(sparse_matrix(spark, 0 * low_rank), 10, 5).rank == 0


@pytest.mark.parametrize("shape", [(60, 30), (30, 60)], ids=["tall", "flat"])
def test_recovers_small_singular_values_above_cutoff(spark, shape):
    rng = np.random.default_rng(7)
    sigma = np.array([1, 0.5, 1e-4, 1e-7, 3e-9, 1e-10])
    left, right = (np.linalg.qr(rng.standard_normal((dim, 6))).Q for dim in shape)
    matrix = sparse_matrix(spark, left * sigma @ right.T)
    factors = truncated_svd(matrix, shape[0], 8)
    assert factors.sigma == pytest.approx(sigma[:5], rel=1e-5, abs=0)
    projected = factors.project(matrix).to_local(shape[0])
    assert abs(projected) == pytest.approx(abs(left[:, :5]), abs=1e-6)


def test_warm_start_reduces_passes(spark, monkeypatch):
    rng = np.random.default_rng(8)
    original = rng.random((500, 400)) * (rng.random((500, 400)) < 0.05)
    perturbed = original + rng.random(original.shape) * (
        rng.random(original.shape) < 0.0002
    )
    pass_counts = []

    def fake_gram_times(_, block):
        pass_counts[-1] += 1
        return perturbed.T @ (perturbed @ block)

    monkeypatch.setattr(factorization, "_gram_times", fake_gram_times)
    for start in (None, compute_truncated_svd(original, 20)[1]):
        pass_counts.append(0)
        options = {"tolerance": 1e-3, "widest_gram": 0, "start": start}
        factors = truncated_svd(sparse_matrix(spark, perturbed), 500, 20, **options)
        assert factors.sigma == pytest.approx(
            compute_truncated_svd(perturbed, 20)[0], rel=1e-4
        )
    assert pass_counts[1] < pass_counts[0]


def test_large_matrix_svd_collects_few_columns(spark, monkeypatch):
    eigenvalues = 1 / np.sqrt(np.arange(1, 9001))
    column_counts = []

    def fake_gram_times(_, block):
        column_counts.append(block.shape[1])
        return eigenvalues[:, None] * block

    monkeypatch.setattr(factorization, "_gram_times", fake_gram_times)
    factors = truncated_svd(Matrix(spark.range(0), 9000), 9000, 100)
    assert factors.sigma**2 == pytest.approx(eigenvalues[:100], rel=1e-9)
    assert sum(column_counts) < 800


def test_matches_textbook_latent_semantic_indexing_example(spark):
    # Five terms in six documents, from Manning, Raghavan and Schuetze (2008), example 18.4.
    term_rows = ("101000", "010000", "110000", "100110", "000101")
    doc_term_matrix = sparse_matrix(
        spark, np.array([list(row) for row in term_rows], float).T
    )
    factors = truncated_svd(doc_term_matrix, 6, 5)
    assert factors.sigma == pytest.approx(
        [2.162501, 1.594382, 1.275290, 1.0, 0.393915], abs=1e-6
    )

    unit_vectors = l2_normalize(factors.leading(2).project(doc_term_matrix).to_local(6))
    expected = [0.752771, 0.930840, 0.251805, 0.573412, -0.074436]
    assert unit_vectors[1:] @ unit_vectors[0] == pytest.approx(expected, abs=1e-6)
