"""Tests for the latent space and its reports, using NumPy's full SVD as the reference."""

import numpy as np
import pytest

from maltlens.plans.latent import queries
from tests.support.compare import assert_top_k, assert_rows_equal, values
from tests.support.plain_model import cells, compute_truncated_svd, l2_normalize

TOLERANCE = 1e-7


def test_spectrum(dataset, plain_model):
    energy = np.cumsum(plain_model.sigma**2)
    energy_ratios = energy / energy[-1], energy / np.sum(plain_model.weights**2)
    expected = zip(range(len(energy)), plain_model.sigma, energy, *energy_ratios)
    assert_rows_equal(dataset.run(queries.lsa_spectrum), expected)


def test_approximate_spectrum_is_accurate_and_deterministic(dataset, plain_model):
    rows = sorted(values(dataset.run(queries.approx_spectrum)))
    components, sigma, energy = map(np.array, zip(*rows))
    assert list(components) == list(range(len(rows)))
    assert sigma == pytest.approx(plain_model.sigma[:14], rel=0.02)
    assert np.all(np.diff(sigma) <= 0)
    assert energy == pytest.approx(np.cumsum(sigma**2))
    assert sorted(values(dataset.run(queries.approx_spectrum))) == rows


def test_rank_for_energy(dataset, plain_model):
    energy = np.cumsum(plain_model.sigma**2)
    expected = []
    for basis, total in (
        ("kept", energy[-1]),
        ("matrix", np.sum(plain_model.weights**2)),
    ):
        sufficient_ranks = [
            rank for rank, retained in enumerate(energy, 1) if retained >= 0.9 * total
        ]
        expected.append(
            (basis, len(energy), min(sufficient_ranks, default=None), total)
        )
    assert_rows_equal(dataset.run(queries.rank_for_energy), expected)


def test_embeddings(dataset, plain_model):
    assert_rows_equal(
        dataset.run(queries.beer_embeddings), cells(plain_model.p), TOLERANCE
    )


def test_scaled_embeddings(dataset, plain_model):
    scaled = (plain_model.p * plain_model.sigma)[:, :15]
    expected = [
        (*entry, normalized)
        for entry, normalized in zip(cells(scaled), l2_normalize(scaled).flat)
    ]
    assert_rows_equal(dataset.run(queries.scaled_embeddings), expected, TOLERANCE)


def test_explained_variance(dataset, plain_model):
    variances = (plain_model.p * plain_model.sigma)[:, :15].var(axis=0)
    ratios = variances / plain_model.weights.var(axis=0).sum()
    expected = zip(range(15), variances, ratios, np.cumsum(ratios))
    assert_rows_equal(dataset.run(queries.explained_variance), expected)


def test_component_terms(dataset, plain_model):
    loadings = {
        n: dict(zip(plain_model.terms, q)) for n, q in enumerate(plain_model.q.T[:15])
    }
    assert_top_k(values(dataset.run(queries.component_terms)), loadings, 10)


def test_related_terms(dataset, plain_model):
    unit_vectors = l2_normalize(plain_model.q * plain_model.sigma)
    nonzero_indices = np.flatnonzero(unit_vectors.any(axis=1))
    terms = [plain_model.terms[i] for i in nonzero_indices]
    unit_vectors = unit_vectors[nonzero_indices]
    scores = {}
    for term_index, term in enumerate(terms):
        cosines = unit_vectors @ unit_vectors[term_index]
        cosines[term_index] = -np.inf
        candidates = np.flatnonzero(cosines >= np.partition(cosines, -5)[-5] - 1e-6)
        scores[term] = {
            terms[candidate]: cosines[candidate] for candidate in candidates
        }
    assert_top_k(values(dataset.run(queries.related_terms)), scores, 5)


def test_principal_components(dataset, plain_model):
    weights = plain_model.weights
    projection = weights @ compute_truncated_svd(weights - weights.mean(axis=0), 15)[1]
    assert_rows_equal(dataset.run(queries.pca_projection), cells(projection), TOLERANCE)

    sigma = np.linalg.svd(projection, compute_uv=False)
    variance_ratios = projection.var(axis=0) / weights.var(axis=0).sum()
    assert_rows_equal(
        dataset.run(queries.pca_spectrum), zip(range(15), sigma, variance_ratios)
    )


def test_fold_in(dataset, plain_model):
    taste_queries = dataset.rows("taste_queries")
    term_counts = {
        row["taste_id"]: plain_model.tokenizer.bag([row["text"]], footer=0)
        for row in taste_queries
    }
    vectors = plain_model.fold_in(term_counts)
    expected = [
        (taste_id, *entry)
        for taste_id, vector in vectors.items()
        for entry in enumerate(vector)
    ]
    assert 0 < len(vectors) < len(taste_queries)
    assert_rows_equal(dataset.run(queries.fold_in_taste_queries), expected, TOLERANCE)
