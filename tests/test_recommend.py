"""Tests that compare recommendations with brute-force search over NumPy's SVD factors."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from maltlens.plans.recommend import queries
from maltlens.sources.schemas import BEER_KEY, REVIEW_FIELDS, SIMILAR_ID_COLUMNS
from tests.support import plain_dump
from tests.support.compare import assert_top_k, assert_rows_equal, values
from tests.support.plain_crawl import PlainSite
from tests.support.plain_model import (
    ReferenceModel,
    compute_pairwise_cosines,
    l2_normalize,
)


def get_top_five_pairs(vectors):
    return {
        (beer_id, neighbour_id)
        for beer_id, scores in compute_pairwise_cosines(vectors).items()
        for neighbour_id in sorted(
            scores, key=lambda candidate_id: -round(scores[candidate_id], 9)
        )[:5]
    }


def test_serving_table_from_reviews(dataset, plain_model):
    plain_model.assert_serving_table(dataset.run(queries.build_recommendations))


def test_serving_table_from_pages(dataset, plain_model):
    stored_rows = PlainSite(dataset.rows("site_pages")).crawl_to_review_store()
    reviews = [dict(zip(REVIEW_FIELDS, row[3:])) for row in stored_rows]
    expected = ReferenceModel(reviews, plain_model.tokenizer)
    expected.assert_serving_table(dataset.run(queries.crawl_to_recommendations))


def test_refreshed_serving_table_preserves_existing_ids(dataset, plain_model):
    merged_reviews = plain_dump.merge(
        dataset.rows("beer_reviews"), dataset.rows("review_dump")
    )
    expected = ReferenceModel(merged_reviews, plain_model.tokenizer)
    catalog = sorted(
        values(dataset.rows("beer_catalog"), "beer_id", *BEER_KEY), reverse=True
    )
    catalog_ids = {tuple(key): beer_id for beer_id, *key in catalog}
    new_keys = [key for key in expected.beers if key not in catalog_ids]
    catalog_ids |= {
        key: beer_id for beer_id, key in enumerate(new_keys, catalog[0][0] + 1)
    }
    model_ids = {
        catalog_ids[key]: beer_id for beer_id, key in enumerate(expected.beers)
    }

    rows = dataset.run(queries.refresh_recommendations)
    assert 0 < len(new_keys) < len(rows)
    assert {row["beer_id"] for row in rows if row.pop("is_new")} == {
        catalog_ids[key] for key in new_keys
    }
    id_columns = ("beer_id", *SIMILAR_ID_COLUMNS)
    expected.assert_serving_table(
        [r | {c: model_ids[r[c]] for c in id_columns} for r in rows]
    )


def test_latent_neighbours(dataset, plain_model):
    rows = dataset.run(queries.lsa_neighbours)
    assert_top_k(values(rows), compute_pairwise_cosines(plain_model.p), 5)
    assert set(values(rows, "beer_id", "neighbour_id")) == get_top_five_pairs(
        plain_model.p
    )


def test_approximate_neighbours_have_high_recall(dataset, plain_model):
    scores = compute_pairwise_cosines(plain_model.p)
    rows = values(dataset.run(queries.approx_lsa_neighbours))
    retrieved_scores = defaultdict(dict)
    for beer_id, _, neighbour_id, _ in rows:
        retrieved_scores[beer_id][neighbour_id] = scores[beer_id][neighbour_id]
    assert len(rows) == 5 * len(scores)
    assert_top_k(rows, retrieved_scores, 5)
    hits = [
        cosine >= sorted(scores[beer_id].values())[-5] - 1e-6
        for beer_id, _, _, cosine in rows
    ]
    assert np.mean(hits) >= 0.8


def test_similar_pairs(dataset, plain_model):
    scores = compute_pairwise_cosines(plain_model.p)
    keys = plain_model.beers
    pairs = [(a, b) for a, b in combinations(scores, 2) if scores[a][b] >= 0.5]
    expected = [(a, b, scores[a][b], keys[a][:2] == keys[b][:2]) for a, b in pairs]
    assert_rows_equal(dataset.run(queries.similar_beer_pairs), expected)


def test_ranking_against_most_reviewed_beer(dataset, plain_model):
    probe_id = int(
        np.argmax([len(plain_model.reviews[key]) for key in plain_model.beers])
    )
    unit_vectors = l2_normalize((plain_model.p * plain_model.sigma)[:, :15])
    rows = values(
        dataset.run(queries.rank_against_beer), "probe_id", "rank", "beer_id", "cosine"
    )
    assert_top_k(
        rows,
        {probe_id: dict(enumerate(unit_vectors @ unit_vectors[probe_id]))},
        len(unit_vectors),
    )


def test_ranking_against_unknown_beer_raises(sample):
    with pytest.raises(ValueError, match="no beer has the id -1"):
        queries.rank_against_beer(sample.spark, sample.folder, probe_id=-1)


def test_explanations(dataset, plain_model):
    expected = []
    for beer_id, neighbour_id in get_top_five_pairs(plain_model.p):
        products = plain_model.weights[beer_id] * plain_model.weights[neighbour_id]
        shared_terms = [
            (plain_model.terms[i], products[i]) for i in np.flatnonzero(products)
        ]
        top_terms = sorted(
            shared_terms, key=lambda entry: (-round(entry[1], 12), entry[0])
        )[:3]
        expected += [
            (beer_id, neighbour_id, rank, *entry)
            for rank, entry in enumerate(top_terms, 1)
        ]
    assert_rows_equal(dataset.run(queries.explain_recommendations), expected)


def test_compare_model_ranks(dataset, plain_model):
    styles = [key[3] for key in plain_model.beers]
    baseline_pairs = get_top_five_pairs(plain_model.p)
    expected = []
    for rank in (15, 100, 500):
        for scaling, scale in (("none", 1), ("sigma", plain_model.sigma)):
            vectors = (plain_model.p * scale)[:, :rank]
            pairs = get_top_five_pairs(vectors)
            same_style_rate = np.mean(
                [styles[a] is not None and styles[a] == styles[b] for a, b in pairs]
            )
            overlap = len(pairs & baseline_pairs) / len(pairs)
            expected.append(
                (rank, scaling, vectors.shape[1], len(pairs), same_style_rate, overlap)
            )
    assert_rows_equal(dataset.run(queries.compare_model_ranks), expected)
