"""Tests for the ML models: accuracy on held-out reviews and absence of data leakage."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, concat, expr, isnull, lit, when

from maltlens.operators import naive_bayes, nonnegative
from maltlens.operators.blocks import InvertedIndex, SparseBlock
from maltlens.plans.learning import from_scores, from_text, queries, topics
from maltlens.plans.learning.holdout import held_out
from maltlens.plans.reviews.sql import parse_decimal_sql
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import ModelSettings
from maltlens.sources.schemas import SUBSCORES
from maltlens.sources.tables import Tables
from tests.support.awkward import FOOTER
from tests.support.compare import assert_rows_equal, get_query_plan, values
from tests.support.plain_model import l2_normalize
from tests.support.tables import create_dataframe, records


@pytest.fixture(scope="module")
def tokenizer(spark, handmade):
    return Tokenizer.for_words(Tables(spark, handmade.folder))


def compute_relative_rmse(rows, label_col):
    """Return the held-out RMSE divided by that of a baseline predicting the training mean."""
    assert all(1 <= row["predicted_score"] <= 5 for row in rows)
    labelled_rows = [row for row in rows if row[label_col] is not None]
    train_mean = np.mean(
        [row[label_col] for row in labelled_rows if not row["held_out"]]
    )
    test_rows = [row for row in labelled_rows if row["held_out"]]
    actual, predicted = np.array(values(test_rows, label_col, "predicted_score")).T
    return np.linalg.norm(actual - predicted) / np.linalg.norm(actual - train_mean)


def test_predicts_styles_from_text(sample):
    rows = sample.run(queries.predict_style)
    train_styles = {row["beer_style"] for row in rows if not row["held_out"]} - {None}
    test_rows = [
        row for row in rows if row["held_out"] and row["beer_style"] is not None
    ]
    assert len(rows) == len(sample.rows("beer_reviews"))
    assert {row["predicted_style"] for row in rows} <= train_styles
    assert (
        np.mean([row["predicted_style"] == row["beer_style"] for row in test_rows])
        > 0.68
    )


@pytest.mark.parametrize("junk", [5_000, 70_000])
def test_style_accuracy_is_robust_to_junk_labels(sample, junk):
    reviews = sample.tables.read("beer_reviews").select(
        "review_id", "beer_style", "text"
    )
    # Synthetic training reviews, each with a unique style and a unique word.
    junk_style = concat(lit("junk"), col("id").cast("string"))
    text = concat(junk_style, lit(FOOTER))
    junk_reviews = sample.spark.range(junk).select(-5 * col("id") - 3, junk_style, text)
    predictions = from_text.predict_styles(
        reviews.union(junk_reviews), Tokenizer.for_lemmas(sample.tables)
    )
    test_df = predictions.filter("held_out AND beer_style IS NOT NULL")
    assert test_df.agg(avg(expr("int(predicted_style = beer_style)"))).first()[0] > 0.68


def test_naive_bayes_matches_reference_when_classes_span_blocks(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"style{n % 9}", np.unique(rng.integers(0, 8, 4) + n % 9), 0.1)
        for n in range(200)
    ]
    examples = create_dataframe(
        spark, "target string, indices array<int>, smoothing double", rows
    )
    counts = naive_bayes.count_features(examples, width=16)
    smoothed_counts = np.full((9, 16), 0.1)
    for n, (_, indices, _) in enumerate(rows):
        smoothed_counts[n % 9, indices] += 1
    log_likelihoods = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(np.bincount(np.arange(200) % 9))
    best_classes = (
        np.argmax(log_priors + log_likelihoods[:, indices].sum(axis=1))
        for _, indices, _ in rows
    )
    expected = [
        (row[1].tolist(), f"style{style}") for row, style in zip(rows, best_classes)
    ]
    predictions = naive_bayes.classify(examples, counts, block_cells=30)
    assert_rows_equal(records(predictions.select("indices", "predicted")), expected)


def test_sparse_examples_are_not_densified():
    rng = np.random.default_rng(1)
    weights = rng.random((10, 20_000))
    features = np.arange(1500).reshape(500, 3) * 13
    class_block = SparseBlock(
        np.full(10, 20_000), np.tile(np.arange(20_000), 10), weights.ravel()
    )
    inverted_index = InvertedIndex(class_block, 20_000)
    tracemalloc.start()
    scores = inverted_index.dot(
        SparseBlock(np.full(500, 3), features.ravel(), np.ones(1500))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(scores, weights.T[features].sum(axis=1))
    assert peak_bytes < 2e6


def test_predicts_scores_from_text(sample):
    assert compute_relative_rmse(sample.run(queries.predict_score), "score") < 0.75


def test_predicts_scores_from_beer_and_reviewer_effects(sample):
    assert (
        compute_relative_rmse(sample.run(queries.predict_reviewer_scores), "ba_score")
        < 0.7
    )


def test_beer_and_reviewer_effects_are_not_broadcast(spark):
    rows = [
        {
            "review_id": n,
            "beer_name": f"beer{n % 4}",
            "ba_score": 1.0 + n % 4,
            "text": FOOTER,
        }
        for n in range(12)
    ]
    predictions = from_scores.predict_personal_scores(
        create_dataframe(spark, "beer_reviews", rows)
    )
    assert len(predictions.collect()) == 4
    assert "Broadcast" not in get_query_plan(predictions)


@pytest.mark.parametrize(
    "predict, target, forged",
    [
        (from_text.predict_styles, "beer_style", "Forged"),
        (from_text.predict_scores, "ba_score", 1.25),
        (
            lambda reviews, _: from_scores.predict_personal_scores(reviews),
            "ba_score",
            1.25,
        ),
    ],
    ids=["style", "score", "personal_score"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, handmade, tokenizer, predict, target, forged
):
    reviews = (
        Tables(spark, handmade.folder)
        .read("beer_reviews")
        .filter("ba_score BETWEEN 1 AND 5")
    )
    relabelled = reviews.withColumn(
        target, when(held_out(), forged).otherwise(col(target))
    )
    before, after = (predict(df, tokenizer) for df in (reviews, relabelled))
    columns = ("review_id", before.columns[-1])
    assert before.filter(isnull(columns[1])).isEmpty()
    assert_rows_equal(
        records(after.select(*columns)), records(before.select(*columns)), 1e-6
    )


def test_subscore_weights_match_least_squares(dataset):
    subscores_sql = ", ".join(
        parse_decimal_sql(f"trim({name}, ' ')") + f" AS {name}" for name in SUBSCORES
    )
    data = np.array(
        values(dataset.sql(f"SELECT 1, {subscores_sql}, ba_score FROM beer_reviews")),
        float,
    )
    valid_rows = data[np.all((data >= 1) & (data <= 5), axis=1)]
    weights = np.linalg.lstsq(valid_rows[:, :-1], valid_rows[:, -1])[0]
    expected = [
        (*entry, len(valid_rows)) for entry in zip(("intercept", *SUBSCORES), weights)
    ]
    assert_rows_equal(dataset.run(queries.subscore_weights), expected, 1e-8)


def test_clusters_are_compact_and_numbered_by_lowest_beer_id(dataset, plain_model):
    points = l2_normalize((plain_model.p * plain_model.sigma)[:, :15])
    rows = sorted(values(dataset.run(queries.cluster_beers)))
    assert [cluster is not None for _, cluster, _ in rows] == points.any(
        axis=1
    ).tolist()

    ids, clusters, distances = map(
        np.array, zip(*(row for row in rows if row[1] is not None))
    )
    cluster_ids = list(dict.fromkeys(clusters.tolist()))
    assert cluster_ids == list(range(min(15, len(cluster_ids))))
    centroids = np.array(
        [points[ids[clusters == cluster_id]].mean(axis=0) for cluster_id in cluster_ids]
    )
    centroid_distances = np.linalg.norm(points[ids, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), clusters], abs=1e-6
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-6) >= 0.95
    assert np.mean(distances**2) <= 0.4 * points[ids].var(axis=0).sum()


def test_topic_model_recovers_synthetic_flavours(spark, tokenizer):
    flavours = ["coffee cocoa roast", "citrus pine resin", "cherry oak tart"]
    rows = [
        {
            "beer_name": f"{n:02}",
            "avg_rating": "4",
            "text": f"{flavours[n % 3]} " * 9 + FOOTER,
        }
        for n in range(30)
    ]
    reviews = create_dataframe(
        spark, "beer_reviews", [*rows, {"beer_name": "silent", "avg_rating": "4"}]
    )
    corpus = Corpus.from_reviews(reviews, tokenizer, ModelSettings(min_reviews=1))

    topic_mixtures = defaultdict(list)
    for row in records(topics.fit_flavour_topics(corpus, topics=6, terms_per_topic=3)):
        topic_mixtures[row["beer_id"]].append(
            (row["share"], set(row["topic_terms"].split()))
        )
    assert sorted(topic_mixtures) == list(range(30))
    for beer_id, mixture in topic_mixtures.items():
        assert sum(share for share, _ in mixture) == pytest.approx(1)
        assert (
            sum(
                share
                for share, terms in mixture
                if terms == {*flavours[beer_id % 3].split()}
            )
            > 0.9
        )


def test_nmf_reconstruction_error_is_near_svd_lower_bound(sample):
    corpus = Corpus.from_tables(sample.tables)
    weights = corpus.matrix.to_local(corpus.beer_count)
    components = nonnegative.fit_components(corpus.matrix, corpus.beer_count, 10)
    coefficients = nonnegative.compute_coefficients(corpus.matrix, components).to_local(
        corpus.beer_count
    )
    min_error = np.linalg.norm(np.linalg.svdvals(weights)[10:])
    assert min(components.min(), coefficients.min()) >= 0
    assert np.linalg.norm(weights - coefficients @ components.T) < 1.02 * min_error
