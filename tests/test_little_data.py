"""Test all queries on empty tables, and model queries on corpora too small to have components."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from maltlens.cli import Jobs, discover_queries
from maltlens.settings import PRODUCTION_SETTINGS
from maltlens.sources.tables import Tables
from maltlens.streaming.live_table import StreamJob
from tests.support import awkward
from tests.support.compare import values
from tests.support.tables import Dataset, write_tables

QUERIES = discover_queries()

# Reports that return a fixed number of rows, even for empty input.
FIXED_ROW_COUNTS = {
    "validate_review_fields": 10,
    "subscore_weights": 6,
    "compare_model_ranks": 6,
    "approx_review_summary": 1,
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, selected):
    dataset = Dataset(spark, write_tables(tmp_path_factory.mktemp("empty")))
    dataset.run_ahead(selected("query"))
    return dataset


@pytest.fixture(scope="module")
def twins(spark, tmp_path_factory):
    """Return a dataset of two eligible beers with identical terms, so all TF-IDF weights are 0."""
    reviews = [
        row for row in awkward.BEER_REVIEWS if row["beer_name"] in ("Same", "Twenty")
    ]
    tables = awkward.TABLES | {"beer_reviews": reviews}
    return Dataset(spark, write_tables(tmp_path_factory.mktemp("twins"), **tables))


@pytest.mark.parametrize("query", QUERIES.values())
def test_empty_tables(empty, query):
    assert len(empty.run(query)) == FIXED_ROW_COUNTS.get(query.__name__, 0)


@pytest.mark.parametrize(
    "name", ["lsa_neighbours", "approx_lsa_neighbours", "tfidf_neighbours"]
)
def test_neighbours_are_returned_with_zero_components(twins, name):
    assert sorted(values(twins.run(QUERIES[name]))) == [(0, 1, 1, 0.0), (1, 1, 0, 0.0)]


def test_serving_records_are_padded_with_zero_components(twins):
    rows = twins.run(QUERIES["build_recommendations"])
    actual = values(rows, "beer_id", "top1", "top7", "similar1", "similar2")
    assert sorted(actual) == [(0, "", "", 1, None), (1, "", "", 0, None)]


def test_predicts_with_single_training_review(spark, tmp_path):
    review = awkward.BEER_REVIEWS[0] | {"ba_score": 4.0}
    reviews = [review | {"review_id": 1}, review | {"review_id": 5, "state": None}]
    dataset = Dataset(spark, write_tables(tmp_path, beer_reviews=reviews))
    expected_by_query = {
        "predict_style": "Porter",
        "predict_score": 4.0,
        "predict_reviewer_scores": 4.0,
    }
    for name, expected in expected_by_query.items():
        assert [row[-1] for row in values(dataset.run(QUERIES[name]))] == [
            expected,
            expected,
        ]


def test_every_subcommand_resolves_its_input_tables(twins, tmp_path):
    table_paths = {
        "model": "build_recommendations/model",
        "new_catalog": "build_recommendations/catalog",
        "beer_documents": "build_documents",
        "term_counts": "stream_term_counts",
        "beer_stats": "stream_beer_stats",
    }
    tables = Tables(
        twins.spark,
        twins.folder,
        **{k: f"{tmp_path}/{v}" for k, v in table_paths.items()},
    )
    upstream_jobs = {path.partition("/")[0] for path in table_paths.values()}

    def run_job(name):
        jobs = Jobs(
            tables,
            f"{tmp_path}/{name}",
            PRODUCTION_SETTINGS,
            "parquet",
            None,
            None,
            count=1,
        )
        result = getattr(jobs, name)()
        if name in upstream_jobs and isinstance(result, StreamJob):
            result.catch_up()
        return result

    remaining_jobs = [
        name
        for name in vars(Jobs)
        if not name.startswith("_") and name not in upstream_jobs
    ]
    with ThreadPoolExecutor(4) as pool:
        for job_names in (upstream_jobs, remaining_jobs):
            for name, result in zip(job_names, pool.map(run_job, job_names)):
                assert isinstance(
                    result, StreamJob if name.startswith("stream") else DataFrame
                )
