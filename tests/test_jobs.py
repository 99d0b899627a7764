"""Tests for job idempotency, failure recovery and the CLI."""

import pytest
from pyspark.sql.functions import lit

from maltlens.cli import main
from maltlens.plans.catalog import queries as catalog_queries
from maltlens.plans.catalog.ids import assign_stable_ids
from maltlens.plans.catalog.requests import build_results_pages
from maltlens.plans.catalog.sql import LATEST_RECORDS
from maltlens.plans.catalog.store import upsert_catalog
from maltlens.plans.latent import model
from maltlens.plans.recommend import jobs
from maltlens.plans.reviews.quality import validate_fields
from maltlens.plans.search.names import read_index_page
from maltlens.plans.text import corpus
from maltlens.plans.text.documents import build_documents
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import ModelSettings
from maltlens.sources.schemas import BEER_KEY
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.tables import Tables
from tests.support.compare import assert_rows_equal, values
from tests.support.plain_model import ReferenceModel, ReferenceTokenizer
from tests.support.tables import create_dataframe, records


def stop(*_):
    raise InterruptedError


def published(spark, path):
    return SnapshotTable(spark, str(path)).read()


def test_interrupted_refresh_preserves_catalog_and_resumes(
    spark, handmade, tmp_path, monkeypatch
):
    tables = Tables(spark, handmade.folder)
    output = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs, "latent_neighbours", stop)
        jobs.refresh_recommendations(tables, output)
    assert_rows_equal(
        records(published(spark, tmp_path / "catalog")), handmade.rows("beer_catalog")
    )

    monkeypatch.setattr(jobs, "merge_dump", stop)
    monkeypatch.setattr(corpus, "count_terms", stop)
    monkeypatch.setattr(model, "truncated_svd", stop)
    resumed_rows = records(jobs.refresh_recommendations(tables, output))
    existing_beers = {
        row["beer_id"]: row["beer_name"] for row in resumed_rows if not row["is_new"]
    }
    assert existing_beers == {10: None, 12: "Ale 0"}
    assert {row["similar5"] for row in resumed_rows} <= {
        row["beer_id"] for row in resumed_rows
    }

    monkeypatch.setattr(jobs, "latent_neighbours", stop)
    assert_rows_equal(
        records(jobs.refresh_recommendations(tables, output)), resumed_rows
    )


def test_interrupted_crawl_job_resumes_without_recrawling(
    spark, sample, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus, "count_terms", stop)
        jobs.build_recommendations_from_crawl(sample.tables, str(tmp_path))
    assert SnapshotTable(spark, f"{tmp_path}/catalog").current() is None

    monkeypatch.setattr(jobs, "store_crawled_reviews", stop)
    resumed_rows = records(
        jobs.build_recommendations_from_crawl(sample.tables, str(tmp_path))
    )
    stored_reviews = records(
        Tables(spark, beer_reviews=f"{tmp_path}/reviews").read_reviews("json")
    )
    ReferenceModel(stored_reviews, ReferenceTokenizer(sample)).assert_serving_table(
        resumed_rows
    )


def test_validation_writes_typed_reviews_and_invalid_values(spark, tmp_path):
    rows = [
        {
            "review_id": 1,
            "abv": " 5.5 ",
            "num_ratings": "1,204",
            "look": "3,9",
            "text": "a",
        },
        {"review_id": 2, "abv": "-", "look": "4"},
    ]
    validate_fields(create_dataframe(spark, "beer_reviews", rows), str(tmp_path))
    typed_df = published(spark, tmp_path / "reviews").select(
        "abv", "num_ratings", "look", "text"
    )
    assert_rows_equal(
        records(typed_df), [(5.5, 1204.0, None, "a"), (None, None, 4.0, None)]
    )
    assert_rows_equal(
        records(published(spark, tmp_path / "invalid_values")), [(1, "look", "3,9")]
    )


def test_cli_builds_reusable_model_from_json_lines(spark, handmade, tmp_path):
    data_args = ["--data", handmade.folder]
    json_path = f"{tmp_path}/json"
    output = f"{tmp_path}/site"
    main(["export-json", *data_args, "--output", json_path])
    options = [
        "--table",
        f"beer_reviews={json_path}",
        "--format",
        "json",
        "--components",
        "4",
    ]
    main(["build-recommendations", *data_args, *options, "--output", output])

    expected = ReferenceModel(
        handmade.rows("beer_reviews"), ReferenceTokenizer(handmade), rank=4
    )
    expected.assert_serving_table(records(published(spark, f"{output}/catalog")))
    vector = model.read_beer_vector(spark, f"{output}/model", 2)
    assert_rows_equal(records(vector), enumerate(expected.p[2]))

    space = model.LatentSpace.load(spark, f"{output}/model")
    term_counts = published(spark, f"{output}/model/term_counts")
    embeddings = space.fold_in(term_counts, "beer_id").to_local(len(expected.p))
    assert embeddings == pytest.approx(expected.p, abs=1e-9)


def test_cli_query_output_supports_pagination(spark, handmade, tmp_path):
    main(["query", "name_index", "--data", handmade.folder, "--output", str(tmp_path)])
    page = read_index_page(published(spark, tmp_path), first=4, count=2)
    assert_rows_equal(records(page.select("pos", "beer_id")), [(4, 5), (5, 8)])


def test_cli_stream_processes_all_available_data(spark, handmade, tmp_path):
    output_args = ["--output", str(tmp_path), "--snapshot", f"{tmp_path}/now"]
    main(["stream-beer-stats", "--data", handmade.folder, *output_args])
    counts = values(records(published(spark, tmp_path / "now")), "review_count")
    assert sum(count for (count,) in counts) == len(handmade.rows("beer_reviews"))
    with pytest.raises(ValueError, match="read a snapshot"):
        Tables(spark, stats=f"{tmp_path}/beer_stats").read("stats")


def test_errors_name_missing_columns_and_invalid_settings(handmade, tmp_path):
    reviews = handmade.tables.read("beer_reviews").drop("state", "text")
    with pytest.raises(ValueError, match="state, text"):
        build_documents(reviews, Tokenizer.for_words(handmade.tables), str(tmp_path))
    with pytest.raises(ValueError, match="components"):
        ModelSettings(components=0)


def test_upsert_handles_out_of_order_and_duplicate_updates(spark, handmade, tmp_path):
    catalog, updates = map(
        Tables(spark, handmade.folder).read, ("beer_catalog", "catalog_updates")
    )
    for batch_filter in (
        "update_id IN (3, 5)",
        "update_id NOT IN (3, 5)",
        "update_id < 3",
    ):
        upserted_df = upsert_catalog(
            catalog, updates.filter(batch_filter), str(tmp_path)
        )
    assert_rows_equal(records(upserted_df), handmade.sql(LATEST_RECORDS))


def test_existing_ids_are_preserved_and_new_ids_exceed_max_id(dataset):
    catalog = sorted(
        values(dataset.rows("beer_catalog"), "beer_id", *BEER_KEY), reverse=True
    )
    catalog_ids = {tuple(key): beer_id for beer_id, *key in catalog}
    beer_keys = set(values(dataset.rows("beer_reviews"), *BEER_KEY))
    rows = values(dataset.run(catalog_queries.stable_beer_ids))
    assert {row[:5] for row in rows} == {
        (*key, catalog_ids.get(key)) for key in beer_keys
    }
    assert len({row[5] for row in rows}) == len(rows) == len(beer_keys)
    assert all(
        new_id > catalog[0][0] if old_id is None else new_id == old_id
        for *_, old_id, new_id in rows
    )


def test_assigned_ids_are_stable_across_review_and_catalog_changes(spark, tmp_path):
    def assign_ids(names, catalog_ids):
        reviews = create_dataframe(
            spark, "beer_reviews", [{"beer_name": name} for name in names]
        )
        rows = [
            {"beer_id": beer_id, "beer_name": name}
            for name, beer_id in catalog_ids.items()
        ]
        ids = assign_stable_ids(
            reviews, create_dataframe(spark, "beer_catalog", rows), str(tmp_path)
        )
        return dict(values(records(ids), "beer_name", "beer_id"))

    assert assign_ids("mxy", {"m": 4}) == {"m": 4, "x": 5, "y": 6}
    assert assign_ids("amx", {"m": 4}) == {"a": 7, "m": 4, "x": 5}
    assert assign_ids("amxy", {"m": 4, "other": 5}) == {"a": 7, "m": 4, "x": 8, "y": 6}


def test_results_pages_replace_invalid_utf8(spark):
    # Synthetic name that deliberately contains an invalid UTF-8 byte.
    invalid_name = lit(b"Ale\xff").cast("string")
    catalog = create_dataframe(spark, "beer_catalog", [{"beer_id": 1}]).withColumn(
        "beer_name", invalid_name
    )
    requests = create_dataframe(
        spark, "result_requests", [{"request_id": 1, "beer_id": 1}]
    )
    assert values(records(build_results_pages(requests, catalog)), "beer_name") == [
        ("Ale\N{REPLACEMENT CHARACTER}",)
    ]
