"""Test queries on a published serving table or saved model against a pure-Python reference."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from maltlens.cli import main
from maltlens.plans.latent import model as latent
from maltlens.plans.recommend import queries as recommend_queries
from maltlens.plans.recommend.evaluation import diff_catalogs, evaluate
from maltlens.plans.reviews.sql import REVIEW_FOOTERS
from maltlens.plans.search import queries as search_queries
from maltlens.plans.search.sql import NAME_INDEX, SUGGEST_BEERS
from maltlens.plans.serving import queries
from maltlens.plans.text import corpus
from maltlens.plans.text.tokens import Tokenizer
from maltlens.sources.schemas import BEER_KEY, SIMILAR_ID_COLUMNS, TOP_TERM_COLUMNS
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.tables import Tables
from tests.support import awkward
from tests.support.compare import (
    assert_top_k,
    assert_rows_equal,
    get_query_plan,
    values,
)
from tests.support.plain_model import (
    ReferenceModel,
    ReferenceTokenizer,
    compute_pairwise_cosines,
    l2_normalize,
)
from tests.support.tables import Dataset, create_dataframe, records, write_tables

PAGE_COLUMNS = ("beer_id", "beer_name", "brewery_name", "beer_style", *TOP_TERM_COLUMNS)


def stop(*_):
    raise InterruptedError


def published(spark, path):
    return records(SnapshotTable(spark, str(path)).read())


@pytest.fixture(scope="module")
def site(spark, sample, tmp_path_factory):
    """Run `build-recommendations` on the sample dataset and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("site"))
    main(["build-recommendations", "--data", sample.folder, "--output", output_dir])
    return output_dir


@pytest.fixture(scope="module")
def expected(sample):
    return ReferenceModel(sample.rows("beer_reviews"), ReferenceTokenizer(sample))


@pytest.fixture
def answer(spark, sample, site, tmp_path, monkeypatch):
    """Return a runner for subcommands on the saved model, with term counting and SVD disabled."""
    monkeypatch.setattr(corpus, "count_terms", stop)
    monkeypatch.setattr(latent, "truncated_svd", stop)

    def run_command(command, *options):
        paths_before = set(Path(site).rglob("*"))
        input_args = ["--data", sample.folder, "--table", f"model={site}/model"]
        main([command, *input_args, *options, "--output", f"{tmp_path}/{command}"])
        assert set(Path(site).rglob("*")) == paths_before
        return published(spark, tmp_path / command)

    return run_command


def get_requested_beers(dataset):
    requested_ids = {row["beer_id"] for row in dataset.rows("result_requests")}
    catalog = values(dataset.rows("beer_catalog"), "beer_id", *BEER_KEY)
    return {row[0]: row[1:] for row in catalog if row[0] in requested_ids}


def get_reviewed_and_liked_beers(dataset, model):
    """Return the model's beer ids that each reviewer reviewed and liked, as two mappings."""
    reviewer_by_review_id = dict(
        values(dataset.sql(REVIEW_FOOTERS), "review_id", "reviewer")
    )
    reviewed = defaultdict(set)
    liked = defaultdict(set)
    for beer_id, key in enumerate(model.beers):
        for review in model.reviews[key]:
            if reviewer := reviewer_by_review_id[review["review_id"]]:
                reviewed[reviewer].add(beer_id)
                if 4 <= (review["ba_score"] or 0) <= 5:
                    liked[reviewer].add(beer_id)
    return reviewed, liked


def compute_user_cosines(dataset, model):
    reviewed, liked = get_reviewed_and_liked_beers(dataset, model)
    profiles = {
        reviewer: model.p[list(ids)].sum(axis=0) for reviewer, ids in liked.items()
    }
    return {
        reviewer: {
            beer: cosine
            for beer, cosine in cosines.items()
            if beer not in reviewed[reviewer]
        }
        for reviewer, cosines in model.cosines_with_beers(profiles).items()
    }


def build_expected_inspection_rows(model, beer_ids):
    return [
        (
            beer_id,
            model.beers[beer_id][1],
            " ".join(model.top_terms(beer_id, 10)),
            *coordinate,
        )
        for beer_id in beer_ids
        for coordinate in enumerate(model.p[beer_id])
    ]


def test_searches_and_requests_are_served_from_new_catalog(
    sample, site, answer, tmp_path
):
    catalog = {
        row["beer_id"]: row for row in published(sample.spark, f"{site}/catalog")
    }
    searches = sample.rows("search_queries")
    tables = {"beer_catalog": list(catalog.values()), "search_queries": searches}
    expected_suggestions = Dataset(
        sample.spark, write_tables(tmp_path / "new", **tables)
    ).sql(SUGGEST_BEERS)
    options = (
        "--table",
        f"beer_catalog={site}/catalog",
        "--table",
        "beer_reviews=nowhere",
    )
    assert_rows_equal(answer("suggest", *options), expected_suggestions)

    def build_page(beer_id):
        slots = enumerate(
            [beer_id, *(catalog[beer_id][name] for name in SIMILAR_ID_COLUMNS)]
        )
        return [
            (slot, values([catalog[shown_id]], *PAGE_COLUMNS)[0])
            for slot, shown_id in slots
        ]

    requests = set(values(sample.rows("result_requests"), "request_id", "beer_id"))
    found_rows = [row for row in answer("results", *options) if row.pop("found")]
    valid_requests = (request for request in requests if request[1] in catalog)
    assert_rows_equal(
        found_rows,
        [
            (n, slot, *row)
            for n, beer in valid_requests
            for slot, row in build_page(beer)
        ],
    )

    suggestions_by_query, visits = defaultdict(list), []
    for row in sorted(expected_suggestions, key=lambda row: row["rank"]):
        suggestions_by_query[row["query_id"]].append(row)
    for query_id, label in set(values(searches, "query_id", "picked_label")):
        suggestions = suggestions_by_query[query_id]
        picks = [row for row in suggestions if row["label"] == label]
        for selected in (picks + suggestions)[:1]:
            selection = (len(suggestions), bool(picks), selected["highlighted"])
            visits += [
                (query_id, slot, *selection, *row)
                for slot, row in build_page(selected["beer_id"])
            ]
        if not suggestions:
            visits.append((query_id, 0, 0, False, None, *[None] * len(PAGE_COLUMNS)))
    assert any(visit[3] for visit in visits)
    assert_rows_equal(answer("search-to-results", *options), visits)


def test_all_request_types_are_served_from_saved_model(sample, expected, answer):
    taste_bags = {
        row["taste_id"]: expected.tokenizer.bag([row["text"]], footer=0)
        for row in sample.rows("taste_queries")
    }
    requested = get_requested_beers(sample).items()
    cold_start_bags = {
        n: expected.bag_of(key)
        for n, key in requested
        if len(expected.reviews[key]) <= 20
    }
    beer_cosines = dict(
        zip(
            expected.beers,
            compute_pairwise_cosines((expected.p * expected.sigma)[:, :15]).values(),
        )
    )
    cosines_by_kind = {
        "taste": expected.cosines_with_beers(expected.fold_in(taste_bags)),
        "reviewer": compute_user_cosines(sample, expected),
        "beer": {n: beer_cosines[key] for n, key in requested if key in beer_cosines},
        "cold_start": expected.cosines_with_beers(expected.fold_in(cold_start_bags)),
    }
    assert all(cosines_by_kind.values())
    scores = {
        (kind, str(n)): cosines
        for kind, by_id in cosines_by_kind.items()
        for n, cosines in by_id.items()
    }
    rows = answer("recommend")
    assert_top_k([(row[:2], row[2], row[3], row[5]) for row in values(rows)], scores, 5)
    assert all(row["beer_name"] == expected.beers[row["beer_id"]][1] for row in rows)

    rows = answer("taste-search", "--table", "beer_reviews=nowhere")
    assert_top_k(
        values(rows, "taste_id", "rank", "beer_id", "cosine"),
        cosines_by_kind["taste"],
        5,
    )


def test_rank_beers_accepts_any_beer_id(expected, answer):
    unit_vectors = l2_normalize((expected.p * expected.sigma)[:, :15])
    rows = values(
        answer("rank-beers", "--beer-id", "3"), "probe_id", "rank", "beer_id", "cosine"
    )
    assert_top_k(
        rows, {3: dict(enumerate(unit_vectors @ unit_vectors[3]))}, len(unit_vectors)
    )


def test_stored_table_lookups_use_predicate_pushdown(sample, expected):
    most_reviewed_id = int(
        np.argmax([len(expected.reviews[key]) for key in expected.beers])
    )
    coordinates_df = queries.beer_coordinates(sample.spark, sample.folder)
    assert f"EqualTo(id,{most_reviewed_id})" in get_query_plan(
        coordinates_df, "formatted"
    )
    assert_rows_equal(
        records(coordinates_df), enumerate(expected.p[most_reviewed_id]), 1e-7
    )

    page_df = search_queries.name_index_page(sample.spark, sample.folder, first=30)
    assert "GreaterThanOrEqual(pos,30)" in get_query_plan(page_df, "formatted")
    index_rows = sample.sql(NAME_INDEX)
    assert_rows_equal(
        records(page_df), [row for row in index_rows if 30 <= row["pos"] < 55]
    )


def test_recommendations_from_saved_documents_use_scaled_vectors(
    dataset, plain_model, monkeypatch
):
    monkeypatch.setattr(corpus, "count_terms", stop)
    monkeypatch.setattr(plain_model, "p", (plain_model.p * plain_model.sigma)[:, :15])
    plain_model.assert_serving_table(
        dataset.run(recommend_queries.documents_to_recommendations)
    )


def test_serving_table_from_streaming_aggregates_matches_refit(
    spark, handmade, tmp_path
):
    table_args = []
    for table in ("term-counts", "beer-stats"):
        main(
            [
                f"stream-{table}",
                "--data",
                handmade.folder,
                "--output",
                f"{tmp_path}/{table}",
            ]
        )
        table_args += ["--table", f"{table.replace('-', '_')}={tmp_path}/{table}"]
    main(["counts-to-recommendations", *table_args, "--output", str(tmp_path)])
    refit = ReferenceModel(handmade.rows("beer_reviews"), ReferenceTokenizer(handmade))
    refit.assert_serving_table(published(spark, tmp_path / "catalog"))


def test_held_out_likes_are_ranked_by_the_model_and_by_popularity(
    sample, expected, tmp_path
):
    reviews = sample.rows("beer_reviews")
    trained = ReferenceModel(
        [row for row in reviews if row["review_id"] % 5], expected.tokenizer
    )
    (reviewed, _), cosines = get_reviewed_and_liked_beers(
        sample, trained
    ), compute_user_cosines(sample, trained)
    popularity_ranking = np.argsort(
        [-len(trained.reviews[key]) for key in trained.beers], stable=True
    )
    trained.reviews = expected.reviews
    targets = []
    for reviewer, liked in get_reviewed_and_liked_beers(sample, trained)[1].items():
        model_ranking = sorted(
            cosines.get(reviewer, {}),
            key=lambda beer: -round(cosines[reviewer][beer], 9),
        )
        rankings = (
            model_ranking,
            [beer for beer in popularity_ranking if beer not in reviewed[reviewer]],
        )
        ranks = [dict(zip(ranking, range(1, 6))) for ranking in rankings]
        for beer in liked - reviewed[reviewer]:
            targets.append(
                (
                    reviewer,
                    beer,
                    trained.beers[beer][1],
                    *(rank.get(beer) for rank in ranks),
                )
            )

    tokenizer = Tokenizer.for_lemmas(sample.tables)
    evaluation_df = evaluate(
        sample.tables.read("beer_reviews"), tokenizer, str(tmp_path)
    )
    assert_rows_equal(records(evaluation_df), targets)
    hit_rates = (
        np.mean([target[column] is not None for target in targets]) for column in (3, 4)
    )
    assert_rows_equal(
        published(sample.spark, tmp_path / "summary"), [(len(targets), *hit_rates)]
    )


def compute_expected_changes(served_rows, new_rows):
    def index_by_key(rows):
        key_by_id = {
            row["beer_id"]: tuple(row[name] for name in BEER_KEY) for row in rows
        }
        return key_by_id, {
            key_by_id[row["beer_id"]]: (
                row["beer_id"],
                {row[name] for name in TOP_TERM_COLUMNS} - {None, ""},
                {key_by_id.get(row[name]) for name in SIMILAR_ID_COLUMNS} - {None},
            )
            for row in sorted(rows, key=lambda row: -row["beer_id"])
        }

    (_, served_by_key), (new_key_by_id, new_by_key) = index_by_key(
        served_rows
    ), index_by_key(new_rows)
    for key in served_by_key.keys() | new_by_key.keys():
        (served_id, *before), (new_id, *after) = served_by_key.get(
            key, [None]
        ), new_by_key.get(key, [None])
        change = "kept" if before and after else "added" if after else "removed"
        overlap_counts = [len(a & b) for a, b in zip(before, after)] or [None, None]
        yield *key, change, served_id, new_id, *overlap_counts, new_key_by_id.get(
            served_id, key
        ) != key


def test_diff_catalogs_reports_added_removed_and_kept_beers(sample, site):
    new_df = Tables(sample.spark, new=f"{site}/catalog").read("new")
    changes = records(diff_catalogs(sample.tables.read("beer_catalog"), new_df))
    assert {row["change"] for row in changes} == {"added", "removed", "kept"}
    assert_rows_equal(
        changes, compute_expected_changes(sample.rows("beer_catalog"), records(new_df))
    )


def test_diff_catalogs_handles_renumbered_edge_case_records(handmade):
    served_df = create_dataframe(
        handmade.spark, "beer_catalog", awkward.TABLES["beer_catalog"]
    )
    new_df = served_df.withColumn("beer_id", served_df.beer_id + 1).filter(
        "beer_id != 3"
    )
    expected = compute_expected_changes(records(served_df), records(new_df))
    assert_rows_equal(records(diff_catalogs(served_df, new_df)), expected)
