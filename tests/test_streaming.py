"""Test streaming jobs with out-of-order input and a crash between a batch's write and commit."""

import random
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from maltlens.plans.catalog.links import get_valid_links
from maltlens.plans.crawl.sql import LATEST_PAGES
from maltlens.plans.latent.model import LatentModel
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import ModelSettings
from maltlens.sources.schemas import REVIEW_FIELDS, TABLE_SCHEMAS
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.tables import Tables
from maltlens.streaming import reviews, site, sql
from maltlens.streaming.latent_model import update_latent_model
from maltlens.streaming.live_table import LiveTable, sum_by_keys
from tests.support import awkward, plain_dump
from tests.support.compare import (
    assert_top_k,
    assert_rows_equal,
    get_query_plan,
    values,
)
from tests.support.plain_crawl import PlainSite
from tests.support.plain_model import (
    ReferenceModel,
    ReferenceTokenizer,
    compute_pairwise_cosines,
)
from tests.support.tables import create_arrow_table, create_dataframe, records


class MicroBatchFeed:
    """Supply the handmade tables to a job, splitting each streamed table into three batches."""

    def __init__(self, spark, handmade, folder):
        self.static = Tables(spark, handmade.folder)
        self.folder = folder
        self.output = str(folder / "output")
        self.pending = {}

    def stream(self, name):
        rows = awkward.TABLES[name]
        self.pending[name] = random.Random(0).sample(rows, len(rows))
        (self.folder / name).mkdir()
        return Tables(self.static.spark, **{name: str(self.folder / name)}).stream(name)

    def deliver(self, name, file_id, rows):
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], rows),
            self.folder / name / f"{file_id}.parquet",
        )

    def run(self, job):
        def apply_and_crash(batch_df, batch_id):
            job.apply(batch_df, batch_id)
            raise InterruptedError

        for batch_index in range(3):
            for name, rows in self.pending.items():
                self.deliver(name, batch_index, rows[batch_index::3])
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    replace(job, apply=apply_and_crash).catch_up()
            else:
                job.catch_up()
        return records(job.result())


@pytest.fixture
def feed(spark, handmade, tmp_path):
    return MicroBatchFeed(spark, handmade, tmp_path)


def test_load_reviews_keeps_latest_and_quarantines_invalid_lines(spark, handmade, feed):
    rows = feed.run(reviews.load_reviews(feed.stream("review_dump"), feed.output))
    lines = sorted(
        plain_dump.load(handmade.rows("review_dump")), key=lambda row: row["line_id"]
    )
    latest_by_doc_id = {row["doc_id"]: row for row in lines if row["status"] == "ok"}
    assert_rows_equal(
        rows, values(latest_by_doc_id.values(), "doc_id", "line_id", *REVIEW_FIELDS)
    )

    quarantine_df = (
        LiveTable(spark, f"{feed.output}/quarantine").read().select("line_id", "status")
    )
    invalid_lines = (row for row in lines if row["status"] != "ok")
    assert_rows_equal(
        records(quarantine_df), values(invalid_lines, "line_id", "status")
    )


def test_extract_reviews_matches_reference(handmade, feed):
    rows = feed.run(reviews.extract_reviews(feed.stream("site_pages"), feed.output))
    capture_ids = dict(values(handmade.sql(LATEST_PAGES), "url", "capture_id"))
    extracted = PlainSite(handmade.rows("site_pages")).extract_reviews()
    assert_rows_equal(
        rows,
        [
            (url, n, capture_ids[url], *scores, text)
            for url, n, *scores, _, text in extracted
        ],
    )


def test_beer_stats_match_sql(handmade, feed):
    job = reviews.track_beer_stats(feed.stream("beer_reviews"), feed.output)
    assert_rows_equal(feed.run(job), handmade.sql(sql.STREAM_BEER_STATS))


def test_term_counts_match_sql(handmade, feed):
    tokenizer = Tokenizer.for_lemmas(feed.static)
    job = reviews.track_term_counts(feed.stream("beer_reviews"), tokenizer, feed.output)
    assert_rows_equal(feed.run(job), handmade.sql(sql.STREAM_TERM_COUNTS))


def test_catalog_updates_match_sql(handmade, feed):
    catalog = feed.static.read("beer_catalog")
    updates = feed.stream("catalog_updates")
    job = site.publish_catalog(catalog, updates, feed.output)
    assert_rows_equal(feed.run(job), handmade.sql(sql.STREAM_PUBLISH_CATALOG))


def test_hourly_recommendations_match_sql(handmade, feed):
    requests = feed.stream("result_requests")
    catalog = feed.static.read("beer_catalog")
    job = site.count_hourly_recommendations(requests, catalog, feed.output)
    assert_rows_equal(feed.run(job), handmade.sql(sql.STREAM_HOURLY_RECOMMENDATIONS))


def test_pick_request_join_matches_sql(handmade, feed):
    searches = feed.stream("search_queries")
    requests = feed.stream("result_requests")
    job = site.match_picks(
        searches, requests, feed.static.read("beer_catalog"), feed.output
    )
    assert_rows_equal(feed.run(job), handmade.sql(sql.STREAM_PICK_REQUESTS))


def test_search_attempts_match_sql(handmade, feed):
    job = site.fold_search_attempts(feed.stream("search_queries"), feed.output)
    assert_rows_equal(feed.run(job), handmade.sql(sql.STREAM_SEARCH_ATTEMPTS))


def test_watermark_evicts_old_state_without_changing_on_time_results(handmade, feed):
    searches = feed.stream("search_queries")
    requests = feed.stream("result_requests")
    catalog = feed.static.read("beer_catalog")
    future_time = awkward.at(10 * 86_400)
    feed.deliver(
        "search_queries",
        0,
        [*awkward.SEARCH_QUERIES, (-1, 1, future_time, "q", "pick")],
    )
    feed.deliver(
        "result_requests", 0, [*awkward.RESULT_REQUESTS, (-1, 1, future_time, 12)]
    )
    jobs = {
        sql.STREAM_HOURLY_RECOMMENDATIONS: (
            site.count_hourly_recommendations,
            requests,
            catalog,
        ),
        sql.STREAM_PICK_REQUESTS: (site.match_picks, searches, requests, catalog),
        sql.STREAM_SEARCH_ATTEMPTS: (site.fold_search_attempts, searches),
    }
    for statement, (build_job, *inputs) in jobs.items():
        job = build_job(*inputs, f"{feed.output}/{build_job.__name__}", horizon="1 day")
        query = job.start(availableNow=True)
        query.awaitTermination()
        assert (
            max(state.numRowsTotal for state in query.lastProgress.stateOperators) <= 3
        )
        expected = set(values(handmade.sql(statement)))
        rows = values(records(job.result()))
        assert expected < set(rows)
        assert len(rows) == len(expected) + 1


def test_only_late_events_are_quarantined(spark, feed):
    searches = feed.stream("search_queries")
    requests = feed.stream("result_requests")
    catalog = feed.static.read("beer_catalog")
    beer_id = get_valid_links(catalog).first().beer_id
    attempts_job = site.fold_search_attempts(
        searches, f"{feed.output}/attempts", "1 day"
    )
    hourly_job = site.count_hourly_recommendations(
        requests, catalog, f"{feed.output}/hourly", "1 day"
    )
    picks_job = site.match_picks(
        searches, requests, catalog, f"{feed.output}/picks", "1 day"
    )
    # Each batch maps event id to event time in days. Event 3 falls exactly on the watermark.
    for batch_index, event_days in enumerate([{1: 10}, {2: 0, 3: 9, 4: 9.5}]):
        event_times = {n: awkward.at(day * 86_400) for n, day in event_days.items()}
        feed.deliver(
            "search_queries",
            batch_index,
            [(n, n, t, "q", "pick") for n, t in event_times.items()],
        )
        feed.deliver(
            "result_requests",
            batch_index,
            [(n, n, t, beer_id) for n, t in event_times.items()],
        )
        for query in [
            job.start(availableNow=True)
            for job in (attempts_job, hourly_job, picks_job)
        ]:
            query.awaitTermination()

    def collect_ids(df):
        return sorted(row[0] for row in df.collect())

    assert (
        collect_ids(attempts_job.result())
        == collect_ids(picks_job.result().dropna(subset="request_id"))
        == [1, 4]
    )
    assert hourly_job.result().select("hour_start").distinct().count() == 2
    for job, name in zip(
        (attempts_job, hourly_job, picks_job, picks_job), ("searches", "requests") * 2
    ):
        late_df = LiveTable(spark, f"{job.output}/quarantine/{name}").read()
        assert (
            late_df.columns
            == {"searches": searches, "requests": requests}[name].columns
        )
        assert collect_ids(late_df) == [2, 3]


def test_late_events_are_detected_without_reading_the_checkpoint(
    spark, feed, monkeypatch
):
    def crash(batch_df, batch_id):
        batch_df.collect()
        raise InterruptedError

    monkeypatch.delattr(DataFrameReader, "text")
    job = site.fold_search_attempts(feed.stream("search_queries"), feed.output, "1 day")
    # Events are (id, session, day). Event 2 has a null session but still advances the watermark;
    # event 1 is delivered twice.
    batches = [[(1, 1, 9.75), (2, None, 10)], [(1, 1, 9.75), (3, 3, 9), (4, 4, 9.5)]]
    for batch_index, events in enumerate(batches):
        rows = [
            (n, session, awkward.at(day * 86_400), "q", None)
            for n, session, day in events
        ]
        feed.deliver("search_queries", batch_index, rows)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            replace(job, apply=crash).catch_up()
        job.catch_up()

    assert_rows_equal(
        records(job.result().select("session_id", "keystrokes")), [(1, 1), (4, 1)]
    )
    late_df = LiveTable(spark, f"{feed.output}/quarantine/searches").read()
    assert_rows_equal(records(late_df.select("query_id")), [(3,)])


def test_incremental_table_compacts_segments_and_ignores_replayed_batch(
    spark, tmp_path
):
    table = LiveTable(spark, str(tmp_path), lambda df: df.groupBy().sum("n").toDF("n"))
    for batch_id in (0, 1, 2, 3, 4, 5, 6, 7, 7, 8):
        table.start_from(create_dataframe(spark, "n bigint", [(100,)]))
        table.apply(create_dataframe(spark, "n bigint", [(1,)]), batch_id)
    assert records(table.read()) == [{"n": 109}]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 3


def test_compacted_segments_are_deleted_at_next_compaction(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path), sum_by_keys("key"))
    for batch_id in range(16):
        table.apply(
            create_dataframe(spark, "key int, n bigint", [(0, 1)]),
            batch_id,
            is_merged=True,
        )
    tags = [
        version.tag for version in SnapshotTable(spark, f"{tmp_path}/pieces").versions()
    ]
    assert tags == ["0_to_7", *(f"{n}_to_{n}" for n in range(8, 15)), "8_to_15"]
    assert len(list(tmp_path.glob("pieces/0*"))) == len(tags)
    assert records(table.read()) == [{"key": 0, "n": 16}]


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, handmade, tmp_path, chosen
):
    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        session.conf.set(
            conf_key, f"org.apache.spark.sql.execution.streaming.state.{chosen}"
        )
    tables = Tables(session, handmade.folder)
    searches = tables.stream("search_queries")
    requests = tables.stream("result_requests")
    catalog = tables.read("beer_catalog")
    output_dir = str(tmp_path)
    assert site.count_hourly_recommendations(
        requests, catalog, output_dir
    ).remembers_events
    assert site.match_picks(searches, requests, catalog, output_dir).remembers_events
    site.fold_search_attempts(searches, output_dir).catch_up()
    offset_log = (tmp_path / "checkpoint/offsets/0").read_text()
    assert (chosen or "RocksDBStateStoreProvider") in offset_log
    assert (session.conf.get(conf_key, None) is None) == (chosen is None)


def get_neighbour_lists(rows):
    return [(row[:4], row[4], row[5:9], row[9]) for row in values(rows)]


def test_incremental_model_tracks_added_and_removed_beers_and_terms(
    spark, handmade, feed, monkeypatch
):
    tokenizer = Tokenizer.for_lemmas(feed.static)
    settings = ModelSettings(vocabulary_size=25)
    job = update_latent_model(
        feed.stream("beer_reviews"), tokenizer, feed.output, settings
    )
    delivered_rows = []
    plans = []
    original_read = LiveTable.read

    def spy_read(table, having=None):
        df = original_read(table, having)
        plans.extend([get_query_plan(df)] if "reviews" in df.columns else [])
        return df

    def deliver(rows):
        feed.deliver("beer_reviews", len(delivered_rows), rows)
        delivered_rows.extend(rows)

    def assert_matches_refit():
        neighbour_lists = get_neighbour_lists(records(job.catch_up()))
        refit = ReferenceModel(delivered_rows, ReferenceTokenizer(handmade), terms=25)
        assert_top_k(neighbour_lists, compute_pairwise_cosines(refit.p, refit.beers), 5)
        saved_corpus = LatentModel.load(spark, f"{feed.output}/model").corpus
        assert saved_corpus.matrix.to_local(len(refit.beers)) == pytest.approx(
            refit.weights
        )
        return refit

    def copy_review(beer_name, review_id, **overrides):
        template = next(row for row in delivered_rows if row["beer_name"] == beer_name)
        return template | {"review_id": review_id} | overrides

    monkeypatch.setattr(LiveTable, "read", spy_read)
    deliver(awkward.BEER_REVIEWS)
    first_model = assert_matches_refit()

    rare_term = min(
        {term for key in first_model.beers for term in first_model.bag_of(key)}
        - set(first_model.terms)
    )
    qualifying_review = copy_review("Twenty", 1)
    disqualifying_review = copy_review("Thirds", 2, avg_rating="0")
    deliver(
        [
            qualifying_review,
            disqualifying_review,
            copy_review("Ale 9", 4, text=f"quince {rare_term} " * 900),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(LatentModel, "save")
        job.catch_up()
    second_model = assert_matches_refit()
    assert len(set(first_model.beers) ^ set(second_model.beers)) == 2
    assert {"quince", rare_term} <= set(second_model.terms) - set(first_model.terms)

    sum_plans = [plan for plan in plans if "partial_sum" in plan]
    assert sum_plans and all(
        plan.index("partial_sum") < plan.index("LeftSemi") for plan in sum_plans
    )


def test_incremental_term_totals_are_computed_without_join(feed, monkeypatch):
    plans, original_apply = [], LiveTable.apply

    def spy_apply(table, changes, *args, **kwargs):
        if "doc_count" in changes.columns:
            plans.append(get_query_plan(changes))
            raise InterruptedError
        original_apply(table, changes, *args, **kwargs)

    monkeypatch.setattr(LiveTable, "apply", spy_apply)
    tokenizer = Tokenizer.for_lemmas(feed.static)
    job = update_latent_model(feed.stream("beer_reviews"), tokenizer, feed.output)
    feed.deliver("beer_reviews", 0, awkward.BEER_REVIEWS)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up()
    assert plans and "Join" not in plans[0]


def test_incremental_model_matches_refit_after_multiple_batches(
    spark, sample, tmp_path
):
    feed = MicroBatchFeed(spark, sample, tmp_path)
    rows = sample.rows("beer_reviews")
    tokenizer = Tokenizer.for_lemmas(feed.static)
    job = update_latent_model(feed.stream("beer_reviews"), tokenizer, feed.output)
    for start, end in pairwise(
        [0, len(rows) * 7 // 10, len(rows) * 9 // 10, len(rows)]
    ):
        feed.deliver("beer_reviews", start, rows[start:end])
        neighbours_df = job.catch_up()
    refit = ReferenceModel(rows, ReferenceTokenizer(sample))
    assert_top_k(
        get_neighbour_lists(records(neighbours_df)),
        compute_pairwise_cosines(refit.p, refit.beers),
        5,
        1e-3,
    )
