"""Tests for physical plan properties that determine performance at scale."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, unhex, when

from maltlens.plans.crawl import pages
from maltlens.plans.crawl.queries import extract_beers
from maltlens.plans.reviews.beers import beer_stats, assign_eligible_beer_ids
from maltlens.plans.reviews.merge import refresh_reviews
from maltlens.plans.text.documents import (
    count_terms,
    partition_texts_by_beer,
    build_beer_index,
)
from maltlens.plans.text.queries import review_words
from maltlens.plans.text.tokens import Tokenizer
from maltlens.sources.schemas import BEER_KEY
from tests.support.compare import get_query_plan


def test_beer_stats_prunes_text_column(sample):
    plan = get_query_plan(beer_stats(sample.tables.read("beer_reviews")), "formatted")
    columns = re.findall(r"(\w+):string", re.search("ReadSchema: .*", plan)[0])
    assert columns == ["brewery_name", "beer_name", "state", "beer_style", "avg_rating"]


def test_count_terms_runs_in_jvm_and_tokenizes_once(sample):
    reviews = sample.tables.read("beer_reviews")
    tokenizer = Tokenizer.for_lemmas(sample.tables)
    plan = get_query_plan(count_terms(reviews, build_beer_index(reviews), tokenizer))
    assert plan.count("regexp_extract_all") == 1
    assert "partial_count" in plan
    assert not re.search("Python|Arrow", plan)


def test_order_preserving_lemmatization_does_not_shuffle(sample):
    texts = sample.tables.read("beer_reviews").select("review_id", "text")
    assert "Exchange" not in get_query_plan(
        Tokenizer.for_lemmas(sample.tables).term_lists(texts)
    )


def test_page_filters_are_pushed_down_and_pages_are_parsed_once(sample):
    beers = extract_beers(sample.spark, sample.folder)
    pushed_filters = re.search("PushedFilters: .*", get_query_plan(beers, "formatted"))[
        0
    ]
    assert "EqualTo(http_status,200)" in pushed_filters
    assert "StringStartsWith(url,https://reviews.example/brewery/)" in pushed_filters
    assert get_query_plan(beers).count("MapInArrow") == 1


def get_pre_shuffle_plan(plan):
    """Return the part of a linear query plan that runs before the first hash shuffle."""
    return plan.rpartition("Exchange hashpartitioning")[2]


def test_raw_pages_are_parsed_before_shuffle(sample, handmade, monkeypatch):
    # Input is repartitioned before parsing only when the files are too small to use all cores.
    monkeypatch.setattr(pages, "spread", lambda df: df)
    large_input_plan = get_query_plan(
        pages.parse_pages(handmade.tables.read("site_pages"), "beer_rows")
    )
    assert "MapInArrow" in get_pre_shuffle_plan(large_input_plan)
    small_input_plan = get_query_plan(
        pages.parse_pages(sample.tables.read("site_pages"), "beer_rows"), "formatted"
    )
    assert not re.search(r"Exchange\nInput .*html", small_input_plan)


def test_ineligible_beers_are_filtered_before_shuffle_and_text_is_not_hashed(sample):
    reviews = sample.tables.read("beer_reviews")
    plan = get_query_plan(
        partition_texts_by_beer(reviews, assign_eligible_beer_ids(beer_stats(reviews)))
    )
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("Inner")
        < plan.index("FileScan")
    )
    assert not re.search(r"xxhash64\([^)]*text", plan)


def test_text_shuffle_excludes_beer_key_columns(sample):
    reviews = sample.tables.read("beer_reviews")
    plan = get_query_plan(
        partition_texts_by_beer(reviews, build_beer_index(reviews)), "formatted"
    )
    [shuffle_input] = re.findall(r" Exchange\nInput .*text.*", plan)
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {
        "text",
        "review_id",
        "beer_id",
        "_place",
    }


def test_merge_hashes_each_stored_text_once(handmade):
    stored = handmade.tables.read("beer_reviews")
    latest = stored.withColumns(
        {"identity": unhex("text"), "line_id": col("review_id")}
    )
    assert get_query_plan(refresh_reviews(stored, latest)).count("sha2(") == 1


def test_stop_word_removal_runs_in_jvm(sample):
    plan = get_query_plan(review_words(sample.spark, sample.folder))
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow", plan)


def test_duplicate_reviews_do_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_name = when(col("id") % 2 == 0, "busy").otherwise(
        (col("id") % 500).cast("string")
    )
    key_columns = (skewed_name.alias(column) for column in BEER_KEY)
    reviews = session.range(40_000).select(
        col("id").alias("review_id"), *key_columns, skewed_name.alias("text")
    )
    partition_sizes = (
        partition_texts_by_beer(reviews, build_beer_index(reviews))
        .groupBy(spark_partition_id())
        .count()
    )
    max_partition_rows, total_rows = partition_sizes.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 40_000
    assert max_partition_rows < total_rows / 4
