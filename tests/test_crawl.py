import pytest

from maltlens.plans.crawl import queries
from maltlens.plans.crawl.walk import store_crawled_reviews
from maltlens.sources.snapshots import SnapshotTable, publish
from tests.support import awkward
from tests.support.awkward_site import BASE_URL, CAPTURES, OFFSET_QUERY
from tests.support.compare import assert_rows_equal
from tests.support.plain_crawl import PlainSite
from tests.support.tables import create_dataframe, records, write_tables


@pytest.fixture(scope="module")
def plain_site(dataset, selected):
    dataset.run_ahead(getattr(queries, name) for name in reversed(selected("name")))
    return PlainSite(dataset.rows("site_pages"))


@pytest.mark.parametrize(
    "name", [name for name in vars(PlainSite) if not name.startswith("_")]
)
def test_query_matches_reference(dataset, plain_site, name):
    expected = list(getattr(plain_site, name)())
    assert expected
    assert_rows_equal(dataset.run(getattr(queries, name)), expected)


def test_crawl_overwrites_store_keeps_unknown_subscores_and_quarantines_invalid_blocks(
    spark, handmade, tmp_path
):
    publish(spark.range(3), f"{tmp_path}/reviews")
    store_crawled_reviews(
        create_dataframe(spark, "site_pages", CAPTURES), str(tmp_path)
    )

    reviews = records(SnapshotTable(spark, f"{tmp_path}/reviews").read())
    assert len(reviews) == len(
        list(PlainSite(handmade.rows("site_pages")).crawl_to_review_store())
    )
    other_subscores = [
        dict(row["other_subscores"]) for row in reviews if row["other_subscores"]
    ]
    assert other_subscores == [{"Look": "1", "": "x", "other": "2"}]

    quarantine = records(SnapshotTable(spark, f"{tmp_path}/quarantine").read())
    rejected = [
        row
        for row in quarantine
        if row["page_url"] == f"{BASE_URL}/beer/1/{OFFSET_QUERY}25"
    ]
    reasons = [
        row["reason"] for row in sorted(rejected, key=lambda row: row["block_no"])
    ]
    assert reasons == ["bad_score"] * 4 + ["bad_subscores"] * 4 + [
        "bad_score",
        "no_body",
    ]


def test_follows_links_with_query_params_named_like_html_entities(spark, tmp_path):
    # Synthetic pages for a site with a single state.
    region_path = "/directory/?c=US&region=CA&section=2"
    listing_path = "/list/?state=CA&copy=1&page=1"
    pages = {
        "/home/": f'<div class="break"><a href="{region_path}">California</a></div>',
        region_path: '<table><table><a href="/list/?state=CA&copy=1&amp;page=1">Breweries (1)</a>',
        listing_path: "<table><tr><tr><tr><tr></table>",
    }
    captures = [
        (n, BASE_URL + path, awkward.at(n), 200, html)
        for n, (path, html) in enumerate(pages.items())
    ]
    listings_df = queries.follow_listing_pages(
        spark, write_tables(tmp_path, site_pages=captures)
    )
    assert_rows_equal(
        records(listings_df), [("California", BASE_URL + listing_path, 0, None)]
    )
