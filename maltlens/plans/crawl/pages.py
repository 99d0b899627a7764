"""Select and parse the latest page for each URL in the crawler's fetch log."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, max_by, struct, when

from maltlens.operators.markup import extract_html_fields
from maltlens.operators.ranking import top_k
from maltlens.operators.sizing import fits_broadcast, spread
from maltlens.plans.crawl import site


def is_usable() -> Column:
    """Return a predicate for captures with HTTP status 200 and non-null HTML."""
    return (col("http_status") == 200) & col("html").isNotNull()


def recency_key() -> Column:
    """Return the sort key that orders a URL's captures from oldest to newest."""
    return struct("fetched_at", "capture_id")


def get_latest_pages(captures: DataFrame) -> DataFrame:
    """Return each URL's `kind`, number of `captures` and latest usable capture, if any."""
    latest = max_by(struct("capture_id", "html"), when(is_usable(), recency_key()))
    pages = captures.groupBy("url").agg(
        latest.alias("page"), count("*").alias("captures")
    )
    kind = site.page_kind(col("url")).alias("kind")
    return pages.select("url", kind, "page.capture_id", "captures", "page.html")


def parse_pages(captures: DataFrame, *fields: str, versions: int = 1) -> DataFrame:
    """Extract the named `site.PAGE_SELECTORS` fields from the latest pages of the matching kinds.

    Other page kinds are filtered out at the scan, and HTML is parsed without shuffling it by URL.
    If the latest capture ids are small enough to broadcast, older captures are never parsed;
    otherwise only the extracted fields are shuffled to select the latest captures.

    Args:
        versions: number of usable captures to read per URL; `age` is 1 for the latest.
    """
    selectors = {name: site.PAGE_SELECTORS[name] for name in fields}
    url = col("url")
    kinds = sorted({kind for kind, _ in selectors.values()})
    usable = captures.filter(
        is_usable() & reduce(or_, (site.is_page_kind(url, k) for k in kinds))
    )
    kind = site.page_kind(url).alias("kind")
    pages = usable.select(url, kind, "fetched_at", "capture_id", "html")

    def keep_latest(df: DataFrame) -> DataFrame:
        return top_k(
            df, ["url"], [desc("fetched_at"), desc("capture_id")], versions, "age"
        )

    latest_ids = keep_latest(pages.drop("html")).select("capture_id", "age")
    if fits_broadcast(latest_ids):
        return extract_html_fields(
            spread(pages).join(broadcast(latest_ids), "capture_id"), selectors
        )
    return keep_latest(extract_html_fields(spread(pages), selectors))
