"""Streaming jobs that ingest reviews from dumps and page captures and aggregate them per beer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    posexplode_outer,
    sort_array,
    struct,
)

from maltlens.operators.joins import join_dimension
from maltlens.operators.ranking import keep_last
from maltlens.plans.crawl import review_blocks
from maltlens.plans.crawl.pages import parse_pages
from maltlens.plans.reviews.beers import beer_stats, is_eligible
from maltlens.plans.reviews.dump import (
    filter_accepted_lines,
    parse_dump,
    filter_rejected_lines,
)
from maltlens.plans.text.documents import partition_texts_by_beer, build_beer_index
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.schemas import BEER_KEY
from maltlens.sources.scratch import materialize
from maltlens.streaming.live_table import LiveTable, StreamJob, sum_by_keys


def load_reviews(lines: DataFrame, output: str) -> StreamJob:
    """Upsert reviews by `doc_id`, keeping the highest `line_id`. Invalid lines go to `quarantine`."""
    spark = lines.sparkSession
    keep_latest = partial(keep_last, key=["doc_id"], order=["line_id"])
    reviews_table = LiveTable(spark, f"{output}/reviews", keep_latest)
    quarantine_table = LiveTable(spark, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_dump(batch_df)
        quarantine_table.apply(filter_rejected_lines(parsed), batch_id)
        reviews_table.apply(filter_accepted_lines(parsed), batch_id)

    return StreamJob(lines, output, process_batch, reviews_table.read)


def extract_reviews(captures: DataFrame, output: str) -> StreamJob:
    """Extract reviews from each beer page's latest capture. Invalid blocks go to `quarantine`.

    A page's reviews are stored in one row, so a newer capture replaces them all, even if it has no
    reviews.
    """
    spark = captures.sparkSession
    keep_latest = partial(
        keep_last, key=["page_url"], order=["fetched_at", "capture_id"]
    )
    reviews_table = LiveTable(spark, f"{output}/reviews", keep_latest)
    quarantine_table = LiveTable(spark, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pages = materialize(parse_pages(batch_df, "review_blocks"))
        quarantine_table.apply(
            review_blocks.rejected_blocks(pages, "capture_id"), batch_id
        )
        reviews = review_blocks.reviews(pages, "capture_id")
        review_struct = struct(*reviews.drop("page_url", "other_subscores").columns)
        reviews_by_page = reviews.groupBy("page_url").agg(
            collect_list(review_struct).alias("reviews")
        )
        page_metadata = pages.select(
            col("url").alias("page_url"), "fetched_at", "capture_id"
        )
        reviews_table.apply(
            page_metadata.join(reviews_by_page, "page_url", "left"),
            batch_id,
            is_merged=True,
        )

    def read_result() -> DataFrame:
        return reviews_table.read().select("page_url", inline("reviews"))

    return StreamJob(captures, output, process_batch, read_result)


def get_beer_stats_table(spark: SparkSession, output: str) -> LiveTable:
    """Return the table that `track_beer_stats` maintains in `output`."""
    # Review counts only increase, so the row with the highest count is the latest.
    keep_latest = partial(keep_last, key=BEER_KEY, order=["review_count"])
    return LiveTable(spark, f"{output}/beer_stats", keep_latest)


def track_beer_stats(
    reviews: DataFrame, output: str, settings: ModelSettings = PRODUCTION_SETTINGS
) -> StreamJob:
    """Maintain each beer's review count, mean rating, eligibility and latest scrape time."""
    stats = beer_stats(reviews, F.max("scraped_at").alias("last_scraped_at")).select(
        "beer.*",
        "review_count",
        "mean_rating",
        is_eligible(settings).alias("eligible"),
        "last_scraped_at",
    )
    table = get_beer_stats_table(reviews.sparkSession, output)
    return StreamJob(stats, output, table.apply, table.read, output_mode="update")


def get_term_count_table(spark: SparkSession, output: str) -> LiveTable:
    """Return the table of occurrence counts (`n`) and review counts (`reviews`) per beer and term."""
    return LiveTable(spark, f"{output}/term_counts", sum_by_keys("beer", "term"))


def compute_term_count_deltas(reviews: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Compute the increments that a batch of reviews adds to the term count table."""
    beers = build_beer_index(reviews)
    return restore_beer_keys(count_terms_by_beer_id(reviews, beers, tokenizer), beers)


def count_terms_by_beer_id(
    reviews: DataFrame, beers: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return materialized term count deltas, keyed by the surrogate `beer_id` from `beers`."""
    term_lists = tokenizer.term_lists(partition_texts_by_beer(reviews, beers))
    # Sorting makes repeated terms adjacent, so counting first occurrences counts each review once.
    sorted_terms = term_lists.select("beer_id", sort_array("terms").alias("terms"))
    exploded_terms = sorted_terms.select(
        "*", posexplode_outer("terms").alias("place", "term")
    )
    is_first = ~get("terms", col("place") - 1).eqNullSafe(col("term"))
    counts = exploded_terms.groupBy("beer_id", "term").agg(
        count("*").alias("n"), count_if(is_first).alias("reviews")
    )
    return materialize(counts.dropna(subset="term"))


def restore_beer_keys(counts: DataFrame, beers: DataFrame) -> DataFrame:
    """Replace `beer_id` with the natural key `beer` to match the term count table's schema."""
    return join_dimension(counts, beers, "beer_id").select(
        "beer", "term", "n", "reviews"
    )


def track_term_counts(
    reviews: DataFrame, tokenizer: Tokenizer, output: str
) -> StreamJob:
    """Maintain term counts per beer, so that a refit doesn't have to tokenize old reviews again.

    Counts are additive, so each batch writes its own deltas and the stream is stateless.
    """
    table = get_term_count_table(reviews.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            compute_term_count_deltas(batch_df, tokenizer), batch_id, is_merged=True
        )

    def read_result() -> DataFrame:
        return table.read().select("beer.*", "term", "n", "reviews")

    return StreamJob(reviews, output, process_batch, read_result)
