"""Entry points for review store jobs and reports that read their tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from maltlens.plans.reviews import beers, export, quality
from maltlens.plans.reviews.dump import load_dump
from maltlens.plans.reviews.flatten import flatten_documents
from maltlens.plans.reviews.merge import REFRESHED_FIELDS, merge_dump
from maltlens.plans.reviews.summary import summarize_reviews
from maltlens.sources.schemas import BEER_KEY
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import read_table, read_tables


def load_review_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump and return each line as a typed review or with its quarantine reason."""
    return load_dump(
        read_table(spark, data_dir, "review_dump"), create_scratch_folder(spark)
    )


def flatten_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the dump over the union of all document fields and return it in long format."""
    return flatten_documents(
        read_table(spark, data_dir, "review_dump"), create_scratch_folder(spark)
    )


def merge_recrawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into the review store and return every row with its merge action."""
    stored, lines = read_tables(spark, data_dir, "beer_reviews", "review_dump")
    merged = merge_dump(stored, lines, create_scratch_folder(spark))
    return merged.select(
        "review_id", "line_id", "action", *BEER_KEY, *REFRESHED_FIELDS, "text"
    )


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the review store to CSV with a row index and read it back."""
    return export.export_csv(
        read_table(spark, data_dir, "beer_reviews"), create_scratch_folder(spark)
    )


def export_reviews_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scraped fields in the JSON-lines format the model jobs accept and read them back."""
    reviews = read_table(spark, data_dir, "beer_reviews")
    return export.export_json_lines(reviews, create_scratch_folder(spark))


def collect_beer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beer's raw review texts in chunks matching the site's page size."""
    return export.chunk_review_texts(read_table(spark, data_dir, "beer_reviews"))


def validate_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, valid and invalid values of each numeric field."""
    reviews = read_table(spark, data_dir, "beer_reviews")
    return quality.validate_fields(reviews, create_scratch_folder(spark))


def repeated_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates inflate each beer's review count."""
    return quality.count_duplicate_reviews(read_table(spark, data_dir, "beer_reviews"))


def eligible_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beers with more than 20 reviews and a mean rating of at least 3, with zero-based ids."""
    stats = beers.beer_stats(read_table(spark, data_dir, "beer_reviews"))
    return beers.assign_eligible_beer_ids(stats).select(
        "beer_id", "beer.*", "review_count", "mean_rating"
    )


def ids_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics for every reviewed beer, with a contiguous id range per style."""
    stats = beers.beer_stats(read_table(spark, data_dir, "beer_reviews"))
    return beers.assign_beer_ids_by_style(stats).select(
        "beer_id", "beer.*", "review_count", "mean_rating"
    )


def best_beers_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten eligible beers per style by mean review score."""
    return beers.get_top_beers_by_style(read_table(spark, data_dir, "beer_reviews"))


def approx_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review counts, distinct reviewers and score quantiles by state and style, with subtotals."""
    return summarize_reviews(read_table(spark, data_dir, "beer_reviews"))
