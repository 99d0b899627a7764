"""Command-line interface to run a batch or streaming job, or publish the result of a query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from maltlens.plans.catalog.ids import assign_stable_ids
from maltlens.plans.catalog.requests import build_results_pages
from maltlens.plans.catalog.store import upsert_catalog
from maltlens.plans.crawl.walk import store_crawled_reviews, write_frontier
from maltlens.plans.latent.model import LatentModel
from maltlens.plans.recommend import evaluation, jobs, newcomers, similarity
from maltlens.plans.reviews.dump import load_dump
from maltlens.plans.reviews.export import export_csv, export_json_lines
from maltlens.plans.reviews.flatten import flatten_documents
from maltlens.plans.reviews.merge import merge_dump
from maltlens.plans.reviews.quality import validate_fields
from maltlens.plans.search.suggestions import apply_to_searches, site_suggestions
from maltlens.plans.serving import from_catalog, from_model
from maltlens.plans.text.documents import build_documents
from maltlens.plans.text.tokens import Tokenizer
from maltlens.session import get_or_create_session
from maltlens.settings import OVERVIEW_SETTINGS, ModelSettings
from maltlens.sources.snapshots import publish
from maltlens.sources.tables import Tables
from maltlens.streaming import latent_model, reviews, site
from maltlens.streaming.live_table import StreamJob

_QUERY_PACKAGES = (
    "crawl reviews text latent recommend serving catalog search learning".split()
)


@dataclass(frozen=True)
class Jobs:
    """CLI subcommands, one per public method. Method docstrings are used as help text."""

    tables: Tables
    output: str
    settings: ModelSettings
    file_format: str
    horizon: str | None
    beer_id: int | None
    count: int

    def crawl_to_store(self) -> DataFrame:
        """Overwrite the review store with the reviews extracted from site_pages."""
        return store_crawled_reviews(self.tables.read("site_pages"), self.output)

    def crawl_frontier(self) -> DataFrame:
        """List the URLs still to be fetched for the crawl in site_pages."""
        return write_frontier(self.tables.read("site_pages"), self.output)

    def load_dump(self) -> DataFrame:
        """Load review_dump into a typed table and quarantine the bad lines."""
        return load_dump(self.tables.read_dump(self.file_format), self.output)

    def flatten_dump(self) -> DataFrame:
        """Flatten review_dump into a table with one column per field."""
        return flatten_documents(self.tables.read_dump(self.file_format), self.output)

    def merge_dump(self) -> DataFrame:
        """Merge review_dump into a store initialized from beer_reviews."""
        lines = self.tables.read_dump(self.file_format)
        return merge_dump(self.tables.read("beer_reviews"), lines, self.output)

    def validate_reviews(self) -> DataFrame:
        """Cast the numeric fields of beer_reviews and report invalid values."""
        return validate_fields(self.tables.read("beer_reviews"), self.output)

    def export_csv(self) -> DataFrame:
        """Export beer_reviews as indexed CSV."""
        return export_csv(self.tables.read("beer_reviews"), self.output)

    def export_json(self) -> DataFrame:
        """Export beer_reviews in the JSON Lines format that the model jobs accept."""
        return export_json_lines(self.tables.read("beer_reviews"), self.output)

    def build_documents(self) -> DataFrame:
        """Aggregate the terms in beer_reviews into one document per eligible beer."""
        reviews_df = self.tables.read_reviews(self.file_format)
        return build_documents(
            reviews_df, self._tokenizer(), self.output, self.settings
        )

    def build_recommendations(self) -> DataFrame:
        """Fit the model to beer_reviews and publish the serving table."""
        return jobs.build_recommendations(
            self.tables, self.output, self.settings, self.file_format
        )

    def crawl_to_recommendations(self) -> DataFrame:
        """Run the end-to-end pipeline from site_pages to the serving table."""
        return jobs.build_recommendations_from_crawl(
            self.tables, self.output, self.settings
        )

    def refresh_recommendations(self) -> DataFrame:
        """Merge review_dump, refit, and republish using the ids from beer_catalog."""
        return jobs.refresh_recommendations(
            self.tables, self.output, self.settings, self.file_format
        )

    def documents_to_recommendations(self) -> DataFrame:
        """Fit the model to the saved beer_documents and publish the serving table."""
        documents = self.tables.read("beer_documents")
        return jobs.counts_to_recommendations(
            documents, documents, self.output, self.settings
        )

    def counts_to_recommendations(self) -> DataFrame:
        """Fit the model to the streaming output tables term_counts and beer_stats."""
        spark = self.tables.spark
        table_path = self.tables.path
        counts = (
            reviews.get_term_count_table(spark, table_path("term_counts"))
            .read()
            .select("*", "beer.*")
        )
        stats = reviews.get_beer_stats_table(spark, table_path("beer_stats")).read()
        return jobs.counts_to_recommendations(counts, stats, self.output, self.settings)

    def evaluate(self) -> DataFrame:
        """Evaluate the model against a popularity baseline on a held-out fifth of beer_reviews."""
        reviews_df = self.tables.read("beer_reviews")
        return evaluation.evaluate(
            reviews_df, self._tokenizer(), self.output, self.settings
        )

    def compare_catalogs(self) -> DataFrame:
        """Report the differences between beer_catalog and new_catalog."""
        current_catalog, new_catalog = map(
            self.tables.read, ("beer_catalog", "new_catalog")
        )
        return publish(
            evaluation.diff_catalogs(current_catalog, new_catalog), self.output
        )

    def suggest(self) -> DataFrame:
        """Generate suggestions for search_queries from beer_catalog."""
        searches, catalog = map(self.tables.read, ("search_queries", "beer_catalog"))
        return publish(
            apply_to_searches(site_suggestions, searches, catalog), self.output
        )

    def results(self) -> DataFrame:
        """Build results pages for result_requests from beer_catalog."""
        requests, catalog = map(self.tables.read, ("result_requests", "beer_catalog"))
        return publish(build_results_pages(requests, catalog), self.output)

    def search_to_results(self) -> DataFrame:
        """Resolve search_queries to suggestions, then to results pages from beer_catalog."""
        searches, catalog = map(self.tables.read, ("search_queries", "beer_catalog"))
        return publish(from_catalog.search_to_results(searches, catalog), self.output)

    def taste_search(self) -> DataFrame:
        """Recommend beers for taste_queries using the saved model."""
        taste_queries = self.tables.read("taste_queries")
        return publish(
            newcomers.for_tastes(self._model(), taste_queries, self._tokenizer()),
            self.output,
        )

    def rank_beers(self) -> DataFrame:
        """Rank the saved model's beers by similarity to --beer-id (default: the most reviewed)."""
        model = self._model()
        query_id = (
            similarity.get_most_reviewed_beer_id(model)
            if self.beer_id is None
            else self.beer_id
        )
        ranked = similarity.rank_by_similarity(
            model.overview(OVERVIEW_SETTINGS.components), query_id
        )
        return publish(ranked, self.output)

    def recommend(self) -> DataFrame:
        """Recommend beers for taste_queries, result_requests and the authors in beer_reviews."""
        inputs = (
            *map(self.tables.read, ("taste_queries", "beer_reviews")),
            self._requested(),
        )
        return publish(
            from_model.recommend(self._model(), self._tokenizer(), *inputs), self.output
        )

    def inspect_beers(self) -> DataFrame:
        """Look up --count model beers starting at --beer-id (default: those in result_requests)."""
        if self.beer_id is None:
            beers = from_model.inspect_requested(self._model(), self._requested())
        else:
            beers = from_model.inspect_range(self._model(), self.beer_id, self.count)
        return publish(beers, self.output)

    def assign_ids(self) -> DataFrame:
        """Assign a stable id to each beer in beer_reviews, preserving the ids in beer_catalog."""
        reviews_df = self.tables.read("beer_reviews")
        catalog = self.tables.read("beer_catalog")
        return assign_stable_ids(reviews_df, catalog, self.output)

    def publish_catalog(self) -> DataFrame:
        """Upsert catalog_updates into a store initialized from beer_catalog."""
        catalog = self.tables.read("beer_catalog")
        updates = self.tables.read("catalog_updates")
        return upsert_catalog(catalog, updates, self.output)

    def stream_load_reviews(self) -> StreamJob:
        """Incrementally load the review_dump stream into a review table."""
        return reviews.load_reviews(self.tables.stream("review_dump"), self.output)

    def stream_extract_reviews(self) -> StreamJob:
        """Incrementally extract each page's reviews from the site_pages stream."""
        return reviews.extract_reviews(self.tables.stream("site_pages"), self.output)

    def stream_beer_stats(self) -> StreamJob:
        """Incrementally update per-beer statistics from the beer_reviews stream."""
        review_stream = self.tables.stream("beer_reviews")
        return reviews.track_beer_stats(review_stream, self.output, self.settings)

    def stream_term_counts(self) -> StreamJob:
        """Incrementally update per-beer term counts from the beer_reviews stream."""
        review_stream = self.tables.stream("beer_reviews")
        return reviews.track_term_counts(review_stream, self._tokenizer(), self.output)

    def stream_update_latent_model(self) -> StreamJob:
        """Update beer vectors and nearest neighbours from the beer_reviews stream."""
        review_stream = self.tables.stream("beer_reviews")
        tokenizer = self._tokenizer()
        return latent_model.update_latent_model(
            review_stream, tokenizer, self.output, self.settings
        )

    def stream_publish_catalog(self) -> StreamJob:
        """Upsert the catalog_updates stream into a store initialized from beer_catalog."""
        catalog = self.tables.read("beer_catalog")
        updates = self.tables.stream("catalog_updates")
        return site.publish_catalog(catalog, updates, self.output)

    def stream_hourly_recommendations(self) -> StreamJob:
        """Count hourly impressions per beer from the result_requests stream."""
        requests = self.tables.stream("result_requests")
        catalog = self.tables.read("beer_catalog")
        return site.count_hourly_recommendations(
            requests, catalog, self.output, self.horizon
        )

    def stream_pick_requests(self) -> StreamJob:
        """Join the selections in the search_queries stream to the result_requests stream."""
        searches, requests = map(
            self.tables.stream, ("search_queries", "result_requests")
        )
        catalog = self.tables.read("beer_catalog")
        return site.match_picks(searches, requests, catalog, self.output, self.horizon)

    def stream_search_attempts(self) -> StreamJob:
        """Sessionize keystrokes from the search_queries stream into search attempts."""
        searches = self.tables.stream("search_queries")
        return site.fold_search_attempts(searches, self.output, self.horizon)

    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.for_lemmas(self.tables)

    def _model(self) -> LatentModel:
        return LatentModel.load(self.tables.spark, self.tables.path("model"))

    def _requested(self) -> DataFrame:
        requests, catalog = map(self.tables.read, ("result_requests", "beer_catalog"))
        return from_model.requested_beers(requests, catalog)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    packages = [*(f"plans.{subpackage}" for subpackage in _QUERY_PACKAGES), "streaming"]
    modules = [import_module(f"maltlens.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _table_location(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not path:
        raise argparse.ArgumentTypeError("expected NAME=PATH")
    return name, path


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data", help="folder that holds the input tables as NAME.parquet"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=PATH",
        help="another place for one input table, or that of the saved model; may be repeated",
    )
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="json: the dump, or the model's reviews, are JSON-lines files",
    )
    model_group = parser.add_argument_group("model settings")
    for setting in fields(ModelSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        model_group.add_argument(
            flag, type=setting.type, default=setting.default, help="%(default)s"
        )
    lookup_group = parser.add_argument_group("lookups in a saved model")
    lookup_group.add_argument(
        "--beer-id", type=int, help="a beer's id, which is its position from 0"
    )
    lookup_group.add_argument(
        "--count", type=int, default=1, help="how many beers from that one on"
    )
    stream_group = parser.add_argument_group("streams")
    stream_group.add_argument(
        "--every", help='keep running, with a batch every so often: "1 minute"'
    )
    stream_group.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )
    stream_group.add_argument(
        "--horizon", help='forget searches and requests after so long: "7 days"'
    )
    stream_group.add_argument(
        "--snapshot", help="after catching up, publish the result as a table here"
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="maltlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            command = name.replace("_", "-")
            job_parser = subparsers.add_parser(
                command, help=job.__doc__, parents=[_build_common_parser()]
            )
            job_parser.set_defaults(job=job)
    query_parser = subparsers.add_parser(
        "query", help="Publish the result of one named query."
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", required=True, help="folder for the result table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Without `--every`, a stream processes the available data and stops."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("maltlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session(
        f"maltlens {args.command}"
    )
    if args.command == "query":
        publish(discover_queries()[args.name](spark, args.data), args.output)
        return

    tables = Tables(spark, args.data, args.files_per_batch, **dict(args.table))
    settings = ModelSettings(
        *(getattr(args, setting.name) for setting in fields(ModelSettings))
    )
    job_options = args.format, args.horizon, args.beer_id, args.count
    result = args.job(Jobs(tables, args.output, settings, *job_options))
    if isinstance(result, StreamJob) and args.every:
        result.start(processingTime=args.every).awaitTermination()
    elif isinstance(result, StreamJob):
        result.start(availableNow=True).awaitTermination()
        if args.snapshot:
            publish(result.result(), args.snapshot)
