"""Jobs that build and publish the serving table.

Each job writes under one `output` folder: the serving table to `catalog` and the model to `model`.
A run is identified by a fingerprint of its input files and settings, so a restarted job resumes
after its last completed stage. Readers see the previous `catalog` until the new one is complete.
"""

from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame

from maltlens.plans.crawl.walk import store_crawled_reviews
from maltlens.plans.latent.model import LatentModel
from maltlens.plans.recommend.records import records_under_served_ids, serving_records
from maltlens.plans.recommend.similarity import latent_neighbours
from maltlens.plans.reviews.merge import merge_dump
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.stages import Stages, fingerprint
from maltlens.sources.tables import REVIEW_FORMATS, Tables


def _start_run(
    tables: Tables, source_table: str, output: str, settings: ModelSettings
) -> Stages:
    paths = [tables.path(name) for name in (source_table, "stop_words", "noun_lexicon")]
    return Stages(tables.spark, output, fingerprint(tables.spark, paths, settings))


def _fit_and_publish(
    build_corpus: Callable[[Stages], Corpus],
    run: Stages,
    build_records: Callable[[Corpus, DataFrame], DataFrame] = serving_records,
) -> DataFrame:
    def build_catalog() -> DataFrame:
        stages = Stages(run.spark, f"{run.folder}/model", run.run_key)
        corpus = build_corpus(stages)
        model = LatentModel(corpus)
        model.save()
        return build_records(
            corpus, stages.table("neighbours", lambda: latent_neighbours(model))
        )

    return run.table("catalog", build_catalog)


def _make_corpus_builder(
    reviews: DataFrame, tables: Tables, settings: ModelSettings
) -> Callable[[Stages], Corpus]:
    return partial(Corpus.from_reviews, reviews, Tokenizer.for_lemmas(tables), settings)


def build_recommendations(
    tables: Tables,
    output: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Fit the model on `beer_reviews`, overwrite the serving table and return the published table.

    Args:
        file_format: "parquet" for a table of reviews, or "json" for JSON-lines files.
    """
    run = _start_run(tables, "beer_reviews", output, settings)
    return _fit_and_publish(
        _make_corpus_builder(tables.read_reviews(file_format), tables, settings), run
    )


def counts_to_recommendations(
    counts: DataFrame,
    stats: DataFrame,
    output: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Build the serving table from stored term counts and beer statistics, without reading reviews.

    Saved beer documents can be passed as both `counts` and `stats`. Alternatively, pass the outputs
    of the term count and beer statistics streams.
    """
    spark = counts.sparkSession
    files = (*counts.inputFiles(), *stats.inputFiles())
    folders = sorted({file.rpartition("/")[0] for file in files})
    run = Stages(
        spark, output, fingerprint(spark, list(map(unquote, folders)), settings)
    )
    return _fit_and_publish(partial(Corpus.from_counts, counts, stats, settings), run)


def build_recommendations_from_crawl(
    tables: Tables, output: str, settings: ModelSettings = PRODUCTION_SETTINGS
) -> DataFrame:
    """Extract reviews from `site_pages` to JSON lines in `reviews`, then build the serving table."""
    run = _start_run(tables, "site_pages", output, settings)
    if not run.is_finished("reviews"):
        pages = tables.read("site_pages")
        store_crawled_reviews(pages, output, REVIEW_FORMATS["json"], run.run_key)
    reviews = Tables(tables.spark, beer_reviews=f"{output}/reviews").read_reviews(
        "json"
    )
    return _fit_and_publish(_make_corpus_builder(reviews, tables, settings), run)


def refresh_recommendations(
    tables: Tables,
    output: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
    file_format: str = "parquet",
) -> DataFrame:
    """Upsert `review_dump` into the review store, refit, and republish with existing ids preserved.

    The first refresh initializes the tables in `output` from `beer_reviews` and `beer_catalog`;
    later runs update them. Beers that are no longer eligible are dropped from the serving table.

    Args:
        file_format: "parquet" for a table of dump lines, or "json" for the exported files.
    """
    run = _start_run(tables, "review_dump", output, settings)
    serving_table = SnapshotTable(tables.spark, f"{output}/catalog")
    if serving_table.current() is None:
        serving_table.publish(tables.read("beer_catalog"), "initial")
    review_store = SnapshotTable(tables.spark, f"{output}/reviews")
    if not run.is_finished("reviews"):
        merge_dump(
            tables.read("beer_reviews"),
            tables.read_dump(file_format),
            output,
            run.run_key,
        )

    def build_records(corpus: Corpus, neighbours: DataFrame) -> DataFrame:
        return records_under_served_ids(corpus, neighbours, serving_table.read())

    return _fit_and_publish(
        _make_corpus_builder(review_store.read(), tables, settings), run, build_records
    )
