"""Build serving artifacts once from the input tables, then query only the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from maltlens.plans.latent.model import LatentModel, read_beer_vector
from maltlens.plans.recommend.jobs import build_recommendations
from maltlens.plans.recommend.similarity import get_most_reviewed_beer_id
from maltlens.plans.serving import from_catalog
from maltlens.plans.text.tokens import Tokenizer
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import Tables


def _save_and_reload_model(tables: Tables) -> LatentModel:
    return LatentModel.load(tables.spark, LatentModel.from_tables(tables).save())


def search_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table, then resolve each search through its suggestions to a results page."""
    tables = Tables(spark, data_dir)
    catalog = build_recommendations(tables, create_scratch_folder(spark))
    return from_catalog.search_to_results(tables.read("search_queries"), catalog)


def beer_coordinates(
    spark: SparkSession, data_dir: str, beer_id: int | None = None
) -> DataFrame:
    """Return a beer's saved latent factors by component, defaulting to the most reviewed beer."""
    model = LatentModel.from_tables(Tables(spark, data_dir))
    target_id = get_most_reviewed_beer_id(model) if beer_id is None else beer_id
    return read_beer_vector(spark, model.save(), target_id)
