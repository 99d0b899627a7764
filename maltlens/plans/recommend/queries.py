"""Entry points for recommendation jobs and reports that read their tables from `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from maltlens.operators.neighbours import knn_self_join
from maltlens.plans.latent.model import LatentModel
from maltlens.plans.recommend import evaluation, jobs, similarity
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.documents import build_documents
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import OVERVIEW_SETTINGS, PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import Tables, read_table


def build_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table: each eligible beer's top seven terms and five most similar beers."""
    return jobs.build_recommendations(
        Tables(spark, data_dir), create_scratch_folder(spark)
    )


def crawl_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table end to end from the crawled pages."""
    return jobs.build_recommendations_from_crawl(
        Tables(spark, data_dir), create_scratch_folder(spark)
    )


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a new crawl and rebuild the serving table, preserving existing beer ids."""
    return jobs.refresh_recommendations(
        Tables(spark, data_dir), create_scratch_folder(spark)
    )


def documents_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table from saved beer documents only, using 15 scaled components."""
    tables = Tables(spark, data_dir)
    reviews = tables.read("beer_reviews")
    tokenizer = Tokenizer.for_lemmas(tables)
    documents = build_documents(reviews, tokenizer, create_scratch_folder(spark))
    settings = ModelSettings(components=15, scaling="sigma")
    return jobs.counts_to_recommendations(
        documents, documents, create_scratch_folder(spark), settings
    )


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rank and popularity rank of the beers liked in held-out reviews."""
    tables = Tables(spark, data_dir)
    reviews = tables.read("beer_reviews")
    tokenizer = Tokenizer.for_lemmas(tables)
    return evaluation.evaluate(reviews, tokenizer, create_scratch_folder(spark))


def recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-beer diff between the served catalog and a rebuilt one."""
    served = read_table(spark, data_dir, "beer_catalog")
    return evaluation.diff_catalogs(served, build_recommendations(spark, data_dir))


def lsa_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beer's five nearest neighbours in the latent space, with cosine similarities."""
    return similarity.latent_neighbours(
        LatentModel.from_tables(Tables(spark, data_dir))
    )


def approx_lsa_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate nearest neighbours in the latent space, probing only the closest cells."""
    model = LatentModel.from_tables(Tables(spark, data_dir), ModelSettings(recall=0.85))
    return similarity.latent_neighbours(model)


def tfidf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beer's five nearest neighbours by TF-IDF, as a baseline without factorization."""
    matrix = Corpus.from_tables(Tables(spark, data_dir)).matrix
    return knn_self_join(matrix, PRODUCTION_SETTINGS.neighbours).withColumnRenamed(
        "id", "beer_id"
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact cosine nearest neighbours for a table of 64-dimensional embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return similarity.find_vector_neighbours(embeddings, "vec_id", "embedding", size=64)


def similar_beer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beer pairs with a cosine similarity of at least 0.5 in the latent space."""
    return similarity.find_similar_pairs(
        LatentModel.from_tables(Tables(spark, data_dir))
    )


def rank_against_beer(
    spark: SparkSession, data_dir: str, probe_id: int | None = None
) -> DataFrame:
    """Rank all eligible beers by similarity to `probe_id` (default: the most reviewed beer)."""
    model = LatentModel.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS)
    resolved_probe_id = (
        similarity.get_most_reviewed_beer_id(model) if probe_id is None else probe_id
    )
    return similarity.rank_by_similarity(model.scaled_vectors, resolved_probe_id)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three shared terms for each (beer, neighbour) pair."""
    return similarity.get_top_shared_terms(
        LatentModel.from_tables(Tables(spark, data_dir))
    )


def compare_model_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the style agreement and overlap of neighbours at 15, 100 and 500 components."""
    return similarity.compare_ranks(LatentModel.from_tables(Tables(spark, data_dir)))
