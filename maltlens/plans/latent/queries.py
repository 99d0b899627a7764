"""Latent space queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, posexplode

from maltlens.functions.vectors import l2_normalize
from maltlens.plans.latent import pca, spectrum, terms
from maltlens.plans.latent.model import LatentModel, LatentSpace
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import OVERVIEW_SETTINGS
from maltlens.sources.tables import Tables


def lsa_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the singular values of the weight matrix with the cumulative energy curve."""
    return spectrum.compute_energy_curve(
        LatentModel.from_tables(Tables(spark, data_dir))
    )


def approx_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fast approximation of the 14 leading singular values."""
    return spectrum.estimate_spectrum(Corpus.from_tables(Tables(spark, data_dir)))


def rank_for_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of components needed to retain 90% of the energy."""
    return spectrum.find_rank_for_energy(
        LatentModel.from_tables(Tables(spark, data_dir))
    )


def beer_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored unscaled embedding of each beer with enough reviews, keyed by beer id."""
    model = LatentModel.from_tables(Tables(spark, data_dir))
    return model.beer_vectors.cells("beer_id", "component", "value")


def scaled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-component beer embeddings scaled by the singular values, raw and L2-normalized."""
    model = LatentModel.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS)
    rows = model.factors.project(model.corpus.matrix, scaled=True).rows
    value_pairs = arrays_zip(
        col("values").alias("value"), l2_normalize(col("values")).alias("unit_value")
    )
    cells = rows.select(
        col("id").alias("beer_id"), posexplode(value_pairs).alias("component", "cell")
    )
    return cells.select("beer_id", "component", "cell.*")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each of the 15 components."""
    return spectrum.compute_explained_variance(
        LatentModel.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS)
    )


def component_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-loading terms for each of the 15 components."""
    return terms.get_top_component_terms(
        LatentModel.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS).space
    )


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vocabulary term."""
    return terms.find_related_terms(
        LatentModel.from_tables(Tables(spark, data_dir)).space
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each beer's term weights onto the 15 leading principal components."""
    corpus = Corpus.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS)
    return pca.compute_pca_projection(corpus).cells("beer_id", "component", "value")


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the singular values of the PCA projection with the explained variance ratios."""
    return pca.compute_pca_spectrum(
        Corpus.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS)
    )


def fold_in_taste_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each taste query using a model that has been saved and reloaded."""
    tables = Tables(spark, data_dir)
    space = LatentSpace.load(spark, LatentModel.from_tables(tables).save())
    taste_queries = tables.read("taste_queries")
    vectors = space.fold_in_texts(
        taste_queries, "taste_id", Tokenizer.for_lemmas(tables)
    )
    return vectors.cells("taste_id", "component", "value")
