"""Model training and prediction queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from maltlens.plans.latent.model import LatentModel
from maltlens.plans.learning import clusters, from_scores, from_text, topics
from maltlens.plans.text.corpus import Corpus
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import OVERVIEW_SETTINGS
from maltlens.sources.tables import Tables, read_table


def predict_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's beer style from its text."""
    tables = Tables(spark, data_dir)
    return from_text.predict_styles(
        tables.read("beer_reviews"), Tokenizer.for_lemmas(tables)
    )


def predict_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's score from its text."""
    tables = Tables(spark, data_dir)
    return from_text.predict_scores(
        tables.read("beer_reviews"), Tokenizer.for_lemmas(tables)
    )


def subscore_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the review score on the look, smell, taste, feel and overall sub-scores."""
    return from_scores.subscore_weights(read_table(spark, data_dir, "beer_reviews"))


def predict_reviewer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reviewer's score for each beer they reviewed, from scores alone."""
    return from_scores.predict_personal_scores(
        read_table(spark, data_dir, "beer_reviews")
    )


def cluster_beers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the beers with enough reviews into at most 15 taste clusters."""
    model = LatentModel.from_tables(Tables(spark, data_dir), OVERVIEW_SETTINGS)
    return clusters.cluster_beers(model.scaled_vectors)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flavour topic distribution of each beer with enough reviews, with top terms."""
    return topics.fit_flavour_topics(Corpus.from_tables(Tables(spark, data_dir)))
