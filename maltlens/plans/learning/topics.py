"""Topic modelling: extract interpretable flavour topics and each beer's topic distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
)

from maltlens.functions.numbers import desc_rounded
from maltlens.operators.nonnegative import fit_components, compute_coefficients
from maltlens.operators.ranking import top_k
from maltlens.plans.latent.model import build_term_matrix
from maltlens.plans.text.corpus import Corpus

# Loadings and coefficients up to this value are floating-point noise and are treated as zero.
_MIN_TOPIC_SHARE = 1e-9


def fit_flavour_topics(
    corpus: Corpus, topics: int = 20, terms_per_topic: int = 8
) -> DataFrame:
    """Return each beer's nonzero `share` of each `topic`, labelled with the top `topic_terms`.

    Topics come from non-negative matrix factorization (NMF) of the term weights, with every beer
    weighted equally regardless of its review count. A beer's shares sum to 1; a beer without
    terms has no rows.
    """
    components = fit_components(corpus.matrix, corpus.beer_count, topics)

    loadings = build_term_matrix(corpus.stages.spark, components).cells(
        "term_id", "topic", "loading"
    )
    term_loadings = loadings.filter(col("loading") > _MIN_TOPIC_SHARE).join(
        corpus.vocabulary, "term_id"
    )
    top_terms = top_k(
        term_loadings, ["topic"], [desc_rounded("loading"), "term"], terms_per_topic
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    topic_labels = top_terms.groupBy("topic").agg(
        array_join(sorted_terms, " ").alias("topic_terms")
    )

    coefficients = compute_coefficients(corpus.matrix, components).cells(
        "beer_id", "topic", "amount"
    )
    share = col("amount") / F.sum("amount").over(Window.partitionBy("beer_id"))
    shares = coefficients.filter(col("amount") > _MIN_TOPIC_SHARE).withColumn(
        "share", share
    )
    labelled_shares = shares.join(broadcast(topic_labels), "topic").join(
        corpus.beers, "beer_id"
    )
    return labelled_shares.select("beer_id", "beer.*", "topic", "topic_terms", "share")
