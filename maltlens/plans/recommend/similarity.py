"""Item-item similarity for beers: nearest neighbours, similar pairs, rankings and explanations."""

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    zeroifnull,
)

from maltlens.functions.numbers import desc_rounded
from maltlens.functions.vectors import dot, is_valid_vector, l2_normalize
from maltlens.operators.joins import join_dimension
from maltlens.operators.matrix import Matrix
from maltlens.operators.neighbours import (
    approximate_knn_self_join,
    knn_self_join,
    find_pairs_above_threshold,
)
from maltlens.operators.ordered import add_row_number
from maltlens.operators.ranking import top_k
from maltlens.plans.latent.model import LatentModel
from maltlens.sources.scratch import materialize


def latent_neighbours(model: LatentModel) -> DataFrame:
    """Return each beer's nearest neighbours as `beer_id`, `rank`, `neighbour_id` and `cosine`."""
    settings = model.corpus.settings
    vectors = model.as_compared(model.beer_vectors)
    if settings.recall < 1:
        neighbours = approximate_knn_self_join(
            vectors, settings.neighbours, settings.recall
        )
    else:
        neighbours = knn_self_join(vectors, settings.neighbours)
    return neighbours.withColumnRenamed("id", "beer_id")


def find_vector_neighbours(
    embeddings: DataFrame, id_column: str, vector_column: str, size: int, k: int = 5
) -> DataFrame:
    """Find each embedding's `k` nearest neighbours, skipping invalid or wrong-sized vectors."""
    vector = col(vector_column).cast("array<double>")
    # The input scale is unknown, so don't treat small norms as numerical noise.
    unit_vector = l2_normalize(vector, zero_length=sys.float_info.min)
    valid_vectors = embeddings.filter(is_valid_vector(vector, size)).select(
        id_column, unit_vector
    )
    neighbours = knn_self_join(Matrix(valid_vectors.toDF("id", "values"), size), k)
    return neighbours.withColumnRenamed("id", id_column)


def find_similar_pairs(model: LatentModel, threshold: float = 0.5) -> DataFrame:
    """Find beer pairs with cosine similarity >= `threshold`; `same_names` flags duplicate listings."""
    names = model.corpus.beers.select(
        "beer_id", struct("beer.brewery_name", "beer.beer_name")
    )
    pairs = materialize(find_pairs_above_threshold(model.beer_vectors, threshold))
    with_names = join_dimension(pairs, names.toDF("id", "names"), "id")
    with_names = join_dimension(
        with_names, names.toDF("neighbour_id", "other_names"), "neighbour_id"
    )
    flagged = with_names.select(*pairs.columns, col("names") == col("other_names"))
    return flagged.toDF("beer_id", "other_id", "cosine", "same_names")


def get_most_reviewed_beer_id(model: LatentModel) -> int | None:
    """Return the most reviewed beer's id (lowest id on ties), or None if there are no beers."""
    beer = model.corpus.beers.orderBy(desc("review_count"), "beer_id").first()
    return None if beer is None else beer.beer_id


def rank_by_similarity(vectors: Matrix, probe_id: int | None) -> DataFrame:
    """Rank all beers, including the probe, by cosine similarity to `probe_id`. Ranks start at 1."""
    probe = (
        vectors.rows.filter(col("id") == probe_id)
        .select(l2_normalize(col("values")))
        .first()
    )
    if probe is None and not vectors.rows.isEmpty():
        raise ValueError(f"no beer has the id {probe_id}")
    probe_vector = lit(probe[0] if probe else []).cast("array<double>")
    scored = vectors.rows.select(
        col("id").alias("beer_id"),
        dot(l2_normalize(col("values")), probe_vector).alias("cosine"),
    )
    ranked = add_row_number(
        scored, [desc_rounded("cosine"), "beer_id"], "rank", start=1
    )
    probe_id_column = lit(probe_id).cast("long").alias("probe_id")
    return ranked.select("beer_id", probe_id_column, "rank", "cosine")


def get_top_shared_terms(model: LatentModel, k: int = 3) -> DataFrame:
    """Return the top `k` shared terms per (beer, neighbour) pair by the product of their weights.

    The second join uses a composite (neighbour, term) key, which limits skew by spreading a
    frequently recommended beer over one join key per term.
    """
    matrix = model.corpus.matrix
    pairs = materialize(latent_neighbours(model).select("beer_id", "neighbour_id"))
    beer_terms = matrix.cells("beer_id", "term_id", "weight").join(pairs, "beer_id")
    shared_terms = beer_terms.join(
        matrix.cells("neighbour_id", "term_id", "other"), ["neighbour_id", "term_id"]
    )
    contributions = shared_terms.join(
        broadcast(model.corpus.vocabulary), "term_id"
    ).withColumn("contribution", col("weight") * col("other"))
    order_by = [desc_rounded("contribution", places=12), "term"]
    top_terms = top_k(contributions, pairs.columns, order_by, k, "term_rank")
    return top_terms.select(*pairs.columns, "term_rank", "term", "contribution")


def compare_ranks(
    model: LatentModel, ranks: Sequence[int] = (15, 100, 500)
) -> DataFrame:
    """Compare neighbours across component counts, with and without singular value scaling.

    All variants reuse one factorization. `same_style_share` is a proxy for quality, and
    `overlap_share` is the fraction of pairs also found by the full-rank, unscaled model.
    """
    corpus, factors = model.corpus, model.factors

    def find_neighbour_pairs(scaling: str, components: int) -> DataFrame:
        projected = factors.leading(components).project(
            corpus.matrix, scaled=scaling == "sigma"
        )
        vectors = Matrix(materialize(projected.rows), components)
        neighbours = knn_self_join(vectors, corpus.settings.neighbours).select(
            "id", "neighbour_id"
        )
        return neighbours.withColumns(
            {"scaling": lit(scaling), "components": lit(components)}
        )

    variants = [
        (r, scaling, min(r, factors.rank))
        for r in ranks
        for scaling in ("none", "sigma")
    ]
    configs = {("none", factors.rank), *(variant[1:] for variant in variants)}
    pairs = materialize(
        reduce(DataFrame.union, (find_neighbour_pairs(*c) for c in sorted(configs)))
    )
    is_served = (col("scaling") == "none") & (col("components") == factors.rank)
    served_pairs = pairs.filter(is_served).select(
        "id", "neighbour_id", lit(True).alias("is_served")
    )
    styles = corpus.beers.select("beer_id", "beer.beer_style")
    metrics = (
        join_dimension(
            pairs, styles.toDF("neighbour_id", "other_style"), "neighbour_id"
        )
        .join(styles.toDF("id", "style"), "id")
        .join(served_pairs, ["id", "neighbour_id"], "left")
        .groupBy("scaling", "components")
        .agg(
            count("*").alias("pairs"),
            count_if(col("style") == col("other_style")).alias("same_style"),
            count("is_served").alias("overlap"),
        )
    )
    schema = "requested_rank int, scaling string, components int"
    report = corpus.stages.spark.createDataFrame(variants, schema)
    return report.join(metrics, ["scaling", "components"], "left").select(
        *report.columns,
        zeroifnull("pairs").alias("pairs"),
        (col("same_style") / col("pairs")).alias("same_style_share"),
        (col("overlap") / col("pairs")).alias("overlap_share"),
    )
