"""Term embeddings: the top terms of each component and the nearest neighbours of each term."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from maltlens.functions.numbers import desc_rounded
from maltlens.functions.vectors import NORM_EPSILON, length
from maltlens.operators.matrix import Matrix
from maltlens.operators.neighbours import knn_self_join
from maltlens.operators.ranking import top_k
from maltlens.plans.latent.model import LatentSpace, build_term_matrix
from maltlens.sources.scratch import materialize


def _get_term_vectors(space: LatentSpace, scaled: bool) -> Matrix:
    """Return the rows of Q, or of Q S if `scaled`, keyed by term."""
    factors = space.factors
    loadings = factors.right * factors.sigma if scaled else factors.right
    rows = build_term_matrix(space.vocabulary.sparkSession, loadings).rows.toDF(
        "term_id", "values"
    )
    with_terms = rows.join(broadcast(space.vocabulary), "term_id")
    return Matrix(with_terms.select(col("term").alias("id"), "values"), factors.rank)


def get_top_component_terms(space: LatentSpace, k: int = 10) -> DataFrame:
    """Return the top `k` terms of each component by signed loading."""
    loadings = _get_term_vectors(space, scaled=False).cells(
        "term", "component", "loading"
    )
    top_terms = top_k(loadings, ["component"], [desc_rounded("loading"), "term"], k)
    return top_terms.select("component", "rank", "term", "loading")


def find_related_terms(space: LatentSpace, k: int = 5) -> DataFrame:
    """Find each term's `k` nearest neighbours by cosine similarity in the latent space."""
    vectors = _get_term_vectors(space, scaled=True)
    nonzero_vectors = materialize(
        vectors.rows.filter(length(col("values")) >= NORM_EPSILON)
    )
    neighbours = knn_self_join(Matrix(nonzero_vectors, vectors.width), k)
    return neighbours.toDF("term", "rank", "related_term", "cosine")
