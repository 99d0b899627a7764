"""Principal components of the term weights, as an alternative to the uncentred factorization."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from maltlens.operators.blocks import to_dense
from maltlens.operators.factorization import truncated_svd
from maltlens.operators.matrix import Matrix
from maltlens.plans.latent.model import build_spectrum_df
from maltlens.plans.latent.spectrum import compute_variance_ratios
from maltlens.plans.text.corpus import Corpus
from maltlens.sources.scratch import materialize

# Components with at most this fraction of the largest variance are treated as noise.
_MIN_VARIANCE = 1e-9


def compute_pca_projection(corpus: Corpus) -> Matrix:
    """Project each beer's term weights onto the leading principal components.

    The data is mean-centred for fitting but not for projection, so a beer without terms stays
    at the origin.
    """
    factors = truncated_svd(
        corpus.matrix,
        corpus.beer_count,
        min(corpus.settings.components, max(corpus.beer_count - 1, 0)),
        centred=True,
        cutoff=_MIN_VARIANCE**0.5,
    )
    return factors.project(corpus.matrix, scaled=True)


def compute_pca_spectrum(corpus: Corpus) -> DataFrame:
    """Return the projection's singular values, paired by position with the variance ratios."""
    projected = compute_pca_projection(corpus)
    width = projected.width
    projection = Matrix(materialize(projected.rows), width)

    def accumulate_gram(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        rows = to_dense(batch, width)
        acc += (rows.T @ rows).ravel()

    gram = projection.accumulate(accumulate_gram, width * width).reshape(width, width)
    sigma = np.sqrt(np.linalg.eigvalsh(gram)[::-1].clip(min=0))
    spectrum = build_spectrum_df(corpus.stages.spark, sigma)
    return spectrum.join(
        compute_variance_ratios(projection, corpus), "component"
    ).select(
        col("component").alias("position"),
        "sigma",
        col("ratio").alias("variance_share"),
    )
