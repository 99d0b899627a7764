"""Latent semantic analysis: factorize the weight matrix A as P S Q', with one row of P per beer."""

from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, posexplode, size

from maltlens.operators.blocks import to_list_array
from maltlens.operators.factorization import Factors, truncated_svd
from maltlens.operators.matrix import Matrix
from maltlens.plans.text.corpus import Corpus, build_term_id_mapping, weight_rows
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.scratch import materialize
from maltlens.sources.stages import SavedStages, Stages
from maltlens.sources.tables import Tables

# Warm-start SVD options: the residual tolerance and the maximum width of a computed Gram matrix.
_REFINEMENT_OPTIONS = {"tolerance": 1e-3, "widest_gram": 1024}


def cap_rank(requested_rank: int, beer_count: int) -> int:
    """Cap the number of components at half the number of beers.

    With as many components as beers, the rows of P are orthogonal and all similarities are zero.
    """
    return min(requested_rank, beer_count // 2)


def build_spectrum_df(spark: SparkSession, sigma: np.ndarray) -> DataFrame:
    """Convert singular values to a DataFrame with `component` and `sigma` columns."""
    components = np.arange(len(sigma), dtype=np.int32)
    return spark.createDataFrame(pa.table({"component": components, "sigma": sigma}))


def build_term_matrix(spark: SparkSession, loadings: np.ndarray) -> Matrix:
    """Convert a terms-by-components array to a distributed matrix keyed by term id."""
    term_ids = np.arange(len(loadings), dtype=np.int32)
    rows = spark.createDataFrame(
        pa.table({"id": term_ids, "values": to_list_array(loadings)})
    )
    return Matrix(rows, loadings.shape[1])


def _read_factors(stages: Stages) -> Factors:
    spectrum = stages.read("spectrum").toArrow().sort_by("component")
    term_factors = stages.read("term_factors")
    loadings = Matrix(term_factors, len(spectrum)).to_local(term_factors.count())
    return Factors(spectrum["sigma"].to_numpy(), loadings)


def read_beer_vector(spark: SparkSession, folder: str, beer_id: int) -> DataFrame:
    """Read one beer's embedding from the model in `folder`, as rows of `component` and `value`."""
    vectors = SavedStages(spark, folder, "beer_factors").read("beer_factors")
    beer_vector = vectors.filter(col("id") == beer_id)
    return beer_vector.select(posexplode("values").alias("component", "value"))


@dataclass(frozen=True)
class LatentSpace:
    """The model state needed to embed new text: the vocabulary with its IDF weights, S and Q."""

    vocabulary: DataFrame
    factors: Factors

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LatentSpace":
        """Load the latest complete model that `LatentModel.save` wrote to `folder`."""
        stages = SavedStages(spark, folder, "term_factors")
        return cls(stages.read("vocabulary"), _read_factors(stages))

    def loadings_over(self, vocabulary: DataFrame) -> np.ndarray:
        """Reindex the rows of Q to another vocabulary, filling in zeros for new terms."""
        id_mapping = build_term_id_mapping(self.vocabulary, vocabulary)
        loadings = np.zeros((vocabulary.count(), self.factors.rank))
        loadings[id_mapping[id_mapping >= 0]] = self.factors.right[id_mapping >= 0]
        return loadings

    def fold_in(self, term_counts: DataFrame, id_col: str) -> Matrix:
        """Project documents to unscaled embeddings, dropping those with no weighted terms.

        Args:
            term_counts: rows of the document id in `id_col`, `term` and its occurrence count `n`.
        """
        rows = weight_rows(term_counts, self.vocabulary, id_col).filter(
            size("indices") > 0
        )
        return self.factors.project(Matrix(rows, len(self.factors.right)))

    def fold_in_texts(
        self, texts: DataFrame, id_col: str, tokenizer: Tokenizer
    ) -> Matrix:
        """Tokenize the `text` column and apply `fold_in`. Free text has no footer to strip."""
        terms = tokenizer.without_footer().occurrences(texts.select(id_col, "text"))
        return self.fold_in(
            terms.groupBy(id_col, "term").agg(count("*").alias("n")), id_col
        )


@dataclass(frozen=True)
class LatentModel:
    """The factorization of a corpus, computed lazily on first access.

    Attributes:
        earlier: the latent space of a similar corpus, used to warm-start the SVD so that it
            converges in a few passes.
    """

    corpus: Corpus
    earlier: LatentSpace | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, last: str = "beer_factors"
    ) -> "LatentModel":
        """Load, read-only, the latest model in `folder` whose run saved the stage `last`."""
        stages = SavedStages(spark, folder, last)
        settings = ModelSettings(**stages.read("spectrum").schema["sigma"].metadata)
        return cls(Corpus(stages.read("beers"), None, settings, stages))

    @classmethod
    def from_tables(
        cls, tables: Tables, settings: ModelSettings = PRODUCTION_SETTINGS
    ) -> "LatentModel":
        """Create a model from the reviews in the input tables."""
        return cls(Corpus.from_tables(tables, settings))

    @cached_property
    def factors(self) -> Factors:
        """The factors S and Q, reloaded if a previous attempt of the same run saved them."""
        corpus, stages = self.corpus, self.corpus.stages
        if stages.is_finished("term_factors"):
            return _read_factors(stages)
        rank = cap_rank(corpus.settings.components, corpus.beer_count)
        if self.earlier is None or self.earlier.factors.rank == 0:
            return truncated_svd(corpus.matrix, corpus.beer_count, rank)
        initial_loadings = self.earlier.loadings_over(corpus.vocabulary)
        return truncated_svd(
            corpus.matrix,
            corpus.beer_count,
            rank,
            start=initial_loadings,
            **_REFINEMENT_OPTIONS
        )

    @property
    def space(self) -> LatentSpace:
        """The vocabulary and factors needed to embed new text."""
        return LatentSpace(self.corpus.vocabulary, self.factors)

    @cached_property
    def beer_vectors(self) -> Matrix:
        """The materialized matrix P, unscaled so components count equally in cosine similarity."""
        return Matrix(
            self.corpus.stages.table("beer_factors", self._project), self.factors.rank
        )

    def _project(self) -> DataFrame:
        return self.factors.project(self.corpus.matrix).rows

    @cached_property
    def scaled_vectors(self) -> Matrix:
        """The materialized matrix P S: the term weights projected onto the retained components."""
        projected = self.factors.project(self.corpus.matrix, scaled=True)
        return Matrix(materialize(projected.rows), projected.width)

    def overview(self, components: int) -> Matrix:
        """Return `scaled_vectors` truncated to the leading components, using the stored P."""
        return self.beer_vectors.scale_columns(self.factors.sigma[:components])

    def as_compared(self, vectors: Matrix) -> Matrix:
        """Apply the scaling configured for cosine similarity to unscaled vectors."""
        is_scaled = self.corpus.settings.scaling == "sigma"
        return vectors.scale_columns(self.factors.sigma) if is_scaled else vectors

    def save(self) -> str:
        """Save S, Q, P and the settings alongside the corpus, and return the folder for `load`."""
        stages = self.corpus.stages
        settings = asdict(self.corpus.settings)
        spectrum = build_spectrum_df(stages.spark, self.factors.sigma)
        stages.table("spectrum", lambda: spectrum.withMetadata("sigma", settings))
        stages.table(
            "term_factors",
            lambda: build_term_matrix(stages.spark, self.factors.right).rows,
        )
        stages.table("beer_factors", self._project)
        return stages.folder
