"""TF-IDF weights, treating all reviews of a beer as one document."""

import logging
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from maltlens.functions.keys import beer_key
from maltlens.operators.joins import join_dimension
from maltlens.operators.matrix import Matrix
from maltlens.plans.reviews.beers import beer_stats, assign_eligible_beer_ids
from maltlens.plans.text.documents import MODEL_INPUT_COLUMNS, count_terms
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.schemas import BEER_KEY, require_columns
from maltlens.sources.stages import Stages
from maltlens.sources.tables import Tables

log = logging.getLogger(__name__)


def build_vocabulary(counts: DataFrame, beer_count: int, size: int) -> DataFrame:
    """Return the `size` most frequent terms with zero-based ids and smoothed IDF."""
    totals = counts.groupBy("term").agg(
        F.sum("n").alias("total_count"), count("*").alias("doc_count")
    )
    return build_vocabulary_from_totals(totals, beer_count, size)


def build_vocabulary_from_totals(
    totals: DataFrame, beer_count: int, size: int
) -> DataFrame:
    """Like `build_vocabulary`, but from pre-aggregated `total_count` and `doc_count` per `term`."""
    top_terms = totals.orderBy(desc("total_count"), "term").limit(size)
    # The limit bounds the size of the collected array. Each term's index in it becomes its id.
    sorted_terms = sort_array(
        collect_list(struct(-col("total_count"), *totals.columns))
    )
    exploded = top_terms.agg(sorted_terms.alias("terms")).select(posexplode("terms"))
    idf = F.log((beer_count + 1) / (col("doc_count") + 1))
    indexed = exploded.select(col("pos").alias("term_id"), "col.*")
    return indexed.select("term_id", *totals.columns, idf.alias("idf"))


def build_term_id_mapping(
    old_vocabulary: DataFrame, new_vocabulary: DataFrame
) -> np.ndarray:
    """Return an array that maps each old term id to its new id, or -1 if the term was dropped."""
    old_terms, new_terms = (
        vocab.toArrow().sort_by("term_id")["term"]
        for vocab in (old_vocabulary, new_vocabulary)
    )
    return pc.index_in(old_terms, new_terms.combine_chunks()).fill_null(-1).to_numpy()


def weigh(counts: DataFrame, vocabulary: DataFrame, doc_id_col: str) -> DataFrame:
    """Compute TF-IDF for each document's in-vocabulary terms: L2-normalized counts times IDF.

    The configured vocabulary size bounds both the broadcast and each document's window partition.
    """
    in_vocabulary = counts.join(
        broadcast(vocabulary.select("term", "term_id", "idf")), "term"
    )
    tf = col("n").cast("double")
    tf_norm = tf / sqrt(F.sum(tf * tf).over(Window.partitionBy(doc_id_col)))
    normalized = in_vocabulary.withColumn("tf_norm", tf_norm)
    weight = (col("tf_norm") * col("idf")).alias("weight")
    return normalized.select(
        doc_id_col, "term_id", "term", col("n").alias("tf"), "tf_norm", weight
    )


def weight_rows(
    counts: DataFrame,
    vocabulary: DataFrame,
    doc_id_col: str,
    all_documents: DataFrame | None = None,
) -> DataFrame:
    """Compute the positive weights of `weigh` as sparse `Matrix` rows in a single aggregation.

    Args:
        all_documents: documents that always get a row, which is empty if they have no
            positive weights.
    """
    entries = counts.join(broadcast(vocabulary), "term").select(
        doc_id_col, "term_id", "n", "idf"
    )
    if all_documents is not None:
        entries = entries.unionByName(
            all_documents.select(doc_id_col), allowMissingColumns=True
        )
    tf = col("n").cast("double")
    positive_entry = when(col("idf") > 0, struct("term_id", "n", "idf"))
    grouped = entries.groupBy(col(doc_id_col).alias("id")).agg(
        sort_array(collect_list(positive_entry)).alias("cells"),
        sqrt(F.sum(tf * tf)).alias("norm"),
    )
    weights = transform("cells", lambda entry: entry.n / col("norm") * entry.idf)
    return grouped.select(
        "id", col("cells.term_id").alias("indices"), weights.alias("values")
    )


@dataclass(frozen=True)
class Corpus:
    """Indexed beers, their term counts, and the tables derived from them.

    Derived tables are materialized as stages on first access.

    Attributes:
        beers: contiguous zero-based `beer_id`, `beer`, `review_count` and `mean_rating`.
        counts: `beer_id`, `term` and `n`, for all terms. A saved model has only the weights.
    """

    beers: DataFrame
    counts: DataFrame | None
    settings: ModelSettings
    stages: Stages

    @classmethod
    def from_reviews(
        cls,
        reviews: DataFrame,
        tokenizer: Tokenizer,
        settings: ModelSettings = PRODUCTION_SETTINGS,
        stages: Stages | None = None,
    ) -> "Corpus":
        """Build a corpus of the eligible beers. Reviews of other beers are never tokenized."""
        require_columns(reviews, MODEL_INPUT_COLUMNS, "reviews")
        stages = stages or Stages.temporary(reviews.sparkSession)
        beers = stages.table(
            "beers", lambda: assign_eligible_beer_ids(beer_stats(reviews), settings)
        )
        counts = stages.table(
            "term_counts", lambda: count_terms(reviews, beers, tokenizer)
        )
        corpus = cls(beers, counts, settings, stages)
        log.info("%d beers are eligible", corpus.beer_count)
        return corpus

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        stats: DataFrame,
        settings: ModelSettings,
        stages: Stages,
    ) -> "Corpus":
        """Build a corpus from precomputed term counts. Saved documents can be used for both inputs.

        Args:
            counts: the beer key, `term` and `n`.
            stats: the beer key, `review_count` and `mean_rating`. Multiple rows for the same beer
                must have identical values in these columns.
        """
        require_columns(counts, (*BEER_KEY, "term", "n"), "term counts")
        require_columns(
            stats, (*BEER_KEY, "review_count", "mean_rating"), "beer statistics"
        )
        distinct_stats = stats.select(
            beer_key(), "review_count", "mean_rating"
        ).distinct()
        beers = stages.table(
            "beers", lambda: assign_eligible_beer_ids(distinct_stats, settings)
        )
        term_counts = counts.select(beer_key(), "term", "n").dropna(subset="term")
        counts_with_ids = join_dimension(
            term_counts, beers.select("beer", "beer_id"), "beer", "inner"
        )
        return cls(beers, counts_with_ids.drop("beer"), settings, stages)

    @classmethod
    def from_tables(
        cls, tables: Tables, settings: ModelSettings = PRODUCTION_SETTINGS
    ) -> "Corpus":
        """Build a corpus from the `beer_reviews` table, with nouns lemmatized."""
        return cls.from_reviews(
            tables.read("beer_reviews"), Tokenizer.for_lemmas(tables), settings
        )

    @cached_property
    def beer_count(self) -> int:
        """The number of beers, including those with no terms."""
        return self.beers.count()

    @cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary table: `term_id`, `term`, `total_count`, `doc_count` and `idf`."""
        size = self.settings.vocabulary_size
        return self.stages.table(
            "vocabulary", lambda: build_vocabulary(self.counts, self.beer_count, size)
        )

    @property
    def weights(self) -> DataFrame:
        """TF-IDF weights, including zeros: `beer_id`, `term_id`, `term`, `tf`, `tf_norm`, `weight`."""
        return weigh(self.counts, self.vocabulary, "beer_id")

    @cached_property
    def matrix(self) -> Matrix:
        """A sparse matrix of positive weights, one row per beer. Beers with none get an empty row."""

        def build_rows() -> DataFrame:
            rows = weight_rows(self.counts, self.vocabulary, "beer_id", self.beers)
            # The factors inherit this sort order, so a lookup by id can skip most data pages.
            return rows.sortWithinPartitions("id")

        return Matrix(
            self.stages.table("weight_rows", build_rows), self.vocabulary.count()
        )
