"""Incrementally update the vocabulary, latent factors and neighbours as reviews arrive.

Each text is tokenized once, and stored counts are re-aggregated only when a micro-batch affects
them. Each batch updates the running counts of its beers and terms, from which the vocabulary and
IDF are derived. The count matrix has one row per eligible beer; only the rows of affected beers and
the columns of new vocabulary terms are reloaded. The factors are then warm-started from the previous
model and refined in a few passes over the matrix.

The IDF and factors change with every batch, so all vectors change too and the nearest-neighbour
search is rerun. The cost of a batch therefore scales with the number of eligible beers, but not with
their number of reviews.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from maltlens.functions.keys import beer_key
from maltlens.functions.vectors import array_literal, l2_normalize
from maltlens.operators.joins import join_dimension
from maltlens.plans.latent.model import LatentModel
from maltlens.plans.recommend.similarity import latent_neighbours
from maltlens.plans.reviews.beers import assign_eligible_beer_ids, site_rating
from maltlens.plans.text.corpus import (
    Corpus,
    build_vocabulary_from_totals,
    build_term_id_mapping,
)
from maltlens.plans.text.documents import build_beer_index
from maltlens.plans.text.tokens import Tokenizer
from maltlens.settings import PRODUCTION_SETTINGS, ModelSettings
from maltlens.sources.schemas import BEER_KEY
from maltlens.sources.scratch import materialize
from maltlens.sources.snapshots import SnapshotTable
from maltlens.sources.stages import SavedStages, Stages
from maltlens.streaming.live_table import LiveTable, StreamJob, sum_by_keys
from maltlens.streaming.reviews import (
    count_terms_by_beer_id,
    get_term_count_table,
    restore_beer_keys,
)

_LAST_STAGE = "neighbours"
# Retain the current model plus recent versions that readers may still be using.
_MAX_RETAINED_MODELS = 3


class IncrementalModel:
    """Maintains `ratings`, `term_counts`, `term_totals` and the saved `model` under `output`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tokenizer: Tokenizer,
        settings: ModelSettings,
    ):
        self._spark = spark
        self._tokenizer = tokenizer
        self._settings = settings
        self._ratings = LiveTable(spark, f"{output}/ratings", sum_by_keys("beer"))
        self._term_counts = get_term_count_table(spark, output)
        self._term_totals = LiveTable(
            spark, f"{output}/term_totals", sum_by_keys("term")
        )
        self._stages = Stages(spark, f"{output}/model", "")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of reviews idempotently, skipping steps already finished."""
        stages = self._stages.under(str(batch_id))
        if stages.is_finished(_LAST_STAGE):
            return
        prev_model = None
        if SnapshotTable(self._spark, f"{stages.folder}/{_LAST_STAGE}").current():
            prev_model = LatentModel.load(self._spark, stages.folder, _LAST_STAGE)

        beers = stages.table("beers", lambda: self._eligible_after(batch, batch_id))
        batch_beers = build_beer_index(batch)
        affected = _get_affected_beers(
            batch_beers,
            beers,
            prev_model.corpus.beers if prev_model else beers.limit(0),
        )
        counts = self._recount(batch, batch_id, batch_beers, affected)
        totals = self._term_totals.read().filter(col("doc_count") > 0)
        vocab_size = self._settings.vocabulary_size
        vocabulary = stages.table(
            "vocabulary",
            lambda: build_vocabulary_from_totals(totals, beers.count(), vocab_size),
        )
        count_rows = stages.table(
            "count_rows",
            lambda: self._count_rows(beers, affected, counts, vocabulary, prev_model),
        )
        stages.table(
            "weight_rows", lambda: _compute_tfidf_weights(count_rows, vocabulary)
        )

        corpus = Corpus(beers, None, self._settings, stages)
        model = LatentModel(corpus, prev_model.space if prev_model else None)
        model.save()
        stages.table(_LAST_STAGE, lambda: latent_neighbours(model))
        stages.free_all_but(_MAX_RETAINED_MODELS)

    def _eligible_after(self, batch: DataFrame, batch_id: int) -> DataFrame:
        rating = site_rating()
        deltas = batch.select(
            beer_key(), lit(1), rating, rating.isNotNull().cast("long")
        )
        column_names = ("beer", "review_count", "rating_sum", "rating_count")
        self._ratings.apply(deltas.toDF(*column_names), batch_id)
        mean_rating = try_divide("rating_sum", "rating_count").alias("mean_rating")
        stats = self._ratings.read().select("beer", "review_count", mean_rating)
        return assign_eligible_beer_ids(stats, self._settings)

    def _recount(
        self,
        batch: DataFrame,
        batch_id: int,
        batch_beers: DataFrame,
        affected: DataFrame,
    ) -> DataFrame:
        """Update the term counts and totals, and return all counts of the affected eligible beers.

        Counts are aggregated and compared by the beer's batch-local ID (`number`), which avoids
        sorting on its string key.
        """
        batch_counts = count_terms_by_beer_id(batch, batch_beers, self._tokenizer)
        self._term_counts.apply(
            restore_beer_keys(batch_counts, batch_beers), batch_id, is_merged=True
        )
        batch_counts = batch_counts.select("beer_id", "term", "n").toDF(
            "number", "term", "added"
        )
        combined = join_dimension(
            self._term_counts.unmerged(), affected, "beer", "inner"
        ).unionByName(
            join_dimension(batch_counts, affected.drop("beer"), "number", "inner"),
            allowMissingColumns=True,
        )
        sums = (F.sum(name).alias(name) for name in ("n", "added"))
        counts = materialize(
            combined.groupBy("number", "beer_id", "was_in", "term").agg(*sums)
        )

        # Retract each affected beer's previous contribution to the totals and add its current one.
        new_count = when(isnotnull("beer_id"), col("n")).otherwise(0)
        old_count = when(col("was_in"), col("n") - zeroifnull("added")).otherwise(0)
        doc_count_delta = (new_count > 0).cast("long") - (old_count > 0).cast("long")
        deltas = counts.select("term", new_count - old_count, doc_count_delta).filter(
            new_count != old_count
        )
        self._term_totals.apply(
            deltas.toDF("term", "total_count", "doc_count"), batch_id
        )
        return counts.dropna(subset="beer_id").select("beer_id", "term", "n")

    def _count_rows(
        self,
        beers: DataFrame,
        affected: DataFrame,
        counts: DataFrame,
        vocabulary: DataFrame,
        prev_model: LatentModel | None,
    ) -> DataFrame:
        """Return each eligible `beer` and `beer_id` with its sorted `(term_id, n)` `cells`."""
        empty_cells = array().cast("array<struct<term_id: int, n: bigint>>")
        reused_rows = beers.limit(0).select("beer", empty_cells.alias("resting"))
        if prev_model:
            id_mapping = array_literal(
                build_term_id_mapping(prev_model.corpus.vocabulary, vocabulary), "int"
            )
            remapped_cells = transform(
                "cells",
                lambda cell: cell.withField("term_id", get(id_mapping, cell.term_id)),
            )
            retained_cells = F.filter(
                remapped_cells, lambda cell: cell.term_id >= 0
            ).alias("resting")
            prev_rows = prev_model.corpus.stages.read("count_rows").join(
                affected, "beer", "left_anti"
            )
            reused_rows = prev_rows.select("beer", retained_cells)
            new_terms = vocabulary.join(
                prev_model.corpus.vocabulary, "term", "left_anti"
            )
            new_term_counts = self._term_counts.read(
                having=materialize(new_terms.select("term"))
            )
            unaffected = beers.join(affected, "beer", "left_anti")
            counts = counts.unionByName(
                new_term_counts.join(unaffected, "beer").select(counts.columns)
            )

        vocab_counts = counts.join(broadcast(vocabulary), "term")
        new_cells = collect_list(struct("term_id", "n")).alias("new")
        new_rows = vocab_counts.groupBy("beer_id").agg(new_cells)
        cells = sort_array(
            concat(coalesce("resting", empty_cells), coalesce("new", empty_cells))
        )
        joined = beers.join(reused_rows, "beer", "left").join(
            new_rows, "beer_id", "left"
        )
        return joined.select("beer", "beer_id", cells.alias("cells"))

    def neighbours(self) -> DataFrame:
        """Return one row per beer and neighbour, with both beer keys, `rank` and `cosine`."""
        stages = SavedStages(self._spark, self._stages.folder, _LAST_STAGE)
        keys = stages.read("beers").select("beer_id", "beer")
        pairs = join_dimension(
            stages.read(_LAST_STAGE), keys.toDF("neighbour_id", "other"), "neighbour_id"
        )
        neighbour_cols = (
            col("other")[name].alias(f"neighbour_{name}") for name in BEER_KEY
        )
        return pairs.join(keys, "beer_id").select(
            "beer.*", "rank", *neighbour_cols, "cosine"
        )


def _get_affected_beers(
    batch_beers: DataFrame, beers: DataFrame, prev_beers: DataFrame
) -> DataFrame:
    """Return the batch's beers that are in the current or previous model.

    Each `beer` has its batch-local ID (`number`), its `beer_id` if it is in the current model, and
    a `was_in` flag if it was in the previous one.
    """
    flagged = (
        batch_beers.select("beer", col("beer_id").alias("number"))
        .join(beers.select("beer", "beer_id"), "beer", "left")
        .join(prev_beers.select("beer", lit(True).alias("was_in")), "beer", "left")
    )
    return materialize(flagged.filter(isnotnull("beer_id") | col("was_in")))


def _compute_tfidf_weights(count_rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute TF-IDF as L2-normalized counts times IDF, keeping only positive weights."""
    idf = array_literal(vocabulary.toArrow().sort_by("term_id")["idf"].to_numpy())
    weighted_cells = zip_with(
        "cells.term_id",
        l2_normalize(col("cells.n").cast("array<double>")),
        lambda term_id, tf: struct(
            term_id.alias("index"), (tf * idf[term_id]).alias("value")
        ),
    )
    weight_rows = count_rows.withColumn(
        "cells", F.filter(weighted_cells, lambda cell: cell.value > 0)
    )
    matrix = weight_rows.select("beer_id", "cells.index", "cells.value").toDF(
        "id", "indices", "values"
    )
    return matrix.sortWithinPartitions("id")


def update_latent_model(
    reviews: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    settings: ModelSettings = PRODUCTION_SETTINGS,
) -> StreamJob:
    """Create a streaming job that maintains a model in `<output>/model` for serving jobs to load.

    The beers, vocabulary and weights match a full refit, regardless of how reviews were batched.
    """
    model = IncrementalModel(reviews.sparkSession, output, tokenizer, settings)
    return StreamJob(reviews, output, model.apply, model.neighbours)
