"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, tokenize.

Each stage consumes the full output of the previous one. The filtering stages return rows unchanged,
regardless of their schema or null values. Null text is treated as empty, text is never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from maltlens.llm.decontamination import drop_contaminated
from maltlens.llm.exact_dedup import drop_duplicates
from maltlens.llm.piece_coding import SentencePieceCodec
from maltlens.llm.quality import drop_low_quality
from maltlens.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    QUALITY_THRESHOLD,
    is_held_out,
)
from maltlens.llm.simhash import drop_near_duplicates
from maltlens.llm.vocabularies import resolve_tokenizer_path
from maltlens.sources.scratch import IterationCheckpointer, scratch_scope
from maltlens.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on `labels`. Identical texts get the same prediction."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, train_labels, QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a 10-word n-gram with any item in the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, token count, and hashes of the ids and decoded text."""
    return SentencePieceCodec(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).round_trip(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
