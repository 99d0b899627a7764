"""Queries that run the corpus operators on a directory of tables, returning one row per document.

Texts and token ids are reported as digests, so runs can be compared without storing another copy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from maltlens.llm.decontamination import find_contamination
from maltlens.llm.exact_dedup import find_duplicate_groups
from maltlens.llm.line_dedup import remove_repeated_lines
from maltlens.llm.main_text import extract_main_text
from maltlens.llm.piece_coding import SentencePieceCodec
from maltlens.llm.quality import score_quality
from maltlens.llm.simhash import find_near_duplicate_groups
from maltlens.llm.substring_dedup import remove_repeated_windows
from maltlens.llm.suffix_dedup import remove_repeated_substrings
from maltlens.llm.token_files import read_token_files, write_token_files
from maltlens.llm.vocabularies import count_ids, resolve_tokenizer_path
from maltlens.sources.scratch import create_scratch_folder
from maltlens.sources.tables import read_table, read_tables

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_ID = 2
QUALITY_THRESHOLD = 0.7


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout set excluded from classifier training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarize the removed and retained text."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, then read it back and summarize each document."""
    path = f"{create_scratch_folder(spark)}/tokens"
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df, path, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), EOS_ID
    )
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        count_ids("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component.

    Documents are connected when their fingerprints have a Hamming distance of at most 3.
    """
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicate_groups(docs_df, shingle_words=3, max_distance=3)
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with BOS and EOS ids, then decode it."""
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    return codec.round_trip(read_table(spark, data_dir, "documents")).drop("ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and summarize each document."""
    deduped_df = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=20
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in benchmark 10-gram overlaps, and the matching items."""
    contamination_df = find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark"), window=10
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the size and canonical id of its exact-duplicate group."""
    groups_df = find_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines removed, and the number removed."""
    deduped_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), min_run=3
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_removed", digest, "text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles_df.withColumn("n_chars", length("text").cast("long"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on 75% of the labels."""
    docs_df, labels_df = read_tables(spark, data_dir, "documents", "labels")
    return score_quality(docs_df, labels_df.filter(~is_held_out())).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
