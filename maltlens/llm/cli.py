"""Run one corpus operator on a Parquet table and write its full output: texts, spans or ids."""

import argparse
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from maltlens.llm import (
    decontamination,
    exact_dedup,
    line_dedup,
    main_text,
    quality,
    simhash,
)
from maltlens.llm.piece_coding import SentencePieceCodec
from maltlens.llm.queries import BYTE_TOKENIZER_FILE, EOS_ID, SENTENCEPIECE_MODEL_FILE
from maltlens.llm.substring_dedup import remove_repeated_windows
from maltlens.llm.suffix_dedup import remove_repeated_substrings
from maltlens.llm.token_files import write_token_files
from maltlens.llm.vocabularies import resolve_tokenizer_path
from maltlens.session import get_or_create_session
from maltlens.sources.snapshots import publish
from maltlens.sources.tables import Tables

_INPUT_TABLES = ("documents", "pages", "labels", "benchmark")


@dataclass(frozen=True)
class Jobs:
    """CLI subcommands, one per public method. Outputs with `text` can be passed as --documents."""

    tables: Tables
    output: str
    tokenizer: str | None

    def extract_html(self) -> DataFrame:
        """Extract the main text of each HTML page as a document."""
        articles = main_text.extract_main_text(self.tables.read("pages"))
        return articles.withColumnRenamed("page_id", "doc_id")

    def filter_quality(self) -> DataFrame:
        """Drop low-quality documents using a classifier trained on the labels table."""
        return quality.drop_low_quality(self._documents(), self.tables.read("labels"))

    def drop_copies(self) -> DataFrame:
        """Deduplicate documents by exact text, ignoring ASCII case."""
        return exact_dedup.drop_duplicates(self._documents())

    def drop_near_copies(self) -> DataFrame:
        """Remove near-duplicate documents using SimHash fingerprints."""
        return simhash.drop_near_duplicates(self._documents())

    def cut_repeated_lines(self) -> DataFrame:
        """Remove duplicate lines, keeping the first occurrence."""
        return line_dedup.remove_repeated_lines(self._documents())

    def cut_repeated_words(self) -> DataFrame:
        """Remove duplicate spans of 20 or more words, keeping the first occurrence."""
        return remove_repeated_windows(self._documents())

    def cut_repeated_bytes(self) -> DataFrame:
        """Remove all occurrences of duplicate substrings of 400 or more bytes."""
        text = make_valid_utf8(col("kept").cast("string"))
        return (
            remove_repeated_substrings(self._documents())
            .withColumn("text", text)
            .drop("kept")
        )

    def cut_benchmark(self) -> DataFrame:
        """Remove and report spans that match the benchmark table."""
        return decontamination.find_contamination(
            self._documents(), self.tables.read("benchmark")
        )

    def encode_pieces(self) -> DataFrame:
        """Encode the documents with a SentencePiece model."""
        codec = SentencePieceCodec(
            self.tables.spark,
            self.tokenizer or resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        )
        return codec.encode(self._documents())

    def write_token_files(self) -> None:
        """Encode documents with a byte-level tokenizer; write range-coded ids to a new folder."""
        tokenizer_path = self.tokenizer or resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
        write_token_files(self._documents(), self.output, tokenizer_path, EOS_ID)

    def _documents(self) -> DataFrame:
        return self.tables.read("documents")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and publish the DataFrame it returns, if any."""
    parser = argparse.ArgumentParser(prog="maltlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in vars(Jobs).items():
        if name.startswith("_"):
            continue
        job_parser = subparsers.add_parser(name.replace("_", "-"), help=job.__doc__)
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", help="folder that holds the input tables as NAME.parquet"
        )
        for table in _INPUT_TABLES:
            job_parser.add_argument(
                f"--{table}", help=f"another place for the table {table}"
            )
        job_parser.add_argument(
            "--tokenizer", help="a tokenizer file, if not one in TOKENIZER_DIR"
        )
        job_parser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or get_or_create_session(
        f"maltlens {args.command}"
    )
    path_overrides = {
        table: path for table in _INPUT_TABLES if (path := getattr(args, table))
    }
    tables = Tables(spark, args.data, **path_overrides)
    result_df = args.job(Jobs(tables, args.output, args.tokenizer))
    if result_df is not None:
        publish(result_df, args.output)
