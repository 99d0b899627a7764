"""Small synthetic corpora and helpers for testing the corpus operators."""

import hashlib
import random
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.tables import create_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key data digest place hits spans block lines removed count first fingerprint keep_id "
    "group_size score statistics label quality ids copies"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition `(doc_id, text)` DataFrame with extra, conflict-prone columns."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "lang": lit(None).cast("string"),
        "a.b": create_map(lit(1), lit(2)),
    }
    return (
        create_dataframe(spark, "doc_id bigint, text string", rows)
        .withColumns(extra_columns)
        .repartition(3)
    )


def random_text(seed: int, num_words: int) -> str:
    """Generate random text unique to `seed`, including some non-ASCII words."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("aeinorstuéß", k=rng.randint(2, 9)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def corpus_order(row: tuple) -> tuple:
    """Return a sort key that orders by id (nulls first), then text checksum, then text."""
    doc_id = row[0]
    text_bytes = (row[1] or "").encode()
    return doc_id is not None, doc_id, zlib.crc32(text_bytes), text_bytes


EDGE_CASE_ROWS = [
    (-5, random_text(-5, 90)),
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "one"),
    (904, "\x00 漢字かな 😀 É\u00a0é\u2028 \ufffd ▁ <s> <|endoftext|>\r\n"),
    (905, random_text(905, 40_000)),
    (906, random_text(906, 90)),
    (906, random_text(906, 90)),
    (907, random_text(907, 90)),
    (907, random_text(908, 90)),
    (None, random_text(909, 90)),
    (None, None),
    (2**63 - 1, random_text(910, 90)),
]
