"""Shared column expressions and helpers for document tables, which may have extra columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

KEY_TYPE = "struct<high: bigint, low: bigint>"


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def tie_breaker(column_name: str) -> Column:
    """Return a CRC-32 sort key so that texts with the same id can be split across tasks."""
    return crc32(column_name).alias("tie")


def row_key() -> Column:
    """Return a join key that maps results back to their row, even if its id is null or not unique."""
    # Cast to the stored type. Otherwise a join would partition on a cast expression, and
    # downstream steps could not reuse that partitioning.
    return struct(doc_id(), xxhash64(text_or_empty())).cast(KEY_TYPE)


def select_with_row_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select `columns`, nesting the input columns in a `row` struct to avoid name collisions."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return docs.select(struct("*").alias("row"), *aliased_columns)


def first_row_per_key(rows: DataFrame, key: str, *order: Column) -> DataFrame:
    """Return the first `row` per key, flattened. A content hash breaks ties deterministically."""
    content_hash = xxhash64(col("row").dropFields("text").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order, content_hash)
    )
    return (
        rows.withColumn("place", row_number).filter(col("place") == 1).select("row.*")
    )
