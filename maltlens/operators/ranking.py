"""Per-group top-k selection, deduplication and rank pivoting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, with their 1-based rank in `rank_col`.

    Spark applies the limit in every map task before the shuffle (`WindowGroupLimit`), so a group
    of any size sends at most `k` rows per task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_last(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order` values (nulls are lowest)."""
    return top_k(rows, key, [desc(col_name) for col_name in order], 1, "_rank").drop(
        "_rank"
    )


def pivot_ranks(
    ranked_df: DataFrame, key: str, value_col: str, prefix: str, k: int
) -> DataFrame:
    """Pivot to one row per key, with the value at rank r in column `<prefix>r` (null if absent)."""
    pivot_cols = [
        F.max(when(col("rank") == rank, col(value_col))).alias(f"{prefix}{rank}")
        for rank in range(1, k + 1)
    ]
    return ranked_df.groupBy(key).agg(*pivot_cols)
