"""Global row numbers and running aggregates without a single-partition sort.

The table is range-partitioned on the full sort order, so even a heavily skewed group spans many
partitions. Each partition is processed independently and then adjusted by an aggregate of the
preceding partitions. That summary has one row per partition, regardless of table size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from maltlens.operators.joins import join_dimension
from maltlens.operators.sizing import target_parallelism
from maltlens.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort, adding the partition id `_slice` and the row index `_row`.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": spark_partition_id(),
                "_row": monotonically_increasing_id().bitwiseAND(_ROW_MASK),
            }
        )
    )


def add_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add `output_col` with consecutive row numbers in the given order, beginning at `start`."""
    partitioned_df = _range_partition(df, order)
    row_number = _partition_offset(partitioned_df, start) + col("_row")
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def add_row_number_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add zero-based row numbers ordered by a single numeric `key`.

    Unlike `add_row_number`, this shuffles the rows without materializing them. Partition boundaries
    and sizes are computed from the key column alone.
    """
    keyed_df = df.withColumn("_key", coalesce(col(key).cast("double"), lit(-math.inf)))
    num_buckets = 4 * target_parallelism(df.sparkSession)
    bounds = keyed_df.approxQuantile(
        "_key", [n / num_buckets for n in range(num_buckets)], 0.1 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_slice"
    ).transform(keyed_df)
    bucketed_df = bucketed_df.withColumn("_slice", col("_slice").cast("int"))
    local_row_number = F.row_number().over(Window.partitionBy("_slice").orderBy(key))
    return bucketed_df.select(
        *df.columns,
        (_partition_offset(bucketed_df, -1) + local_row_number).alias(output_col),
    )


def _partition_offset(partitioned_df: DataFrame, start: int) -> Column:
    """Return a column holding `start` plus the row count of all preceding partitions."""
    sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    preceding_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    return get(expr(f"array({offsets_sql})"), col("_slice"))


def add_group_row_number(
    df: DataFrame, group_col: str, order: SortOrder, output_col: str
) -> DataFrame:
    """Add `output_col` with zero-based row numbers within each group, for groups of any size."""
    numbered_df = add_row_number(df, [group_col, *order], output_col)
    group_offsets_df = materialize(
        numbered_df.groupBy(group_col).agg(F.min(output_col).alias("_first"))
    )
    row_number = col(output_col) - col("_first")
    return join_dimension(numbered_df, group_offsets_df, group_col).select(
        *df.columns, row_number.alias(output_col)
    )


def add_prefix_sum(
    df: DataFrame, order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the sum of `value` over all preceding rows (0 for the first row)."""
    prefix_sum = zeroifnull("_earlier_slices") + zeroifnull("_own_slice")
    return _with_running_aggregates(df, order, value, F.sum).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def add_prefix_max(
    df: DataFrame, order: SortOrder, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col` with the maximum non-null `value` over all preceding rows, or null if none.

    If `value` is a struct that starts with the sort columns, this is the closest preceding value,
    which gives an as-of join that is unaffected by key skew.
    """
    prefix_max = greatest("_earlier_slices", "_own_slice")
    return _with_running_aggregates(df, order, value, F.max).select(
        *df.columns, prefix_max.alias(output_col)
    )


def _with_running_aggregates(
    df: DataFrame, order: SortOrder, value: Column, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Add two running aggregates of `value`.

    `_earlier_slices` covers all preceding partitions, and `_own_slice` covers the preceding rows of
    the same partition.
    """
    partitioned_df = _range_partition(df.withColumn("_value", value), order)
    preceding_frame = (Window.unboundedPreceding, -1)
    global_window = Window.orderBy("_slice").rowsBetween(*preceding_frame)
    local_window = (
        Window.partitionBy("_slice").orderBy("_row").rowsBetween(*preceding_frame)
    )
    partition_aggs_df = partitioned_df.groupBy("_slice").agg(
        agg_fn("_value").alias("_value")
    )
    preceding_aggs_df = partition_aggs_df.select(
        "_slice", agg_fn("_value").over(global_window).alias("_earlier_slices")
    )
    local_aggs_df = partitioned_df.withColumn(
        "_own_slice", agg_fn("_value").over(local_window)
    )
    return local_aggs_df.join(broadcast(preceding_aggs_df), "_slice")


def zip_by_position(
    left_df: DataFrame,
    left_order: SortOrder,
    right_df: DataFrame,
    right_order: SortOrder,
    position_col: str = "pos",
) -> DataFrame:
    """Join two DataFrames on row number, truncating to the shorter one."""
    return add_row_number(left_df, left_order, position_col).join(
        add_row_number(right_df, right_order, position_col), position_col
    )


def iter_blocks(
    df: DataFrame, order: SortOrder, row_size: Column, max_block_size: int
) -> Iterator[pa.Table]:
    """Collect a materialized DataFrame one block at a time, for broadcasting.

    A block's total `row_size`, excluding its last row, is at most `max_block_size`. An empty
    DataFrame yields one empty block.
    """
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    if total_size <= max_block_size:
        yield df.toArrow()
        return
    with_offsets_df = materialize(add_prefix_sum(df, order, row_size, "_offset"))
    for start in range(0, total_size, max_block_size):
        block_df = with_offsets_df.filter(
            col("_offset").between(start, start + max_block_size - 1)
        )
        yield block_df.drop("_offset").toArrow()
