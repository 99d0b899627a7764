"""Size estimates for deciding whether to broadcast, shuffle or keep the existing partitioning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from maltlens.operators.blocks import BATCH_BYTES

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Headroom for the last row: Spark closes a batch only after a row exceeds the limit.
_LAST_ROW_BYTES = 1 << 18


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a stored table, pessimistic after a join."""
    return int(_optimized_plan(df).stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage on this cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too small to use all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    scans = _optimized_plan(df).collectLeaves()
    input_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    return df.repartition(cores) if input_bytes < cores * _MIN_SPLIT_BYTES else df


def limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size before an aggregation with large per-task state."""
    return df.coalesce(4 * target_parallelism(df.sparkSession))


def map_small_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` on wide rows, limiting each input batch to about `BATCH_BYTES`.

    Slicing a larger batch inside the task would not free any memory. Spark reads the limit only at
    execution time, so it stays set for the session. An existing session setting is preserved.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES - _LAST_ROW_BYTES)
    return df.mapInArrow(func, schema)
