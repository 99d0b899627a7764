"""Skew-tolerant equi-joins that salt hot keys to keep partitions balanced."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from maltlens.operators.sizing import fits_broadcast, target_parallelism
from maltlens.sources.scratch import materialize

_ROWS_PER_SPLIT = 500
# A key is hot if its row count exceeds an average task's row count divided by this factor.
_PARTITIONS_PER_TASK = 4
_STREAM_SPLITS = 16


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    costly_facts: bool = False,
) -> DataFrame:
    """Join `facts`, which may be skewed on the join keys, to a `dimension` with few rows per key.

    A dimension within the session's broadcast threshold is broadcast, so the facts aren't shuffled.
    Otherwise hot keys are detected and salted, which takes an extra scan of the facts' keys. A
    stream can't be scanned in advance, so all of its keys are salted uniformly. Materialize a
    derived dimension first, so that its size is known.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        costly_facts: materialize the facts if the extra scan is needed. Set this when recomputing
            them costs more than storing them.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(dimension):
        return facts.join(dimension, join_keys, how)
    return salted_join(
        materialize(facts) if costly_facts else facts, dimension, join_keys, how
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    how: str,
    strategy: str | None = None,
) -> DataFrame:
    """Join with hot keys salted. `join_dimension` uses this for dimensions too large to broadcast.

    Args:
        strategy: a join hint, such as "merge" to prevent a broadcast at any size.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    hot_keys = None
    if not facts.isStreaming:
        hot_key_counts = _find_hot_keys(facts.groupBy(join_keys).count())
        collected_keys = hot_key_counts.toArrow()
        if len(collected_keys) == 0:
            return facts.join(apply_hint(dimension), join_keys, how)
        hot_keys = facts.sparkSession.createDataFrame(
            collected_keys, hot_key_counts.schema
        )
    salted_facts, replicated_dimension = _salt(facts, dimension, join_keys, hot_keys)
    return salted_facts.join(
        apply_hint(replicated_dimension), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_and_colocate(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    key_counts: DataFrame,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Inner join that colocates the facts of each key, or each split of a hot key, in one partition.

    If the dimension can be broadcast, the join runs before the shuffle. Unmatched facts are then
    never shuffled, and neither is the key column unless a later step reads it.

    Args:
        dimension: narrow rows. They form the build side of a hash join, so facts are never sorted.
        key_counts: each key and its `count` of facts. Affects partition balance, never the result.
        id_cols: columns that identify a fact, hashed for the salt instead of the whole row.
    """
    salted_facts, replicated_dimension = _salt(
        facts, dimension, [key], _find_hot_keys(key_counts), id_cols
    )
    if fits_broadcast(dimension):
        joined = salted_facts.join(broadcast(dimension), key)
        with_partition_key = joined.withColumn("_place", xxhash64(key, "_salt")).drop(
            "_salt"
        )
        return with_partition_key.repartition("_place").drop("_place")
    return salted_facts.join(
        replicated_dimension.hint("shuffle_hash"), [key, "_salt"]
    ).drop("_salt")


def _num_partitions(df: DataFrame) -> int:
    return _PARTITIONS_PER_TASK * target_parallelism(df.sparkSession)


def _find_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the keys worth salting. There are at most `_num_partitions`, regardless of data size."""
    rows_per_partition = key_counts.agg(
        F.sum("count") / _num_partitions(key_counts)
    ).scalar()
    return key_counts.filter(
        (col("count") > _ROWS_PER_SPLIT) & (col("count") > rows_per_partition)
    )


def _with_split_counts(
    df: DataFrame, join_keys: list[str], hot_keys: DataFrame | None
) -> DataFrame:
    if hot_keys is None:
        return df.withColumn("_splits", lit(_STREAM_SPLITS))
    num_splits = least(ceil(col("count") / _ROWS_PER_SPLIT), lit(_num_partitions(df)))
    split_counts = hot_keys.select(
        struct(*join_keys).alias("_busy_key"), num_splits.alias("_splits")
    )
    # Compare as structs for null-safe equality, so that a hot null key is split too.
    joined = df.join(
        broadcast(split_counts), struct(*join_keys) == col("_busy_key"), "left"
    )
    return joined.drop("_busy_key").fillna(1, "_splits")


def _salt(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: list[str],
    hot_keys: DataFrame | None,
    id_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt`, assigning each fact to one split of its key and replicating dimension rows to all.

    The salt is a row hash rather than a random number, so partitioning is deterministic on retries.
    """
    hashable_cols = [name for name, sql_type in facts.dtypes if "map<" not in sql_type]
    row_hash = xxhash64(*(id_cols or hashable_cols))
    # Make the salt non-nullable, or the join would hash every row again just for its null check.
    fact_salt = coalesce(pmod(row_hash, "_splits"), lit(0))
    all_salts = explode(sequence(lit(0), col("_splits").cast("long") - 1))
    return (
        _with_split_counts(facts, join_keys, hot_keys)
        .withColumn("_salt", fact_salt)
        .drop("_splits"),
        _with_split_counts(dimension, join_keys, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_splits"),
    )
