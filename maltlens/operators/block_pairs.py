"""All-pairs vector scoring with bounded task size and minimal shuffle.

Rows are hashed into large blocks, and each pair of blocks is one task. A row is replicated once per
block on the other side, so larger blocks mean less shuffle. A task spills its two blocks to
temporary files and loads only one batch of each at a time, so memory use is independent of block
size. Hashing by id avoids skew, even when many vectors are similar.
"""

import os
import tempfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from maltlens.operators.blocks import iter_small_batches
from maltlens.operators.sizing import map_small_batches

Scorer = Callable[..., Iterator[pa.RecordBatch]]


def score_self_pairs(
    vectors: DataFrame, num_blocks: int, scorer: Scorer, schema: StructType
) -> DataFrame:
    """Run `scorer` on each block against itself, and once per block pair, in both directions."""
    own_block = col("block")
    other_block = col("other")
    row = struct(*vectors.columns)
    low = least(own_block, other_block)
    high = greatest(own_block, other_block)
    replicated = vectors.withColumns(
        {
            "block": _hash_to_block("id", num_blocks),
            "other": _explode_block_ids(num_blocks),
        }
    )
    paired = replicated.select(
        (shiftright(high * (high + 1), 1) + low).alias("pair"),
        when(own_block == low, row).alias("query"),
        when(own_block != low, row).alias("candidate"),
    )
    diagonal_pair_ids = {block * (block + 3) // 2 for block in range(num_blocks)}

    def score_pair(
        pair_id: int, lower: _SpilledBlock, upper: _SpilledBlock
    ) -> Iterator[pa.RecordBatch]:
        if pair_id in diagonal_pair_ids:
            yield from scorer(lower, lower)
        elif lower and upper:
            yield from scorer(lower, upper, both_ways=True)

    return _map_block_pairs(
        paired, num_blocks * (num_blocks + 1) // 2, score_pair, schema
    )


def score_cross_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    grid_shape: tuple[int, int],
    scorer: Scorer,
    schema: StructType,
    excluded_pairs: DataFrame | None = None,
) -> DataFrame:
    """Run `scorer` on each query block against each candidate block.

    Args:
        grid_shape: the number of query blocks and the number of candidate blocks.
        excluded_pairs: (`id`, `neighbour_id`) pairs, grouped by candidate block and passed to
            `scorer` in the queries' `barred` column.
    """
    num_tiles = grid_shape[1]
    tiled_queries = queries.withColumn("tile", _explode_block_ids(num_tiles))
    if excluded_pairs is not None:
        by_tile = excluded_pairs.groupBy(
            "id", _hash_to_block("neighbour_id", num_tiles).alias("tile")
        )
        exclusions = by_tile.agg(collect_set("neighbour_id").alias("barred"))
        tiled_queries = tiled_queries.join(exclusions, ["id", "tile"], "left")
    tiled_candidates = candidates.withColumn("tile", _hash_to_block("id", num_tiles))
    return score_by_tile(tiled_queries, tiled_candidates, grid_shape, scorer, schema)


def score_by_tile(
    queries: DataFrame,
    candidates: DataFrame,
    grid_shape: tuple[int, int],
    scorer: Scorer,
    schema: StructType,
) -> DataFrame:
    """Like `score_cross_pairs`, but each row's `tile` column assigns it to a candidate block."""
    num_query_blocks, num_tiles = grid_shape

    def assign_pair_ids(df: DataFrame, side: str, query_block_id: Column) -> DataFrame:
        pair_id = (col("lane") * num_tiles + col("tile")).alias("pair")
        return df.withColumn("lane", query_block_id).select(
            pair_id, struct(*df.columns).alias(side)
        )

    def score_pair(
        _: int, query_block: _SpilledBlock, candidate_block: _SpilledBlock
    ) -> Iterator[pa.RecordBatch]:
        if query_block and candidate_block:
            yield from scorer(query_block, candidate_block)

    paired = assign_pair_ids(
        queries, "query", _hash_to_block("id", num_query_blocks)
    ).unionByName(
        assign_pair_ids(candidates, "candidate", _explode_block_ids(num_query_blocks)),
        allowMissingColumns=True,
    )
    return _map_block_pairs(paired, num_query_blocks * num_tiles, score_pair, schema)


class _SpilledBlock:
    """One side of a block pair, spilled to disk once so it can be iterated repeatedly."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._batches: list[tuple[int, int, pa.Schema]] = []

    def add(self, rows: pa.StructArray) -> None:
        if len(rows):
            batch = pa.RecordBatch.from_struct_array(rows)
            offset = self._file.tell()
            self._batches.append(
                (offset, self._file.write(batch.serialize()), batch.schema)
            )

    def __bool__(self) -> bool:
        return bool(self._batches)

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for offset, size, schema in self._batches:
            self._file.seek(offset)
            yield pa.ipc.read_record_batch(pa.py_buffer(self._file.read(size)), schema)


def _hash_to_block(col_name: str, num_blocks: int) -> Column:
    return pmod(xxhash64(col_name), lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1).cast("long")))


def _map_block_pairs(
    df: DataFrame, num_pairs: int, score_pair: Scorer, schema: StructType
) -> DataFrame:
    """Score each `pair` in its own partition. Hash partitioning would collide on so few keys."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0] or None
        with tempfile.TemporaryFile(dir=spill_dir) as left, tempfile.TemporaryFile(
            dir=spill_dir
        ) as right:
            pair_id, queries, candidates = (
                None,
                _SpilledBlock(left),
                _SpilledBlock(right),
            )
            for batch in iter_small_batches(batches):
                pair_id = batch["pair"][0].as_py()
                queries.add(batch["query"].drop_null())
                candidates.add(batch["candidate"].drop_null())
            yield from score_pair(pair_id, queries, candidates)

    with_task_id = df.withColumn("task", col("pair").cast("int"))
    return map_small_batches(
        with_task_id.repartitionById(num_pairs, "task"), score_partition, schema
    )
