"""A distributed count-min sketch (Cormode and Muthukrishnan 2005) that scales with the data.

The counters are sharded, so no machine holds the whole sketch. Each data block builds a sparse
local sketch of its non-zero counters and splits it into one part per shard. Each shard sums its
parts and returns a bitmap per block, marking which of that block's counters reached two. An item is
flagged as a duplicate if its counters reached two in every row, so there are no false negatives.

A wider sketch has fewer counters per part, possibly just one. Operations are therefore vectorized
over all parts of a block or shard as a single array.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from maltlens.llm import flat

PART_SCHEMA = "block int, shard bigint, part binary"


@dataclass(frozen=True)
class ShardedSketch:
    """A sketch layout of `depth` rows by `width` counters, each saturating at two."""

    width: int
    depth: int = 2
    shard_counters: int = 1 << 24

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the flattened (row-major) counter index of each item in each row."""
        row_hashes = [
            flat.mix(hashes + np.uint64(row), row) >> 8 for row in range(self.depth)
        ]
        row_offsets = self.width * np.arange(self.depth)[:, None]
        return np.stack(row_hashes).view(np.int64) % self.width + row_offsets

    def parts(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a partial sketch of a block's 64-bit item hashes, one row per non-empty shard."""
        cells = np.sort(self._cells(hashes), axis=None)
        run_bounds = flat.run_bounds(cells)
        shards, local_indices = np.divmod(cells[run_bounds[:-1]], self.shard_counters)
        counts = np.minimum(np.diff(run_bounds), 2)
        shard_bounds = flat.run_bounds(shards)
        parts = _pack_counters(local_indices, counts, shard_bounds)
        return pa.table(
            {
                "block": np.full(len(parts), block_id, np.int32),
                "shard": shards[shard_bounds[:-1]],
                "part": parts,
            }
        )

    def merge(self, parts: DataFrame) -> DataFrame:
        """Sum `parts` by shard and return, per part, a bitmap of the counters that reached two."""

        def merge_shard(shard: pa.Table) -> pa.Table:
            local_indices, counts, bounds = _unpack_counters(
                shard["part"].combine_chunks()
            )
            totals = np.zeros(
                min(self.shard_counters, self.width * self.depth), np.uint32
            )
            np.add.at(totals, local_indices, counts)
            bit_positions, byte_bounds = _result_bitmap_layout(bounds)
            is_saturated = np.zeros(8 * byte_bounds[-1], bool)
            is_saturated[bit_positions] = totals[local_indices] > 1
            bitmaps = flat.from_flat(np.packbits(is_saturated), byte_bounds)
            return shard.select(["block", "shard"]).append_column("answer", bitmaps)

        schema = "block int, shard bigint, answer binary"
        return parts.groupBy("shard").applyInArrow(merge_shard, schema)

    def estimated_repeated(self, hashes: np.ndarray, bitmaps: pa.Table) -> np.ndarray:
        """Return a mask of the block's items whose merged count estimate is at least two."""
        if len(hashes) == 0:
            return np.zeros(0, bool)
        cells, inverse = np.unique(self._cells(hashes), return_inverse=True)
        bit_positions, expected_bounds = _result_bitmap_layout(
            flat.run_bounds(cells // self.shard_counters)
        )
        packed_bits, byte_bounds = flat.to_flat(
            bitmaps.sort_by("shard")["answer"].combine_chunks()
        )
        if not np.array_equal(byte_bounds, expected_bounds):
            raise ValueError("the answers belong to other items than these")
        return np.unpackbits(packed_bits)[bit_positions][inverse].all(axis=0)


def _byte_plane_indices(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the entries' offsets in the packed parts per byte plane, least significant first."""
    sizes = np.diff(bounds)
    base_offsets = flat.concatenate_ranges(4 * bounds[:-1], 4 * bounds[:-1] + sizes)
    stride = sizes.repeat(sizes)
    return (base_offsets + plane * stride for plane in range(4))


def _pack_counters(
    local_indices: np.ndarray, counts: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Delta-encode indices with the count in the low bit, using byte planes to aid compression."""
    deltas = np.diff(local_indices, prepend=0)
    deltas[bounds[:-1]] = local_indices[bounds[:-1]]
    entries = (2 * deltas + counts - 1).astype("<u4").view(np.uint8)
    packed = np.empty_like(entries)
    for plane, positions in enumerate(_byte_plane_indices(bounds)):
        packed[positions] = entries[plane::4]
    return flat.from_flat(packed, 4 * bounds)


def _unpack_counters(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed, byte_bounds = flat.to_flat(parts)
    bounds = byte_bounds // 4
    planes = [packed[positions] for positions in _byte_plane_indices(bounds)]
    entries = np.column_stack(planes).view("<u4").ravel()
    prefix_sums = flat.lengths_to_bounds(entries >> 1)
    return (
        prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(np.diff(bounds)),
        (entries & 1) + 1,
        bounds,
    )


def _result_bitmap_layout(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each counter's bit position and the byte bounds of the byte-aligned result bitmaps."""
    sizes = np.diff(bounds)
    byte_bounds = flat.lengths_to_bounds((sizes + 7) // 8)
    return (
        flat.concatenate_ranges(8 * byte_bounds[:-1], 8 * byte_bounds[:-1] + sizes),
        byte_bounds,
    )
