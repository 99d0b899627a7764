"""NumPy views over Arrow batches of matrix rows.

Each batch has a list column `values`, plus a list column `indices` if its rows are sparse.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from maltlens.functions.vectors import NORM_EPSILON

# Maximum doubles per temporary array, which keeps task memory independent of input size.
_CHUNK_CELLS = 1 << 22
# Gathered rows are read right after being written, so they should fit in the CPU cache.
_GATHER_CELLS = 1 << 16
# Above this density, multiplying a column densely is faster than using a posting list.
_DENSE_COLUMN_FRACTION = 1 / 24
# Below this density, gathering a dense matrix's rows is faster than a full matrix product.
_GATHER_FRACTION = 1 / 64
# Approximate maximum bytes a task processes at once. Spark's default batches are several times larger.
BATCH_BYTES = 8 << 20

RecordBatches = pa.RecordBatch | Iterable[pa.RecordBatch]


class SparseBlock(NamedTuple):
    """Sparse rows in a CSR-like layout, with row lengths instead of offsets."""

    lengths: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def from_batch(cls, batch: pa.RecordBatch) -> "SparseBlock":
        """Create a zero-copy view of the batch. Values default to 1 if `values` is absent."""
        lengths = batch["indices"].value_lengths()
        indices = batch["indices"].flatten()
        has_values = "values" in batch.schema.names
        values = (
            batch["values"].flatten().to_numpy()
            if has_values
            else np.ones(len(indices))
        )
        return cls(lengths.to_numpy(), indices.to_numpy(), values)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each stored value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def to_unit_length(self) -> "SparseBlock":
        """L2-normalize each row. Rows with a near-zero norm become all zeros."""
        rows = self.row_numbers()
        norms = np.sqrt(np.bincount(rows, self.values**2))[rows]
        return self._replace(
            values=self.values / np.where(norms < NORM_EPSILON, np.inf, norms)
        )

    def transposed(self, width: int) -> "SparseBlock":
        """Return the transpose of this block, which has `width` columns."""
        # NumPy sorts integers of up to 16 bits in linear time.
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(width)), kind="stable"
        )
        lengths = np.bincount(self.indices, minlength=width)
        return SparseBlock(lengths, self.row_numbers()[order], self.values[order])

    def times(self, right: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows with the same number of stored values."""
        product = np.zeros((len(self.lengths), right.shape[1]))
        offsets = np.cumsum(self.lengths) - self.lengths
        for length in np.unique(self.lengths[self.lengths > 0]).tolist():
            same_length_rows = np.flatnonzero(self.lengths == length)
            chunk_size = max(1, _GATHER_CELLS // max(1, length * right.shape[1]))
            for start in range(0, len(same_length_rows), chunk_size):
                rows = same_length_rows[start : start + chunk_size]
                positions = offsets[rows, None] + np.arange(length)
                product[rows] = (
                    self.values[positions][:, None, :] @ right[self.indices[positions]]
                )[:, 0]
        return product


class InvertedIndex:
    """Sparse rows stored as per-column posting lists, so dot products only visit shared columns.

    The few high-frequency columns are stored as a dense matrix instead.
    """

    def __init__(self, block: SparseBlock, width: int):
        self._count = len(block.lengths)
        postings = block.transposed(width)
        self._is_common = postings.lengths > _DENSE_COLUMN_FRACTION * self._count
        self._slots = np.cumsum(self._is_common) - 1
        columns = postings.row_numbers()
        is_dense = self._is_common[columns]
        self._dense = np.zeros((self._is_common.sum(), self._count))
        self._dense[self._slots[columns[is_dense]], postings.indices[is_dense]] = (
            postings.values[is_dense]
        )
        lengths = np.where(self._is_common, 0, postings.lengths)
        self._lists = SparseBlock(
            lengths, postings.indices[~is_dense], postings.values[~is_dense]
        )
        self._starts = np.cumsum(lengths) - lengths

    def dot(self, queries: SparseBlock) -> np.ndarray:
        """Return the dot product of each query row with each indexed row."""
        rows = queries.row_numbers()
        is_dense = self._is_common[queries.indices]
        num_queries = len(queries.lengths)
        slots = self._slots[queries.indices[is_dense]]
        if len(slots) < _GATHER_FRACTION * num_queries * len(self._dense):
            lengths = np.bincount(rows[is_dense], minlength=num_queries)
            products = SparseBlock(lengths, slots, queries.values[is_dense]).times(
                self._dense
            )
        else:
            dense = np.zeros((num_queries, len(self._dense)))
            dense[rows[is_dense], slots] = queries.values[is_dense]
            products = dense @ self._dense

        sparse_entries = (
            rows[~is_dense],
            queries.indices[~is_dense],
            queries.values[~is_dense],
        )
        # Long rows match far more postings than there are products, so accumulate in chunks.
        chunk_ids = np.cumsum(self._lists.lengths[sparse_entries[1]]) // _GATHER_CELLS
        split_points = np.flatnonzero(np.diff(chunk_ids)) + 1
        for chunk in zip(*(np.split(array, split_points) for array in sparse_entries)):
            self._add_listed(products, *chunk)
        return products

    def _add_listed(
        self,
        products: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Multiply each value by its column's posting list and add it to its row of `products`."""
        lengths = self._lists.lengths[columns]
        shifts = self._starts[columns] - (np.cumsum(lengths) - lengths)
        positions = shifts.repeat(lengths) + np.arange(lengths.sum())
        flat_indices = (rows * self._count).repeat(lengths) + self._lists.indices[
            positions
        ]
        terms = values.repeat(lengths) * self._lists.values[positions]
        np.add.at(products.reshape(-1), flat_indices, terms)


def iter_small_batches(
    batches: RecordBatches, added_bytes: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield even slices of up to about `BATCH_BYTES`, budgeting an extra `added_bytes` per row."""
    for batch in [batches] if isinstance(batches, pa.RecordBatch) else batches:
        num_slices = 1 + (batch.nbytes + added_bytes * len(batch)) // BATCH_BYTES
        slice_size = 1 + len(batch) // num_slices
        yield from (
            batch.slice(offset, slice_size)
            for offset in range(0, len(batch), slice_size)
        )


def iter_sparse_chunks(
    batch: pa.RecordBatch, chunk_size: int
) -> Iterator[tuple[int, SparseBlock]]:
    """Yield (row offset, sparse block) for each chunk of up to `chunk_size` rows."""
    for offset in range(0, len(batch), chunk_size):
        yield offset, SparseBlock.from_batch(batch.slice(offset, chunk_size))


def to_dense(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Convert the whole batch to a dense matrix."""
    if "indices" not in batch.schema.names:
        return batch["values"].flatten().to_numpy().reshape(len(batch), width)
    block = SparseBlock.from_batch(batch)
    dense = np.zeros((len(batch), width))
    dense[block.row_numbers(), block.indices] = block.values
    return dense


def iter_dense_chunks(
    batch: pa.RecordBatch, width: int, most_rows: int = 1024
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row offset, dense matrix) for each bounded-size chunk of the batch."""
    chunk_size = max(1, min(most_rows, _CHUNK_CELLS // max(1, width)))
    for offset in range(0, len(batch), chunk_size):
        yield offset, to_dense(batch.slice(offset, chunk_size), width)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows with a near-zero norm become all zeros."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms < NORM_EPSILON, np.inf, norms)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | None = None
) -> pa.ListArray:
    """Build a list array from the rows of a matrix, or from flat `values` split by `lengths`."""
    if lengths is None:
        values, lengths = values.ravel(), np.full(values.shape[0], values.shape[1])
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table into exactly one record batch, even if the table is empty."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
