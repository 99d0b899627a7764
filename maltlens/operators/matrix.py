"""A DataFrame-backed distributed matrix with any number of rows and a bounded column count."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from maltlens.functions.vectors import array_literal
from maltlens.operators.blocks import (
    SparseBlock,
    to_single_batch,
    iter_small_batches,
    to_dense,
    to_list_array,
)
from maltlens.operators.sizing import map_small_batches, target_parallelism

# Partial sums are shuffled in chunks of this many doubles to spread the merge across reducers.
_CHUNK_CELLS = 1 << 15
# Partial sums totalling at most this many doubles are collected without a shuffle.
_DIRECT_CELLS = 1 << 19


@dataclass(frozen=True)
class Matrix:
    """A distributed row matrix with columns `id` and `values`.

    Sparse matrices also have `indices`, the column index of each value. `width` comes from
    configuration, such as the vocabulary size, so the size of a row is always bounded.
    """

    rows: DataFrame
    width: int

    @classmethod
    def from_cells(cls, cells_df: DataFrame, width: int) -> "Matrix":
        """Group `(id, index, value)` cells into sparse rows. A null index gives an empty row."""
        cell = when(col("index").isNotNull(), struct("index", "value"))
        grouped_df = cells_df.groupBy("id").agg(
            sort_array(collect_list(cell)).alias("cells")
        )
        columns = col("cells.index").alias("indices"), col("cells.value").alias(
            "values"
        )
        return cls(grouped_df.select("id", *columns), width)

    @property
    def is_sparse(self) -> bool:
        """Whether rows are stored in sparse format, with an `indices` column."""
        return "indices" in self.rows.columns

    @property
    def vector_columns(self) -> list[str]:
        """The names of the columns that store a row's vector."""
        return ["indices", "values"] if self.is_sparse else ["values"]

    def cells(self, *col_names: str) -> DataFrame:
        """Explode to one `(id, index, value)` row per stored cell, renamed to any `col_names`."""
        if self.is_sparse:
            cells_df = self.rows.select("id", inline(arrays_zip("indices", "values")))
        else:
            cells_df = self.rows.select("id", posexplode("values"))
        return cells_df.toDF(*(col_names or ("id", "index", "value")))

    def transposed(self, num_rows: int) -> "Matrix":
        """Return the transpose. Requires ids in `[0, num_rows)` and a bounded `num_rows`."""
        swapped_df = self.cells("index", "id", "value").withColumn(
            "index", col("index").cast("int")
        )
        return Matrix.from_cells(swapped_df, num_rows)

    def times(self, right: np.ndarray) -> "Matrix":
        """Multiply this sparse matrix by a local matrix of `width` rows, giving a dense matrix.

        `right` is broadcast, so no shuffle is needed.
        """
        right_bc = self.rows.sparkSession.sparkContext.broadcast(
            np.ascontiguousarray(right)
        )

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_small_batches(
                batches, added_bytes=8 * right_bc.value.shape[1]
            ):
                product = SparseBlock.from_batch(batch).times(right_bc.value)
                yield pa.record_batch(
                    {"id": batch["id"], "values": to_list_array(product)}
                )

        schema = StructType([self.rows.schema["id"]]).add(
            "values", ArrayType(DoubleType())
        )
        return Matrix(map_small_batches(self.rows, multiply, schema), right.shape[1])

    def scale_columns(self, factors: np.ndarray) -> "Matrix":
        """Keep the first `len(factors)` columns of a dense matrix and scale each by its factor."""
        truncated = F.slice("values", 1, len(factors))
        scaled = zip_with(
            truncated, array_literal(factors), lambda value, factor: value * factor
        )
        return Matrix(self.rows.withColumn("values", scaled), len(factors))

    def to_local(self, num_rows: int) -> np.ndarray:
        """Collect to a NumPy array. Requires ids in `[0, num_rows)` and a bounded `num_rows`."""
        batch = to_single_batch(self.rows.toArrow())
        local = np.zeros((num_rows, self.width))
        local[batch["id"].to_numpy()] = to_dense(batch, self.width)
        return local

    def accumulate(
        self, add_batch: Callable[[np.ndarray, pa.RecordBatch], None], size: int
    ) -> np.ndarray:
        """Aggregate all rows into an array of `size` sums.

        `add_batch(total, batch)` must add the batch's contribution to `total` in place. Each task
        keeps one partial sum. These are merged chunk by chunk across the cluster, so the data
        collected to the driver does not grow with the number of rows or tasks.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size)
            for batch in batches:
                add_batch(total, batch)
            starts = range(0, size, _CHUNK_CELLS)
            yield from _to_batches(
                (start, total[start : start + _CHUNK_CELLS]) for start in starts
            )

        def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _to_batches(_sum_chunks(batches).items())

        num_tasks = target_parallelism(self.rows.sparkSession)
        schema = "start bigint, piece binary"
        vectors_df = self.rows.select(self.vector_columns)
        chunks_df = map_small_batches(
            vectors_df.coalesce(num_tasks), sum_partition, schema
        )
        if num_tasks * size > _DIRECT_CELLS:
            chunks_df = map_small_batches(
                chunks_df.repartition("start"), merge_chunks, schema
            )
        total = np.zeros(size)
        for start, chunk in _sum_chunks(chunks_df.toArrow().to_batches()).items():
            total[start : start + len(chunk)] = chunk
        return total


def _to_batches(chunks: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for start, chunk in chunks:
        if chunk.any():
            yield pa.record_batch({"start": [start], "piece": [chunk.tobytes()]})


def _sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["piece"]):
            totals[start] = totals.get(start, 0.0) + np.frombuffer(chunk.as_buffer())
    return totals
