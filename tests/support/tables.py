"""Helpers to build test input tables and read them with Spark, DuckDB or plain Python."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from maltlens.operators.matrix import Matrix
from maltlens.sources.schemas import TABLE_SCHEMAS
from maltlens.sources.tables import Tables

SCHEMAS = {
    **TABLE_SCHEMAS,
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

Query = Callable[[SparkSession, str], DataFrame]


def create_arrow_table(schema: str, rows: list) -> pa.Table:
    """Create an Arrow table from tuples or dictionaries; omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def sparse_matrix(spark: SparkSession, dense: np.ndarray) -> Matrix:
    rows = [
        (row_id, np.flatnonzero(row), row[row != 0]) for row_id, row in enumerate(dense)
    ]
    schema = "id bigint, indices array<int>, values array<double>"
    return Matrix(create_dataframe(spark, schema, rows), dense.shape[1])


def dense_matrix(spark: SparkSession, dense: np.ndarray) -> Matrix:
    df = create_dataframe(
        spark, "id bigint, values array<double>", list(enumerate(dense))
    )
    return Matrix(df, dense.shape[1])


def write_tables(output_dir: Path, **tables: list) -> str:
    """Write every input table to `output_dir` as Parquet; tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


class Dataset:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir
        self.tables = Tables(spark, data_dir)
        self._finished: dict[Query, Future] = {}
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def run_ahead(self, queries: Iterable[Query]) -> None:
        """Run queries concurrently and cache each result or exception for a later `run` call.

        On tables this small, a query spends most of its time in single-threaded planning.
        """
        with ThreadPoolExecutor(4) as pool:
            self._finished |= {
                query: pool.submit(self._execute, query) for query in queries
            }

    def run(self, query: Query) -> list[dict]:
        future = self._finished.pop(query, None)
        return future.result() if future else self._execute(query)

    def _execute(self, query: Query) -> list[dict]:
        return records(query(self.spark, self.folder))

    def sql(self, statement: str) -> list[dict]:
        return self._duckdb.sql(statement).to_arrow_table().to_pylist()

    def rows(self, table: str) -> list[dict]:
        return self.sql(f"SELECT * FROM {table}")
