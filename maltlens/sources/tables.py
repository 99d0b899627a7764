"""Batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from maltlens.operators.ordered import add_row_number
from maltlens.sources.files import is_file
from maltlens.sources.formats import PARQUET, json_lines_format
from maltlens.sources.schemas import REVIEW_SCHEMA, TABLE_SCHEMAS
from maltlens.sources.snapshots import SnapshotTable

REVIEW_FORMATS = {"parquet": PARQUET, "json": json_lines_format(REVIEW_SCHEMA)}


class Tables:
    """Reads input tables from `<base_dir>/<name>.parquet`, unless overridden in `paths`.

    A location can be a Parquet file, a directory of Parquet files, or a published snapshot table.
    `files_per_batch` limits the number of files per streaming micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        files_per_batch: int | None = None,
        **paths: str,
    ):
        self.spark = spark
        self.folder = base_dir
        self.files_per_batch = files_per_batch
        self.paths = paths

    def path(self, name: str) -> str:
        """Resolve the file or directory that holds the table's current data."""
        if name in self.paths:
            location = self.paths[name]
            if SnapshotTable(self.spark, f"{location}/pieces").current():
                raise ValueError(
                    f"a stream keeps {location} in pieces; read a snapshot of it instead"
                )
            version = SnapshotTable(self.spark, location).current()
            return version.path if version else location
        if self.folder is None:
            raise ValueError(f"no location was given for the table {name}")
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the full table, using its declared schema if it has one."""
        return PARQUET.read(self.spark, self.path(name), schema=TABLE_SCHEMAS.get(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, using its declared schema."""
        path = self.path(name)
        if is_file(self.spark, path):
            # File streams accept only directories and globs, so build a glob matching this file.
            parent, sep, file_name = path.rpartition("/")
            path = f"{parent}{sep}{{{file_name}}}"
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(path)

    def read_reviews(self, file_format: str = "parquet") -> DataFrame:
        """Read reviews from Parquet with an inferred schema, or from JSON Lines (`"json"`).

        If `review_id` is missing, it is generated from each row's position in the files, which is
        stable across task retries. The ID distinguishes otherwise identical reviews so that they
        can be distributed across tasks.
        """
        reviews = REVIEW_FORMATS[file_format].read(
            self.spark, self.path("beer_reviews")
        )
        if "review_id" in reviews.columns:
            return reviews
        return reviews.withColumn("review_id", monotonically_increasing_id())

    def read_dump(self, file_format: str = "parquet") -> DataFrame:
        """Read raw dump lines from the Parquet table, or from the exported files (`"json"`).

        Lines from exported files are numbered from 1, ordered by file path and then by position.
        """
        if file_format == "parquet":
            return self.read("review_dump")
        lines = self.spark.read.text(self.path("review_dump"), lineSep="\n").select(
            col("_metadata.file_name").alias("dump_file"),
            col("value").alias("line"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_order"),
        )
        order_cols = ["file_path", "file_block_start", "read_order"]
        return add_row_number(lines, order_cols, "line_id", start=1).select(
            "line_id", "dump_file", "line"
        )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the table at `<base_dir>/<name>.parquet`."""
    return Tables(spark, base_dir).read(name)


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `base_dir`, in the order of `names`."""
    return [read_table(spark, base_dir, name) for name in names]
