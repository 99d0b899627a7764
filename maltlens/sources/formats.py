"""File formats with read and write options that guarantee a lossless round trip."""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Schema = StructType | str


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source, its options, and a read schema for files that don't embed one."""

    name: str
    schema: Schema | None = None
    write_options: dict[str, object] = field(default_factory=dict)
    read_options: dict[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, mode: str = "error") -> None:
        """Write `df` to a new directory, or to an existing one with `mode="append"`."""
        df.write.format(self.name).options(**self.write_options).save(path, mode=mode)

    def read(
        self, spark: SparkSession, *paths: str, schema: Schema | None = None
    ) -> DataFrame:
        """Read files or directories. `schema` avoids inference if the format declares no schema."""
        reader = spark.read.format(self.name).options(**self.read_options)
        return reader.load(list(paths), schema=self.schema or schema)


PARQUET = FileFormat("parquet")


def json_lines_format(schema: Schema) -> FileFormat:
    """Return a JSON Lines format that fails the read on any line that doesn't match `schema`."""
    return FileFormat("json", schema, read_options={"mode": "FAILFAST"})


def lossless_csv_format(schema: Schema, rows_per_file: int = 500_000) -> FileFormat:
    """Return a UTF-8 CSV format with a header row and quotes escaped by doubling.

    Null is written as an empty field and the empty string as `""`. Multiline CSV files aren't
    splittable, so `rows_per_file` limits how much a single task has to read.
    """
    dialect = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        # Defaults to the NUL character, which the parser would then strip from string values.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
    # The reader also converts any string equal to `nullValue` to null, so use a random sentinel.
    reader_options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return FileFormat(
        "csv",
        schema,
        write_options={**dialect, "maxRecordsPerFile": rows_per_file},
        read_options={**dialect, **reader_options},
    )
