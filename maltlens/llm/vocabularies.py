"""Helpers for tokenizer files and the packed token id format shared by the operators.

Packed ids are stored in a binary column, four little-endian bytes per id. `numpy.frombuffer` and
training loaders read this format directly, and it is far cheaper to move through Spark than an array.
"""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, octet_length, shiftright

from maltlens.llm.flat import to_flat

_MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_for_broadcast(path: str) -> bytes:
    """Read a tokenizer file on the driver for broadcasting, so executors need no local copy."""
    if Path(path).stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return Path(path).read_bytes()


def count_ids(packed: Column | str) -> Column:
    """Return the number of packed token ids as a long."""
    return shiftright(octet_length(packed), 2).cast("long")


def unpack_ids(packed: Column | str) -> Column:
    """Unpack token ids into an integer array. Null becomes an empty array."""

    def unpack(column: pa.Array) -> pa.Array:
        ids, offsets = to_flat(column.fill_null(b""), "<i4")
        return pa.ListArray.from_arrays(offsets, ids)

    return arrow_udf(unpack, "array<int>")(packed)
