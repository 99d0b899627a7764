"""Write and read a corpus as one compressed stream of token ids, sorted by ascending `doc_id`.

    <path>/blocks   Parquet files, one per shard of consecutive ids. Each row is a block of whole
                    documents: `shard`, `offset` (token offset within the shard), `n_tokens`,
                    `doc_ids`, their `lengths`, and the range-coded `payload`.
    <path>/shards   Each `shard` with its `n_tokens` and its `start` in the stream. Written last,
                    so a directory without it is an incomplete write.

Parquet is only a container: it makes the blocks splittable and lets Spark commit them on any file
system. `range_coder.decode_block` decodes a payload without Spark and without any other block.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from maltlens.llm import flat
from maltlens.llm.documents import doc_id, tie_breaker, text_or_empty
from maltlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from maltlens.llm.vocabularies import read_for_broadcast
from maltlens.llm.word_cache import CachedTokenizer

_BLOCKS_SCHEMA = (
    "shard int, offset bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, payload binary"
)
# Rows are large and already compressed. Small row groups bound the memory of writers and readers.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text in full, append `end_id` to each, and write the stream to a new `path`.

    A null or empty text is encoded as just `end_id`. Every row is written, including duplicates;
    null ids sort first, and ties are broken by the text's CRC-32 and then the text. Other columns
    are ignored, and empty input produces files without blocks. The texts are shuffled once,
    range-partitioned by id and CRC-32, so a heavily skewed id is split across shards.

    Args:
        tokenizer_file: a byte-level BPE definition for the tokenizers library.
        block_bytes: the target text size of a block; a longer document gets its own block.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(
        CachedTokenizer(read_for_broadcast(tokenizer_file))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        offset = 0
        for batch in batches:
            for row_slice in flat.slice_by_bytes(batch["data"], block_bytes):
                ids, bounds = flat.to_flat(
                    tokenizer.value.encode(batch["data"][row_slice]), "<u4"
                )
                ids = np.insert(ids, bounds[1:], end_id)
                list_offsets = [0, len(bounds) - 1]
                yield pa.record_batch(
                    {
                        "shard": pa.array(
                            [TaskContext.get().partitionId()], pa.int32()
                        ),
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            list_offsets, batch["doc_id"][row_slice]
                        ),
                        "lengths": pa.ListArray.from_arrays(
                            list_offsets, np.diff(bounds) + 1
                        ),
                        "payload": [
                            encode_block(ids, max(tokenizer.value.size, end_id + 1))
                        ],
                    }
                )
                offset += len(ids)

    texts = docs.select(
        doc_id(), make_valid_utf8(text_or_empty()).cast("binary").alias("data")
    )
    partitioned = texts.select("*", tie_breaker("data")).repartitionByRange(
        "doc_id", "tie"
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "tie", "data")
    ordered.mapInArrow(encode_partition, _BLOCKS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    # The unpartitioned window is safe: it holds only one row per write task.
    running_total = F.sum("n_tokens").over(Window.orderBy("shard"))
    shards.withColumn("start", running_total - col("n_tokens")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` in the stream and packed `ids`, including the end id.

    A corrupt block fails the job with `CorruptBlockError`.
    """
    shard_starts = spark.read.parquet(f"{path}/shards").select("shard", "start")
    blocks = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(shard_starts, "shard")
    )
    return blocks.mapInArrow(_decode_blocks, "doc_id bigint, start bigint, ids binary")


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            ids = decode_block(block["payload"].as_py())
            bounds = flat.lengths_to_bounds(block["lengths"].values.to_numpy())
            if bounds[-1] != len(ids):
                raise CorruptBlockError(
                    "the documents' lengths don't add up to their block's"
                )
            block_start = block["start"].as_py() + block["offset"].as_py()
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": block_start + bounds[:-1],
                    "ids": flat.from_flat(ids, bounds),
                }
            )
