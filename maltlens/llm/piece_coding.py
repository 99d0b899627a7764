"""SentencePiece encoding and decoding of a corpus. Neither requires a shuffle."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, sha2

from maltlens.llm import flat
from maltlens.llm.documents import doc_id, text_or_empty
from maltlens.llm.piece_model import SentencePieceModel
from maltlens.llm.vocabularies import count_ids, read_for_broadcast
from maltlens.operators.sizing import spread

_SLICE_BYTES = 2 << 20
_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


class SentencePieceCodec:
    """Encode and decode documents with a SentencePiece BPE model, broadcast once to the executors.

    Each method returns one row per input row, including duplicates, and preserves null ids. Other
    columns are ignored, and empty input produces an empty result.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        self._model = spark.sparkContext.broadcast(
            SentencePieceModel(read_for_broadcast(model_path))
        )

    def encode(self, docs_df: DataFrame, framed: bool = True) -> DataFrame:
        """Return `doc_id` and the packed `ids` of each full text, with BOS and EOS if `framed`.

        Null text is treated as empty and has no pieces. On tied scores, the leftmost pair merges.
        """
        return _prepare_texts(docs_df).mapInArrow(
            partial(_encode_batches, model=self._model, framed=framed), _ENCODED_SCHEMA
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return `doc_id`, packed `ids` and the decoded `text`.

        Null `ids` are treated as empty. An out-of-range token id raises an error.
        """
        ids_df = encoded_df.select(doc_id(), coalesce("ids", lit(b"")).alias("ids"))
        return ids_df.mapInArrow(
            partial(_decode_batches, model=self._model), _DECODED_SCHEMA
        )

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, SHA-256 digests of the ids and decoded text, and `ids`.

        Encoding and decoding share one Python worker; `decode(encode(docs_df))` would use two.
        """
        model = self._model
        decoded_df = _prepare_texts(docs_df).mapInArrow(
            lambda batches: _decode_batches(
                _encode_batches(batches, model, framed=True), model
            ),
            _DECODED_SCHEMA,
        )
        return decoded_df.select(
            "doc_id",
            count_ids("ids").alias("n_tokens"),
            sha2("ids", 256).alias("ids_sha256"),
            sha2("text", 256).alias("decoded_sha256"),
            "ids",
        )


def _prepare_texts(docs_df: DataFrame) -> DataFrame:
    return spread(
        docs_df.select(doc_id(), make_valid_utf8(text_or_empty()).alias("text"))
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, framed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in flat.slice_by_bytes(batch["text"], _SLICE_BYTES):
            ids = model.value.encode(batch["text"][row_slice].to_pylist(), framed)
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "ids": ids})


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in flat.slice_by_bytes(batch["ids"], _SLICE_BYTES):
            yield batch[row_slice].append_column(
                "text", model.value.decode(batch["ids"][row_slice])
            )
