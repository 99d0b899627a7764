import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from maltlens.llm import queries, word_cache
from maltlens.llm.range_coder import CorruptBlockError, decode_block, encode_block
from maltlens.llm.token_files import read_token_files, write_token_files
from maltlens.llm.vocabularies import (
    read_for_broadcast,
    resolve_tokenizer_path,
    unpack_ids,
)
from maltlens.llm.word_cache import CachedTokenizer
from tests.llm.support import EDGE_CASE_ROWS, corpus_order, documents, random_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import records

FRAGMENTS = [
    *"aé漢1.,' \t\n\x00\x1c\x85\xa0\u2003\u2028😀",
    " ",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_file(definition)


@pytest.fixture(scope="module")
def cached(definition):
    return CachedTokenizer(read_for_broadcast(definition))


def stream(rows, tokenizer):
    offset = 0
    for doc_id, text in sorted(rows, key=corpus_order):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, ids
        offset += len(ids)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_cached_tokenizer_matches_reference_tokenizer(library, cached, texts):
    packed_ids = cached.encode(pa.array(texts, pa.string())).to_pylist()
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed_ids] == expected


def test_full_cache_does_not_change_token_ids(definition, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_CACHE_BYTES", 30_000)
    tokenizer = CachedTokenizer(read_for_broadcast(definition))
    for text in (random_text(seed % 7, 60) for seed in range(20)):
        ids = np.frombuffer(tokenizer.encode(pa.array([text]))[0].as_py(), "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("alphabet", [1, 3, 50_257, 1 << 19])
@pytest.mark.parametrize("count", [0, 1, 513, 40_000])
def test_block_encoding_round_trip(alphabet, count):
    ids = (alphabet - np.random.default_rng(count).zipf(1.2, count)) % alphabet
    assert decode_block(encode_block(ids, alphabet)).tolist() == ids.tolist()


def test_each_context_order_compresses_predictable_tokens():
    random_ids = np.random.default_rng(0).integers(16, size=(2, 60_000))

    def bits_per_group(*columns):
        return (
            8
            * len(encode_block(np.column_stack(columns).ravel(), 1000))
            / len(columns[0])
        )

    first, second = random_ids[0], 16 + random_ids[1]
    assert bits_per_group(first) == pytest.approx(4, abs=0.4)
    assert bits_per_group(first, 100 + first) < 6.5
    assert bits_per_group(first, second, 100 + (first + second) % 16) < 12.5


@pytest.mark.parametrize("place", [0, 5, 13, 40, -1])
def test_decode_rejects_corrupt_block(place):
    block = bytearray(encode_block(np.arange(300), 300))
    # Flip one bit to deliberately corrupt the block.
    block[place] ^= 1
    with pytest.raises(CorruptBlockError):
        decode_block(bytes(block))


def test_encode_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError, match="alphabet"):
        encode_block(np.array([3]), 3)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_files_round_trip(
    spark_without_broadcasts, tmp_path, definition, library, rows
):
    spark = spark_without_broadcasts
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows), path, definition, end_id=2, block_bytes=600
    )
    tokens_df = read_token_files(spark, path).withColumn("ids", unpack_ids("ids"))
    assert_rows_equal(records(tokens_df), stream(rows, library))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, rows), path, definition, end_id=2)


def test_rows_with_same_id_are_spread_across_shards(
    spark, tmp_path, definition, library
):
    spark, path = spark.newSession(), str(tmp_path / "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(7, random_text(n, 5)) for n in range(400)]
    write_token_files(documents(spark, rows), path, definition, end_id=2)
    tokens_df = read_token_files(spark, path).withColumn("ids", unpack_ids("ids"))
    assert_rows_equal(records(tokens_df), stream(rows, library))
    shard_sizes = [
        shard.n_tokens for shard in spark.read.parquet(f"{path}/shards").collect()
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 4


def test_sample_corpus_matches_reference(sample, sample_texts, library):
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in stream(sample_texts, library)
    ]
    assert_rows_equal(sample.run(queries.token_id_files), expected)
