import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from maltlens.llm import queries
from maltlens.llm.piece_coding import SentencePieceCodec
from maltlens.llm.piece_model import SentencePieceModel
from maltlens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, sha256
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_dataframe, records

FRAGMENTS = [
    *"aé漢1.=▁ \r\n\x00\ufffd😀\U0010ffff",
    " " * 13,
    "the",
    "ing",
    ");",
    "<s>",
    "<0x41>",
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()
)
# Control tokens, byte tokens for a space and a three-byte character, and pieces with a leading space.
TOKEN_ID_STRATEGY = st.sampled_from(
    [0, 1, 2, 35, 229, 153, 132, 259, 264, 28705]
) | st.integers(0, 31_999)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model(library):
    return SentencePieceModel(library.serialized_model_proto())


@pytest.fixture(scope="module")
def codec(spark):
    return SentencePieceCodec(
        spark, resolve_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def pack(ids):
    return np.array(ids, "<u4").tobytes()


def round_trip(rows, library):
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        yield doc_id, len(ids), sha256(pack(ids)), sha256(library.decode(ids)), pack(
            ids
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY, max_size=5))
@example(
    texts=[
        " " * 20_000 + "x",
        "a" * 20_001,
        random_text(1, 3000).replace(" ", ""),
        "=" * 257,
    ]
)
def test_encode_matches_sentencepiece(library, model, texts):
    assert model.encode(texts).to_pylist() == [
        pack(library.encode(text)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(TOKEN_ID_STRATEGY, max_size=8), max_size=4))
@example(id_lists=[[229, 153, 1, 132], [229, 153, 132, 264], [1, 28705, 264]])
def test_decode_matches_sentencepiece_for_arbitrary_ids(library, model, id_lists):
    decoded = model.decode(pa.array(map(pack, id_lists), pa.binary())).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_round_trip(spark, codec, library, rows):
    assert_rows_equal(
        records(codec.round_trip(documents(spark, rows))), round_trip(rows, library)
    )


def test_encode_and_decode_run_as_separate_jobs(spark, codec, library):
    decoded_df = codec.decode(
        codec.encode(documents(spark, EDGE_CASE_ROWS), framed=False)
    )
    encoded = ((doc_id, library.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS)
    expected = [
        (doc_id, pack(ids), library.decode([1, *ids])) for doc_id, ids in encoded
    ]
    assert_rows_equal(records(decoded_df), expected)


def test_null_ids_decode_to_empty_string(spark, codec):
    decoded_df = codec.decode(
        create_dataframe(spark, "doc_id bigint, ids binary", [(1, None)])
    )
    assert_rows_equal(records(decoded_df), [(1, b"", "")])


def test_sample_corpus_matches_reference(sample, sample_texts, library):
    expected = [row[:-1] for row in round_trip(sample_texts, library)]
    assert_rows_equal(sample.run(queries.sentencepiece_round_trip), expected)
