import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from maltlens.llm.decontamination import drop_contaminated, find_contamination
from maltlens.llm.fm_index import FMIndex
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support.compare import assert_rows_equal
from tests.support.tables import create_dataframe, records

BENCHMARK_ITEMS = [
    (9, "What is the capital of Ürland, please?"),
    (10, "the capital of Ürland"),
    (10, "the capital of Ürland"),
    (11, "one"),
    (12, "ho ho"),
    (13, "?!"),
    (14, None),
    (None, "nobody owns these words"),
    (15, random_text(905, 40_000)[-200:]),
]
CONTAMINATION_CASES = [
    "Né: WHAT is-the\ncapital of Ürland; fin",
    "the capital of ürland",
    "so what is",
    "the capital",
    "ho ho ho, one and someone and one",
    "Nobody owns these words.",
]
ROWS = [*enumerate(CONTAMINATION_CASES), *EDGE_CASE_ROWS]


def benchmark(spark, items):
    return create_dataframe(spark, "item_id bigint, text string", items)


def split_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_decontaminate(rows, items, ngram_size):
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, split_words(item_text)) for item_id, item_text in items
        ):
            size = min(ngram_size, len(item_words))
            ngrams = {
                item_words[n : n + size] for n in range(len(item_words) - size + 1)
            } - {()}
            for start in range(len(words)):
                if words[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 2, 300]), max_size=120),
    st.lists(
        st.lists(st.sampled_from([1, 2, 7, 300]), min_size=1, max_size=4), max_size=8
    ),
)
def test_fm_index_finds_all_occurrences(text, patterns):
    padded = np.array(
        [[0] * (4 - len(pattern)) + pattern for pattern in patterns], int
    ).reshape(-1, 4)
    matches = zip(*FMIndex(np.array(text, int), alphabet=301).find(padded))
    assert sorted(matches) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@pytest.mark.parametrize(
    ("rows", "items", "block_bytes"),
    [
        (ROWS, BENCHMARK_ITEMS, 10_000),
        (ROWS, BENCHMARK_ITEMS, 100),
        (ROWS, [], 100),
        ([], BENCHMARK_ITEMS, 10_000),
    ],
    ids=["one block", "many blocks", "no items", "no documents"],
)
def test_find_contamination_matches_brute_force(spark, rows, items, block_bytes):
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), 4, block_bytes
    )
    assert_rows_equal(
        records(result.drop("spans", "text")), brute_force_decontaminate(rows, items, 4)
    )


def test_merges_and_removes_contaminated_spans(spark):
    result = find_contamination(
        documents(spark, ROWS[:5]), benchmark(spark, BENCHMARK_ITEMS), 4
    )
    first, clean, _, _, last = records(result.orderBy("doc_id"))
    assert first["spans"] == [{"start": 1, "stop": 7, "start_byte": 5, "stop_byte": 35}]
    assert first["text"] == "Né: ; fin"
    assert (clean["spans"], clean["text"]) == ([], CONTAMINATION_CASES[1])
    assert last["text"] == " and someone and "


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs = documents(spark, ROWS)
    result = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS), 4)
    expected = [
        row
        for row, hits in zip(ROWS, brute_force_decontaminate(ROWS, BENCHMARK_ITEMS, 4))
        if hits[2] == 0
    ]
    assert result.dtypes == docs.dtypes
    assert_rows_equal(records(result.select("doc_id", "text")), expected)
