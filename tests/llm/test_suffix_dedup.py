import string
from collections import Counter
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from maltlens.llm import queries
from maltlens.llm.lyndon_sort import build_suffix_array
from maltlens.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text, sha256
from tests.support.compare import assert_rows_equal
from tests.support.tables import records


def brute_force_suffix_dedup(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    hashes_by_doc = [
        [hash(d[i : i + length]) for i in range(len(d) - length + 1)]
        for _, d in encoded_docs
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for (doc_id, data), doc_hashes in zip(encoded_docs, hashes_by_doc):
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removed_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.item)
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"ab", b"abb" * 5, b"\xff"]), max_size=40
    )
)
def test_suffix_array_matches_naive_sort(fragments):
    text = b"".join(fragments)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_suffix_array_handles_text_requiring_many_passes():
    text = (random_text(1, 900) + random_text(2, 200) + random_text(1, 500)).encode()
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_handles_edge_case_rows_and_repeat_boundaries(spark):
    at_threshold = string.printable[:40]
    below_threshold = string.printable[40:79]
    first_half = random_text(20, 30)[:25]
    second_half = random_text(21, 30)[:25]
    boundary_cases = [
        f"x{at_threshold}x",
        f"y{at_threshold}y",
        f"1{below_threshold}1",
        f"2{below_threshold}2",
        first_half,
        second_half,
        first_half + second_half,
        "a" * 40,
        "b" * 41,
        "begin " + "tick tock " * 9000 + "end",
        f"{random_text(22, 20)} | {random_text(23, 9)} | {random_text(22, 20)}",
        "é" + random_text(24, 12),
        "ĩ" + random_text(24, 12),
        random_text(905, 40_000)[26_000:30_000],
    ]
    rows = [*enumerate(boundary_cases), *EDGE_CASE_ROWS]
    assert_rows_equal(
        records(remove_repeated_substrings(documents(spark, rows), 40)),
        brute_force_suffix_dedup(rows, 40),
    )


def test_splits_anchors_exceeding_shard_size(spark_without_broadcasts):
    long_repeat = random_text(0, 30)
    short_repeat = random_text(1, 30)[:30]
    rows = [
        (
            n,
            f"{random_text(n, 8)}{long_repeat}{random_text(n + 99, 8)} {short_repeat} {random_text(n + 199, 8)}",
        )
        for n in range(2, 70)
    ]
    deduped_df = remove_repeated_substrings(
        documents(spark_without_broadcasts, rows), 40, shard_bytes=300
    )
    assert_rows_equal(records(deduped_df), brute_force_suffix_dedup(rows, 40))


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_substrings(documents(spark, []))) == []


def test_sample_corpus_matches_reference(sample, sample_texts):
    expected = [
        (doc_id, size, size - len(deduped_bytes), len(spans), sha256(deduped_bytes))
        for doc_id, size, spans, deduped_bytes in brute_force_suffix_dedup(
            sample_texts, 400
        )
    ]
    assert_rows_equal(sample.run(queries.suffix_array_dedup), expected)
