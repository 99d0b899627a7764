import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from maltlens.llm import queries
from maltlens.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support.compare import assert_rows_equal, get_query_plan, values
from tests.support.tables import create_dataframe, records

NEAR_DUPLICATE_ROWS = [
    (n, random_text(0, 600).replace(" ", f" edit{n} ", n % 4)) for n in range(24)
]
ROWS = [
    *NEAR_DUPLICATE_ROWS,
    (30, "Two Words"),
    (31, "two\t\twords "),
    (32, "É a b"),
    (33, "é a b"),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_simhash_dedup(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= 3:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = {
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        }
        yield doc_id, fingerprint, min(member_ids - {None}, default=None)


def signed(value):
    return value - (value >> 63 << 64)


def test_groups_match_reference_on_edge_cases(spark_without_broadcasts):
    groups_df = find_near_duplicate_groups(documents(spark_without_broadcasts, ROWS))
    expected = [
        (doc_id, signed(fingerprint), canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_simhash_dedup(ROWS)
    ]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in expected
                if canonical_id == 0
            }
        )
        > 3
    )
    assert_rows_equal(records(groups_df), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark_without_broadcasts):
    docs_df = documents(spark_without_broadcasts, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert "Exchange" not in get_query_plan(deduped_df).partition("LeftSemi")[0]
    expected = {
        row
        for row, (doc_id, _, canonical_id) in zip(ROWS, brute_force_simhash_dedup(ROWS))
        if doc_id == canonical_id
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(records(deduped_df.select("doc_id", "text")), expected)


@pytest.mark.parametrize(("distance", "longest_list"), [(3, 1024), (3, 200), (7, 60)])
def test_splitting_large_buckets_preserves_all_pairs(spark, distance, longest_list):
    rng = random.Random(distance)
    center = rng.getrandbits(64)
    dense_cluster = {center ^ rng.getrandbits(9) << 55 for _ in range(200)}
    sparse_cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(150)
    }
    fingerprints = (
        {center}
        | dense_cluster
        | sparse_cluster
        | {rng.getrandbits(64) for _ in range(300)}
    )
    fingerprints_df = create_dataframe(
        spark, "fingerprint bigint", [(signed(value),) for value in fingerprints]
    )
    actual_pairs = values(
        records(find_similar_pairs(fingerprints_df, distance, longest_list).distinct())
    )
    expected_pairs = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    )
    assert set(map(frozenset, actual_pairs)) == {
        frozenset(map(signed, pair)) for pair in expected_pairs
    }


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = frozenset({a, b}).union(
                components.get(a, ()), components.get(b, ())
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def test_spanning_edges_connect_dense_clusters_without_enumerating_all_pairs(spark):
    rng = random.Random(0)
    centers = [rng.getrandbits(63) for _ in range(200)]
    fingerprints = set(centers) | {
        center ^ noise for center in centers[:3] for noise in range(256)
    }
    fingerprints_df = create_dataframe(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )
    edges = values(records(find_similar_pairs(fingerprints_df, 3, spanning=True)))
    similar_pairs = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 3
    ]
    assert find_connected_components(edges) == find_connected_components(similar_pairs)
    assert len(edges) < 4 * len(fingerprints) < len(similar_pairs) / 8


def test_empty_input_returns_no_rows(spark):
    assert records(find_near_duplicate_groups(documents(spark, []))) == []


def test_sample_corpus_matches_reference(sample, sample_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force_simhash_dedup(sample_texts)
    ]
    assert_rows_equal(sample.run(queries.simhash_near_dedup), expected)
