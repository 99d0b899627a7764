import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from maltlens.llm.exact_dedup import (
    drop_duplicates,
    find_duplicate_groups,
    find_heavy_hitters,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.compare import assert_rows_equal
from tests.support.tables import records

DUPLICATE_ROWS = [(n, "Hot Text" if n % 2 else "hOT tEXT") for n in range(100, 160)]
ROWS = [
    (1, "É"),
    (2, "é"),
    (3, "a b"),
    (4, "a  b"),
    (5, "A B"),
    *DUPLICATE_ROWS,
    DUPLICATE_ROWS[-1],
    *EDGE_CASE_ROWS,
]


def brute_force_exact_dedup(rows):
    normalized_texts = [(text or "").encode().lower() for _, text in rows]
    groups = defaultdict(list)
    for (doc_id, _), text in zip(rows, normalized_texts):
        groups[text].append(doc_id)
    for (doc_id, _), text in zip(rows, normalized_texts):
        keep_id = max(set(groups[text]) - {None}, default=None)
        yield doc_id, keep_id, len(groups[text]), doc_id == keep_id, hashlib.sha256(
            text
        ).digest()


@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_groups_do_not_depend_on_which_digests_are_broadcast(
    spark_without_broadcasts, counters
):
    groups = find_duplicate_groups(documents(spark_without_broadcasts, ROWS), counters)
    assert_rows_equal(records(groups), brute_force_exact_dedup(ROWS))


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, ROWS)
    result = drop_duplicates(docs, counters=5)
    expected = {
        row for row, group in zip(ROWS, brute_force_exact_dedup(ROWS)) if group[3]
    }
    assert result.dtypes == docs.dtypes
    assert_rows_equal(records(result.select("doc_id", "text")), expected)


def test_find_heavy_hitters_returns_only_frequent_digests_with_exact_counts(spark):
    digest = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(0, 90_000, numPartitions=2).select("id", digest.cast("binary"))
    heavy_hitters = find_heavy_hitters(df.toDF("doc_id", "digest"), counters=10)
    assert_rows_equal(records(heavy_hitters), [(b"hot", 89_997, 30_000)])


def test_empty_input_returns_empty_result(spark):
    assert records(find_duplicate_groups(documents(spark, []))) == []
