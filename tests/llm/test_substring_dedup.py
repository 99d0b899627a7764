import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import spark_partition_id

from maltlens.llm.count_min import PART_SCHEMA, ShardedSketch
from maltlens.llm.substring_dedup import remove_repeated_windows
from tests.llm.support import EDGE_CASE_ROWS, corpus_order, documents, random_text
from tests.support.compare import assert_rows_equal, get_query_plan
from tests.support.tables import records

OVERLAP_CASES = [
    "a b c d e f",
    "x a\tb\n\nc  d y",
    "A b c d",
    "b c d",
    "e f g h",
    "p q r s t p q r s",
    "z z z z z z z",
    "d e f g h i",
    "c d e f g h i j",
]
SHARED_SUBSTRING_ROWS = [
    (n, f"{random_text(n, 5)} {random_text(0, 9)}") for n in range(20, 60)
]
ROWS = [*enumerate(OVERLAP_CASES), *SHARED_SUBSTRING_ROWS, *EDGE_CASE_ROWS]


def brute_force_substring_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows, key=corpus_order):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduped_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text.decode()


@pytest.mark.parametrize("counters_per_byte", [1.0, 1e-6, 200.0])
def test_result_is_independent_of_sketch_size(spark, counters_per_byte):
    deduped_df = remove_repeated_windows(
        documents(spark, ROWS), 4, counters_per_byte, block_bytes=20_000
    )
    assert_rows_equal(records(deduped_df), brute_force_substring_dedup(ROWS, 4))


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_handles_empty_input_and_null_text(spark, rows):
    deduped_df = remove_repeated_windows(documents(spark, rows))
    assert_rows_equal(records(deduped_df), brute_force_substring_dedup(rows, 20))


def test_rows_with_same_id_are_spread_across_partitions(spark):
    rows = [(None, f"{random_text(n, 5)} {random_text(0, 9)}") for n in range(400)]
    deduped_df = remove_repeated_windows(documents(spark, rows), 4)
    assert_rows_equal(records(deduped_df), brute_force_substring_dedup(rows, 4))
    assert (
        max(
            row["count"]
            for row in deduped_df.groupBy(spark_partition_id()).count().collect()
        )
        < 100
    )


def test_partition_count_scales_with_block_count(spark):
    deduped_df = remove_repeated_windows(
        documents(spark, SHARED_SUBSTRING_ROWS), 4, block_bytes=20
    )
    assert (
        deduped_df.rdd.getNumPartitions()
        >= sum(len(text) for _, text in SHARED_SUBSTRING_ROWS) / 20 / 16
        > 8
    )
    assert_rows_equal(
        records(deduped_df), brute_force_substring_dedup(SHARED_SUBSTRING_ROWS, 4)
    )


def test_merged_sketch_flags_all_duplicates_with_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(2**64, size=(3, 5000), dtype=np.uint64)
    hashes[0, :100], hashes[0, 100:150] = hashes[2, :100], hashes[0, 150:200]
    sketch = ShardedSketch(width=100_000, shard_counters=30_000)
    partial_sketches = pa.concat_tables(
        sketch.parts(block, block_hashes) for block, block_hashes in enumerate(hashes)
    )
    merged_table = sketch.merge(
        spark.createDataFrame(partial_sketches, PART_SCHEMA)
    ).toArrow()
    is_flagged = sketch.estimated_repeated(
        hashes[0], merged_table.filter(pc.field("block") == 0)
    )
    assert is_flagged[:200].all()
    assert is_flagged[200:].mean() < 0.04


def test_sharded_sketch_estimates_match_unsharded_sketch(spark):
    hashes = np.random.default_rng(0).integers(2**64, size=(4, 150), dtype=np.uint64)
    hashes[0, :20] = hashes[3, :20]
    estimates = []
    for shard_counters in (1 << 24, 16):
        sketch = ShardedSketch(width=2000, shard_counters=shard_counters)
        partial_sketches = pa.concat_tables(
            sketch.parts(block, block_hashes)
            for block, block_hashes in enumerate(hashes)
        )
        merged_df = sketch.merge(
            spark.createDataFrame(partial_sketches, PART_SCHEMA)
        ).filter("block = 0")
        estimates.append(
            sketch.estimated_repeated(hashes[0], merged_df.toArrow()).tolist()
        )
    assert estimates[0] == estimates[1]
    assert all(estimates[0][:20]) and not all(estimates[0])


def test_later_passes_reuse_single_document_shuffle(sample):
    deduped_df = remove_repeated_windows(sample.tables.read("documents"))
    deduped_df.collect()
    final_plan = get_query_plan(deduped_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan parquet [doc_id") == 1
    assert "hashpartitioning(block" not in final_plan
