import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from maltlens.operators import ordered
from maltlens.operators.joins import join_dimension
from maltlens.operators.ranking import top_k
from maltlens.operators.text_search import substring_search
from tests.support.compare import assert_rows_equal, get_query_plan, values
from tests.support.tables import create_dataframe, records


@pytest.fixture(scope="module")
def sliced_spark(spark):
    """Return a session with partition coalescing and auto-broadcast off, to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def skewed_facts(spark):
    """Return a skewed fact table: half of the rows have key 0 and a quarter have a null key."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 4 == 1, row_id % 101)
    return spark.range(40_000).select(row_id, key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(sliced_spark, how):
    dim_df = create_dataframe(
        sliced_spark, "key bigint, n int", [(0, 1), (0, 2), (5, 3), (None, 4)]
    )
    fact_df = skewed_facts(sliced_spark).filter("id < 4000")
    expected = records(fact_df.join(dim_df, "key", how))
    assert_rows_equal(records(join_dimension(fact_df, dim_df, "key", how)), expected)


def test_join_dimension_spreads_hot_and_null_keys_across_partitions(sliced_spark):
    joined_df = join_dimension(
        skewed_facts(sliced_spark), sliced_spark.range(101).toDF("key"), "key"
    )
    partition_sizes = values(
        records(joined_df.groupBy(spark_partition_id()).count()), "count"
    )
    assert max(partition_sizes)[0] < 40_000 / 4


def test_small_dimension_is_broadcast_without_shuffle(spark):
    plan = get_query_plan(
        join_dimension(skewed_facts(spark), spark.range(101).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_top_k_limits_groups_before_the_shuffle(spark):
    plan = get_query_plan(top_k(skewed_facts(spark), ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


@pytest.fixture(scope="module")
def unsorted(sliced_spark):
    """Return `(group, place, value)` rows as a sorted list and as a randomly ordered DataFrame."""
    rng = random.Random(1)
    groups = ["a"] * 3 + ["busy"] * 150 + ["z"] * 20
    rows = [
        (g, n, None if 40 < n < 110 else rng.randrange(n + 1))
        for n, g in enumerate(groups)
    ]
    schema = "group string, place int, value int"
    return rows, create_dataframe(sliced_spark, schema, rng.sample(rows, len(rows)))


def test_row_numbers_are_consecutive_across_partitions(unsorted):
    rows, unsorted_df = unsorted
    numbered_df = ordered.add_row_number(unsorted_df, [desc("place")], "n", start=5)
    assert len(numbered_df.inputFiles()) == 8
    assert_rows_equal(
        records(numbered_df), [(*row, n) for n, row in enumerate(rows[::-1], 5)]
    )


def test_row_number_by_key_handles_null_and_duplicate_keys(sliced_spark):
    keys = [None, None, -(2**63), -1, *[7] * 50, *range(8, 200), 2**62, 2**62 + 1]
    unsorted_df = create_dataframe(
        sliced_spark, "key bigint", [(key,) for key in keys[::-1]]
    )
    numbered_df = ordered.add_row_number_by_key(unsorted_df, "key", "n")
    assert_rows_equal(records(numbered_df), [(key, n) for n, key in enumerate(keys)])


def test_group_spanning_partitions_is_numbered_from_zero(unsorted):
    rows, unsorted_df = unsorted
    group_offsets = {"a": 0, "busy": 3, "z": 153}
    numbered_df = ordered.add_group_row_number(unsorted_df, "group", ["place"], "n")
    assert_rows_equal(
        records(numbered_df), [(*row, row[1] - group_offsets[row[0]]) for row in rows]
    )


def test_prefix_aggregates_carry_across_all_null_partitions(unsorted):
    rows, unsorted_df = unsorted
    prefix_sums = accumulate((value or 0 for *_, value in rows), initial=0)
    prefix_sum_df = ordered.add_prefix_sum(unsorted_df, ["place"], col("value"), "sum")
    assert_rows_equal(
        records(prefix_sum_df), [(*row, total) for row, total in zip(rows, prefix_sums)]
    )

    prefixes = (
        [value for *_, value in rows[:n] if value is not None] for n in range(len(rows))
    )
    expected = [
        (*row, max(prefix, default=None)) for row, prefix in zip(rows, prefixes)
    ]
    prefix_max_df = ordered.add_prefix_max(unsorted_df, ["place"], col("value"), "max")
    assert_rows_equal(records(prefix_max_df), expected)


def test_zip_by_position_truncates_to_shorter_table(spark):
    letters_df = create_dataframe(spark, "letter string", [("b",), ("a",)])
    zipped_df = ordered.zip_by_position(
        letters_df, ["letter"], spark.range(5), [desc("id")]
    )
    assert_rows_equal(records(zipped_df), [(0, "a", 4), (1, "b", 3)])


def test_substring_search_returns_each_matching_pair_once(spark):
    rng = random.Random(2)

    def generate_texts(count, max_length):
        return {
            "".join(rng.choices("ab é🍺", k=1 + n % max_length)) for n in range(count)
        }

    needles = generate_texts(300, 6)
    haystacks = generate_texts(60, 25) | {""}
    matches_df = substring_search(
        create_dataframe(spark, "needle string", [(text,) for text in needles]),
        create_dataframe(
            spark, "haystack string", [(text,) for text in (*haystacks, None)]
        ),
    )
    expected = [(n, h, h.index(n) + 1) for n in needles for h in haystacks if n in h]
    assert_rows_equal(records(matches_df), expected)
