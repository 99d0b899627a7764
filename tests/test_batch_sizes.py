"""Test that Arrow batches stay within a few megabytes regardless of matrix partition size."""

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import array_repeat, lit, sequence

from maltlens.operators.blocks import BATCH_BYTES, to_dense
from maltlens.operators.matrix import Matrix
from maltlens.operators.neighbours import SearchLimits, knn_join

NUM_COLUMNS = 1000


@pytest.fixture
def session(spark):
    """Return a new session in which no matrix operation has run yet."""
    return spark.newSession()


@pytest.fixture
def received(session, monkeypatch):
    """Return an accumulator of the size in bytes of every `mapInArrow` input batch."""
    batch_sizes = session.sparkContext.accumulator([], AddingAccumulatorParam([]))
    dataframe_cls = type(session.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def record_size(batch):
        batch_sizes.add([batch.nbytes])
        return batch

    def spy_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(record_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return batch_sizes


def create_ones_matrix(session, num_rows, sparse=False):
    columns = {"indices": sequence(lit(0), lit(NUM_COLUMNS - 1))} if sparse else {}
    columns["values"] = array_repeat(lit(1.0), NUM_COLUMNS)
    return Matrix(
        session.range(num_rows, numPartitions=1).withColumns(columns), NUM_COLUMNS
    )


@pytest.mark.parametrize(
    "limits", [SearchLimits(), SearchLimits(0)], ids=["sent", "blocks"]
)
def test_knn_join_limits_batch_size(session, received, limits):
    num_rows = 1500 * max(8, session.sparkContext.defaultParallelism)
    neighbours = knn_join(
        create_ones_matrix(session, num_rows),
        create_ones_matrix(session, 2),
        1,
        limits=limits,
    ).collect()
    assert sorted((row.id, row.neighbour_id) for row in neighbours) == [
        (n, 0) for n in range(num_rows)
    ]
    assert max(received.value) < BATCH_BYTES


def test_preserves_user_configured_batch_limit(session):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(key, "32m")
    knn_join(
        create_ones_matrix(session, 2), create_ones_matrix(session, 2), 1
    ).collect()
    assert session.conf.get(key) == "32m"


def test_matrix_multiply_limits_batch_size(session, received):
    product = create_ones_matrix(session, 3000, sparse=True).times(
        np.ones((NUM_COLUMNS, 2))
    )
    np.testing.assert_array_equal(
        product.to_local(3000), np.full((3000, 2), NUM_COLUMNS)
    )
    assert max(received.value) < BATCH_BYTES


def test_accumulate_limits_batch_size(session, received):
    def add_batch(acc, batch):
        acc += to_dense(batch, NUM_COLUMNS).sum(axis=0)

    column_sums = create_ones_matrix(session, 3000, sparse=True).accumulate(
        add_batch, NUM_COLUMNS
    )
    np.testing.assert_array_equal(column_sums, np.full(NUM_COLUMNS, 3000))
    assert max(received.value) < BATCH_BYTES
