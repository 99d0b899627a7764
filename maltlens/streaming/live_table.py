"""Streaming sink: a table that commits each micro-batch atomically and exactly once."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from maltlens.operators.joins import join_dimension
from maltlens.session import setting_unless_chosen
from maltlens.sources.formats import PARQUET
from maltlens.sources.scratch import materialize, scratch_scope
from maltlens.sources.snapshots import SnapshotTable

_COMPACTION_FACTOR = 8
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def sum_by_keys(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by `keys` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )


class _Segment(NamedTuple):
    first_batch: int
    last_batch: int
    path: str


class LiveTable:
    """A merge-on-read table stored as segments, each holding the changes of a range of batches.

    A batch writes only its own changes. Every 8th batch also compacts the previous 7, every 64th
    the previous 63, and so on, which keeps both read and write amplification logarithmic.
    Segments written by a running job are deleted one compaction after they are superseded, which
    gives in-flight readers time to finish.

    Args:
        merge: reduces changes to one row per key, e.g. by summing or keeping the latest. Merging
            partially merged rows must give the same result as merging all rows at once. By default
            rows are appended.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = SnapshotTable(spark, f"{path}/pieces")
        self._merge = merge

    def _pieces(self) -> list[_Segment]:
        """Return the segments not yet superseded by a compaction, newest first."""
        segments = []
        for version in reversed(self._table.versions()):
            segment = _Segment(*map(int, version.tag.split("_to_")), version.path)
            if not segments or segment.last_batch < segments[-1].first_batch:
                segments.append(segment)
        return segments

    def _read(self, segments: list[_Segment]) -> DataFrame:
        return PARQUET.read(self._table.spark, *(segment.path for segment in segments))

    def _published(self) -> list[_Segment]:
        segments = self._pieces()
        if not segments:
            raise FileNotFoundError(f"no batch has reached {self._table.path} yet")
        return segments

    def unmerged(self) -> DataFrame:
        """Return the rows without merging segments, for callers that do their own aggregation."""
        return self._read(self._published())

    def read(self, having: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch.

        Args:
            having: materialized values of some key columns to filter on before the merge.
        """
        segments = self._published()
        df = self._read(segments)
        if having is not None:
            df = join_dimension(df, having, having.columns, "left_semi")
        return df if len(segments) == 1 else self._merge(df)

    def start_from(self, initial_df: DataFrame) -> None:
        """Seed a new table before the first batch. Does nothing if the table already exists."""
        if not self._pieces():
            self._table.publish(initial_df, "-1_to_-1")

    def apply(self, changes: DataFrame, batch_id: int, is_merged: bool = False) -> None:
        """Commit a batch's changes, skipping the write if it was committed before a restart.

        Args:
            is_merged: whether the changes already have one row per key.
        """
        segments = self._pieces()
        if segments and segments[0].last_batch >= batch_id:
            # Stateful operators only commit their state if the batch is computed.
            changes.write.format("noop").mode("append").save()
            return
        span = 1
        while (batch_id + 1) % (span * _COMPACTION_FACTOR) == 0:
            span *= _COMPACTION_FACTOR
        to_compact = [
            segment for segment in segments if segment.first_batch > batch_id - span
        ]
        if to_compact:
            active_paths = {segment.path for segment in segments}
            self._table.free(
                v for v in self._table.versions() if v.path not in active_paths
            )
            changes = self._merge(changes.unionByName(self._read(to_compact)))
        elif not is_merged:
            changes = self._merge(changes)
        first_batch = to_compact[-1].first_batch if to_compact else batch_id
        self._table.publish(changes, f"{first_batch}_to_{batch_id}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a function to read the result.

    The checkpoint is stored in `output` alongside the tables, because their batch ids must match.

    Attributes:
        remembers_events: whether the job keeps per-event state. Such state outgrows the heap, so it
            is stored in RocksDB unless the session or an existing checkpoint sets a provider.
    """

    stream: DataFrame
    output: str
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    remembers_events: bool = False

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the job, for example with `processingTime="1 minute"`."""

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        writer = self.stream.writeStream.foreachBatch(process_batch_with_cleanup)
        writer = writer.trigger(**trigger) if trigger else writer
        with ExitStack() as stack:
            for key, value in (
                _ROCKSDB_STATE_STORE_CONF.items() if self.remembers_events else ()
            ):
                stack.enter_context(
                    setting_unless_chosen(self.stream.sparkSession, key, value)
                )
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.output}/checkpoint",
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def quarantining(self, event_time: str, **inputs: DataFrame) -> "StreamJob":
        """The same job, which also keeps each input's late rows in `<output>/quarantine/<name>`.

        The inputs reach the sink a second time, past the stateful operators, so a late row is
        stored exactly once and by the same batch that ignores it. Their event times also pass a
        stateful operator of their own, and those that it holds back are the late ones.

        Args:
            event_time: the inputs' column that carries the watermark. It isn't stored.
        """
        spark = self.stream.sparkSession
        stream = self.stream.select(struct("*").alias("change"))
        tables = {
            name: LiveTable(spark, f"{self.output}/quarantine/{name}")
            for name in inputs
        }
        for name, input_df in inputs.items():
            raw_events = input_df.select(struct("*").alias(name))
            # Add the batch time to the key so event times aren't deduplicated across batches.
            event_times = input_df.select(
                event_time, current_timestamp().alias("batch_time")
            )
            for branch in (raw_events, event_times.dropDuplicates().select(event_time)):
                stream = stream.unionByName(branch, allowMissingColumns=True)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            materialized_df = materialize(batch_df)
            on_time_df = materialize(materialized_df.select(event_time).dropna())
            for name, table in tables.items():
                events_df = materialized_df.select(f"{name}.*").dropna(
                    subset=event_time
                )
                late_df = join_dimension(
                    events_df, on_time_df, event_time, "left_anti"
                ).drop(event_time)
                table.apply(late_df.distinct(), batch_id)
            self.apply(
                materialized_df.filter(isnotnull("change")).select("change.*"), batch_id
            )

        return replace(self, stream=stream, apply=process_batch)
