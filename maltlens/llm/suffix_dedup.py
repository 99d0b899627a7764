"""Remove long repeated byte strings using sharded suffix arrays (Lee et al. 2022).

A corpus is too large for one suffix array, so equal windows are first co-located. The anchor
(minimizer) of a window is the smallest hash among its shorter substrings; equal windows have equal
anchors. Consecutive windows with the same anchor form a segment. Segments whose anchor is unique
cannot contain a repeat. The rest are sharded by anchor, and equal windows are adjacent in a shard's
suffix array. Anchor hashes only determine the shard: windows are compared byte by byte.

Two steps limit shard size. Identical segments are deduplicated and carry a copy count. A skewed
anchor that still has too many distinct segments, as at the boundary of a frequent passage, is split
by recursively re-anchoring those segments with longer substrings, and finally with whole windows.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    first,
    lit,
    octet_length,
    struct,
)

from maltlens.llm import flat
from maltlens.llm.documents import KEY_TYPE, row_key, text_bytes
from maltlens.llm.lyndon_sort import build_suffix_array
from maltlens.operators.joins import join_dimension
from maltlens.operators.sizing import target_parallelism, spread
from maltlens.sources.scratch import materialize

_WINDOW_BATCH_SIZE = 1 << 15
_ANCHORED_SCHEMA = (
    f"key {KEY_TYPE}, anchor bigint, start bigint, stop bigint, recurs boolean"
)
_SEGMENTS_SCHEMA = f"key {KEY_TYPE}, start bigint, copies bigint, anchor bigint, piece {KEY_TYPE}, data binary"
_SPANS_SCHEMA = f"key {KEY_TYPE}, start bigint, stop bigint"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, shard_bytes: int = 1_000_000
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs elsewhere.

    All occurrences are removed, including the first, so no ordering or tie-breaking is needed.
    Matches may overlap or lie within one document, but never cross documents. Produces one row per
    input row: duplicate rows count as repeats, a null id stays null, a null text is treated as
    empty, and texts are never truncated. Other columns are ignored, and empty input gives empty
    output.

    Args:
        shard_bytes: the target shard size. A suffix array covers at most about twice as many bytes.

    Returns:
        `doc_id`, `n_bytes`, the maximal removed `spans` as half-open byte ranges, and the `kept`
        bytes. A span may end inside a character; use `make_valid_utf8` to convert `kept` to text.
    """
    texts = docs.select(row_key().alias("key"), text_bytes().alias("data"))
    spans = _find_repeated_spans(
        texts.withColumn("copies", lit(1).cast("long")),
        length,
        length * 3 // 4,
        shard_bytes,
    )
    doc_spans = spans.groupBy("key").agg(
        collect_set(struct("start", "stop")).alias("spans")
    )
    return texts.join(materialize(doc_spans), "key", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, slack: int, shard_bytes: int
) -> DataFrame:
    """Return spans that cover exactly the repeated windows of `texts` (`key`, `data`, `copies`).

    Args:
        slack: the window length minus the length of the anchor substring, in bytes.
    """
    segments = materialize(_find_candidate_segments(texts, length, slack))
    distinct = materialize(
        segments.groupBy("anchor", col("piece").alias("key")).agg(
            first("data", ignorenulls=True).alias("data"),
            F.sum("copies").alias("copies"),
        )
    )
    sizes = distinct.groupBy("anchor").agg(F.sum(octet_length("data")).alias("bytes"))
    hot_anchors = materialize(sizes.filter(col("bytes") > shard_bytes).select("anchor"))
    if slack == 0 or hot_anchors.isEmpty():
        spans = _search_shards(distinct, length, shard_bytes)
    else:
        unskewed = join_dimension(distinct, hot_anchors, "anchor", "left_anti")
        skewed = materialize(
            join_dimension(distinct, hot_anchors, "anchor", "left_semi").drop("anchor")
        )
        spans = _search_shards(unskewed, length, shard_bytes).unionByName(
            _find_repeated_spans(skewed, length, slack // 20, shard_bytes)
        )
    offsets = segments.select("key", "piece", col("start").alias("offset"))
    matches = join_dimension(
        offsets, materialize(spans.withColumnRenamed("key", "piece")), "piece", "inner"
    )
    shifted_bounds = (
        (col("offset") + col(name)).alias(name) for name in ("start", "stop")
    )
    return matches.select("key", *shifted_bounds)


def _find_candidate_segments(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return each segment whose anchor is repeated, with its position and digest (`piece`)."""
    assign_anchors = partial(_anchor, length=length, slack=slack)
    anchored = materialize(spread(texts).mapInArrow(assign_anchors, _ANCHORED_SCHEMA))
    is_repeated = (count("*") > 1) | bool_or("recurs")
    shared_anchors = (
        anchored.groupBy("anchor").agg(is_repeated.alias("shared")).filter("shared")
    )
    candidates = (
        join_dimension(
            anchored,
            materialize(shared_anchors.select("anchor")),
            "anchor",
            "left_semi",
        )
        .groupBy("key")
        .agg(collect_set(struct("anchor", "start", "stop")).alias("wanted"))
    )
    return texts.join(materialize(candidates), "key").mapInArrow(
        _extract_segments, _SEGMENTS_SCHEMA
    )


def _anchor(
    batches: Iterator[pa.RecordBatch], length: int, slack: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments. `recurs` marks anchors repeated in the text or its copies."""
    for batch in batches:
        for row_slice in flat.slice_by_bytes(
            batch["data"], _WINDOW_BATCH_SIZE * (slack + 1)
        ):
            texts = batch[row_slice]
            data, bounds = flat.to_flat(texts["data"])
            segments = [
                _winnow(data[:stop], offset, length, slack)
                for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist())
                for offset in range(start, stop - length + 1, _WINDOW_BATCH_SIZE)
            ]
            if not segments:
                continue
            anchors, starts, stops, recurs = map(np.concatenate, zip(*segments))
            rows = np.searchsorted(bounds, starts, "right") - 1
            yield pa.record_batch(
                {
                    "key": texts["key"].take(rows),
                    "anchor": anchors.view(np.int64),
                    "start": starts - bounds[rows],
                    "stop": stops - bounds[rows],
                    "recurs": recurs | (texts["copies"].to_numpy()[rows] > 1),
                }
            )


def _winnow(
    data: np.ndarray, offset: int, length: int, slack: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, start, stop and repeat flag for the window batch at `offset`."""
    chunk = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
    hashes = flat.rolling_reduce(chunk.astype(np.uint64), length - slack, flat.mix)
    minima = flat.rolling_reduce(hashes, slack + 1, np.minimum)
    bounds = flat.run_bounds(minima)
    sizes = bounds[1:] - bounds[:-1]
    if sizes.max() > slack + 1:
        # Periodic text has long runs of one anchor. Even splits give segments that deduplicate.
        even_splits = (
            np.arange(a, b, slack + 1) for a, b in zip(bounds[:-1], bounds[1:])
        )
        bounds = np.concatenate([*even_splits, bounds[-1:]])
    anchors = minima[bounds[:-1]]
    sorted_hashes = np.sort(hashes)
    recurs = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    return anchors, offset + bounds[:-1], offset + bounds[1:] + length - 1, recurs


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the candidate segments. Within a batch slice, only the first copy carries `data`."""
    for batch in batches:
        for row_slice in flat.slice_by_bytes(batch["data"], 1 << 20):
            texts = batch[row_slice]
            data = texts["data"].to_pylist()
            rows = np.repeat(np.arange(len(texts)), texts["wanted"].value_lengths())
            anchors, starts, stops = texts["wanted"].flatten().flatten()
            digests, contents, seen = [], [], set()
            for row, start, stop in zip(
                rows.tolist(), starts.to_numpy(), stops.to_numpy()
            ):
                segment = data[row][start:stop]
                digest = hashlib.blake2b(segment, digest_size=16).digest()
                digests.append(digest)
                contents.append(None if digest in seen else segment)
                seen.add(digest)
            digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "key": texts["key"].take(rows),
                    "start": starts,
                    "copies": texts["copies"].take(rows),
                    "anchor": anchors,
                    "piece": pa.StructArray.from_arrays(
                        list(digest_halves), ["high", "low"]
                    ),
                    "data": pa.array(contents, pa.binary()),
                }
            )


def _search_shards(segments: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Find the repeated spans in distinct segments, assuming each anchor's segments fit in a shard.

    A segment with multiple copies is repeated in full. It is added to a suffix array only so that
    single-copy segments with the same anchor can match against it.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeats_in_shard(shard, length)
            for shard in _split_into_shards(batches, shard_bytes)
        )

    matched_spans = (
        segments.repartition(target_parallelism(segments.sparkSession), "anchor")
        .withColumn("fewest", F.min("copies").over(Window.partitionBy("anchor")))
        .filter(col("fewest") == 1)
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, _SPANS_SCHEMA)
    )
    duplicates = segments.filter(col("copies") > 1)
    return matched_spans.union(duplicates.select("key", lit(0), octet_length("data")))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments, splitting at the first anchor boundary after `min_bytes`."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        run_starts = flat.run_bounds(pending["anchor"].to_numpy())[:-1]
        offsets = flat.to_flat(pending["data"])[1][run_starts]
        start = 0
        while (stop := np.searchsorted(offsets, offsets[start] + min_bytes)) < len(
            run_starts
        ):
            yield pending[run_starts[start] : run_starts[stop]]
            start = stop
        pending = pending[run_starts[start] :]
    if pending is not None:
        yield pending


def _find_repeats_in_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Scan a shard's windows in suffix order and return repeated spans of single-copy segments."""
    data, bounds = flat.to_flat(shard["data"])
    segment_ids = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(bounds))
    segment_ids[flat.concatenate_ranges(bounds[1:] - length + 1, bounds[1:])] = -1
    suffix_array = build_suffix_array(data)
    starts = suffix_array[segment_ids[suffix_array] >= 0]

    windows = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=1)
    differs_from_prev = np.ones(len(starts), bool)
    for offset in range(1, len(starts), 2048):
        sorted_windows = windows[starts[offset - 1 : offset + 2048]]
        differs_from_prev[offset : offset + 2048] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )
    is_unique = differs_from_prev & np.append(differs_from_prev[1:], True)
    repeated = np.sort(
        starts[~is_unique & (shard["copies"].to_numpy()[segment_ids[starts]] == 1)]
    )

    runs = flat.run_bounds(repeated - np.arange(len(repeated)), segment_ids[repeated])
    first_starts = repeated[runs[:-1]]
    last_starts = repeated[runs[1:] - 1]
    rows = segment_ids[first_starts]
    return pa.record_batch(
        {
            "key": shard["key"].take(rows),
            "start": first_starts - bounds[rows],
            "stop": last_starts + length - bounds[rows],
        }
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and remove them from the text."""
    for batch in batches:
        for row_slice in flat.slice_by_bytes(batch["data"], 1 << 22):
            texts = batch[row_slice]
            data, bounds = flat.to_flat(texts["data"])
            # Pad each text by one position so that spans in adjacent texts don't merge.
            padded_bounds = bounds + np.arange(len(bounds))
            offsets = np.repeat(
                padded_bounds[:-1], texts["spans"].value_lengths().fill_null(0)
            )
            starts, stops = (
                field.to_numpy() for field in texts["spans"].flatten().flatten()
            )
            starts, stops = flat.merge_spans(starts + offsets, stops + offsets)
            rows = np.searchsorted(padded_bounds, starts, "right") - 1
            span_bounds = np.searchsorted(starts, padded_bounds)

            cut_points = np.column_stack([starts - rows, stops - rows]).ravel()
            run_lengths = np.diff(cut_points, prepend=0, append=len(data))
            kept_bytes = data[
                np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            ]
            kept_bounds = bounds - flat.lengths_to_bounds(stops - starts)[span_bounds]
            spans = [starts - padded_bounds[rows], stops - padded_bounds[rows]]
            yield pa.record_batch(
                {
                    "doc_id": texts["key"].field("high"),
                    "n_bytes": np.diff(bounds),
                    "spans": pa.ListArray.from_arrays(
                        span_bounds,
                        pa.StructArray.from_arrays(spans, ["start", "stop"]),
                    ),
                    "kept": flat.from_flat(kept_bytes, kept_bounds),
                }
            )
