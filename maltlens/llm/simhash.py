"""Near-duplicate detection with SimHash (Charikar 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 byte positions. Each
posting list holds the fingerprints with a given value at a given position. Two fingerprints in the
same list form a candidate pair; if enough of their bytes match, their Hamming distance is verified.

A posting list would hold 1/256 of the corpus, so long lists are split on the next shared byte. The
n-th shared byte of a similar pair is at most d positions past position n, which limits the fan-out
without losing any pair. A dense cluster that shares all the guaranteed bytes is split further by
applying the same argument to the eight bit columns of the fingerprint. Such a cluster has many
similar pairs, so each task emits only a spanning forest of them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sequence,
    size,
    struct,
)

from maltlens.llm import flat
from maltlens.llm.documents import (
    select_with_row_struct,
    first_row_per_key,
    row_key,
    text_bytes,
)
from maltlens.operators.graphs import connected_components, label_components
from maltlens.operators.joins import join_dimension
from maltlens.operators.sizing import target_parallelism, spread
from maltlens.sources.scratch import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_MEMBER_BATCH_SIZE = 65_536
_EDGE_BATCH_SIZE = 500_000
_EMPTY_EDGES = pa.record_batch(dict.fromkeys("ab", pa.array([], pa.int64())))
# Each banding scheme is (bit mask of the lowest band, stride in bits between bands).
_BYTES = (0xFF, 8)
_BIT_COLUMNS = (0x0101010101010101, 1)


def fingerprint(data: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null UTF-8 text as a long.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, duplicates included, so a tie leaves it unset. A text
    shorter than a shingle counts as one shingle; a text without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return arrow_udf(compute_fingerprints, "bigint")(data)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[n:] for n in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components of fingerprints within `max_distance` bits.

    Produces one row per input row, including duplicates. Null and empty texts have fingerprint 0
    and are matched like any other; texts are never truncated. A group's id is null only if all its
    document ids are null. Other columns are ignored, and empty input gives empty output.

    Returns:
        `doc_id`, `fingerprint` and `component_id`, the smallest id in the group.
    """
    members, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    return join_dimension(members, representatives, "fingerprint", "inner").select(
        col("key.high").alias("doc_id"),
        "fingerprint",
        col("first.high").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the lowest-id row of each group from `find_near_duplicate_groups`, with all its columns.

    Exactly one row per group is kept, even if rows are duplicated or share an id.
    """
    _, representatives = _cluster_fingerprints(docs, shingle_words, max_distance)
    keep_keys = representatives.select(col("first").alias("key")).distinct()
    return first_row_per_key(
        select_with_row_struct(docs, key=row_key()).join(keep_keys, "key", "left_semi"),
        "key",
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and the `first` key of each fingerprint's group."""
    texts = spread(docs.select(row_key().alias("key"), text_bytes().alias("data")))
    members = materialize(
        texts.select(
            "key", fingerprint(col("data"), shingle_words).alias("fingerprint")
        )
    )
    nulls_last = struct(col("key.high").isNull().alias("unnamed"), "key")
    distinct = materialize(
        members.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    # Materialize, or each task would start a second Python worker that stays alive in the executor.
    links = materialize(find_similar_pairs(distinct, max_distance, spanning=True))
    components = connected_components(links)
    linked = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = materialize(
        linked.groupBy("component").agg(F.min("first").alias("lowest"))
    )
    joined = join_dimension(linked, min_keys, "component", "inner").select(
        "fingerprint", "lowest"
    )
    first_key = coalesce("lowest.key", "first.key").alias("first")
    representatives = distinct.join(joined, "fingerprint", "left").select(
        "fingerprint", first_key
    )
    return members, materialize(representatives)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    longest_list: int = 1024,
    spanning: bool = False,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint`s within `max_distance` bits.

    The output may contain duplicate edges.

    Args:
        longest_list: posting lists longer than this are split. Affects performance, not the result.
        spanning: instead of every similar pair, return edges with the same connected components.
            There are fewer such edges than index entries, however dense a cluster is.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("fingerprints are sure to share a byte only within 7 bits")
    initial_columns = {"mask": lit(0).cast("long"), "position": lit(-1)}
    pending = fingerprints.select("fingerprint").withColumns(initial_columns)
    index_parts = []
    for banding, num_shared in product((_BYTES, _BIT_COLUMNS), range(8 - max_distance)):
        postings = materialize(
            _refine_postings(pending, banding, num_shared, max_distance)
        )
        sizes = postings.groupBy("mask", "value").count()
        long_lists = materialize(
            sizes.filter(col("count") > longest_list).drop("count")
        )
        if long_lists.isEmpty():
            pending = postings
            break
        index_parts.append(
            join_dimension(postings, long_lists, ["mask", "value"], "left_anti")
        )
        pending = join_dimension(postings, long_lists, ["mask", "value"], "left_semi")
    posting_lists = (
        reduce(DataFrame.unionByName, index_parts, pending)
        .repartition(target_parallelism(fingerprints.sparkSession), "mask", "value")
        .groupBy("mask", "value")
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )
    find_edges = partial(_link, max_distance=max_distance, spanning=spanning)
    return posting_lists.select("members").mapInArrow(find_edges, "a bigint, b bigint")


def _refine_postings(
    postings: DataFrame, banding: tuple[int, int], num_shared: int, max_distance: int
) -> DataFrame:
    """Explode each posting over the positions where a similar fingerprint can next share a band."""
    base_mask, stride = banding
    min_pos = col("position") + 1 if num_shared else lit(0)
    positions = explode(sequence(min_pos, lit(num_shared + max_distance))).alias(
        "position"
    )
    bits = call_function(
        "shiftleft", lit(base_mask).cast("long"), col("position") * stride
    )
    return (
        postings.select("fingerprint", "mask", positions)
        .withColumn("mask", col("mask").bitwiseOR(bits))
        .withColumn("value", col("fingerprint").bitwiseAND(col("mask")))
    )


def _link(
    batches: Iterator[pa.RecordBatch], max_distance: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = flat.lengths_to_bounds(batch["members"].value_lengths().to_numpy())[
            :-1
        ]
        for start, stop in pairwise(flat.run_bounds(offsets // _MEMBER_BATCH_SIZE)):
            links = _verify_candidates(batch["members"][start:stop], max_distance)
            yield from (
                [reduce(_merge_spanning_forest, links, _EMPTY_EDGES)]
                if spanning
                else links
            )


def _verify_candidates(
    posting_lists: pa.Array, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Filter the pairs in each posting list by shared byte count, then by Hamming distance."""
    members = posting_lists.flatten().to_numpy()
    sizes = posting_lists.value_lengths().to_numpy()
    left_indexes = np.arange(len(members))
    num_following = flat.lengths_to_bounds(sizes)[1:].repeat(sizes) - left_indexes - 1
    max_size, links, num_buffered = sizes.max(), [], 0
    for gap in range(1, max_size):
        left_indexes = left_indexes[num_following[left_indexes] >= gap]
        a = members[left_indexes]
        b = members[left_indexes + gap]
        shared_bytes = np.bitwise_count(
            (a.view(np.uint8) == b.view(np.uint8)).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        a, b = a[candidates], b[candidates]
        is_similar = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        links.append(pa.record_batch({"a": a[is_similar], "b": b[is_similar]}))
        num_buffered += len(links[-1])
        if num_buffered > _EDGE_BATCH_SIZE or gap == max_size - 1:
            yield pa.concat_batches(links)
            links, num_buffered = [], 0


def _merge_spanning_forest(
    forest: pa.RecordBatch, links: pa.RecordBatch
) -> pa.RecordBatch:
    """Merge `links` into `forest`, with one edge from each non-root to its component's minimum."""
    endpoints = np.concatenate([forest["a"], links["a"], forest["b"], links["b"]])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)
