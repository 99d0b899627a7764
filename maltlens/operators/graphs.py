"""Iterative graph algorithms. Each iteration is written to a scratch table to truncate lineage."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    avg,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)

from maltlens.operators.joins import join_dimension
from maltlens.sources.scratch import IterationCheckpointer, materialize

_JUMPS_PER_ITERATION = 4
_HOPS_PER_ITERATION = 6
_MAX_ITERATIONS = 500


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every node reachable from each origin, with its shortest-path depth.

    Uses pointer jumping, so each iteration multiplies the distance covered: a chain of a million
    nodes takes ten iterations. Cycles produce no extra rows.

    Args:
        start_nodes: `origin` and a `node` at depth 0; an origin may have several.
        edges: materialized rows of `node` and its single non-null successor, `next`.

    Returns:
        A DataFrame of `origin`, `node` and `depth`.
    """
    reached = start_nodes.select("origin", "node", lit(0).cast("long").alias("depth"))
    stride = 1
    while True:
        jump_table = _build_jump_table(edges)
        path_nodes = posexplode(coalesce("stops", array("node"))).alias("leaps", "node")
        expanded = join_dimension(reached, jump_table, "node").select(
            "origin", "depth", path_nodes
        )
        min_depth = F.min(col("depth") + col("leaps").cast("long") * stride).alias(
            "depth"
        )
        reached = materialize(
            expanded.dropna(subset="node").groupBy("origin", "node").agg(min_depth)
        )
        stride *= _JUMPS_PER_ITERATION
        # All depths below the stride are final, and depths are contiguous.
        if reached.filter(col("depth") == stride - 1).isEmpty():
            return reached
        edges = jump_table.select("node", "next").dropna()


def _build_jump_table(edges: DataFrame) -> DataFrame:
    """Return each `node`, the multi-hop path starting at it (`stops`), and the `next` node after it."""
    jump_table = edges.select("node", array("node").alias("stops"), "next")
    for _ in range(_JUMPS_PER_ITERATION - 1):
        joined = join_dimension(jump_table, edges.toDF("next", "after"), "next")
        path = array_append("stops", col("next"))
        jump_table = joined.select(
            "node", path.alias("stops"), col("after").alias("next")
        )
    return materialize(jump_table)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, an arbitrary representative node.

    Each task finds the components of its local edges. Nodes are then contracted into their local
    roots, and the remaining edges between roots feed the next iteration. Roots are chosen by a hash
    that changes each iteration, which shrinks any graph geometrically (Boegeholz, Brand and Todor
    2020).

    Args:
        edges: undirected edges between the integer nodes `a` and `b`.
    """
    labels = None
    for iteration in range(_MAX_ITERATIONS):
        priorities = {
            f"{endpoint}_priority": xxhash64(endpoint, lit(iteration))
            for endpoint in ("a", "b")
        }
        local_roots = edges.withColumns(priorities).mapInArrow(
            _find_local_roots, "node bigint, root bigint, priority bigint"
        )
        roots = materialize(local_roots)
        node_to_root = materialize(
            roots.groupBy("node").agg(min_by("root", "priority").alias("into"))
        )
        if labels is None:
            labels = node_to_root.toDF("node", "component")
        else:
            relabelled = join_dimension(
                labels, node_to_root.toDF("component", "into"), "component"
            )
            component = coalesce("into", "component").alias("component")
            labels = materialize(relabelled.select("node", component))
        contracted = join_dimension(roots, node_to_root.toDF("node", "a"), "node")
        contracted = join_dimension(contracted, node_to_root.toDF("root", "b"), "root")
        edges = materialize(
            contracted.select("a", "b").filter(col("a") != col("b")).distinct()
        )
        if edges.isEmpty():
            return labels
    raise RuntimeError(f"the components did not settle in {_MAX_ITERATIONS} steps")


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node connected to it within the same batch of edges."""
    for batch in batches:
        endpoints = np.concatenate([batch["a"], batch["b"]]).astype(np.int64)
        nodes, first_indices, endpoints = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        priorities = np.concatenate([batch["a_priority"], batch["b_priority"]])[
            first_indices
        ]
        order = np.argsort(priorities, kind="stable")
        nodes = nodes[order]
        priorities = priorities[order]
        root = label_components(len(nodes), *np.split(np.argsort(order)[endpoints], 2))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priorities[root]}
        )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each zero-based node with the lowest id in its component, given edges `src`-`dst`."""
    root = np.arange(num_nodes)
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root != root[root]):
            root = root[root]
    return root


def pagerank(
    nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return each `node` and its PageRank `score`. Dangling nodes spread their score over all nodes.

    Each hop joins the scores to the adjacency lists, which are partitioned once, and sums the
    contributions by target. Map-side aggregation means a hub receives one row per task rather than
    one per edge.

    Args:
        nodes: one row per `node`, with a short array of distinct `targets` that are also nodes.
        tolerance: maximum relative error of any score.
    """
    adjacency = (
        materialize(nodes).repartition("node").sortWithinPartitions("node").persist()
    )
    checkpointer = IterationCheckpointer(nodes.sparkSession)
    scores = adjacency.select("node", lit(1.0).alias("score"))
    teleport = 1 - damping
    try:
        for _ in range(_MAX_ITERATIONS):
            for _ in range(_HOPS_PER_ITERATION):
                scores = _propagate_scores(scores, adjacency, damping, teleport)
            scores = checkpointer.store(scores)
            # The previous hop's scores are exact for these implied teleport terms. Scores are
            # monotonic in the teleport terms, so their range bounds the error of every score.
            implied_teleport = teleport + col("previous") - col("score")
            total_score, teleport, min_teleport, max_teleport = scores.agg(
                F.sum("score"),
                avg(implied_teleport),
                F.min(implied_teleport),
                F.max(implied_teleport),
            ).first()
            if (
                total_score is None
                or max_teleport - min_teleport <= tolerance * min_teleport
            ):
                return scores.select(
                    "node", (col("score") / lit(total_score)).alias("score")
                )
    finally:
        adjacency.unpersist()
    raise RuntimeError(f"PageRank did not converge in {_MAX_ITERATIONS} steps")


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Return each node's new `score` (incoming contributions plus `teleport`) and `previous` score."""
    receivers = posexplode(array_prepend("targets", col("node"))).alias(
        "slot", "receiver"
    )
    contribution = try_divide(damping * col("score"), size("targets")).alias("share")
    messages = scores.join(adjacency, "node").select("score", contribution, receivers)
    is_self = col("slot") == 0
    return messages.groupBy(col("receiver").alias("node")).agg(
        F.sum(when(is_self, teleport).otherwise(col("share"))).alias("score"),
        F.max(when(is_self, col("score"))).alias("previous"),
    )
