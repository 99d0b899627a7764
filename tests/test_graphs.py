import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from maltlens.operators import graphs
from maltlens.operators.graphs import (
    connected_components,
    find_reachable_nodes,
    pagerank,
)
from maltlens.plans.catalog import queries
from maltlens.plans.catalog.sql import VALID_LINKS
from tests.support.compare import assert_rows_equal, get_query_plan, values
from tests.support.tables import create_dataframe, records


def solve_exact_pagerank(adjacency):
    """Compute exact PageRank scores by solving the linear system for the fixed point."""
    node_index = {node: index for index, node in enumerate(adjacency)}
    transitions = np.zeros((len(node_index), len(node_index)))
    for node, targets in adjacency.items():
        target_indices = [node_index[target] for target in targets or node_index]
        transitions[target_indices, node_index[node]] = 1 / len(target_indices)
    scores = np.linalg.lstsq(
        np.eye(len(node_index)) - 0.85 * transitions, np.full(len(node_index), 0.15)
    )[0]
    return dict(zip(node_index, scores / len(node_index)))


def test_find_reachable_nodes_handles_long_chains_and_cycles(spark):
    edges = [*((n, n + 1) for n in range(130)), (130, 60), (-1, -1)]
    start_nodes = [("long", 0), ("long", 100), ("loop", -1), ("nowhere", -2)]
    reachable_df = find_reachable_nodes(
        create_dataframe(spark, "origin string, node int", start_nodes),
        create_dataframe(spark, "node int, next int", edges),
    )
    depths, successors = {}, dict(edges)
    for origin, node in start_nodes:
        for depth in range(len(edges)):
            depths[origin, node] = min(depth, depths.get((origin, node), depth))
            node = successors.get(node, node)
    assert max(depths.values()) > 64
    assert_rows_equal(
        records(reachable_df), [(*key, depth) for key, depth in depths.items()]
    )


def test_connected_components_merges_across_partitions(spark):
    groups = [range(0, 120), range(200, 203), range(300, 340)]
    path_edges = [(n, n + 1) for group in groups[:2] for n in group[:-1]]
    star_edges = [(300, n) for n in groups[2][1:]]
    edges_df = create_dataframe(
        spark, "a bigint, b bigint", path_edges + star_edges
    ).repartition(3)

    nodes_by_component = {}
    for node, component in values(records(connected_components(edges_df))):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        list(group) for group in groups
    ]


def test_pagerank_with_hub_avoids_python_udfs_and_keeps_only_last_checkpoint(
    spark, monkeypatch
):
    plans = []
    checkpoint_paths = []
    original_store = graphs.IterationCheckpointer.store

    def spy_store(checkpointer, df):
        plans.append(get_query_plan(df))
        df = original_store(checkpointer, df)
        checkpoint_paths.append(Path(urlparse(df.inputFiles()[0]).path))
        return df

    monkeypatch.setattr(graphs.IterationCheckpointer, "store", spy_store)
    rng = random.Random(4)
    adjacency = {n: sorted({0, *rng.sample(range(60), 4)} - {n}) for n in range(60)} | {
        7: []
    }
    nodes_df = create_dataframe(
        spark, "node bigint, targets array<bigint>", list(adjacency.items())
    )
    scores = dict(values(records(pagerank(nodes_df))))
    assert scores == pytest.approx(solve_exact_pagerank(adjacency), rel=1e-4)
    assert not re.search("Python|Arrow|Pandas|SinglePartition", "".join(plans))
    assert (
        [path for path in checkpoint_paths if path.exists()]
        == checkpoint_paths[-1:]
        != checkpoint_paths
    )


def test_centrality_matches_exact_pagerank(dataset):
    adjacency = {row["beer_id"]: [] for row in dataset.rows("beer_catalog")}
    for source, target in values(dataset.sql(VALID_LINKS)):
        adjacency[source].append(target)
    scores = dict(values(dataset.run(queries.recommendation_centrality)))
    assert scores == pytest.approx(solve_exact_pagerank(adjacency), rel=1e-4)
