"""Check graph jobs against brute force on a graph with a long chain, nested cycles, a hub and edge-case IDs."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tallyhouse.graph import reach, structure
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.propagation import PropagationGraph
from tests.support import collect_sorted_rows

_rng = random.Random(5)
NODES = _rng.sample([-(2**62), -1, 0, 63, 64, 2**40, *range(100, 400)], 306)
EDGES = sorted(
    {
        *pairwise(NODES[:22]),
        *pairwise(NODES[30:42] + NODES[30:31]),
        *((node, NODES[0]) for node in NODES[200:300]),
        *(tuple(_rng.sample(NODES[40:120], 2)) for _ in range(90)),
        *pairwise(NODES[130:142]),
        *zip(NODES[131:142:2], NODES[130:142:2]),
    }
)


def shortest_path_lengths(edges) -> dict[int, dict[int, int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    path_lengths = {node: {} for node in NODES}
    for node, distances in path_lengths.items():
        frontier, depth = {node}, 0
        while frontier:
            distances |= dict.fromkeys(frontier, depth)
            frontier, depth = {
                dst for src in frontier for dst in adjacency[src]
            } - distances.keys(), depth + 1
    return path_lengths


PATH_LENGTHS = shortest_path_lengths(EDGES)
DEPENDENT_COUNTS = {
    node: sum(node in reachable for reachable in PATH_LENGTHS.values()) - 1
    for node in NODES
}
STRONG_COMPONENTS = {
    node: [other for other in PATH_LENGTHS[node] if node in PATH_LENGTHS[other]]
    for node in NODES
}


@pytest.fixture
def crates(frame):
    return frame("id long", zip(NODES))


@pytest.fixture
def edges(frame):
    return frame("src long, dst long", EDGES)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_transitive_dependents(crates, edges, settings, broadcast_limit):
    expected = sorted(
        (
            node,
            DEPENDENT_COUNTS[node],
            len(PATH_LENGTHS[node]) - 1,
            max(PATH_LENGTHS[node].values()),
        )
        for node in NODES
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            collect_sorted_rows(reach.transitive_dependents(crates, edges)) == expected
        )


def test_counts_dependents_without_materializing_transitive_closure(spark, drafts):
    hub_edges_df = spark.range(1, 4001).selectExpr(
        "IF(id <= 2000, id, 0L) AS src", "IF(id <= 2000, 0L, id) AS dst"
    )
    counts_df = (
        reach.transitive_dependents(spark.range(4001), hub_edges_df)
        .drop("crate_id")
        .distinct()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 2001, 2),
        (2000, 2000, 1),
        (2001, 0, 0),
    ]
    assert max(row_count for _, row_count in drafts) < 20_000


def test_counts_match_when_subgraphs_exceed_task_edge_limit(
    crates, edges, monkeypatch, drafts
):
    monkeypatch.setattr(reach, "MOST_EDGES_IN_TASK", 10)
    expected = sorted(
        (
            node,
            DEPENDENT_COUNTS[node],
            len(PATH_LENGTHS[node]) - 1,
            max(PATH_LENGTHS[node].values()),
        )
        for node in NODES
    )
    assert collect_sorted_rows(reach.transitive_dependents(crates, edges)) == expected
    assert "subgraphs" not in dict(drafts)


def test_converged_nodes_are_pruned_from_state(spark, monkeypatch):
    state_sizes = []
    original_step = PropagationGraph.step

    def spy_step(graph, state_df, *args):
        state_sizes.append(state_df.count())
        return original_step(graph, state_df, *args)

    monkeypatch.setattr(PropagationGraph, "step", spy_step)
    chain_df = spark.range(9).selectExpr("id AS src", "id + 1 AS dst")
    assert structure.build_levels(spark.range(1000), chain_df).count() == 1000
    assert state_sizes == [1000, 6, 2]


def test_approx_transitive_dependents(crates, edges):
    for node, direct_count, estimate in collect_sorted_rows(
        reach.approx_transitive_dependents(crates, edges)
    ):
        assert direct_count == sum(dst == node for _, dst in EDGES)
        assert (
            direct_count <= estimate == pytest.approx(DEPENDENT_COUNTS[node], rel=0.05)
        )


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    crates_df = spark.range(1, 2**15)
    tree_df = crates_df.filter("id > 1").selectExpr("id AS src", "id DIV 2 AS dst")
    for node, _, estimate in collect_sorted_rows(
        reach.approx_transitive_dependents(crates_df, tree_df)
    ):
        assert estimate == pytest.approx(
            2 ** (16 - node.bit_length()) - 2, rel=0.06, abs=1
        )


def test_find_exposed_packages(frame, edges):
    sources = [NODES[21], *NODES[50:60]]
    source_distances = {
        node: [
            (PATH_LENGTHS[node][source], source)
            for source in sources
            if source in PATH_LENGTHS[node]
        ]
        for node in NODES
    }
    expected = sorted(
        (node, *min(candidates))
        for node, candidates in source_distances.items()
        if candidates
    )
    assert (
        collect_sorted_rows(
            reach.find_exposed_packages(frame("crate_id long", zip(sources)), edges)
        )
        == expected
    )


def test_dependency_cycles(edges):
    expected = sorted(
        (node, min(members), len(members))
        for node, members in STRONG_COMPONENTS.items()
        if len(members) > 1
    )
    assert len({row[1] for row in expected}) > 6
    assert collect_sorted_rows(structure.dependency_cycles(edges)) == expected


def test_build_levels(crates, edges):
    def compute_level(node: int) -> int | None:
        if any(len(STRONG_COMPONENTS[other]) > 1 for other in PATH_LENGTHS[node]):
            return None
        return max(
            (compute_level(dst) + 1 for src, dst in EDGES if src == node), default=0
        )

    expected = sorted(
        (node, compute_level(node), sum(src == node for src, _ in EDGES))
        for node in NODES
    )
    assert collect_sorted_rows(structure.build_levels(crates, edges)) == expected


def test_pagerank_matches_exact_solution_within_tolerance(crates, edges):
    num_nodes = len(NODES)
    adjacency = np.zeros((num_nodes, num_nodes))
    for src, dst in EDGES:
        adjacency[NODES.index(dst), NODES.index(src)] = 1
    in_degrees = adjacency.sum(axis=1)
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    actual = collect_sorted_rows(structure.pagerank(crates, edges))
    assert actual == [
        (node, pytest.approx(score, rel=0.001), count)
        for node, score, count in sorted(zip(NODES, exact, in_degrees))
    ]
    assert sum(score for _, score, _ in actual) == pytest.approx(1)


def test_connected_components(edges):
    components = defaultdict(set)
    for node, component_id in collect_sorted_rows(connected_components(edges)):
        components[component_id].add(node)
    undirected = shortest_path_lengths(EDGES + [edge[::-1] for edge in EDGES])
    assert set(map(frozenset, components.values())) == {
        frozenset(members) for members in undirected.values() if len(members) > 1
    }


def test_connected_components_converges_on_long_chains(spark):
    chains_df = (
        spark.range(20_000)
        .filter("id != 7000")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    assert collect_sorted_rows(
        connected_components(chains_df).groupBy("component").count().select("count")
    ) == [(7001,), (13_000,)]
