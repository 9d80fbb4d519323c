"""Tests for the graph operators on topologies that require many iterations."""

import random
from itertools import combinations, pairwise

import pytest

from relval.operators import graphs
from tests.brute_force import components_of, select_disjoint_pairs, kruskal
from tests.builders import frame
from tests.support import collect_sorted_rows

NODES = [f"N{i:02d}" for i in range(70)]


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    """Return a long path, a star, a clique and a single edge, with many tied weights; two nodes are isolated."""
    rng = random.Random(3)
    nodes = rng.sample(NODES, len(NODES))
    pairs = [
        *pairwise(nodes[:35]),
        *((nodes[35], leaf) for leaf in nodes[36:54]),
        *combinations(nodes[54:66], 2),
    ]
    return [
        (*sorted(pair), float(rng.randint(-3, 3))) for pair in [*pairs, nodes[66:68]]
    ]


@pytest.fixture
def edge_frame(spark, edges):
    return frame(
        spark, "stock1 string, stock2 string, weight double", edges
    ).repartition(4)


def test_clusters_match_connected_components_on_long_paths(
    spark, edges, edge_frame, monkeypatch
):
    size_estimates = []
    original_merge_ends = graphs._merge_ends

    def spy_merge_ends(remaining_edges, components):
        size_estimates.append(
            int(
                str(
                    remaining_edges._jdf.queryExecution()
                    .optimizedPlan()
                    .stats()
                    .sizeInBytes()
                )
            )
        )
        return original_merge_ends(remaining_edges, components)

    monkeypatch.setattr(graphs, "_merge_ends", spy_merge_ends)
    clusters = graphs.assign_clusters(
        frame(spark, "ticker string", zip(NODES)), edge_frame
    )
    # Size estimates that compound across iterations would stall the planner on a longer path.
    assert len(size_estimates) > 2 and max(size_estimates) < 10**6
    assert collect_sorted_rows(clusters) == [
        (node, min(component), len(component), sum(node in edge for edge in edges))
        for node, component in components_of(
            NODES, [edge[:2] for edge in edges]
        ).items()
    ]


def test_spanning_forest_breaks_ties_by_ticker(edges, edge_frame):
    forest = graphs.find_maximum_spanning_forest(edge_frame, "weight")
    assert collect_sorted_rows(forest, "stock1", "stock2") == kruskal(edges)


def test_iterative_matching_equals_sequential_greedy_matching(edges, edge_frame):
    matching = graphs.find_greedy_matching(edge_frame, ["weight", "stock1", "stock2"])
    ranked_pairs = [
        edge[:2] for edge in sorted(edges, key=lambda edge: (edge[2], edge))
    ]
    assert collect_sorted_rows(matching, "stock1", "stock2") == sorted(
        select_disjoint_pairs(ranked_pairs)
    )


def test_matching_selects_alternate_edges_on_path_with_increasing_weights(spark):
    path_edges = [(*pair, float(i)) for i, pair in enumerate(pairwise(NODES[:13]))]
    matching = graphs.find_greedy_matching(
        frame(spark, "stock1 string, stock2 string, weight double", path_edges),
        ["weight"],
    )
    assert collect_sorted_rows(matching) == path_edges[::2]


def test_graphs_without_edges_return_empty_results(edge_frame):
    empty_edges = edge_frame.filter("false")
    assert graphs.find_connected_components(empty_edges.drop("weight")).isEmpty()
    assert graphs.find_maximum_spanning_forest(empty_edges, "weight").isEmpty()
    assert graphs.find_greedy_matching(empty_edges, ["weight"]).isEmpty()
