"""Test graph algorithms and call graph queries against brute-force results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spanloom.operators import graphs
from tests.support import by_hand
from tests.support.answers import parametrize_queries
from tests.support.comparison import assert_same_rows

RNG = random.Random(5)
SHUFFLED_NODES = RNG.sample(range(150), 150)
GRAPHS = {
    "path in no order": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:], strict=False)),
    "hub with a long tail": [
        *((spoke, 0) for spoke in range(100, 200)),
        *((0, spoke) for spoke in range(100, 200)),
        *((node, node + 1) for node in range(8)),
    ],
    "loops, cycles and islands": [
        (RNG.randrange(60), RNG.randrange(60)) for _ in range(55)
    ],
}


def create_edges_df(spark, edges):
    weighted_edges = [
        {"source": source, "target": target, "weight": weight}
        for (source, target), weight in Counter(edges).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(weighted_edges))


def reference_page_ranks(edges, damping=0.85):
    """Compute exact PageRank scores by solving the linear system."""
    nodes = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[nodes[target], nodes[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0), teleport
    )
    return dict(zip(nodes, scores.tolist(), strict=True))


def get_call_edges(answer):
    pairs = [
        (span["parent"]["operation"], span["operation"])
        for span in by_hand.build_call_trees(answer.input("raw_spans"))
        if span["parent"]
    ]
    return [
        (caller, callee)
        for caller, callee in pairs
        if caller and callee and caller != callee
    ]


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_connected_components_are_labeled_by_min_node_id(large_spark, edges):
    components_df = graphs.connected_components(create_edges_df(large_spark, edges))
    assert_same_rows(
        components_df.collect(), by_hand.connected_components(edges).items()
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_shortest_path_lengths_match_brute_force(either_spark, edges):
    path_lengths_df = graphs.shortest_path_lengths(create_edges_df(either_spark, edges))
    assert_same_rows(path_lengths_df.collect(), by_hand.shortest_hops(edges))


@pytest.mark.parametrize("graph", ["loops, cycles and islands", "hub with a long tail"])
def test_page_rank_converges_regardless_of_partitioning(either_spark, graph):
    edges = GRAPHS[graph]
    ranks_df = graphs.page_rank(
        create_edges_df(either_spark, edges), damping=0.3, tolerance=1e-5
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        reference_page_ranks(edges, damping=0.3), abs=1e-5
    )


@parametrize_queries("operation_blast_radius")
def test_blast_radius_matches_brute_force(answer):
    reversed_calls = [(callee, caller) for caller, callee in get_call_edges(answer)]
    assert_same_rows(answer.rows, by_hand.shortest_hops(reversed_calls))


@parametrize_queries("operation_rank")
def test_operation_rank_matches_exact_solution(answer):
    calls = get_call_edges(answer)
    out_degree, in_degree = (
        Counter(endpoints) for endpoints in zip(*calls, strict=True)
    )
    expected = [
        (name, in_degree[name], out_degree[name], score)
        for name, score in reference_page_ranks(calls).items()
    ]
    assert_same_rows(answer.rows, expected)
