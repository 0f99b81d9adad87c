from collections import defaultdict

import pytest

from millrace.operators.graph import bipartite_components, rank_right_nodes
from tests.support.rows import collect_multiset, make_df, collect_tuples

SCHEMA = "left string, right string"

CHAIN = [(f"c{n}", f"c{n + step}") for n in range(40) for step in (0, 1)]
RIGHT_HUB = [(f"fan{n}", "hub") for n in range(2500)]
LEFT_HUB = [("fan0", f"spoke{n}") for n in range(1500)]
EDGES = [
    *CHAIN,
    *RIGHT_HUB,
    *LEFT_HUB,
    ("", "Z"),
    ("", "a"),
    ("Z", "😀"),
    ("Z", "\uffff"),
]


def build_adjacency(edges):
    adjacency = defaultdict(list)
    for left, right in edges:
        adjacency[True, left].append((False, right))
        adjacency[False, right].append((True, left))
    return adjacency


def test_connected_components_match_breadth_first_search(spark, out):
    adjacency, expected = build_adjacency(EDGES), []
    unvisited = set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(adjacency[node])
            unvisited -= discovered
            component.extend(discovered)
        component_id = min(name for is_left, name in component if not is_left)
        expected += [(*node, component_id, len(component)) for node in component]
    components_df = bipartite_components(make_df(spark, SCHEMA, EDGES), out)
    assert collect_multiset(
        components_df, "is_left", "node", "group_id", "group_size"
    ) == collect_multiset(expected)


@pytest.mark.parametrize("iterations", [3, 6])
def test_ranks_match_synchronous_pagerank(spark, out, iterations):
    adjacency = build_adjacency(EDGES)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for node, neighbours in adjacency.items()
        }
    actual = collect_tuples(
        rank_right_nodes(make_df(spark, SCHEMA, EDGES), out, iterations, 0.85)
    )
    right_nodes = [name for is_left, name in adjacency if not is_left]
    assert collect_multiset(row[:2] for row in actual) == collect_multiset(
        (n, len(adjacency[False, n])) for n in right_nodes
    )
    expected = {name: scores[False, name] for name in right_nodes}
    assert {name: score for name, _, score in actual} == pytest.approx(expected)
