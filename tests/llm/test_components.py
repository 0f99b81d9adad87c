from random import Random

import pytest

from millrace.llm.components import connected_components
from millrace.llm.frames import intermediate_tables
from tests.llm import brute_force
from tests.support.rows import collect_multiset, make_df, collect_tuples


@pytest.mark.parametrize("links_per_task", [120, 1_000_000])
def test_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, links_per_task
):
    rng = Random(0)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(2**62, -node) for node in range(1, 200)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    with intermediate_tables(spark) as store:
        edges_df = make_df(spark, "a bigint, b bigint", edges).repartition(4)
        actual = collect_tuples(
            connected_components(edges_df, store, links_per_task),
            "id",
            "component",
            "size",
        )
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    sizes = collect_multiset(roots.values())
    assert collect_multiset(actual) == collect_multiset(
        (node, root, sizes[root]) for node, root in roots.items()
    )
