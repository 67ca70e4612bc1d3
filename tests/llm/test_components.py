import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyworks.llm.components import connected_components, compute_star_edges
from tests.llm.support import reference_connected_components


def expected_roots(num_nodes: int, edges: list[tuple]) -> dict[int, int]:
    roots = reference_connected_components(num_nodes, edges)
    return {node: root for node, root in enumerate(roots) if node != root}


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_star_edges_point_to_smallest_node_in_component(edges):
    leaves, roots = compute_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(leaves.tolist(), roots.tolist())) == expected_roots(31, edges)


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, like_a_cluster
):
    rng = random.Random(8)
    shuffled_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(100, 160)),
        *((799, node) for node in range(200, 600)),
        *((rng.randrange(600, 790), rng.randrange(600, 790)) for _ in range(120)),
        (795, 795),
    ]
    edges_df = spark.createDataFrame(edges * 2, "node long, other long")
    roots = connected_components(edges_df, links_at_once=50).collect()
    assert sorted(map(tuple, roots)) == sorted(expected_roots(800, edges).items())
