import numpy as np
import pytest

from tests import brute_force
from tests.support import create_df, collect_sorted
from threadloom.operators.forests import (
    components,
    find_roots,
    compute_lineages,
    minimum_spanning_forest,
)

EDGES_SCHEMA = "num_a bigint, num_b bigint, weight double"


@pytest.mark.parametrize("block_nodes", [1, 16, 10**6])
def test_find_roots_resolves_chains_and_excludes_cycles(spark, block_nodes):
    chain = np.random.default_rng(0).permutation(150).tolist()
    parent_pointers = list(zip(chain[1:], chain))
    parent_pointers += [
        (200, 200),
        (210, 211),
        (211, 240),
        (240, 210),
        (250, 210),
        (-7, -9),
    ]
    roots_df = find_roots(
        create_df(spark, parent_pointers, "node bigint, parent bigint"), block_nodes
    )
    assert collect_sorted(roots_df) == sorted(
        [
            (-7, -9, 1),
            *((node, chain[0], depth) for depth, node in enumerate(chain) if depth),
        ]
    )


def test_find_roots_resolves_star_graph_without_broadcasts(spark, no_broadcasts):
    parent_pointers = [(1, 0), *((node, 1) for node in range(2, 300))]
    roots_df = find_roots(
        create_df(spark, parent_pointers, "node bigint, parent bigint"), block_nodes=1
    )
    assert collect_sorted(roots_df) == [
        (node, 0, min(node, 2)) for node in range(1, 300)
    ]


@pytest.mark.parametrize("task_links", [20, 10**6])
def test_spanning_forest_and_components_with_tied_weights_and_duplicate_edges(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr("threadloom.operators.forests.TASK_LINKS", task_links)
    rng = np.random.default_rng(3)
    edges = [
        (int(a), int(b), float(rng.integers(1, 6)))
        for a, b in rng.integers(0, 300, (330, 2))
        if a != b
    ]
    edges += edges[:40] + [(b, a, weight) for a, b, weight in edges[40:80]]
    nodes = {node for edge in edges for node in edge[:2]}
    expected_components = brute_force.connected_components(
        nodes, [edge[:2] for edge in edges]
    )

    forest = collect_sorted(
        minimum_spanning_forest(create_df(spark, edges, EDGES_SCHEMA))
    )
    assert set(forest) <= set(edges)
    assert len(forest) == len(nodes) - len(expected_components)
    for max_weight in range(1, 6):
        subgraphs = (
            [edge[:2] for edge in graph if edge[2] <= max_weight]
            for graph in (forest, edges)
        )
        assert (
            len(
                {
                    len(brute_force.connected_components(nodes, pairs))
                    for pairs in subgraphs
                }
            )
            == 1
        )

    roots = collect_sorted(components(create_df(spark, edges, EDGES_SCHEMA)))
    assert len({root for _, root in roots}) == len(expected_components)
    assert sorted(
        map(sorted, brute_force.connected_components(nodes, roots))
    ) == sorted(map(sorted, expected_components))


@pytest.mark.parametrize("task_links", [2, 100])
def test_lineages_match_for_single_task_and_distributed_runs(
    spark, monkeypatch, task_links
):
    monkeypatch.setattr("threadloom.operators.forests.TASK_LINKS", task_links)
    lineages_df, num_steps = compute_lineages(
        create_df(
            spark,
            [(1, 2, 1.0), (3, 4, 2.0), (2, 3, 5.0), (4, 5, 7.0), (1, 5, 9.0)],
            EDGES_SCHEMA,
        )
    )
    assert num_steps == 2
    assert {row.node: (row.groups, row.joined_at) for row in lineages_df.collect()} == {
        1: ([1, 1], [0, 1, 5]),
        2: ([2, 1], [0, 1, 5]),
        3: ([3, 3], [0, 2, 5]),
        4: ([4, 3], [0, 2, 5]),
        5: ([5, 3], [0, 7, 7]),
    }
