"""Roots of parent-pointer trees, minimum spanning forests and connected components, for graphs of any size.

Each takes a number of Spark iterations that is logarithmic in the size of the graph. Node IDs are ``bigint`` values.
An edge connects ``num_a`` and ``num_b`` or, if present, the supernodes ``left`` and ``right`` that contain them.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.matrices import to_lists
from threadloom.functions.numbers import floor_div
from threadloom.operators.groups import apply_in_single_task
from threadloom.operators.skew import LookupTable
from threadloom.runtime import checkpoint, checkpoint_with_metrics

# Paths are first compressed within blocks of this many consecutive node IDs.
BLOCK_NODES = 1 << 16

# Once a graph has at most this many edges, a single task finishes contracting it.
TASK_LINKS = 1 << 19

_PATH_SCHEMA = "node bigint, root bigint, steps bigint, done boolean"
_CONTRACTION_SCHEMA = (
    "step int, node bigint, root bigint, num_a bigint, num_b bigint, weight double"
)
_LINEAGE_SCHEMA = "node bigint, groups array<bigint>, joined_at array<double>"


def find_roots(pointers: DataFrame, block_nodes: int | None = None) -> DataFrame:
    """Resolve ``(node, parent)`` rows, one per node, to ``(node, root, steps)``. A root is a node with no row.

    Uses pointer jumping, which doubles the hops a pointer spans in each iteration. Nodes whose path leads into a
    cycle are omitted.
    """
    block_id = floor_div(F.col("node"), block_nodes or BLOCK_NODES).alias("block")
    blocks = pointers.select("node", "parent", block_id).groupBy("block")
    unresolved = checkpoint(blocks.applyInArrow(_compress_block_paths, _PATH_SCHEMA))
    resolved, previous_count = [], None
    while True:
        all_paths = reduce(DataFrame.unionByName, resolved, unresolved)
        next_hops = all_paths.toDF("root", "onward", "more_steps", "ends").join(
            unresolved.select("root").distinct(), "root"
        )
        next_hop_lookup = LookupTable.of(next_hops)
        if next_hop_lookup.is_empty:
            return all_paths.drop("done")
        jumped = next_hop_lookup.join_to(unresolved, "root", ["node"], "left").select(
            "node",
            F.coalesce("onward", "root").alias("root"),
            (F.col("steps") + F.coalesce("more_steps", F.lit(0))).alias("steps"),
            F.coalesce("ends", F.lit(True)).alias("done"),
        )
        paths, unresolved_count = checkpoint_with_metrics(
            jumped, F.count_if(~F.col("done"))
        )
        resolved.append(paths.filter("done"))
        # Each iteration resolves the shortest remaining path that has a root, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            return reduce(DataFrame.unionByName, resolved).drop("done")
        unresolved = paths.filter(~F.col("done"))
        previous_count = unresolved_count


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the ``(num_a, num_b, weight)`` edges of the minimum spanning forest."""
    return (
        compute_merge_history(edges)
        .filter(F.col("node") != F.col("root"))
        .select("num_a", "num_b", "weight")
    )


def local_spanning_forest(edges: pa.Table) -> pa.Table:
    """Return the rows of an in-memory ``(left, right, weight)`` edge table that form its minimum spanning forest."""
    if not len(edges):
        return edges
    edge_ids = np.arange(len(edges))
    graph = pa.table(
        {name: edges[name] for name in ("left", "right", "weight")}
        | {"num_a": edge_ids, "num_b": edge_ids}
    )
    history = _contract_locally(graph, step=0)
    return edges.take(
        history["num_a"].filter(np.not_equal(history["node"], history["root"]))
    )


def components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of each connected component except the root itself."""
    merged_nodes = compute_merge_history(edges).filter(F.col("node") != F.col("root"))
    return find_roots(merged_nodes.select("node", F.col("root").alias("parent"))).drop(
        "steps"
    )


def compute_merge_history(edges: DataFrame) -> DataFrame:
    """Run Boruvka's algorithm on ``(num_a, num_b, weight)`` edges and return its merge history.

    At each ``step``, every remaining ``node`` selects its minimum-weight edge, and each resulting component is
    contracted into one of its nodes, the ``root``. This at least halves the node count. The edges selected by
    non-root nodes form the minimum spanning forest.
    """
    return _contract_graph(*_checkpoint_graph(edges))


def compute_lineages(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the merge lineage of each ``node`` in a connected graph, and the number of steps.

    ``groups`` lists the node's component before each step of :func:`compute_merge_history`. ``joined_at[n]`` is the
    maximum edge weight those components selected in the first n steps. Two nodes in the same component after n steps
    are connected by a path with no edge heavier than the larger of their two values (King, 1997).
    """
    graph, edge_count = _checkpoint_graph(edges)
    if edge_count <= TASK_LINKS:
        lineages = apply_in_single_task(
            graph.select("left", "right", "link.*"),
            _compute_local_lineages,
            _LINEAGE_SCHEMA,
        )
        return checkpoint_with_metrics(lineages, F.max(F.size("groups")))
    merges = _contract_graph(graph, edge_count).withColumnRenamed("node", "group")
    step_count = merges.agg(F.max("step")).collect()[0][0] + 1
    lineages = merges.filter(F.col("step") == 0).select(
        F.col("group").alias("node"),
        F.array("group").alias("groups"),
        F.array(F.lit(0.0), "weight").alias("joined_at"),
        "root",
    )
    for step in range(1, step_count):
        merged = lineages.withColumnRenamed("root", "group").join(
            merges.filter(F.col("step") == step), "group"
        )
        lineages = merged.select(
            "node",
            F.array_append("groups", F.col("group")).alias("groups"),
            F.array_append(
                "joined_at", F.greatest(F.array_max("joined_at"), "weight")
            ).alias("joined_at"),
            "root",
        )
    return checkpoint(lineages.drop("root")), step_count


def _checkpoint_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    edge = F.struct("weight", "num_a", "num_b").alias("link")
    left, right = ("left", "right") if "left" in edges.columns else ("num_a", "num_b")
    graph = edges.select(F.col(left).alias("left"), F.col(right).alias("right"), edge)
    return checkpoint_with_metrics(graph, F.count("*"))


def _contract_graph(graph: DataFrame, edge_count: int) -> DataFrame:
    history = []
    while edge_count > TASK_LINKS:
        merges = checkpoint(_contract_min_edges(graph))
        history.append(
            merges.select(F.lit(len(history)).alias("step"), "node", "root", "link.*")
        )
        roots = LookupTable.of(merges.select("node", "root"))
        for endpoint in ("left", "right"):
            graph = (
                roots.renamed(endpoint, "root")
                .join_to(graph, endpoint, ["link"])
                .drop(endpoint)
                .withColumnRenamed("root", endpoint)
            )
        pairs = graph.filter(F.col("left") != F.col("right")).groupBy(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        graph, edge_count = checkpoint_with_metrics(
            pairs.agg(F.min("link").alias("link")), F.count("*")
        )
    remaining_edges = graph.select("left", "right", "link.*")
    final_steps = apply_in_single_task(
        remaining_edges,
        partial(_contract_locally, step=len(history)),
        _CONTRACTION_SCHEMA,
    )
    return reduce(DataFrame.unionByName, history, checkpoint(final_steps))


def _contract_min_edges(graph: DataFrame) -> DataFrame:
    """Run one Boruvka step and return ``(node, link, root)``."""
    directed_edges = graph.select("left", "link", "right").union(
        graph.select("right", "link", "left")
    )
    min_edges = (
        directed_edges.toDF("node", "link", "parent")
        .groupBy("node")
        .agg(F.min(F.struct("link", "parent")).alias("pick"))
    )
    selected_edges = checkpoint(min_edges.select("node", "pick.*"))
    # Two nodes that select each other would form a cycle; the lower ID becomes the root.
    pointers = selected_edges.groupBy(
        F.least("node", "parent"), F.greatest("node", "parent")
    ).agg(F.max("node").alias("node"), F.min("parent").alias("parent"))
    roots = find_roots(pointers)
    return selected_edges.join(roots, "node", "left").select(
        "node", "link", F.coalesce("root", "node").alias("root")
    )


def _compress_block_paths(block: pa.Table) -> pa.Table:
    """Point each node at its nearest ancestor that has no row in this block."""
    block = block.sort_by("node")
    nodes = block["node"].to_numpy()
    ancestors = block["parent"].to_numpy().copy()
    steps = np.ones(len(nodes), np.int64)
    active = np.arange(len(nodes))
    for _ in range(len(nodes).bit_length() + 1):
        positions = np.searchsorted(nodes, ancestors[active]) % len(nodes)
        in_block = nodes[positions] == ancestors[active]
        active = active[in_block]
        positions = positions[in_block]
        ancestors[active], steps[active] = (
            ancestors[positions],
            steps[active] + steps[positions],
        )
    return pa.table(
        {
            "node": nodes,
            "root": ancestors,
            "steps": steps,
            "done": np.zeros(len(nodes), bool),
        }
    )


def _contract_locally(graph: pa.Table, step: int) -> pa.Table:
    graph = graph.sort_by(
        [(name, "ascending") for name in ("weight", "num_a", "num_b")]
    )
    nodes, endpoints = np.unique(
        np.column_stack([graph["left"], graph["right"]]), return_inverse=True
    )
    edge_ids = np.arange(len(graph))
    history = []
    while len(edge_ids):
        active, first_positions = np.unique(endpoints, return_index=True)
        roots = np.arange(len(nodes))
        roots[active] = parents = endpoints.ravel()[first_positions ^ 1]
        cycle_roots = active[(roots[parents] == active) & (active < parents)]
        roots[cycle_roots] = cycle_roots
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        min_edges = graph.take(edge_ids[first_positions // 2])
        steps = np.full(len(active), step + len(history), np.int32)
        merges = {"step": steps, "node": nodes[active], "root": nodes[roots[active]]}
        history.append(
            pa.table(
                merges
                | {name: min_edges[name] for name in ("num_a", "num_b", "weight")}
            )
        )
        endpoints = roots[endpoints]
        crosses_components = endpoints[:, 0] != endpoints[:, 1]
        endpoints = endpoints[crosses_components]
        edge_ids = edge_ids[crosses_components]
    return pa.concat_tables(history)


def _compute_local_lineages(graph: pa.Table) -> pa.Table:
    history = _contract_locally(graph, step=0)
    steps, nodes, roots, weights = (
        history[name].to_numpy() for name in ("step", "node", "root", "weight")
    )
    groups = [nodes[steps == 0]]
    max_weights = [np.zeros(len(groups[0]))]
    for step in range(steps.max() + 1):
        rows = np.flatnonzero(steps == step)
        rows = rows[np.searchsorted(nodes[rows], groups[-1])]
        groups.append(roots[rows])
        max_weights.append(np.maximum(max_weights[-1], weights[rows]))
    list_arrays = (
        to_lists(np.column_stack(columns)) for columns in (groups[:-1], max_weights)
    )
    return pa.table([groups[0], *list_arrays], names=["node", "groups", "joined_at"])
