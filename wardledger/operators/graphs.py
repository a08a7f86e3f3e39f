"""Graph traversal to any depth in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct

from wardledger.operators.joins import fits_broadcast, lookup_join, prefilter_by_keys
from wardledger.operators.stacking import union_by_name
from wardledger.sources.workspace import materialize_with_metrics

# Pointer jumps over a broadcast table need no shuffle, so each iteration can do several.
_JUMPS_PER_BROADCAST = 3


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` edges, one per node, to the root: an ancestor with no parent.

    Returns ``(node, root, depth)`` for every node with a parent. Root and depth are null for nodes
    in or leading into a cycle. The edges are read more than once, so materialize them if they are
    expensive to compute.

    Each iteration uses pointer jumping to at least double the distance an unresolved node covers.
    The unresolved node nearest to a root always resolves, so if an iteration resolves nothing,
    only cycles remain.
    """
    unresolved = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        advanced, counts = materialize_with_metrics(
            _jump_pointers(unresolved, union_by_name([unresolved, *resolved])),
            nodes=count("*"),
            arrivals=count_if("arrived"),
        )
        resolved.append(advanced.filter("arrived"))
        unresolved = advanced.filter("NOT arrived")
        if counts["arrivals"] in (0, counts["nodes"]):
            return union_by_name([unresolved, *resolved]).selectExpr(
                "node",
                "if(arrived, ancestor, NULL) AS root",
                "if(arrived, depth, NULL) AS depth",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of ``(a, b)`` edges.

    Returns ``(node, component)`` for every node that is connected to another one. Each component
    is identified by its smallest node.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to
    their roots. Every two iterations at least halve the number of nodes that still have an edge.
    """
    root_mappings: list[DataFrame] = []
    while True:
        oriented = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        edges, counts = materialize_with_metrics(oriented.distinct(), edges=count("*"))
        if root_mappings and not counts["edges"]:
            break
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_chain_roots(parents).select("node", "root")
        root_mappings.append(roots)
        edges = _relabel_edges(
            _relabel_edges(edges, "a", roots, edges), "b", roots, edges
        )

    if len(root_mappings) > 1:
        roots = find_chain_roots(
            union_by_name(root_mappings).withColumnRenamed("root", "parent")
        )
    members = roots.selectExpr("node", "root AS component")
    return members.unionByName(
        roots.selectExpr("root AS node", "root AS component").distinct()
    )


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer by following its ancestor's pointer."""
    pointers = all_nodes.selectExpr(
        "node AS ancestor", "struct(ancestor, depth, arrived) AS onward"
    )
    if fits_broadcast(pointers):
        num_jumps = _JUMPS_PER_BROADCAST
    else:
        num_jumps = 1
        pointers = prefilter_by_keys(pointers, unresolved, "ancestor")
    for _ in range(num_jumps):
        unresolved = lookup_join(
            unresolved, pointers, "ancestor", row_id="node"
        ).selectExpr(
            "node",
            "coalesce(onward.ancestor, ancestor) AS ancestor",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.arrived, true) AS arrived",
        )
    return unresolved


def _relabel_edges(
    edges: DataFrame, endpoint: str, roots: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its root, if it has one."""
    joined = lookup_join(
        edges.withColumn("_edge", struct("a", "b")),
        roots.withColumnRenamed("node", endpoint),
        endpoint,
        row_id="_edge",
        keys_from=keys_from,
    )
    return joined.withColumn(endpoint, coalesce("root", endpoint)).select("a", "b")
