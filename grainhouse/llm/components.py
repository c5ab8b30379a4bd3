"""Connected components using iterative joins, for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainhouse.operators.joins import lookup_join
from grainhouse.sources.scratch import materialise, successive_copies


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, return each non-root ``node`` with its ``root``, the smallest node in its component.

    A node's parent is its smallest neighbour. Each iteration redirects the parent edge to the
    grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019).
    Paths shrink by a constant factor until each component is a star, and the edge count never grows.
    Each iteration is checkpointed to shared storage, so losing an executor only recomputes part of one.
    """
    with successive_copies() as checkpoint_edges, successive_copies() as checkpoint_parents:
        edges = checkpoint_edges(_orient_edges(input_edges))
        while True:
            min_neighbours = edges.groupBy("node").agg(
                F.min("target").alias("parent"), F.count("*").alias("targets")
            )
            parents = checkpoint_parents(min_neighbours)
            target_parents = parents.selectExpr("node AS target", "parent AS onward")
            if _is_star_forest(parents):
                return materialise(parents.selectExpr("node", "parent AS root"))
            edges_with_parents = lookup_join(
                lookup_join(edges, parents, ["node"]),
                target_parents,
                ["target"],
                sample_from=edges,
            )
            redirected_edges = edges_with_parents.selectExpr(
                "if(target = parent, node, parent) AS a",
                "coalesce(onward, target) AS b",
            )
            edges = checkpoint_edges(_orient_edges(redirected_edges))


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS target")
        .distinct()
    )


def _is_star_forest(parents: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges, or both incoming and outgoing edges."""
    node_roles = parents.selectExpr(
        "stack(2, node, targets, 0L, parent, 0L, 1L) AS (node, targets, is_parent)"
    )
    return (
        node_roles.groupBy("node")
        .agg(F.expr("max(targets) + max(is_parent) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
