"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from promolens.functions.expressions import aliased_columns
from promolens.functions.skew import salted_left_join
from promolens.llm.workspace import Workspace


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` of a ``node, other`` edge list to its component's minimum node, ``root``.

    Root nodes get no row of their own. The number of iterations grows with the logarithm of the
    component size, the edge count never increases, and salting spreads the edges of high-degree
    nodes across tasks.
    """
    edges = workspace.store(
        _build_edges(pairs, "greatest(node, other)", "least(node, other)")
    )
    while not _is_star_forest(edges):
        large_stars = _with_min_neighbour(edges, of="root", salt_by="node")
        edges = workspace.store(
            _build_edges(large_stars, "node", "coalesce(neighbour, root)")
        )
        if _is_star_forest(edges):
            break
        small_stars = _with_min_neighbour(edges, of="node", salt_by="root")
        edges = workspace.store(
            _build_edges(small_stars, "if(root = neighbour, node, root)", "neighbour")
        )
    return edges


def summarize_components(
    nodes: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return ``key, count, root, component_id, n_members`` for nodes in multi-document components.

    Each node represents the ``count`` documents sharing a ``key``; ``first_id`` is their lowest id.
    """
    nodes_with_roots = workspace.store(
        nodes.join(roots, "node", "left").selectExpr(
            "key", "first_id", "count", "coalesce(root, node) AS root"
        )
    )
    component_stats = nodes_with_roots.groupBy("root").agg(
        *aliased_columns(component_id="min(first_id)", n_members="sum(count)")
    )
    return salted_left_join(
        nodes_with_roots.drop("first_id"), component_stats, "root", "key"
    ).filter("n_members > 1")


def _build_edges(df: DataFrame, node_expr: str, root_expr: str) -> DataFrame:
    edges = df.selectExpr(f"{node_expr} AS node", f"{root_expr} AS root")
    return edges.filter("node != root").distinct()


def _with_min_neighbour(edges: DataFrame, of: str, salt_by: str) -> DataFrame:
    min_neighbours = (
        edges.groupBy("node")
        .agg(*aliased_columns(neighbour="min(root)"))
        .withColumnRenamed("node", of)
    )
    return salted_left_join(edges, min_neighbours, of, salt_by)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(points="max(points)", degree="count(*)")
    )
    return degrees.filter("points AND degree > 1").count() == 0
