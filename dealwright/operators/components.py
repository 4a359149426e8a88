"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dealwright.operators.salted import with_group_aggregate
from dealwright.session import materialize


def connected_components_by_key(memberships: DataFrame) -> DataFrame:
    """Find connected components, where ``node`` values that share a ``key`` are connected.

    Returns ``node`` and ``root``, the smallest node in its component, for every non-root node.
    Nodes that share a key are each linked to the smallest of them rather than pairwise.
    """
    edges = with_group_aggregate(
        memberships, "key", "node", F.min("node").alias("root")
    )
    return connected_components(edges)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Find the connected components of an edge list with ``node`` and ``root`` columns.

    Returns ``node`` and ``root``, the smallest node in its component, for every non-root node.
    """
    ordered = pairs.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = materialize(ordered.filter("node > root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    adjacency = edges.selectExpr(
        "inline(array(named_struct('hub', root, 'other', node),"
        " named_struct('hub', node, 'other', root)))"
    )
    with_min = with_group_aggregate(
        adjacency, "hub", "other", F.min("other").alias("smallest")
    )
    return materialize(
        with_min.filter("other > hub").selectExpr(
            "other AS node", "least(hub, smallest) AS root"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregate(
        edges, "node", "root", F.min("root").alias("smallest")
    )
    new_edges = with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) AS (has_root, id)")
    degrees = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root = 1 AND links > 1").isEmpty()
