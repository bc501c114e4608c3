"""Connected components by alternating large-star and small-star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and a path shrinks by a constant factor in each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from tillsight.operators.joins import join_lookups
from tillsight.operators.salting import with_group_totals
from tillsight.sources.scratch import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edge_list`` has two columns, the endpoints of an undirected edge. Roots get no row of their own.
    """
    endpoints = edge_list.columns
    ordered = edge_list.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(ordered.filter("high <> low").distinct(), "links")

    # Most nodes are leaves that inherit a smaller neighbour's root, so exclude them from the loop.
    degrees = with_group_totals(
        _symmetrize_edges(edges), "node", "neighbour", {"degree": (F.sum, lit(1))}
    )
    oriented_edges = materialize(degrees.filter("neighbour < node"), "links")
    release(edges)
    core_edges = oriented_edges.filter("degree > 1").selectExpr(
        "node AS high", "neighbour AS low"
    )
    previous_edges = []
    while not _has_converged(core_edges):
        core_edges = materialize(_small_star(_large_star(core_edges)), "links")
        release(*previous_edges)
        previous_edges = [core_edges]

    roots = core_edges.selectExpr("high AS node", "low AS root")
    root_lookup = {"neighbour": roots.toDF("neighbour", "root")}
    leaves = join_lookups(
        oriented_edges.filter("degree = 1"), root_lookup, "left", spread_by="node"
    )
    return roots.union(leaves.select("node", coalesce("root", "neighbour")))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node in its neighbourhood."""
    neighbourhoods = with_group_totals(
        _symmetrize_edges(edges),
        "node",
        "neighbour",
        {"smallest": (F.min, "neighbour")},
    )
    return neighbourhoods.filter("neighbour > node").select(
        col("neighbour").alias("high"), least("node", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    neighbourhoods = with_group_totals(
        edges, "high", "low", {"smallest": (F.min, "low")}
    )
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return neighbourhoods.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = _symmetrize_edges(edges).groupBy("node")
    node_flags = nodes.agg(
        expr("bool_or(neighbour < node) AND count(*) > 1").alias("unsettled")
    )
    return node_flags.filter("unsettled").isEmpty()
