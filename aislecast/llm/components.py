"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislecast.llm.staging import Keep


def connected_components(links: DataFrame, keep: Keep) -> DataFrame:
    """Given (``node``, ``other``) edges, label each ``node`` with its ``component``, the smallest reachable node.

    Component roots are omitted from the output. The number of iterations is logarithmic in the component size.
    Adjacency lists are never collected: minima are aggregated first and joined back.
    """
    oriented_edges = links.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = keep(oriented_edges.filter("node != other").distinct())
    while not _has_converged(edges):
        edges = _small_star(_large_star(edges, keep), keep)
    return edges.withColumnRenamed("other", "component")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("node", "true AS points").union(
        edges.selectExpr("other", "false")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.bool_or("points").alias("points")
    )
    return degrees.filter("points AND edges > 1").isEmpty()


def _large_star(edges: DataFrame, keep: Keep) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = keep(
        edges.groupBy(F.col("node").alias("other")).agg(
            F.min("other").alias("smallest")
        )
    )
    new_edges = edges.join(min_neighbours, "other", "left").select(
        "node", F.coalesce("smallest", "other").alias("other")
    )
    return keep(new_edges.distinct())


def _small_star(edges: DataFrame, keep: Keep) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = keep(edges.groupBy("node").agg(F.min("other").alias("smallest")))
    new_edges = edges.join(min_neighbours, "node").selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )
    return keep(new_edges.distinct())
