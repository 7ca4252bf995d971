"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in a chain's length, the edge count never increases, and a node's
neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, least

from rollbook.operators.relations import join_summary
from rollbook.storage.scratch import checkpoint


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given ``(node, root)`` edges, map each ``node`` to its component's minimum node as ``root``.

    Root nodes have no row of their own in the result.
    """
    edges = input_edges.filter("node != root").selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    edges = checkpoint(edges.distinct())
    while not _has_converged(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = symmetric_edges.groupBy("centre").agg(
        least(F.min("neighbour"), "centre").alias("root")
    )
    larger_neighbours = symmetric_edges.filter("neighbour > centre")
    return join_summary(larger_neighbours, min_nodes, ["centre"]).selectExpr(
        "neighbour AS node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("least"))
    edges_with_min = join_summary(edges, min_nodes, ["node"])
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    edges_by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = edges_by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("least")
    )
    return degrees.filter("least < centre AND degree > 1").isEmpty()
