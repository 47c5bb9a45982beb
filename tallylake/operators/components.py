"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly
halves the length of a path and never adds edges. A node's neighbors are only aggregated to their
minimum, never collected, and the edges of high-degree nodes are spread across several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.joins import join_null_safe
from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import WorkingTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges ``a``, ``b``.

    Return each ``node`` with its ``component``, identified by the lowest node in that component.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    working_table = WorkingTable(edges.sparkSession)
    oriented_edges = working_table.replace(
        oriented_edges.filter(F.col("a") != F.col("b")).distinct()
    )
    while hot_nodes := _hot_nodes_if_not_converged(oriented_edges):
        oriented_edges = working_table.replace(
            _small_star(_large_star(oriented_edges, hot_nodes), hot_nodes)
        )
    return _min_neighbor_or_self(oriented_edges).select(
        F.col("a").alias("node"), F.col("lowest").alias("component")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge ``a``, ``b`` once in each direction."""
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))


def _min_neighbor_or_self(oriented_edges: DataFrame) -> DataFrame:
    return (
        symmetrize_edges(oriented_edges)
        .groupBy("a")
        .agg(F.least("a", F.min("b")).alias("lowest"))
    )


def _min_lower_neighbor(oriented_edges: DataFrame) -> DataFrame:
    return oriented_edges.groupBy("a").agg(F.min("b").alias("lowest"))


def _join_edges_to_nodes(
    edges: DataFrame, nodes: DataFrame, hot_nodes: HotKeys, other_end: str
) -> DataFrame:
    """Salt the join if there are hot nodes; otherwise let Spark handle any milder skew."""
    if hot_nodes.pieces:
        return hot_nodes.join(edges, nodes, how="left", spread_by=other_end)
    return join_null_safe(edges, nodes, [hot_nodes.column], "left")


def _large_star(oriented_edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbor, if any."""
    min_neighbors = _min_lower_neighbor(oriented_edges).withColumnRenamed("a", "b")
    joined = _join_edges_to_nodes(
        oriented_edges, min_neighbors, HotKeys("b", hot_nodes.pieces), other_end="a"
    )
    return joined.select("a", F.coalesce("lowest", "b").alias("b"))


def _small_star(oriented_edges: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and all its lower neighbors to the lowest of them."""
    upper_endpoint = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(
        F.col("b")
    )
    joined = _join_edges_to_nodes(
        oriented_edges, _min_lower_neighbor(oriented_edges), hot_nodes, other_end="b"
    )
    return joined.select(
        upper_endpoint.alias("a"), F.col("lowest").alias("b")
    ).distinct()


def _hot_nodes_if_not_converged(oriented_edges: DataFrame) -> HotKeys | None:
    """Return the hot nodes for the next iteration, or None once converged.

    The graph has converged when no node with a lower neighbor has more than one edge.
    """
    is_unconverged = (F.min("b") < F.col("a")) & (F.count("*") > 1)
    nodes = (
        symmetrize_edges(oriented_edges)
        .groupBy("a")
        .agg(F.count("*").alias("edges"), is_unconverged.alias("open"))
    )
    any_unconverged, total_degree = nodes.agg(F.max("open"), F.sum("edges")).first()
    return (
        HotKeys.among(nodes.select("a", "edges"), total_degree // 2)
        if any_unconverged
        else None
    )
