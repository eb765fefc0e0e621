"""Distributed connected components for graphs that are too large for one machine.

The algorithm alternates large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The number of edges never grows, and long chains need only a
logarithmic number of iterations in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.llm.joins import with_group_aggregates
from gridtide.sources.snapshots import Snapshot, materialize


def connected_components(edge_list: DataFrame) -> Snapshot:
    """Map each node in an edge list (``node``, ``root``) to the minimum node of its component.

    Edges are undirected and may contain duplicates. The minimum node itself has no output row.
    """
    columns = ("node", "root")
    directed = edge_list.select(
        F.greatest(*columns).alias("node"), F.least(*columns).alias("root")
    )
    edges = materialize(directed.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges.rows):
        edges = materialize(_small_star(_large_star(edges.rows)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "root").union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    is_inner = (F.min("root") < F.col("node")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", "root", least=(F.min, "root")
    )
    larger = neighbours.filter(F.col("root") > F.col("node"))
    return (
        larger.select("root", F.least("least", "node")).toDF("node", "root").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller = with_group_aggregates(edges, "node", "root", least=(F.min, "root"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return smaller.select(source_node, "least").toDF("node", "root").distinct()
