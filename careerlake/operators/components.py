"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and no step collects a node's adjacency list
in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from careerlake.operators.joins import lookup
from careerlake.sources.scratch import RollingCheckpoint


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots themselves are omitted.

    The two columns of `edge_list` are the endpoints of an undirected edge.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    checkpoint = RollingCheckpoint(edge_list.sparkSession, "edges")
    while True:
        edges = checkpoint.advance(edges.filter("node != root").distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, root_min_neighbours, ["root"]).selectExpr(
        "node", "nvl(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root also appears as a `node`."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_node)")
    conflict_flags = endpoints.groupBy("end").agg(
        expr("any(is_node) AND count(*) > 1 AS tangled")
    )
    return conflict_flags.filter("tangled").isEmpty()
