"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.storage.scratch import Workspace


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    input_edges holds (node, root) with root <= node. Alternating small-star and large-star steps
    (Kiveris et al., 2014) converges in a polylogarithmic number of rounds, even on long chains.
    """
    stage_edges = workspace.succession()
    stage_lowest = workspace.succession()
    edges = stage_edges(
        input_edges.select("node", "root").filter("root < node").distinct()
    )
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            # Spark's skew join optimization only applies if neither side is a direct aggregation.
            lowest = stage_lowest(
                edges.groupBy("node").agg(F.min("root").alias("lowest"))
            )
            edges = stage_edges(step(edges, lowest))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("upward").alias("upward"), F.count("*").alias("edges")
    )
    return degrees.filter("upward > 0 AND edges > 1").count() == 0


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and all of its other roots to its minimum root."""
    joined = edges.join(lowest, "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = edges.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()
