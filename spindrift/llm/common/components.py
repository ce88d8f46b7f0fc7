"""Aggregate the links found in each tile into link counts and connected components.

Instead of individual pairs, each tile emits one row per linked node: its link count and the
smallest node id in its connected component within the tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import invert_permutation

LINK_SUMMARY_SCHEMA = "node long, n_links long, root long"


def summarise_links(
    nodes: np.ndarray, copy_counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarise a tile's distinct row pairs per node, weighting each neighbour by its copy count."""
    n_links = np.bincount(left, copy_counts[right], len(nodes))
    n_links = (n_links + np.bincount(right, copy_counts[left], len(nodes))).astype(
        np.int64
    )
    order = np.argsort(nodes)
    rank = invert_permutation(order)
    roots = nodes[order][_find_component_roots(len(nodes), rank[left], rank[right])][
        rank
    ]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return root


def with_components(
    duplicate_groups: DataFrame, summaries: DataFrame, components: DataFrame
) -> DataFrame:
    """Add n_links and component_id to duplicate groups (node, copies); copies link to each other."""
    link_counts = summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    output_cols = {
        "n_links": F.expr("coalesce(n_links, 0) + copies - 1"),
        "component_id": F.coalesce("root", "node"),
    }
    joined = duplicate_groups.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    return joined.withColumns(output_cols).drop("root")
