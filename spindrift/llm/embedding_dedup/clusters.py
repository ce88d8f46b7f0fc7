"""Overlapping vector clustering with hierarchical k-means, built one level at a time.

Each cluster's child centroids are fitted in a single task on a sample of its members. Each vector
is then assigned to the nearest few children across all its clusters. No step holds more than one
cluster's centroids, so the cluster count can scale with the table while each vector is compared
with only a few centroids.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import flatten_list_array, to_list_array
from spindrift.llm.embedding_dedup import geometry
from spindrift.operators.joins import join_lookup
from spindrift.storage.scratch import Workspace

SAMPLE_ROWS_PER_CENTRE = 64
# Cluster members are assigned to centroids in slices of about this many rows.
SLICE_ROWS = 16_384

_ASSIGNMENT_SCHEMA = "node long, group long, child long, cosine float"


@dataclass(frozen=True)
class ClusterTree:
    """A k-means tree with up to `branching` children per cluster and `overlap` clusters per vector."""

    width: int
    branching: int
    overlap: int
    max_cosine: float

    def groups(
        self, workspace: Workspace, nodes: DataFrame, clusters: int
    ) -> DataFrame:
        """Cluster (node, embedding) rows into about `clusters` groups and return (node, groups)."""
        depth = next(
            levels
            for levels in itertools.count(1)
            if self.branching**levels >= clusters
        )
        assigned = nodes.withColumn("groups", F.array(F.lit(0).cast("long")))
        for levels_left in range(depth, 0, -1):
            members = assigned.select(
                "node", "embedding", F.explode("groups").alias("group")
            )
            layout = self._layout(workspace, members, clusters, levels_left)
            assignments = workspace.stage(self._descend(members, layout))
            assigned = nodes.join(assignments, "node")
        return assignments

    def _layout(
        self, workspace: Workspace, members: DataFrame, clusters: int, levels_left: int
    ) -> DataFrame:
        """Compute each cluster's size, slice count and the child count for its share of leaves."""
        sizes = workspace.stage(
            members.groupBy("group").agg(F.count("*").alias("size"))
        )
        num_leaves = F.col("size") / sizes.agg(F.sum("size")).first()[0] * clusters
        num_children = F.least(
            F.ceil(F.pow(num_leaves, 1 / levels_left)), F.lit(self.branching)
        )
        num_slices = F.ceil(F.col("size") / SLICE_ROWS)
        return sizes.withColumns({"children": num_children, "slices": num_slices})

    def _descend(self, members: DataFrame, layout: DataFrame) -> DataFrame:
        slice_keys = ["group", "slice"]
        row_hash = F.xxhash64("node", "group")
        members = join_lookup(members, layout, ["group"], "node")
        centroids = (
            members.withColumn("draw", F.pmod(row_hash, "size"))
            .filter(F.col("draw") < F.col("children") * SAMPLE_ROWS_PER_CENTRE)
            .groupBy("group")
            .applyInArrow(
                lambda sample: self._fit(sample), "group long, centres array<float>"
            )
        )
        slice_id = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
        slices = layout.select("group", slice_id).repartition(*slice_keys)
        slice_centroids = join_lookup(slices, centroids, ["group"], "slice")
        slice_members = members.select(
            "group", F.pmod(row_hash, "slices").alias("slice"), "node", "embedding"
        )
        nearest_first = F.sort_array(
            F.collect_list(F.struct("cosine", "group")), asc=False
        )
        return (
            slice_members.groupBy(slice_keys)
            .cogroup(slice_centroids.groupBy(slice_keys))
            .applyInArrow(
                lambda rows, centroid_table: self._choose(rows, centroid_table),
                _ASSIGNMENT_SCHEMA,
            )
            .withColumn("group", F.xxhash64("group", "child"))
            .groupBy("node")
            .agg(F.slice(nearest_first["group"], 1, self.overlap).alias("groups"))
        )

    def _fit(self, sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("draw", "ascending"), ("node", "ascending")])
        points = geometry.to_unit_vectors(sample, self.width)
        centroids = geometry.fit_centroids(
            points, sample["children"][0].as_py(), self.max_cosine
        )
        flat_centroids = to_list_array(centroids.ravel(), np.array([0, centroids.size]))
        return pa.table({"group": sample["group"][:1], "centres": flat_centroids})

    def _choose(self, members: pa.Table, centroid_table: pa.Table) -> pa.Table:
        """Find the nearest child clusters for each member of a slice."""
        points = geometry.to_unit_vectors(members, self.width)
        centroids = flatten_list_array(centroid_table["centres"])[0].reshape(
            -1, self.width
        )
        nearest = geometry.find_nearest_centroids(
            points, centroids, min(self.overlap, len(centroids))
        )
        rows = np.arange(len(points)).repeat(nearest.shape[1])
        children = nearest.ravel()
        cosines = geometry.pair_dot_products(points, rows, centroids, children)
        assignments = members.select(["node", "group"]).take(rows)
        return assignments.append_column("child", [children]).append_column(
            "cosine", [cosines]
        )
