"""Build a proximity graph over overlapping shards, search it, and audit the recall.

1. Deduplicate identical vectors into a single node.
2. Assign each node to its nearest few clusters. Split large clusters into shards of bounded size.
3. Build a RobustPrune graph per shard and merge each node's neighbours across its shards.
4. For each node, search the merged graph within each shard of its clusters. Pairs that share
   several clusters are also compared directly in the first one, where they are counted. Verify
   candidates by computing their cosine similarity in double precision.
5. Compare sampled nodes with all others until enough ground-truth links, or all of them, are
   known. If recall on these links is too low, retry with more overlap and more search steps.
"""

import math
import warnings
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from spindrift.llm.common.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    get_run_offsets,
)
from spindrift.llm.common.components import (
    LINK_SUMMARY_SCHEMA,
    summarise_links,
    with_components,
)
from spindrift.llm.common.tiles import (
    assign_partitions,
    explode_memberships,
    group_by_tile,
)
from spindrift.llm.common.vectors import (
    get_element_type,
    is_finite,
    to_matrix,
    deduplicate_vectors,
    get_embedding_shape,
)
from spindrift.llm.embedding_dedup import geometry
from spindrift.llm.embedding_dedup.audit import (
    Recall,
    measure_recall,
    compute_ground_truth_links,
)
from spindrift.llm.embedding_dedup.clusters import ClusterTree
from spindrift.llm.embedding_dedup.graph import FlatGraph, find_medoids, robust_prune
from spindrift.operators.components import connected_components
from spindrift.storage.scratch import Workspace
from spindrift.storage.shipping import ship_package

_MAX_ATTEMPTS = 3
# Search this far below the threshold to find matches that are only reachable through a near miss.
_SEARCH_MARGIN = 0.03
# Target cluster size as a fraction of a shard, so that typical clusters need no splitting.
_CLUSTER_FILL_FACTOR = 0.6
# More clusters separate more pairs, so overlap grows by one for each doubling beyond this count.
_FEW_CLUSTERS = 64


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    Clusters are the leaves of a tree with at most `branching` children per node, each fitted on
    about 64 vectors. Each vector is assigned to `overlap` clusters, or more in a large table.
    The audit compares about `audit_rows` vectors with all others and keeps sampling until it has
    `audit_links` links from low-degree vectors.
    """

    overlap: int = 3
    shard_rows: int = 2048
    degree: int = 16
    alpha: float = 1.1
    search_steps: int = 12
    branching: int = 1024
    audit_rows: int = 1024
    min_recall: float = 0.95
    audit_links: int = 400

    def __post_init__(self) -> None:
        counts = self.overlap, self.shard_rows, self.audit_rows, self.audit_links
        if self.branching < 2 or min(counts) < 1:
            raise ValueError(
                "branching is at least 2; overlap, rows and links are positive"
            )

    def clusters(self, num_nodes: int) -> int:
        return math.ceil(
            num_nodes * self.overlap / (_CLUSTER_FILL_FACTOR * self.shard_rows)
        )

    def scaled_to(self, num_nodes: int) -> "GraphSettings":
        doublings = math.ceil(math.log2(self.clusters(num_nodes) / _FEW_CLUSTERS))
        return replace(self, overlap=self.overlap + max(doublings, 0))

    def widened(self) -> "GraphSettings":
        return replace(
            self, overlap=2 * self.overlap, search_steps=2 * self.search_steps
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link (vec_id, embedding) rows with a cosine similarity of at least min_cosine.

    The search is approximate: it may miss pairs, but never links one below the threshold.

    Returns one row per vec_id with n_links (the number of directly linked vectors), component_id
    (the smallest vec_id in its connected component), kept (whether vec_id equals component_id) and
    audited_recall (recall on the audit sample, the same in every row). Warns if overall or
    low-degree recall is still below min_recall after three attempts. The fewer links a table has,
    the more vectors are audited, up to an all-pairs comparison.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked.
    Rows with a null vec_id are dropped, and duplicate vec_ids keep their smallest valid embedding.
    Identical vectors are always linked. Shorter vectors are zero-padded. Other columns are
    ignored. An empty input returns no rows.
    """
    ship_package(vectors.sparkSession)
    is_valid = is_finite("embedding") & F.exists("embedding", lambda value: value != 0)
    # Floats are stored and shuffled in single precision, and upcast to double only inside tasks.
    element_type = "float" if get_element_type(vectors) == FloatType() else "double"
    with Workspace(vectors.sparkSession) as workspace:
        deduplicated = workspace.stage(
            deduplicate_vectors(vectors, is_valid, element_type)
        )
        nodes = workspace.stage(
            deduplicated.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        summaries, recall = _find_links_with_audit(
            workspace, nodes, min_cosine, settings
        )
        linked = with_components(
            nodes, summaries, connected_components(workspace, summaries)
        )
        columns = "vec_id", "n_links", "component_id"
        invalid_rows = deduplicated.filter("embedding IS NULL").selectExpr(
            "vec_id", "0L", "vec_id"
        )
        result = (
            deduplicated.join(linked, "embedding").select(*columns).union(invalid_rows)
        )
        extra_cols = {
            "kept": F.expr("vec_id = component_id"),
            "audited_recall": F.lit(recall.overall),
        }
        return workspace.result(result.withColumns(extra_cols))


def _find_links_with_audit(
    workspace: Workspace, nodes: DataFrame, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, Recall]:
    num_nodes, dim = get_embedding_shape(nodes)
    if not num_nodes:
        return nodes.selectExpr("node", "0L AS n_links", "node AS root"), Recall()
    ground_truth = compute_ground_truth_links(
        workspace, nodes, settings.audit_rows, settings.audit_links, min_cosine
    )
    settings = settings.scaled_to(num_nodes)
    for _ in range(_MAX_ATTEMPTS):
        summaries = _AnnIndex(dim, min_cosine, settings).links(
            workspace, nodes, num_nodes
        )
        recall = measure_recall(ground_truth, summaries)
        if recall.lowest >= settings.min_recall:
            break
        settings = settings.widened()
    else:
        warnings.warn(
            f"too few of the audited links were found: {recall}", stacklevel=3
        )
    return summaries, recall


@dataclass(frozen=True)
class _AnnIndex:
    width: int
    min_cosine: float
    settings: GraphSettings

    def links(
        self, workspace: Workspace, nodes: DataFrame, num_nodes: int
    ) -> DataFrame:
        """Return link summaries for all tiles. Embeddings are joined only after partitioning."""
        settings = self.settings
        tree = ClusterTree(
            self.width, settings.branching, settings.overlap, self.min_cosine
        )
        assignments = tree.groups(workspace, nodes, settings.clusters(num_nodes))
        members = explode_memberships(
            assignments.withColumn("later_groups", F.col("groups"))
        ).withColumn(
            "later_groups",
            F.filter("later_groups", lambda group_id: group_id > F.col("group")),
        )
        partitioned = workspace.stage(
            assign_partitions(workspace, members, F.lit(1 / settings.shard_rows))
        )
        shards = partitioned.join(nodes, "node").select(
            "group", "part", "node", "embedding"
        )
        edges = shards.groupBy("group", "part").applyInArrow(
            lambda shard: self._build(shard), "node long, neighbours array<long>"
        )
        merged_neighbours = F.array_distinct(
            F.flatten(F.collect_list("neighbours"))
        ).alias("neighbours")
        adjacency = workspace.stage(edges.groupBy("node").agg(merged_neighbours))
        graph = partitioned.join(nodes, "node").join(adjacency, "node")
        return workspace.stage(
            group_by_tile(graph).applyInArrow(
                lambda tile: self._search(tile), LINK_SUMMARY_SCHEMA
            )
        )

    def _build(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = np.asarray(shard["node"])
        points = geometry.to_unit_vectors(shard, self.width)
        targets = robust_prune(points, self.settings.degree, self.settings.alpha)
        is_edge = targets >= 0
        neighbours = to_list_array(
            nodes[targets[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
        )
        return pa.table({"node": nodes, "neighbours": neighbours})

    def _graph(self, shard: pa.Table) -> FlatGraph:
        """Return the subgraph of the merged graph induced by the shard's nodes."""
        neighbours, offsets = flatten_list_array(shard["neighbours"])
        targets = np.asarray(
            pc.fill_null(pc.index_in(pa.array(neighbours), shard["node"]), -1)
        )
        in_shard = targets >= 0
        points = geometry.to_unit_vectors(shard, self.width)
        entry_points = find_medoids(points, self.min_cosine)
        return FlatGraph(
            points,
            get_parent_indices(offsets)[in_shard],
            targets[in_shard],
            entry_points,
        )

    def _search(self, tile: pa.Table) -> pa.Table:
        """Search within one shard, or both ways between two, and return the link summary."""
        tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
        shard_offsets = get_run_offsets(np.asarray(tile["part"])).tolist()
        shards = list(map(slice, shard_offsets, shard_offsets[1:]))
        parts, nodes, copies = (
            np.asarray(tile[name]) for name in ("part", "node", "copies")
        )
        is_self_join = tile["low_part"][0].as_py() == tile["high_part"][0].as_py()
        query_nodes = np.arange(len(tile)) if len(shards) == 1 else None
        points = geometry.to_unit_vectors(tile, self.width)
        is_candidate = np.zeros((len(tile), len(tile)), bool)
        for query_shard, index_shard in zip(shards, reversed(shards)):
            pairs = self._graph(tile[index_shard]).range_search(
                points[query_shard],
                self.min_cosine - _SEARCH_MARGIN,
                self.settings.search_steps,
                query_nodes,
            )
            is_candidate[query_shard, index_shard][pairs] = True

        # A pair is counted only in its first shared cluster. Compare pairs that also share a later
        # cluster by brute force, so that matches the later cluster could find are not lost.
        for rows in _rows_by_group(tile["later_groups"]):
            for left, right in geometry.iter_candidate_pairs(
                points[rows], points[rows], self.min_cosine
            ):
                is_candidate[rows[left], rows[right]] = True
        for already_compared in _rows_by_group(tile["earlier_groups"]):
            is_candidate[np.ix_(already_compared, already_compared)] = False
        if not is_self_join:
            is_candidate &= parts[:, None] != parts

        left, right = np.nonzero(np.triu(is_candidate | is_candidate.T, 1))
        cosines = geometry.pair_cosines(
            to_matrix(tile["embedding"], self.width, float), left, right
        )
        is_match = cosines >= self.min_cosine
        return summarise_links(nodes, copies, left[is_match], right[is_match])


def _rows_by_group(group_lists: pa.ChunkedArray) -> list[np.ndarray]:
    """Return the row indices of each group that appears in more than one row."""
    groups, offsets = flatten_list_array(group_lists)
    members = np.split(
        get_parent_indices(offsets)[np.argsort(groups)],
        get_run_offsets(np.sort(groups))[1:-1],
    )
    return [rows for rows in members if len(rows) > 1]
