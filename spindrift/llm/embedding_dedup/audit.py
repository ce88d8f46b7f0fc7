"""Measure search recall against a brute-force comparison of sampled nodes with all others."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.vectors import to_matrix, get_embedding_shape
from spindrift.llm.embedding_dedup import geometry
from spindrift.storage.scratch import Workspace

# Nodes with at most this many links are not part of a large near-duplicate group.
LOW_DEGREE_THRESHOLD = 8
# Approximate maximum number of matrix elements per broadcast block of sampled vectors.
_BLOCK_CELLS = 2_000_000


@dataclass(frozen=True)
class Recall:
    """Recall over all audited links (overall) and over those of low-degree nodes (isolated).

    One large group of near-duplicates can account for almost all links, and these are easy to
    find. Overall recall alone would then hide missed isolated pairs.
    """

    overall: float = 1.0
    isolated: float = 1.0

    @property
    def lowest(self) -> float:
        return min(self.overall, self.isolated)


def compute_ground_truth_links(
    workspace: Workspace,
    nodes: DataFrame,
    audit_rows: int,
    audit_links: int,
    min_cosine: float,
) -> DataFrame:
    """Return exact link counts (node, true_links) for sampled nodes with at least one link.

    Nodes are sampled in growing blocks, starting at about audit_rows, until the low-degree nodes
    account for audit_links links or all nodes are sampled. Recall is therefore either based on
    that many links or exact, and an empty result guarantees that no links exist.
    """
    num_nodes, dim = get_embedding_shape(nodes)
    bucket = F.pmod(F.xxhash64(F.lit("audit"), "node"), F.lit(num_nodes))
    ground_truth = nodes.selectExpr("node", "0L AS true_links").limit(0)
    checkpoint = workspace.succession()
    offset = low_degree_links = 0
    while offset < num_nodes and low_degree_links < audit_links:
        block_size = min(max(audit_rows, 3 * offset), max(1, _BLOCK_CELLS // dim))
        block = nodes.filter(bucket.between(offset, offset + block_size - 1)).toArrow()
        offset += block_size
        if not len(block):
            continue
        sample_bc = nodes.sparkSession.sparkContext.broadcast(
            (np.asarray(block["node"]), to_matrix(block["embedding"], dim))
        )
        ground_truth = checkpoint(
            ground_truth.union(_count_exact_links(sample_bc, nodes, dim, min_cosine))
        )
        sample_bc.destroy()
        low_degree_nodes = ground_truth.filter(
            F.col("true_links") <= LOW_DEGREE_THRESHOLD
        )
        low_degree_links = low_degree_nodes.agg(F.sum("true_links")).first()[0] or 0
    return ground_truth


def _count_exact_links(
    sample_bc: Broadcast, nodes: DataFrame, dim: int, min_cosine: float
) -> DataFrame:
    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample_ids, sample_vectors = sample_bc.value
        queries = geometry.l2_normalise(sample_vectors.astype(float)).astype(np.float32)
        links = np.zeros(len(sample_ids), np.int64)
        for batch in batches:
            batch_ids = np.asarray(batch["node"])
            copies = np.asarray(batch["copies"])
            vectors = to_matrix(batch["embedding"], dim, float)
            points = geometry.l2_normalise(vectors).astype(np.float32)
            for query_rows, batch_rows in geometry.iter_candidate_pairs(
                queries, points, min_cosine
            ):
                not_self = sample_ids[query_rows] != batch_ids[batch_rows]
                query_rows = query_rows[not_self]
                batch_rows = batch_rows[not_self]
                is_match = (
                    geometry.cross_cosines(
                        sample_vectors, query_rows, vectors, batch_rows
                    )
                    >= min_cosine
                )
                np.add.at(links, query_rows[is_match], copies[batch_rows[is_match]])
        yield pa.record_batch(
            {"node": sample_ids[links > 0], "links": links[links > 0]}
        )

    counts = nodes.mapInArrow(count_links, "node long, links long")
    return counts.groupBy("node").agg(F.sum("links").alias("true_links"))


def measure_recall(ground_truth: DataFrame, summaries: DataFrame) -> Recall:
    """Compute the recall of link summaries against the output of compute_ground_truth_links."""
    audited = summaries.join(ground_truth, "node", "left_semi")
    found_counts = audited.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def compute_recall(condition: Column) -> Column:
        hits = F.sum(F.when(condition, F.zeroifnull("n_links")))
        return F.coalesce(
            hits / F.sum(F.when(condition, F.col("true_links"))), F.lit(1.0)
        )

    recalls = compute_recall(F.lit(True)), compute_recall(
        F.col("true_links") <= LOW_DEGREE_THRESHOLD
    )
    return Recall(
        *ground_truth.join(found_counts, "node", "left").agg(*recalls).first()
    )
