"""Jaccard similarity self-join using prefix filtering and a per-tile search.

1. Documents with identical shingle sets collapse into one node, identified by its smallest doc_id.
2. Similar sets share many of their smallest shingle hashes. Document frequencies are computed for
   these prefixes only, and nodes with too few shared prefix shingles are pruned.
3. Each shared shingle is assigned to a group keyed by the smallest doc_id in its posting list, so
   similar texts map to the same few groups. A node joins the groups of its rarest shared shingles,
   using enough of them to share a group with every matching node.
4. Groups are split into tiles, and each tile is searched with DivideSkip on the full shingle sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import to_list_array, lengths_to_offsets
from spindrift.llm.common.columns import text_fingerprint, with_arrow_columns
from spindrift.llm.common.components import LINK_SUMMARY_SCHEMA, with_components
from spindrift.llm.common.tiles import (
    assign_partitions,
    explode_memberships,
    group_by_tile,
)
from spindrift.llm.jaccard.divide_skip import search_tile
from spindrift.llm.jaccard.shingles import Threshold, compute_shingle_sets
from spindrift.operators.components import connected_components
from spindrift.storage.scratch import Workspace

# Target partition size in shingles. Long documents reach it before the part_documents limit.
SHINGLES_PER_PARTITION = 500_000

_SKETCH_SCHEMA = (
    "n_shingles long, digest binary, prefix array<long>, prefix_overlap long"
)


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    part_documents: int = 256,
) -> DataFrame:
    """Cluster documents (doc_id, text) by the Jaccard similarity of their shingle sets.

    Returns one row per doc_id with version (the text hash), n_shingles, component_id (the smallest
    doc_id in the connected component) and n_links (the number of directly linked documents). There
    are no false negatives; shingles are compared by 64-bit hash.

    Counting links is quadratic in the size of the largest near-duplicate group, with the work
    distributed across tiles. If count_links is False, n_links is omitted and documents already
    known to be connected are not compared.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null doc_id are
    dropped. Rows are deduplicated by doc_id, keeping the text with the smallest version. The
    similarity threshold is inclusive. Other columns are ignored. Empty input produces an empty
    result.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_fingerprint(), "text"
    )
    with Workspace(documents.sparkSession) as workspace:
        join = _SimilarityJoin(
            workspace, shingle_words, Threshold.of(similarity), part_documents
        )
        sketches = workspace.stage(join.sketches(texts))
        metadata = F.struct("version", "n_shingles", "digest", "prefix_overlap")
        unique_docs = workspace.stage(
            sketches.groupBy("doc_id")
            .agg(F.min(metadata).alias("own"))
            .select("doc_id", "own.*")
        )
        nodes = workspace.stage(_group_identical_shingle_sets(unique_docs))
        candidates = join.with_groups(nodes, sketches)
        search = join.search if count_links else join.search_unconnected
        summaries = search(
            explode_memberships(candidates.drop("version")),
            join.sets(candidates, texts),
        )
        components = with_components(
            nodes, summaries, connected_components(workspace, summaries)
        )
        result = unique_docs.join(
            components.select("digest", "component_id", "n_links"), "digest", "left"
        )
        return workspace.result(
            result.selectExpr(
                "doc_id",
                "version",
                "n_shingles",
                "coalesce(component_id, doc_id) AS component_id",
                *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
            )
        )


def without_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Remove near duplicates, keeping the smallest doc_id per jaccard_components component.

    All columns are preserved. Texts without words and all rows with a null doc_id are retained.
    Rows that share a retained doc_id are deduplicated to one.
    """
    components = jaccard_components(
        documents, shingle_words, similarity, count_links=False
    )
    representatives = components.filter("doc_id = component_id")
    keyed_docs = documents.select(
        "doc_id", text_fingerprint(), F.struct("*").alias("document")
    )
    join_keys = ["doc_id", "version"]
    deduplicated = (
        keyed_docs.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("document.*")
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _group_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "prefix_overlap")
        .agg(
            F.min("doc_id").alias("node"),
            F.min_by("version", "doc_id").alias("version"),
            F.count("*").alias("copies"),
        )
    )


def _sets_to_list_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(shingle_sets),
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
    )


class _SimilarityJoin:
    """The steps of a similarity join. Closures that run on executors must not capture self."""

    def __init__(
        self,
        workspace: Workspace,
        width: int,
        threshold: Threshold,
        part_documents: int,
    ):
        self.work = workspace
        self.width = width
        self.threshold = threshold
        self.load = F.greatest(
            F.col("n_shingles") / SHINGLES_PER_PARTITION, F.lit(1 / part_documents)
        )

    def sketches(self, texts: DataFrame) -> DataFrame:
        width, threshold = self.width, self.threshold

        def sketch_batch(batch: pa.Array) -> list:
            shingle_sets = compute_shingle_sets(batch, width)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            prefixes = [
                shingles[: threshold.prefix_length(len(shingles))]
                for shingles in shingle_sets
            ]
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            return [
                sizes,
                digests,
                _sets_to_list_array(prefixes),
                threshold.prefix_overlap(sizes),
            ]

        return with_arrow_columns(
            texts, sketch_batch, _SKETCH_SCHEMA, F.col("text")
        ).drop("text")

    def with_groups(self, nodes: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return the nodes that pass the prefix filter, each with its candidate groups.

        A node shares at least prefix_overlap shingles with any match. After each side drops its
        prefix_overlap - 1 most frequent shingles, both still contain their rarest shared shingle.
        """
        postings = sketches.select("doc_id", F.explode("prefix").alias("shingle"))
        shared_shingles = self.work.stage(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("group"))
            .filter("holders > 1")
        )
        groups_by_frequency = F.sort_array(
            F.collect_list(F.struct("holders", "group"))
        )["group"]
        rarest_groups = F.slice(
            "shared", 1, F.size("shared") - F.col("prefix_overlap").cast("int") + 1
        )
        return self.work.stage(
            postings.join(shared_shingles, "shingle")
            .repartition("doc_id")
            .groupBy(F.col("doc_id").alias("node"))
            .agg(groups_by_frequency.alias("shared"))
            .join(nodes, "node")
            .filter("size(shared) >= prefix_overlap")
            .withColumn("groups", F.array_distinct(rarest_groups))
            .select("node", "version", "copies", "n_shingles", "groups")
        )

    def sets(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Compute each node's full shingle set. A shuffle hash join avoids sorting the corpus."""
        width, join_keys = self.width, ["node", "version"]

        def shingle_batch(batch: pa.Array) -> list:
            return [_sets_to_list_array(compute_shingle_sets(batch, width))]

        node_keys = nodes.select(join_keys).hint("shuffle_hash")
        node_texts = node_keys.join(
            texts.withColumnRenamed("doc_id", "node"), join_keys
        ).dropDuplicates(join_keys)
        with_shingles = with_arrow_columns(
            node_texts, shingle_batch, "shingles array<long>", F.col("text")
        )
        return self.work.stage(with_shingles.drop("version", "text"))

    def search(
        self,
        members: DataFrame,
        shingle_sets: DataFrame,
        is_probe: Column | bool = True,
    ) -> DataFrame:
        """Return link summaries for all tiles. Sets are joined only after partition assignment."""
        threshold = self.threshold

        def find_tile_links(tile: pa.Table) -> pa.Table:
            return search_tile(tile, threshold)

        partitioned = assign_partitions(self.work, members, self.load, is_probe).join(
            shingle_sets, "node"
        )
        return self.work.stage(
            group_by_tile(partitioned).applyInArrow(
                find_tile_links, LINK_SUMMARY_SCHEMA
            )
        )

    def search_unconnected(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Find enough links for exact components, in linear time for a single-component group.

        The first pass probes each group with a sample the size of one partition. For larger groups,
        a second pass probes with the members that are still outside the largest component.
        """
        stage = self.work.stage
        large_groups = stage(
            members.groupBy("group")
            .agg(F.ceil(F.sum(self.load)).alias("parts"))
            .filter("parts > 1")
        )
        is_sampled = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1))) == 0
        first_pass = self.search(
            members.join(large_groups, "group", "left"), shingle_sets, is_sampled
        )
        if large_groups.isEmpty():
            return first_pass

        labeled_members = stage(
            members.join(large_groups, "group", "left_semi")
            .join(connected_components(self.work, first_pass), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        component_sizes = labeled_members.groupBy("group", "root").count()
        largest_components = stage(
            component_sizes.groupBy("group").agg(
                F.max_by("root", "count").alias("largest")
            )
        )
        is_outside_largest = F.col("root") != F.col("largest")
        return first_pass.union(
            self.search(
                labeled_members.join(largest_components, "group"),
                shingle_sets,
                is_outside_largest,
            )
        )
