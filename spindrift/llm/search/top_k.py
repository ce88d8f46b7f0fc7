"""Distributed top-k search of query blocks against vector shards, with shared pruning thresholds.

Shards are searched in rounds of increasing size. After each round, results are merged into the
running top k, and the kth result becomes the threshold for later shards. A shard emits only results
that rank above it, so a query yields about k rows per round and growth step, not k rows per shard.

A tile is a (shard, block) pair. Its task builds the shard's tree and streams the queries through
it, so blocks can be large and shards are rarely replicated. Rounds stop growing once the replicated
query count reaches the vector count, which keeps every shuffle proportional to the input size.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType

from spindrift.llm.common.arrays import split_batches_by_keys
from spindrift.llm.common.vectors import (
    get_element_type,
    is_finite,
    to_matrix,
    deduplicate_vectors,
    get_embedding_shape,
)
from spindrift.llm.search.ball_tree import NO_ID, BallTree, TopKAccumulator
from spindrift.operators.frames import parse_arrow_schema, create_empty_df
from spindrift.storage.scratch import Workspace
from spindrift.storage.shipping import ship_package

ROUND_GROWTH_FACTOR = 8
# Approximate default memory limit per shard, assuming 8 bytes per component.
SHARD_BYTES = 32 * 1024 * 1024
# Target partition count and minimum rows per partition, to split small tables for parallelism.
_WANTED_PARTS, _SMALLEST_PART = 64, 8192
_QUERY_BATCH_SIZE = 4096
# Per score type: a squared norm limit that prevents inner product overflow, and a sentinel below
# every valid score.
_MAX_SQUARED_LENGTH = {"long": 9.2e18, "double": 1e300}
_NO_SCORE = {"long": np.int64(-NO_ID), "double": np.float64(-math.inf)}
_INTEGER_BITS = {"byte": 7, "short": 15, "int": 31, "long": 63}


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    shard_rows: int | None = None,
    block_rows: int = 262_144,
) -> DataFrame:
    """Return each query's top k vectors by inner product as (query_id, rank, vec_id, score).

    Both inputs need vec_id and embedding columns. Scores are exact longs if both contain integers,
    and doubles otherwise. Ties are broken by smaller vec_id. Each task loads one shard of up to
    about shard_rows vectors (by default, as many as fit in SHARD_BYTES) and processes up to about
    block_rows queries. Neither setting affects the result.

    Rows are skipped if the id or embedding is null, a component is null or non-finite, or the
    squared norm would overflow the score type. Rows are deduplicated by id, keeping the smallest
    embedding. Shorter vectors are zero-padded. Other columns are ignored. A query with fewer than
    k candidates returns all of them, so empty input produces no rows.
    """
    if k < 1 or block_rows < 1 or (shard_rows is not None and shard_rows < 1):
        raise ValueError("k, shard_rows and block_rows must be positive")
    spark = vectors.sparkSession
    ship_package(spark)
    element_types = {get_element_type(queries), get_element_type(vectors)}
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    with Workspace(spark) as workspace:
        queries, vectors = (
            workspace.stage(_select_valid_vectors(df, score_type))
            for df in (queries, vectors)
        )
        (query_count, query_width), (vector_count, width) = get_embedding_shape(
            queries
        ), get_embedding_shape(vectors)
        search = _TileSearch(k, max(width, query_width, 1), score_type, exclude_own_id)
        top_k = _ranked(create_empty_df(spark, search.schema), k)
        if not query_count:
            return top_k

        if score_type == "long":
            shuffle_dtype = _infer_smallest_integer_type(queries.union(vectors))
        else:
            shuffle_dtype = "float" if element_types == {FloatType()} else "double"
        num_shards = _get_num_partitions(
            vector_count, shard_rows or math.ceil(SHARD_BYTES / (8 * search.width))
        )
        num_blocks = _get_num_partitions(query_count, block_rows)
        vectors = _assign_hash_partitions(vectors, shuffle_dtype, "shard", num_shards)
        queries = _assign_hash_partitions(
            queries, shuffle_dtype, "block", num_blocks
        ).withColumnRenamed("vec_id", "query_id")

        stage_top_k = workspace.succession()
        for first, last in plan_search_rounds(
            num_shards, longest=max(ROUND_GROWTH_FACTOR, vector_count // query_count)
        ):
            thresholds = top_k.filter(F.col("rank") == k).drop("rank")
            round_queries = queries.join(thresholds, "query_id", "left").withColumn(
                "shard", _explode_range(first, last)
            )
            round_vectors = vectors.filter(F.col("shard").between(first, last))
            hits = search.hits(
                round_queries,
                round_vectors.withColumn("block", _explode_range(0, num_blocks - 1)),
            )
            top_k = stage_top_k(_ranked(top_k.drop("rank").unionByName(hits), k))
        return workspace.result(top_k)


def plan_search_rounds(num_shards: int, longest: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive shard range of each round, with at most `longest` shards per round."""
    end = 0
    while end < num_shards:
        start = end
        end = min(max(1, end * ROUND_GROWTH_FACTOR), end + longest, num_shards)
        yield start, end - 1


def _select_valid_vectors(df: DataFrame, score_type: str) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    is_valid = is_finite("embedding") & (
        squared_norm <= _MAX_SQUARED_LENGTH[score_type]
    )
    return deduplicate_vectors(df, is_valid, score_type).dropna()


def _infer_smallest_integer_type(df: DataFrame) -> str:
    """Return the narrowest type that fits every component (usually byte for quantized vectors)."""
    magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding") - 1)
    max_magnitude = df.agg(F.max(magnitude)).first()[0] or 0
    return next(name for name, bits in _INTEGER_BITS.items() if max_magnitude < 2**bits)


def _get_num_partitions(num_rows: int, max_rows: int) -> int:
    return math.ceil(
        num_rows / min(max_rows, max(_SMALLEST_PART, num_rows / _WANTED_PARTS))
    )


def _assign_hash_partitions(
    df: DataFrame, shuffle_dtype: str, partition_col: str, num_partitions: int
) -> DataFrame:
    embedding = F.col("embedding").cast(f"array<{shuffle_dtype}>")
    return df.withColumns(
        {
            "embedding": embedding,
            partition_col: F.pmod(F.xxhash64("vec_id"), num_partitions),
        }
    )


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _TileSearch:
    def __init__(self, k: int, width: int, score_type: str, exclude_own_id: bool):
        self.k = k
        self.width = width
        self.exclude_own_id = exclude_own_id
        self.no_score = _NO_SCORE[score_type]
        self.schema = f"query_id long, vec_id long, score {score_type}"
        self.columns = parse_arrow_schema(self.schema)

    def hits(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return each tile's new candidates, using a query's score and vec_id as its threshold."""
        return (
            queries.unionByName(vectors, allowMissingColumns=True)
            .repartition("shard", "block")
            .withColumn("is_query", F.col("query_id").isNotNull())
            .sortWithinPartitions("shard", "block", "is_query")
            .mapInArrow(lambda batches: self._search_tiles(batches), self.schema)
        )

    def _search_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keyed_batches = split_batches_by_keys(batches, "shard", "block", "is_query")
        for _, tile in itertools.groupby(
            keyed_batches, lambda batch: (batch["shard"][0], batch["block"][0])
        ):
            tree = None
            for is_query, group in itertools.groupby(
                tile, lambda batch: batch["is_query"][0].as_py()
            ):
                if not is_query:
                    shard = pa.Table.from_batches(list(group))
                    tree = BallTree(self._matrix(shard), np.asarray(shard["vec_id"]))
                elif tree:
                    yield from (
                        self._search(tree, queries)
                        for queries in _split_query_batches(group)
                    )

    def _search(self, tree: BallTree, queries: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = np.asarray(queries["query_id"])
        top_k = TopKAccumulator(
            np.asarray(pc.fill_null(queries["score"], self.no_score)),
            np.asarray(pc.fill_null(queries["vec_id"], NO_ID)),
            self.k,
        )
        tree.search(
            self._matrix(queries), top_k, query_ids if self.exclude_own_id else None
        )
        query_indices, scores, ids = top_k.entries()
        return pa.record_batch([query_ids[query_indices], ids, scores], self.columns)

    def _matrix(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_matrix(rows["embedding"], self.width, self.no_score.dtype.type)


def _split_query_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield batch.slice(start, _QUERY_BATCH_SIZE)
