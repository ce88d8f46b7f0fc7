"""A random forest stored as a node table and evaluated with plain column expressions.

Node 1 is a tree's root. A row goes from node n to 2n if its feature is at most the threshold, and
to 2n + 1 otherwise. A node with a null feature or threshold is a leaf.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spindrift.measures import FEATURES
from spindrift.models.scoring import with_prediction
from spindrift.operators.frames import with_column_evaluated_once
from spindrift.sources.tables import read_table

# The JVM does not JIT-compile methods over 8,000 bytes, and interpreting them is many times slower.
# This many comparisons keep Spark's generated methods under that limit.
SPLITS_PER_METHOD = 56

Tree = Mapping[int, Row]


@dataclass(frozen=True)
class SavedForest:
    """Trees as maps from node number to node. Scoring needs no join or shuffle, even on streams."""

    trees: Sequence[Tree]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "SavedForest":
        """Load the forest from the forest_nodes table."""
        return cls.from_nodes(read_table(spark, data_dir, "forest_nodes"))

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> "SavedForest":
        """Build a forest from a node table, which must be well-formed.

        The table is safe to collect because it does not grow with the data.
        """
        rows = nodes_df.collect()
        if not rows:
            raise ValueError("a node table must have at least one tree")
        trees = defaultdict(dict)
        for node in rows:
            trees[node.tree_no][node.node_no] = node
        return cls(
            [
                dict(_iter_reachable_nodes(trees[tree_no], 1))
                for tree_no in sorted(trees)
            ]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add raw_score (the sum of leaf probabilities), probability and prediction columns.

        Trees that fit in a generated method become SQL expressions. Larger ones are traversed in
        NumPy, which sums the same values in the same order.
        """
        trees_per_method = SPLITS_PER_METHOD // max(
            1, *(len(tree) // 2 for tree in self.trees)
        )
        if trees_per_method:
            df = df.withColumn("raw_score", F.lit(0.0))
            for start in range(0, len(self.trees), trees_per_method):
                tree_exprs = [
                    _subtree_to_sql(tree, 1)
                    for tree in self.trees[start : start + trees_per_method]
                ]
                subtotal = F.expr(" + ".join(["raw_score", *tree_exprs]))
                df = with_column_evaluated_once(df, "raw_score", subtotal)
        else:
            df = with_column_evaluated_once(
                df, "raw_score", _score_trees_vectorised(self.trees)
            )
        return with_prediction(
            df.withColumn("probability", F.col("raw_score") / len(self.trees))
        )


def _is_leaf(node: Row) -> bool:
    return node.feature is None or node.threshold is None


def _iter_reachable_nodes(tree: Tree, node_no: int) -> Iterator[tuple[int, Row]]:
    if node_no not in tree:
        raise ValueError(f"a tree of the saved forest lacks its node {node_no}")
    node = tree[node_no]
    yield node_no, node
    if not _is_leaf(node):
        if node.feature not in FEATURES:
            raise ValueError(
                f"the saved forest splits on the unknown feature {node.feature!r}"
            )
        yield from _iter_reachable_nodes(tree, 2 * node_no)
        yield from _iter_reachable_nodes(tree, 2 * node_no + 1)


def _subtree_to_sql(tree: Tree, node_no: int) -> str:
    node = tree[node_no]
    if _is_leaf(node):
        return _to_sql_literal(node.yes_share)
    left_sql = _subtree_to_sql(tree, 2 * node_no)
    right_sql = _subtree_to_sql(tree, 2 * node_no + 1)
    return f"if({node.feature} <= {_to_sql_literal(node.threshold)}, {left_sql}, {right_sql})"


def _score_trees_vectorised(trees: Sequence[Tree]) -> Column:
    """Sum the leaf probabilities, traversing each tree level by level for a whole batch at once."""
    features = sorted(
        {n.feature for tree in trees for n in tree.values() if not _is_leaf(n)}
    )

    def tree_to_arrays(tree: Tree) -> list[np.ndarray]:
        """Return arrays of feature index, threshold, probability, and left and right child index.

        Both child indices of a leaf point to the leaf itself.
        """
        node_index = {node_no: index for index, node_no in enumerate(tree)}
        nodes = [
            (
                (0, 0.0, node.yes_share, node_index[node_no], node_index[node_no])
                if _is_leaf(node)
                else (features.index(node.feature), node.threshold, node.yes_share)
                + (node_index[2 * node_no], node_index[2 * node_no + 1])
            )
            for node_no, node in tree.items()
        ]
        return list(map(np.array, zip(*nodes)))

    tree_arrays = [
        (max(tree).bit_length() - 1, *tree_to_arrays(tree)) for tree in trees
    ]

    def score_batch(*columns: pa.Array) -> pa.Array:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], float
        )
        row_idx = np.arange(values.shape[1])
        raw_scores = np.zeros(values.shape[1])
        for depth, feature_idx, threshold, probability, left, right in tree_arrays:
            node_idx = np.zeros_like(row_idx)
            for _ in range(depth):
                node_idx = np.where(
                    values[feature_idx[node_idx], row_idx] <= threshold[node_idx],
                    left[node_idx],
                    right[node_idx],
                )
            raw_scores += probability[node_idx]
        return pa.array(raw_scores)

    return F.arrow_udf(score_batch, "double")(*features)


def _to_sql_literal(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
