"""Export a trained random forest to the node table that SavedForest uses for scoring."""

from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from spindrift.measures import FEATURES
from spindrift.models.classifiers import StormModel
from spindrift.operators.frames import create_literal_df
from spindrift.operators.labels import LABELS, YES
from spindrift.sources.tables import SCHEMAS
from spindrift.storage.scratch import create_scratch_folder


def build_node_table(spark: SparkSession, model: StormModel) -> DataFrame:
    """Convert the forest to forest_nodes rows, which score identically but several times faster.

    PySpark exposes per-node class counts only in the files of a saved model.
    """
    forest = model.classifier
    if (
        not isinstance(forest, RandomForestClassificationModel)
        or model.features != FEATURES
    ):
        raise ValueError("only a random forest of the five features fits a node table")
    path = f"{create_scratch_folder(spark, 'export')}/forest"
    forest.save(path)
    saved_nodes = (
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes_by_id = {(node.treeID, node.id): node for node in saved_nodes}

    def flatten_subtree(tree_no: int, saved_id: int, node_no: int) -> Iterator[tuple]:
        node = nodes_by_id[tree_no, saved_id]
        probability = node.impurityStats[LABELS.index(YES)] / sum(node.impurityStats)
        if node.leftChild < 0:
            yield tree_no, node_no, None, None, probability
            return
        (threshold,) = node.split.leftCategoriesOrThreshold
        yield tree_no, node_no, FEATURES[
            node.split.featureIndex
        ], threshold, probability
        yield from flatten_subtree(tree_no, node.leftChild, 2 * node_no)
        yield from flatten_subtree(tree_no, node.rightChild, 2 * node_no + 1)

    rows = [
        row
        for tree_no in range(forest.getNumTrees)
        for row in flatten_subtree(tree_no, 0, 1)
    ]
    return create_literal_df(spark, rows, SCHEMAS["forest_nodes"])
