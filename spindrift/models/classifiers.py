"""Build, train, save and load MLlib pipelines for the three tree ensembles."""

import logging
import math
from dataclasses import dataclass

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.measures import FEATURES
from spindrift.models.leaf_masks import boosted_probability
from spindrift.models.scoring import with_prediction
from spindrift.operators.labels import LABELS, YES, label_index
from spindrift.operators.sampling import SEED, TRAIN, Split
from spindrift.storage.folders import Folder
from spindrift.storage.outputs import JobOutput
from spindrift.storage.scratch import checkpointed

try:
    from xgboost.spark import SparkXGBClassifier
except ImportError:
    SparkXGBClassifier = None

log = logging.getLogger(__name__)

LABEL_COLUMN = "label_index"
MODEL_CARD_FILE = "model.json"
# Larger than any real measurement, but still a finite 32-bit float.
EXTREME_VALUE = 1e30
MAX_ROWS_PER_PARTITION = 2_000_000


def build_assembler(columns: tuple[str, ...] = FEATURES) -> VectorAssembler:
    """Build the stage that assembles the columns, in order, into the features vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def random_forest(
    trees: int = 40,
    depth: int = 3,
    seed: int = SEED,
    features: tuple[str, ...] = FEATURES,
) -> Pipeline:
    """Build the random forest pipeline (shallow bagged trees) used by the live forecast."""
    forest = RandomForestClassifier(
        labelCol=LABEL_COLUMN, numTrees=trees, maxDepth=depth, seed=seed
    )
    return Pipeline(stages=[build_assembler(features), forest])


def boosted_trees(
    trees: int = 50, depth: int = 5, learning_rate: float = 0.1, seed: int = SEED
) -> Pipeline:
    """Build a gradient-boosted trees pipeline with logistic loss."""
    return Pipeline(
        stages=[
            build_assembler(),
            _build_gbt_classifier(trees, depth, learning_rate, seed),
        ]
    )


def zero_missing_boosting(
    trees: int = 100, depth: int = 6, learning_rate: float = 0.3, seed: int = SEED
) -> Pipeline:
    """Build a boosting pipeline that treats zero as missing: XGBoost if installed, else MLlib.

    MLlib trees do not support missing values, so each feature is duplicated, with zeros replaced
    by a very low sentinel in one copy and a very high one in the other. Each split then learns a
    direction for missing values along with its threshold ("missingness incorporated in
    attributes", Twala et al. 2008).
    """
    if SparkXGBClassifier is not None:
        booster = SparkXGBClassifier(
            label_col=LABEL_COLUMN,
            missing=0.0,
            n_estimators=trees,
            max_depth=depth,
            learning_rate=learning_rate,
            random_state=seed,
            num_workers=SparkSession.active().sparkContext.defaultParallelism,
        )
        return Pipeline(stages=[build_assembler(), booster])
    feature_exprs = {
        f"{feature}_unknown_{side}": f"if({feature} = 0, {sentinel}D, {feature})"
        for feature in FEATURES
        for side, sentinel in (("low", -EXTREME_VALUE), ("high", EXTREME_VALUE))
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    zero_encoder = SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
    booster = _build_gbt_classifier(trees, depth, learning_rate, seed)
    return Pipeline(
        stages=[zero_encoder, build_assembler(tuple(feature_exprs)), booster]
    )


def _build_gbt_classifier(
    trees: int, depth: int, learning_rate: float, seed: int
) -> GBTClassifier:
    return GBTClassifier(
        labelCol=LABEL_COLUMN,
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        seed=seed,
    )


RANDOM_FOREST = "random_forest"
ENSEMBLES = {
    RANDOM_FOREST: random_forest,
    "boosted_trees": boosted_trees,
    "zero_missing_boosting": zero_missing_boosting,
}


def prepare_training_data(
    split: Split, features: tuple[str, ...] = FEATURES
) -> DataFrame:
    """Repartition, sort and checkpoint the training set for iterative fitting.

    MLlib samples per partition, so a seed reproduces a model only with the same partitioning and
    row order. Here both depend only on the examples. The partition count grows with the square
    root of the row count, which balances work per task against task overhead in each pass.
    """
    row_count = split.size(TRAIN)
    if not all(split.sizes[TRAIN].values()):
        raise ValueError(
            f"training needs examples of both labels, but the split has {split.sizes}"
        )
    num_partitions = math.ceil(
        max(math.sqrt(row_count) / 50, row_count / MAX_ROWS_PER_PARTITION)
    )
    partitioned_df = (
        split.rows(TRAIN)
        .repartition(num_partitions, *split.identity)
        .sortWithinPartitions(*split.identity, "label")
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(LABELS)}}
    label = label_index().alias(LABEL_COLUMN, metadata=label_metadata)
    return checkpointed(partitioned_df.select(*features, label))


@dataclass(frozen=True)
class StormModel:
    """A fitted pipeline that predicts storm probability from the features."""

    pipeline: PipelineModel
    features: tuple[str, ...] = FEATURES

    @classmethod
    def fit(cls, pipeline: Pipeline, train_df: DataFrame) -> "StormModel":
        """Fit an ensemble pipeline on the output of prepare_training_data."""
        return cls(pipeline.fit(train_df), tuple(train_df.drop(LABEL_COLUMN).columns))

    @property
    def classifier(self) -> Model:
        """The fitted ensemble: the pipeline's last stage."""
        return self.pipeline.stages[-1]

    @property
    def learner(self) -> str:
        """The fully qualified class name of the classifier."""
        return f"{type(self.classifier).__module__}.{type(self.classifier).__name__}"

    def score(self, df: DataFrame) -> DataFrame:
        """Add probability and prediction columns. Input rows must have all the features."""
        pipeline, probability = self._scoring()
        scored_df = pipeline.transform(df).select(
            *df.columns, probability.alias("probability")
        )
        return with_prediction(scored_df)

    def _scoring(self) -> tuple[PipelineModel, Column]:
        """Return the scoring pipeline and the storm probability expression over its output.

        Where possible, bypass MLlib's much slower row-by-row traversal of each boosted tree.
        """
        stages = self.pipeline.stages
        is_booster = isinstance(self.classifier, GBTClassificationModel)
        if is_booster and len(stages) > 1 and isinstance(stages[-2], VectorAssembler):
            probability = boosted_probability(
                self.classifier, stages[-2].getInputCols()
            )
            if probability is not None:
                return PipelineModel(stages[:-2]), probability
        return self.pipeline, vector_to_array(F.col("probability"))[LABELS.index(YES)]

    def save(self, folder: Folder) -> None:
        """Save the pipeline to a new folder, with its feature order and label encoding."""
        self.pipeline.save(f"{folder.path}/pipeline")
        model_card = {
            "features": self.features,
            "labels": LABELS,
            "learner": self.learner,
        }
        folder.write_json(MODEL_CARD_FILE, model_card)

    @classmethod
    def load(cls, folder: Folder, features: tuple[str, ...] = FEATURES) -> "StormModel":
        """Load a saved model after validating that it has the expected features and labels."""
        model_card = folder.read_json(MODEL_CARD_FILE)
        if (tuple(model_card["features"]), tuple(model_card["labels"])) != (
            features,
            LABELS,
        ):
            raise ValueError(
                f"the model in {folder.path} has other features or labels: {model_card}"
            )
        return cls(PipelineModel.load(f"{folder.path}/pipeline"), features)

    @classmethod
    def load_bare_forest(cls, path: str) -> "StormModel":
        """Load a standalone forest saved by any Spark application, without modifying its folder.

        Assumes it was trained on the five features in order, with class 1 as the positive class.
        """
        forest = RandomForestClassificationModel.load(path)
        if (forest.numFeatures, forest.numClasses) != (len(FEATURES), len(LABELS)):
            raise ValueError(
                f"the forest in {path} does not have five features and two classes"
            )
        forest.setFeaturesCol("features").setProbabilityCol("probability")
        forest.setRawPredictionCol("rawPrediction").setPredictionCol("prediction")
        return cls(PipelineModel([build_assembler(), forest]))


def publish_model(
    spark: SparkSession, model: StormModel, model_dir: str, name: str = RANDOM_FOREST
) -> None:
    """Atomically replace the current model, so scorers never see a partially written one."""
    with JobOutput(spark, model_dir).publish() as staging_folder:
        model.save(staging_folder / name)


class LatestModelScorer:
    """Scores with the latest model in a model folder and adds a model_version column.

    The folder is checked on every call, so a running stream picks up new models between batches.
    """

    def __init__(self, spark: SparkSession, model_dir: str, name: str = RANDOM_FOREST):
        self._models = JobOutput(spark, model_dir)
        self._name = name
        self._number: int | None = None
        self._model: StormModel | None = None

    def current(self) -> StormModel:
        """Return the latest model, reloading it only if the version has changed."""
        version = self._newest_number()
        if version != self._number:
            self._model = StormModel.load(self._models.version(version) / self._name)
            self._number = version
            log.info("loaded version %d of %s", version, self._name)
        return self._model

    def score(self, df: DataFrame) -> DataFrame:
        return self.current().score(df).withColumn("model_version", F.lit(self._number))

    def _newest_number(self) -> int:
        """Return the latest version with this model; a run may retrain only some ensembles."""
        for version in self._models.numbers():
            if (self._models.version(version) / self._name).exists():
                return version
        raise FileNotFoundError(
            f"no {self._name} has been saved in {self._models.folder.path}"
        )
