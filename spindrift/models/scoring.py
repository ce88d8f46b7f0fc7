"""Shared interface and helpers for storm scorers."""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALERT_THRESHOLD = 0.5


class Scorer(Protocol):
    """Scoring interface implemented by SavedForest, StormModel and LatestModelScorer."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add probability and prediction columns. Input rows must have all five features."""


def predicts_storm(probability_col: str = "probability") -> Column:
    """Return a predicate that is true where the probability column exceeds ALERT_THRESHOLD."""
    return F.col(probability_col) > ALERT_THRESHOLD


def with_prediction(df: DataFrame) -> DataFrame:
    """Add a prediction column: 1 where the probability exceeds ALERT_THRESHOLD, else 0."""
    return df.withColumn("prediction", predicts_storm().cast("double"))
