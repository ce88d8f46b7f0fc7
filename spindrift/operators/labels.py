"""Join observations to storms by time and assign yes/no labels.

Location is ignored: a storm matches every station at its hour. The storm side of each join has
either a few thousand rows or one row per hour. It carries no broadcast hint: Spark broadcasts
it when its size allows, and otherwise shuffles and splits the skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO, YES = "no", "yes"
# Label encoding for all models: a label's index is its position here, regardless of frequency.
LABELS = (NO, YES)

# The training set counts each match twice: once for the storm and once for the observation.
EXAMPLES_PER_MATCH = 2


def label_where(is_storm: Column) -> Column:
    """Return "yes" where the condition is true and "no" where it is false or null."""
    return F.when(is_storm, YES).otherwise(NO)


def is_yes() -> Column:
    """Return a predicate that matches examples labelled as storms."""
    return F.col("label") == YES


def label_index() -> Column:
    """Encode the label for the classifiers: 0 for "no" and 1 for "yes"."""
    return is_yes().cast("double")


def filter_typed_storms(storms: DataFrame) -> DataFrame:
    """Return storms with a non-null event_type and storm_hour."""
    return storms.filter(
        F.col("event_type").isNotNull() & F.col("storm_hour").isNotNull()
    )


def storm_hour_join_condition() -> Column:
    """Return the condition for joining observations to storms."""
    return F.col("observed_at") == F.col("storm_hour")


def join_storms_to_observations(
    storms: DataFrame, observations: DataFrame
) -> DataFrame:
    """Left-join each storm to the observations at its hour.

    An outer join cannot broadcast its preserved side and would shuffle all observations. This uses
    an inner join, which can, and adds unmatched storms with an anti join on the distinct times.
    """
    observed_hours = (
        observations.join(storms, storm_hour_join_condition(), "left_semi")
        .select("observed_at")
        .distinct()
    )
    unmatched_storms = storms.join(
        observed_hours, storm_hour_join_condition(), "left_anti"
    )
    matched = observations.join(storms, storm_hour_join_condition())
    return matched.unionByName(unmatched_storms, allowMissingColumns=True)


def with_example_counts(observations: DataFrame, storms: DataFrame) -> DataFrame:
    """Add yes_examples and no_examples, each observation's training example counts by label.

    Each matching storm yields EXAMPLES_PER_MATCH positive examples if it has an event type, and
    one negative example otherwise. An observation with no matching storm is one negative example.
    """
    hourly_counts = storms.groupBy("storm_hour").agg(
        (EXAMPLES_PER_MATCH * F.count("event_type")).alias("yes_examples"),
        F.count_if(F.col("event_type").isNull()).alias("no_examples"),
    )
    joined = observations.join(hourly_counts, storm_hour_join_condition(), "left").drop(
        "storm_hour"
    )
    return joined.fillna({"yes_examples": 0, "no_examples": 1})


def label_per_match(observations: DataFrame, storms: DataFrame) -> DataFrame:
    """Return one labelled row per training example; copy_no numbers each observation's copies."""
    copy_numbers = F.sequence(F.lit(1), F.col("yes_examples") + F.col("no_examples"))
    return (
        with_example_counts(observations, storms)
        .withColumn("copy_no", F.explode(copy_numbers))
        .withColumn("label", label_where(F.col("copy_no") <= F.col("yes_examples")))
        .drop("yes_examples", "no_examples")
    )


def label_per_observation(
    observations: DataFrame, storms: DataFrame, at: str = "observed_at"
) -> DataFrame:
    """Add label and event_count, the number of distinct typed storms whose hour matches ``at``."""
    event_counts = (
        filter_typed_storms(storms)
        .groupBy("storm_hour")
        .agg(F.count_distinct("event_id").alias("event_count"))
    )
    joined = observations.join(event_counts, F.col(at) == F.col("storm_hour"), "left")
    labelled = joined.withColumn("label", label_where(F.col("storm_hour").isNotNull()))
    return labelled.fillna(0, "event_count").drop("storm_hour")
