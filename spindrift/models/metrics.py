"""Classification metrics, aggregated over scored examples with label and probability columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindrift.models.scoring import predicts_storm
from spindrift.operators.labels import is_yes
from spindrift.operators.statistics import with_weight_below
from spindrift.storage.scratch import checkpointed

WEIGHTED_METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "test_error",
)
AUC_BINS = 65_536
AUC_TOLERANCE = 0.005


def quantise_probability(probability: Column) -> Column:
    """Round to nine decimals, as a scaled integer, so floating-point noise does not break ties."""
    return F.floor(probability * 1e9 + 0.5)


def confusion_counts(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count true positives, false positives, false negatives and true negatives per group."""
    is_positive, is_alert = is_yes(), predicts_storm()
    return scored_df.groupBy(*keys).agg(
        F.count_if(is_positive & is_alert).alias("true_yes"),
        F.count_if(~is_positive & is_alert).alias("false_yes"),
        F.count_if(is_positive & ~is_alert).alias("false_no"),
        F.count_if(~is_positive & ~is_alert).alias("true_no"),
    )


def with_weighted_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add example_count and WEIGHTED_METRICS to confusion counts.

    Per-class precision, recall and F1 are weighted by class support.
    """
    tp, fp, fn, tn = (
        F.col(name) for name in ("true_yes", "false_yes", "false_no", "true_no")
    )
    total = tp + fp + fn + tn

    def weighted_average(metric: Callable[[Column, Column, Column], Column]) -> Column:
        """Average a metric that takes a class's correct, predicted and actual counts."""
        pos = (tp, tp + fp, tp + fn)
        neg = (tn, tn + fn, tn + fp)
        return F.try_divide(
            sum(F.zeroifnull(metric(*counts)) * counts[2] for counts in (pos, neg)),
            total,
        )

    accuracy = F.try_divide(tp + tn, total)
    precision = weighted_average(
        lambda correct, predicted, actual: F.try_divide(correct, predicted)
    )
    f1 = weighted_average(
        lambda correct, predicted, actual: F.try_divide(2 * correct, predicted + actual)
    )
    return confusion_df.withColumns(
        {
            "example_count": total,
            "accuracy": accuracy,
            "weighted_precision": precision,
            # Support-weighted recall is equal to accuracy.
            "weighted_recall": accuracy,
            "weighted_f1": f1,
            "test_error": 1 - f1,
        }
    )


def area_under_roc(
    scored_df: DataFrame, keys: Sequence[str], score: Column
) -> DataFrame:
    """Compute yes_count, no_count and the exact AUC of the score per group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counting half. It is computed from label counts per distinct score, without enumerating pairs.
    """
    return _ranked(scored_df, keys, score).groupBy(*keys).agg(*_roc_aggregates())


def approximate_area_under_roc(
    scored_df: DataFrame, keys: Sequence[str], tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Approximate area_under_roc for the probability column, with error bounded by tolerance.

    Probabilities are grouped into AUC_BINS bins, keeping the shuffle small at any cardinality. Only
    pairs within a bin of differing probabilities can be miscounted, each by one half. Groups with
    too many such pairs are recomputed exactly.
    """
    probability = F.col("probability")
    positives = F.col("yes").cast("double")
    negatives = F.col("no")
    is_mixed = (F.min(probability) < F.max(probability)).alias("mixed")
    bins_df = _label_counts(scored_df, keys, F.floor(probability * AUC_BINS), is_mixed)
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*keys).orderBy("score")) - negatives
    )
    ambiguous_pairs = F.sum(F.when(F.col("mixed"), positives * negatives).otherwise(0))
    exceeds_tolerance = ambiguous_pairs / 2 > tolerance * F.sum(positives) * F.sum(
        negatives
    )
    auc_df = checkpointed(
        bins_df.withColumn("weight_below", negatives_below)
        .groupBy(*keys)
        .agg(*_roc_aggregates(), exceeds_tolerance.alias("too_coarse"))
    )
    within_tolerance_df = auc_df.filter(~F.col("too_coarse")).drop("too_coarse")
    recompute_keys_df = auc_df.filter("too_coarse").select(*keys)
    if recompute_keys_df.isEmpty():
        return within_tolerance_df
    exact_df = area_under_roc(scored_df, keys, probability).join(
        recompute_keys_df, list(keys), "left_semi"
    )
    return within_tolerance_df.union(exact_df)


def evaluate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute label counts, WEIGHTED_METRICS and exact AUC per group in a single pass."""
    positives = F.col("yes")
    negatives = F.col("no")
    prediction = predicts_storm("score").cast("int")
    grouped = _ranked(scored_df, keys, F.col("probability")).groupBy(*keys)
    return with_weighted_metrics(
        grouped.agg(
            F.sum(positives * prediction).alias("true_yes"),
            F.sum(negatives * prediction).alias("false_yes"),
            F.sum(positives * (1 - prediction)).alias("false_no"),
            F.sum(negatives * (1 - prediction)).alias("true_no"),
            *_roc_aggregates(),
        )
    )


def compute_overall_metrics(scored_df: DataFrame) -> dict[str, float | None]:
    """Return WEIGHTED_METRICS and AUC over all examples, or an empty dict for empty input."""
    metrics_df = evaluate(scored_df.withColumn("everyone", F.lit(True)), ["everyone"])
    rows = metrics_df.select(*WEIGHTED_METRICS, "auc").collect()
    return rows[0].asDict() if rows else {}


def sweep_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates at alert thresholds of 0 to 100 percent."""
    # An example alerts at every threshold below its probability, rounded up to a whole percent.
    probability_pct = F.ceil(quantise_probability(F.col("probability")) / 1e7)
    histogram_df = _label_counts(scored_df, [], probability_pct).agg(
        F.collect_list(F.struct("score", "yes", "no")).alias("levels")
    )
    thresholds_df = histogram_df.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )

    def count_above(threshold: Column, label: str) -> Column:
        bins_above = F.filter("levels", lambda entry: entry.score > threshold)
        return F.aggregate(
            bins_above, F.lit(0).cast("bigint"), lambda acc, entry: acc + entry[label]
        )

    tp = count_above(F.col("threshold_pct"), "yes")
    fp = count_above(F.col("threshold_pct"), "no")
    return thresholds_df.select(
        "threshold_pct",
        tp.alias("true_yes"),
        fp.alias("false_yes"),
        F.try_divide(tp, count_above(F.lit(-1), "yes")).alias("yes_recall"),
        F.try_divide(fp, count_above(F.lit(-1), "no")).alias("false_alarm_rate"),
        F.try_divide(tp, tp + fp).alias("yes_precision"),
    )


def _label_counts(
    scored_df: DataFrame, keys: Sequence[str], score: Column, *extra_aggs: Column
) -> DataFrame:
    return scored_df.groupBy(*keys, score.alias("score")).agg(
        F.count_if(is_yes()).alias("yes"),
        F.count_if(~is_yes()).alias("no"),
        *extra_aggs,
    )


def _ranked(scored_df: DataFrame, keys: Sequence[str], score: Column) -> DataFrame:
    return with_weight_below(_label_counts(scored_df, keys, score), keys, "score", "no")


def _roc_aggregates() -> list[Column]:
    # Count pairs in floating point: a few billion examples would overflow 64-bit integers.
    positives = F.col("yes").cast("double")
    negatives = F.col("no")
    u_statistic = F.sum(positives * (F.col("weight_below") + negatives / 2))
    return [
        F.sum("yes").alias("yes_count"),
        F.sum("no").alias("no_count"),
        F.try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
    ]
