"""Missing data: nullify codes, profile missing values, drop sparse measures and impute medians."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spindrift.functions.numbers import (
    MissingCodes,
    all_present,
    is_present_sql,
    value_or_null,
)
from spindrift.measures import GENERIC_MISSING_CODES
from spindrift.operators.frames import aggregate_per_measure


@dataclass(frozen=True)
class CleaningRules:
    """The missing-value codes and the minimum fill rate required to keep a measure."""

    codes: MissingCodes = field(default_factory=GENERIC_MISSING_CODES.copy)
    min_share: float = 0.6


@dataclass(frozen=True)
class CleaningResult:
    """The complete rows, the retained measures and a report of what was dropped."""

    rows: DataFrame
    kept: Sequence[str]
    report: Mapping[str, Any]


def nullify_missing_codes(
    df: DataFrame, measures: Sequence[str], codes: MissingCodes = GENERIC_MISSING_CODES
) -> DataFrame:
    """Replace non-finite values and missing-value codes in the measures with null."""
    return df.withColumns(
        {measure: value_or_null(measure, codes) for measure in measures}
    )


def profile_missing_values(
    df: DataFrame, measures: Sequence[str], rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count missing and present values per measure, and flag those with a sufficient fill rate."""

    def build_aggregates(measure: str) -> dict[str, str]:
        present_count = f"count_if({is_present_sql(measure, rules.codes)})"
        fill_rate = f"try_divide({present_count}, count(*))"
        return {
            "missing_count": f"count(*) - {present_count}",
            "present_count": present_count,
            "present_share": fill_rate,
            "kept": f"count(*) = 0 OR {fill_rate} >= {rules.min_share}D",
        }

    return aggregate_per_measure(df, [], measures, build_aggregates)


def drop_incomplete_rows(
    df: DataFrame,
    measures: Sequence[str],
    required: Sequence[str] = (),
    rules: CleaningRules = CleaningRules(),
    eligible: Column | None = None,
) -> CleaningResult:
    """Drop sparse measures, then drop rows that are missing any remaining measure.

    Required measures are retained regardless of fill rate. Dropped measures remain as null columns,
    so the schema does not depend on the data. Ineligible rows count towards the fill rates but are
    dropped afterwards.

    A single pass counts rows by a bitmask of present measures and by eligibility. This yields at
    most 2 ** (len(measures) + 1) groups, which determine the retained measures and all counts
    before and after cleaning.
    """
    codes = rules.codes
    eligible = F.lit(True) if eligible is None else eligible
    bits = {measure: 1 << index for index, measure in enumerate(measures)}
    presence_mask = F.expr(
        " + ".join(
            f"if({is_present_sql(name, codes)}, {bits[name]}, 0)" for name in bits
        )
    )
    groups_before = (
        df.groupBy(presence_mask.alias("pattern"), eligible.alias("eligible"))
        .count()
        .collect()
    )

    def count_rows(groups: list) -> int:
        return sum(group["count"] for group in groups)

    def count_missing(groups: list) -> dict[str, int]:
        return {
            name: count_rows([g for g in groups if not g.pattern & bits[name]])
            for name in measures
        }

    total = count_rows(groups_before)
    retained_measures = [
        name
        for name, missing_count in count_missing(groups_before).items()
        if name in required
        or not total
        or (total - missing_count) / total >= rules.min_share
    ]
    dropped_measures = [name for name in measures if name not in retained_measures]
    groups_after = [
        g
        for g in groups_before
        if g.eligible and all(g.pattern & bits[name] for name in retained_measures)
    ]

    complete_df = df.filter(eligible & all_present(retained_measures, codes))
    report = {
        "dropped_measures": dropped_measures,
        "rows_before": total,
        "rows_after": count_rows(groups_after),
        "missing_before": count_missing(groups_before),
        "missing_after": count_missing(groups_after),
    }
    null_columns = dict.fromkeys(dropped_measures, F.lit(None).cast("double"))
    return CleaningResult(
        complete_df.withColumns(null_columns), retained_measures, report
    )


def fill_with_medians(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Impute nulls with the exact median of their group; an all-null group stays null.

    By default, all nullable numeric columns except the keys are imputed; integers become doubles.
    Each group is held in memory, so use this only for groups of bounded size, such as the rows of
    one snapshot.
    """
    if measures is None:
        numeric_fields = (
            column for column in df.schema if isinstance(column.dataType, NumericType)
        )
        measures = [
            column.name
            for column in numeric_fields
            if column.nullable and column.name not in keys
        ]
    window = Window.partitionBy(*keys)
    imputed_columns = {
        name: F.coalesce(name, F.median(name).over(window)) for name in measures
    }
    return df.withColumns(imputed_columns)
