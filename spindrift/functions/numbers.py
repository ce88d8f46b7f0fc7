"""Expressions for handling missing-value codes and floating-point noise.

Per-measure expressions are written as SQL strings. Building a plan over all measures with the
Column API would take thousands of JVM calls.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spindrift.measures import GENERIC_MISSING_CODES

MissingCodes = Mapping[str, Sequence[float]]

# Differences below this tolerance are treated as floating-point rounding error.
EPSILON = 1e-9


def is_finite_sql(expr: str) -> str:
    """Return a SQL predicate for finite values. NaN fails, as Spark orders it above infinity."""
    return f"abs({expr}) < double('inf')"


def is_present_sql(
    measure: str, missing_codes: MissingCodes = GENERIC_MISSING_CODES
) -> str:
    """Return a SQL predicate checking that the measure is finite and not a missing-value code."""
    conditions = [
        is_finite_sql(measure),
        *(f"{measure} != {code}D" for code in missing_codes[measure]),
    ]
    return f"({' AND '.join(conditions)})"


def all_present(
    measures: Iterable[str], missing_codes: MissingCodes = GENERIC_MISSING_CODES
) -> Column:
    """Check whether all the given measures are present."""
    return F.expr(
        " AND ".join(is_present_sql(measure, missing_codes) for measure in measures)
        or "true"
    )


def value_or_null(
    measure: str, missing_codes: MissingCodes = GENERIC_MISSING_CODES
) -> Column:
    """Replace non-finite values and missing-value codes with null."""
    return F.expr(f"if({is_present_sql(measure, missing_codes)}, {measure}, NULL)")


def finite_or_null(expr: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if({is_finite_sql(expr)}, {expr}, NULL)")


def zero_if_negligible(expr: str) -> Column:
    """Replace values whose magnitude is below EPSILON with exactly 0."""
    return F.expr(f"if(abs({expr}) < {EPSILON}D, 0D, {expr})")
