"""Report metadata for query results, such as counts, dropped measures and model metrics."""

from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

_report_registry: WeakKeyDictionary[DataFrame, dict[str, Any]] = WeakKeyDictionary()


def with_report(rows: DataFrame, /, **report: Any) -> DataFrame:
    """Attach a report to a query result. Pass a callable to defer a value that needs a scan."""
    _report_registry[rows] = report
    return rows


def get_report(rows: DataFrame) -> dict[str, Any]:
    """Return a query result's evaluated report. Derived DataFrames do not inherit it."""
    report = _report_registry.get(rows, {})
    report.update({name: value() for name, value in report.items() if callable(value)})
    return dict(report)
