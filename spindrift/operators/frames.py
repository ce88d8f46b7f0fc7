"""DataFrame creation and reshaping helpers shared by all operators."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindrift.functions.numbers import zero_if_negligible


def parse_arrow_schema(schema: str) -> pa.Schema:
    """Parse a DDL string into an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal values, such as model coefficients.

    Passing an Arrow table embeds the values in the query plan, so no Python workers are needed.
    """
    arrow_schema = parse_arrow_schema(schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return create_literal_df(spark, [], schema)


def count_by(df: DataFrame, category_col: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality column, such as a status."""
    return dict(sorted(df.groupBy(category_col).count().collect()))


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column whose expensive expression is evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    It does not inline a generator, which also gets its own codegen method.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def zero_rounding_noise(df: DataFrame, *columns: str) -> DataFrame:
    """Replace negligible floating-point values in the given columns with exact zeros."""
    return df.withColumns({name: zero_if_negligible(name) for name in columns})


def aggregate_per_measure(
    df: DataFrame,
    group_keys: Sequence[str],
    measures: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    name: str = "measure",
) -> DataFrame:
    """Return one row per group and measure, with that measure's named SQL aggregates.

    All measures are aggregated in a single pass; only the aggregated result is unpivoted.
    """

    def build_struct(measure: str) -> Column:
        fields = (
            f"{aggregate} AS {alias}"
            for alias, aggregate in build_aggregates(measure).items()
        )
        return F.expr(f"struct('{measure}' AS {name}, {', '.join(fields)})")

    grouped = df.groupBy(*group_keys).agg(
        F.array(*map(build_struct, measures)).alias("entries")
    )
    return grouped.select(*group_keys, F.inline("entries"))
