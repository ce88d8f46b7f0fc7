"""Helpers for adding computed columns to DataFrames with arbitrary column names."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindrift.llm.common.arrays import iter_slices_by_bytes
from spindrift.operators.frames import parse_arrow_schema
from spindrift.storage.shipping import ship_package

# Vectorised code needs several times its input size in memory, so text is processed in slices.
SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_tasks(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless already configured.

    By default a text batch takes up to 64 MB, with several copies across the JVM and Python.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def named(column: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + column.replace("`", "``") + "`")


def text_fingerprint() -> Column:
    """Hash the text to distinguish different texts that share a doc_id."""
    return F.xxhash64("text").alias("version")


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., list],
    schema: str,
    *inputs: Column,
) -> DataFrame:
    """Add the schema's columns using an Arrow UDF, replacing columns with the same names.

    compute takes one Arrow array per input and returns one array per new column. Batches are sliced
    by the byte size of the first input, a string or binary. Only the inputs are sent to Python.
    """
    prepare_text_tasks(df.sparkSession)
    fields = list(parse_arrow_schema(schema))

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_slices_by_bytes(columns[0], SLICE_BYTES):
            results = compute(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(result, field.type) for result, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    output_names = {field.name.lower() for field in fields}
    passthrough_cols = [
        named(column) for column in df.columns if column.lower() not in output_names
    ]
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute_in_slices, schema)(*inputs))),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return func(value) without re-evaluating value for each array element that func processes."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
