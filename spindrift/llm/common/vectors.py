"""Utilities for embedding tables with a vec_id column and a numeric embedding array column."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from spindrift.llm.common.arrays import flatten_list_array


def is_finite(vector_col: str) -> Column:
    """Check that the vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(
        vector_col, lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return F.coalesce(all_finite, F.lit(False))


def get_element_type(vectors: DataFrame) -> DataType:
    """Return the element type of the embedding column."""
    return vectors.select("embedding").schema[0].dataType.elementType


def deduplicate_vectors(
    vectors: DataFrame, is_valid: Column, element_type: str
) -> DataFrame:
    """Return one row per non-null vec_id with its smallest valid embedding, or null if none."""
    embedding = F.when(is_valid, F.col("embedding").cast(f"array<{element_type}>"))
    return (
        vectors.filter(F.col("vec_id").isNotNull())
        .select(
            F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding")
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def get_embedding_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum embedding dimension."""
    num_rows, dim = vectors.agg(F.count("*"), F.max(F.array_size("embedding"))).first()
    return num_rows, dim or 0


def to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dim: int, dtype: type | None = None
) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix of row vectors, keeping their dtype by default."""
    values, offsets = flatten_list_array(embeddings)
    matrix = np.zeros((len(embeddings), dim), dtype or values.dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix
