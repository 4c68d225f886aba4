"""Validation and conversion of embeddings for the vector operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_vectors(
    df: DataFrame, id_col: str, vector_col: str, **extra_cols: str
) -> DataFrame:
    """Return one row per ``id``, with ``vector`` as doubles and ``extra_cols`` aliased by keyword.

    Vectors that are empty or have a null or non-finite component are set to null. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the row with the greatest vector.
    """
    vector = F.col(vector_col).cast("array<double>")
    is_valid = (F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < math.inf)
    row = F.struct(
        F.when(is_valid, vector).alias("vector"),
        *(F.col(column).alias(name) for name, column in extra_cols.items()),
    )
    return (
        df.select(F.col(id_col).cast("long").alias("id"), row.alias("row"))
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("row").alias("row"))
        .select("id", "row.*")
    )


def as_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
