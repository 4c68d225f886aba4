"""Helpers for adding expensive columns without re-evaluating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate ``expr`` once per row regardless of downstream operations.

    The optimiser inlines a projected expression into every filter that references it. It does not
    inline generator output, hence the single-element explode.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
