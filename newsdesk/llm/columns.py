"""Column helpers for operators that must not trust a table's ids or column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_TYPE = "STRUCT<high: BIGINT, low: BIGINT>"


def fingerprint(*values: Column | str) -> Column:
    """A 128-bit hash that is never null, so it can join rows whose ids are null or repeated."""
    return F.struct(
        F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def assign_fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0, by the CRC-32 of its id as text, which any other tool can reproduce."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def column_type_string(df: DataFrame, column: str) -> str:
    """A column's type as it is written in a schema."""
    return df.select(column).schema[0].dataType.simpleString()
