"""Read and write plain Parquet tables stored by name in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its schema in ``INPUT_SCHEMAS``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, directory: str, name: str) -> DataFrame:
    """Overwrite table ``name`` in ``directory`` with ``df`` and read it back."""
    path = f"{directory}/{name}"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
