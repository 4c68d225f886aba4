"""Ranking and ordering operators that avoid processing a whole group or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.storage.scratch import materialize

# Number of salt buckets over which each group's top-k candidates are distributed.
TOP_K_SALTS = 256

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    Each task emits only its local top ``k``, and these are reduced again per salt bucket, so the
    final window processes at most ``k * TOP_K_SALTS`` rows per group.
    """
    if by:
        salted = df.withColumn("_salt", F.spark_partition_id() % TOP_K_SALTS)
        candidates = _window_top_k(salted, order, k, [*by, "_salt"]).drop("_salt")
    else:
        candidates = df.orderBy(*order).limit(k)
    return _window_top_k(candidates, order, k, by)


def _window_top_k(
    df: DataFrame, order: SortOrder, k: int, by: Sequence[str]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", row_number).where(F.col("rank") <= k)


def with_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global 1-based row number by ``order`` as ``rank``, using a distributed sort."""
    partitioned = _range_partition(df, order)
    preceding = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("_rows"))
        .select(
            "_slice",
            F.coalesce(F.sum("_rows").over(preceding), F.lit(0)).alias("_before"),
        )
    )
    local_rank = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    return partitioned.join(F.broadcast(partition_offsets), "_slice").select(
        *df.columns, (F.col("_before") + local_rank).cast("int").alias("rank")
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``.

    Uses an aggregate so that hot keys are reduced map-side before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name != key))
    latest = df.groupBy(key).agg(F.max_by(payload, F.struct(*order)).alias("_row"))
    return latest.select(key, "_row.*")


def with_lag_lead(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: Column,
    split_groups: bool = False,
) -> DataFrame:
    """Add each row's ``number`` within its key, and the ``previous`` and ``next`` row's ``value``.

    ``value`` must never be null; wrap nullable values in a struct. Use ``split_groups`` for keys
    too large for one task: rows are range-partitioned, windowed per partition, and then corrected
    at the partition boundaries.
    """
    if not split_groups:
        return _window_lag_lead(df, [key], order, value)
    partitioned = _range_partition(df, [key, *order])
    return (
        _window_lag_lead(partitioned, [key, "_slice"], order, value)
        .join(
            F.broadcast(_partition_boundary_offsets(partitioned, key, order, value)),
            [key, "_slice"],
            "left",
        )
        .select(
            *df.columns,
            (F.col("number") + F.coalesce("_before", F.lit(0))).alias("number"),
            F.coalesce("previous", "_previous").alias("previous"),
            F.coalesce("next", "_next").alias("next"),
        )
    )


def _window_lag_lead(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order)
    return df.withColumns(
        {
            "number": F.row_number().over(window).cast("long"),
            "previous": F.lag(value).over(window),
            "next": F.lead(value).over(window),
        }
    )


def _range_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition by ``order`` and add the partition ID as ``_slice``.

    Range bounds are sampled, so the result is materialized to keep the partitioning stable.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _partition_boundary_offsets(
    partitioned: DataFrame, key: str, order: Sequence[str], value: Column
) -> DataFrame:
    """Return row offsets and cross-partition lag/lead values for the keys at partition boundaries.

    The result has at most two rows per partition, for its first and last key.
    """
    boundary_keys = partitioned.groupBy("_slice").agg(
        F.explode(F.array(F.min(key), F.max(key))).alias(key)
    )
    key_window = Window.partitionBy(key).orderBy("_slice")
    return (
        partitioned.join(F.broadcast(boundary_keys.select(key)), key, "left_semi")
        .groupBy(key, "_slice")
        .agg(
            F.count("*").alias("rows"),
            F.min_by(value, F.struct(*order)).alias("first"),
            F.max_by(value, F.struct(*order)).alias("last"),
        )
        .select(
            key,
            "_slice",
            (F.sum("rows").over(key_window) - F.col("rows")).alias("_before"),
            F.lag("last").over(key_window).alias("_previous"),
            F.lead("first").over(key_window).alias("_next"),
        )
    )
