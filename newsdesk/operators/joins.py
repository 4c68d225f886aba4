"""Skew-aware joins between a large DataFrame and a side table of unknown size.

Words, categories and stories are skewed join keys: a single value may account for a third of the
rows. The side table is therefore broadcast if its estimated size allows; otherwise the hot keys
are salted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from newsdesk.storage.scratch import clustered, materialize

MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 24

# Each of the most frequent keys is split into up to HOT_KEY_SALTS salt buckets. No other key can
# account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
HOT_KEY_SALTS = 512

# Approximate rows per key from each side in one tile, for joins where both sides may be skewed.
TILE_ROWS = 1_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    This triggers a Spark job, so ``df`` should be cheap to compute.
    """
    size_bytes = df.agg(
        F.sum(sum(map(_estimate_field_bytes, df.schema), ROW_OVERHEAD_BYTES))
    ).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size as eight bytes, plus the content length for variable-length types."""
    content = F.col(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        content = F.to_json(content)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return F.lit(8)
    return F.coalesce(F.octet_length(content), F.lit(0)) + 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits; otherwise defer to adaptive query execution."""
    return F.broadcast(df) if fits_broadcast(df) else df


class SkewedJoiner:
    """Joins a large DataFrame to one or more side tables on a skewed key."""

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self._rows = df
        self._on = list(on)

    def join(
        self, side_df: DataFrame, how: str = "inner", small: bool | None = None
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join with ``side_df``.

        Pass ``small`` to reuse an earlier ``fits_broadcast`` result for a table of this size.
        """
        if fits_broadcast(side_df) if small is None else small:
            return self._rows.join(F.broadcast(side_df), self._on, how)
        replicated = self._with_salts(side_df).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        join_keys = [*self._on, "_salt"]
        return self._salted.join(
            replicated.drop("_salts").hint("merge"), join_keys, how
        ).drop("_salt")

    @contextmanager
    def settled(self, small: bool) -> Iterator[SkewedJoiner]:
        """Avoid reshuffling the large DataFrame across repeated joins.

        ``small`` must apply to every side table joined in this context. If it is false, the large
        DataFrame is salted and partitioned once, and only the side tables are shuffled.
        """
        if small:
            yield self
            return
        with clustered(self._salted, *self._on, "_salt") as self._salted:
            yield self
        del self._salted

    @cached_property
    def _salted(self) -> DataFrame:
        salt = F.spark_partition_id() % F.col("_salts")
        return self._with_salts(self._rows).withColumn("_salt", salt).drop("_salts")

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self._hot_keys), self._on, "left").fillna(
            1, ["_salts"]
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        return materialize(
            self._rows.groupBy(*self._on)
            .agg(F.count("*").alias("_rows"))
            .orderBy(F.desc("_rows"))
            .limit(MAX_HOT_KEYS)
            .select(
                *self._on,
                F.least("_rows", F.lit(HOT_KEY_SALTS)).cast("int").alias("_salts"),
            )
        )


def join_side_table(
    df: DataFrame,
    side_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``df`` to a single side table using ``SkewedJoiner``."""
    return SkewedJoiner(df, on).join(side_df, how, small)


def tiled_skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be skewed on either or both sides.

    Each key's rows are hashed into blocks on each side, and every pair of blocks (a tile) is
    joined independently. Both inputs are read twice.
    """
    sides = {"_left": left, "_right": right}
    left_blocks, right_blocks = (
        df.groupBy(*on).agg(F.ceil(F.count("*") / TILE_ROWS).alias(f"{side}_blocks"))
        for side, df in sides.items()
    )
    block_counts = materialize(left_blocks.join(right_blocks, list(on)))
    can_broadcast = fits_broadcast(block_counts)

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        return join_side_table(df, block_counts, on, small=can_broadcast).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_blocks")).alias(side),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                other_side
            ),
        )

    joined = assign_tiles("_left", "_right").join(
        assign_tiles("_right", "_left").hint("merge"), [*on, *sides]
    )
    return joined.drop(*sides)
