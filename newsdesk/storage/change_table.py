"""A keyed merge-on-read table for sparse updates that may affect any partition."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from newsdesk.storage.merged_table import BatchId, PartitionedMergeTable

# Compaction fan-in: the number of segments in one tier merged into one segment of the next.
SEGMENTS_PER_TIER = 8


class ChangeLogTable:
    """Change log where each batch appends its rows and reads ``resolve`` them to one per key.

    ``resolve`` must return the same result when some of its input has already been resolved.
    Segments use tiered compaction, so each row is rewritten O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.segments = PartitionedMergeTable(spark, path, schema)
        self._resolve = resolve

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches."""
        return self._resolve(self.segments.read())

    def append(self, batch: BatchId, changes: DataFrame) -> None:
        """Append a batch atomically, skipping it if it was already committed."""
        existing_segments = self.segments.partitions()
        segments_to_compact = []
        for tier in count():
            tier_segments = [
                name for name in existing_segments if name.startswith(f"tier{tier}-")
            ]
            if len(tier_segments) < SEGMENTS_PER_TIER - 1:
                break
            segments_to_compact += tier_segments
        resolved_df = self._resolve(
            self.segments.read(segments_to_compact).unionByName(changes)
        )
        self.segments.rewrite(
            batch,
            segments_to_compact,
            resolved_df,
            into=f"tier{tier}-{uuid.uuid4().hex}",
        )

    def compact(self, batch: BatchId, changes: DataFrame | None = None) -> None:
        """Compact the table and any ``changes`` into a base segment that appends never rewrite."""
        df = self.segments.read()
        df = df if changes is None else df.unionByName(changes)
        self.segments.rewrite(batch, None, self._resolve(df))
