"""A Parquet table with exactly-once batch merges."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsdesk.storage.files import StorageDirectory
from newsdesk.storage.scratch import staged

BatchId = str | int


class PartitionedMergeTable:
    """A single-writer, copy-on-write table that is updated a few partitions at a time.

    A merge writes the affected partitions to a new directory, then commits a manifest that records
    the batch ID and each partition's current directory. Readers use the latest manifest, so merges
    are atomic, replayed batches are skipped, and reads have snapshot isolation. ``partition_expr``
    computes a row's partition and should have low-cardinality, path-safe values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self._data = StorageDirectory(spark, path) / "data"
        self._notes = StorageDirectory(spark, path) / "merges"
        self._schema = StructType.fromDDL(schema)
        self._is_partitioned = partition_expr is not None
        self._partition = F.lit("all")
        if self._is_partitioned:
            self._partition = F.coalesce(partition_expr.cast("string"), F.lit("none"))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table or the given partitions, unaffected by later merges."""
        paths = [
            self._path(version_dir, partition)
            for partition, version_dir in self._layout().items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(self._schema).parquet(*paths)

    def has_merged(self, batch_id: BatchId) -> bool:
        encoded_id = quote(str(batch_id), safe="")
        return any(name.partition("-")[2] == encoded_id for name in self._notes.names())

    def partitions(self) -> list[str]:
        return list(self._layout())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return set(df.agg(F.collect_set(self._partition)).first()[0])

    def merge(
        self,
        batch_id: BatchId,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``."""
        if self.has_merged(batch_id):
            return
        with staged(updates) as source:
            if not self._is_partitioned:
                self.rewrite(batch_id, None, merge_fn(self.read(), source))
                return
            partitions = self.partitions_of(source)
            merged = merge_fn(self.read(partitions), source).withColumn(
                "partition", self._partition
            )
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            self.rewrite(batch_id, partitions, merged.hint("rebalance", "partition"))

    def upsert(
        self, batch_id: BatchId, updates: DataFrame, keys: Sequence[str]
    ) -> None:
        """Insert or replace rows by ``keys``. The keys must determine the partition."""

        def replace_by_key(target: DataFrame, source: DataFrame) -> DataFrame:
            join_condition = [target[key].eqNullSafe(source[key]) for key in keys]
            return target.join(source, join_condition, "left_anti").unionByName(source)

        self.merge(batch_id, updates, replace_by_key)

    def add(self, batch_id: BatchId, deltas: DataFrame, keys: Sequence[str]) -> None:
        """Add the non-key columns of ``deltas`` to the existing row with the same keys."""
        sums = [
            F.sum(name).alias(name) for name in self._schema.names if name not in keys
        ]
        self.merge(
            batch_id,
            deltas,
            lambda target, source: target.unionByName(source).groupBy(*keys).agg(*sums),
        )

    def rewrite(
        self,
        batch_id: BatchId,
        partitions: Collection[str] | None,
        df: DataFrame,
        into: str | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``, or the whole table if ``partitions`` is None.

        Rows are written to their computed partitions, or all to partition ``into`` if it is given.
        """
        if self.has_merged(batch_id):
            return
        last_version = max(
            (int(name.partition("-")[0]) for name in self._notes.names()), default=0
        )
        version = f"{last_version + 1:010d}"
        version_dir = f"{version}-{uuid.uuid4().hex[:8]}"
        (
            df.select(
                *(F.col(field.name).cast(field.dataType) for field in self._schema)
            )
            .withColumn("partition", F.lit(into) if into else self._partition)
            .write.partitionBy("partition")
            .parquet((self._data / version_dir).path)
        )
        manifest = {
            partition: existing_dir
            for partition, existing_dir in self._layout().items()
            if partitions is not None and partition not in partitions
        }
        manifest |= dict.fromkeys(
            (self._data / version_dir).partition_values("partition"), version_dir
        )
        self._notes.add_note(
            f"{version}-{quote(str(batch_id), safe='')}", json.dumps(manifest)
        )

    def obsolete_paths(self) -> list[str]:
        """Return unreferenced data paths, safe to delete once in-flight reads and merges finish."""
        manifest = self._layout()
        return [
            self._path(version_dir, partition)
            for version_dir in self._data.names()
            for partition in (self._data / version_dir).partition_values("partition")
            if manifest.get(partition) != version_dir
        ]

    def _layout(self) -> dict[str, str]:
        manifest_names = self._notes.names()
        return (
            json.loads(self._notes.read_note(manifest_names[-1]))
            if manifest_names
            else {}
        )

    def _path(self, version_dir: str, partition: str) -> str:
        return (self._data / version_dir / f"partition={partition}").path
