"""Atomic, versioned publishing of the three tables, so readers never see a partial load."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from newsdesk.jobs.checks import WarehouseError, require_agreement
from newsdesk.sources.warehouse import ParquetWarehouse
from newsdesk.storage.files import StorageDirectory


class WarehouseReleases:
    """A directory of full warehouse snapshots. Readers see the latest published snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._loads = StorageDirectory(spark, root) / "loads"
        self._published = StorageDirectory(spark, root) / "published"

    def current(self) -> ParquetWarehouse:
        """Return the latest published snapshot, which is unaffected by later releases."""
        releases = self._published.names()
        if not releases:
            raise WarehouseError(f"nothing is published in {self._published.path}")
        return self._warehouse(self._published.read_note(releases[-1]))

    @contextmanager
    def draft(self) -> Iterator[ParquetWarehouse]:
        """Yield an empty staging warehouse to load inside a ``with`` block.

        If the block exits normally and the tables are consistent, the warehouse is published by
        writing a single pointer file.
        """
        load_id = uuid.uuid4().hex
        warehouse = self._warehouse(load_id)
        yield warehouse
        require_agreement(warehouse)
        version = max(map(int, self._published.names()), default=0) + 1
        self._published.add_note(f"{version:010d}", load_id)

    def _warehouse(self, load_id: str) -> ParquetWarehouse:
        return ParquetWarehouse(self.spark, (self._loads / load_id).path)
