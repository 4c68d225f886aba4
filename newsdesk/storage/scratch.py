"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

No result exists only on an executor, so losing one never fails a job.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newsdesk.storage.files import StorageDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> StorageDirectory:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="newsdesk-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return StorageDirectory(spark, path)


class ScratchDirectory(StorageDirectory):
    """A uniquely named temporary directory, under the checkpoint directory by default.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: StorageDirectory | None = None
    ):
        parent = parent or get_checkpoint_dir(spark)
        super().__init__(spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        fs, hadoop_path = self._locate()
        fs.delete(hadoop_path, True)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return ScratchDirectory(spark, prefix).path


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage and avoid recomputing it on repeated reads."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store_scratch(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` as a new Parquet table under the checkpoint directory and read it back."""
    return _store(df, make_scratch_path(df.sparkSession, prefix))


def repartition_per_core(df: DataFrame) -> DataFrame:
    """Repartition a narrow DataFrame to one partition per core to avoid writing small files.

    Upstream stages keep their own parallelism.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def materialize_narrow(df: DataFrame, prefix: str) -> DataFrame:
    """Apply ``store_scratch`` to keys or counts that are small relative to their source data."""
    return store_scratch(repartition_per_core(df), prefix)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Stage ``df`` as a temporary Parquet table for the duration of a ``with`` block."""
    with ScratchDirectory(df.sparkSession, "staged") as staging_dir:
        yield _store(df, staging_dir.path)


class IterationCheckpoint:
    """Checkpoints the state of an iterative algorithm, retaining only the latest version."""

    def __init__(self, prefix: str):
        self._purpose = prefix
        self._folder: ScratchDirectory | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Write the next version before deleting the previous one, which ``df`` may depend on."""
        previous_dir, self._folder = self._folder, ScratchDirectory(
            df.sparkSession, self._purpose
        )
        checkpointed_df = _store(df, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return checkpointed_df


@contextmanager
def clustered(df: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache ``df`` partitioned and sorted by ``keys`` so that windows and joins avoid a shuffle.

    Each key should have few rows. The cache is backed by a staged copy, so partitions can be
    recovered after executor loss.
    """
    with staged(df) as staged_df:
        num_partitions = max(
            len(staged_df.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
        )
        with cached(
            staged_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        ) as cached_df:
            yield cached_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df``, preserving its partitioning, for the duration of a ``with`` block."""
    cached_df = df.persist()
    try:
        # The planner only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
