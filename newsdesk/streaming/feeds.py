"""Shared streaming helpers for reading a landing directory and processing micro-batches.

Records can arrive years late and must not be dropped, so no job sets a watermark. Each job either
keeps its state small by design, or stores it in a table or in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from newsdesk.schemas import INPUT_SCHEMAS
from newsdesk.storage.files import StorageDirectory
from newsdesk.storage.merged_table import PartitionedMergeTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# For queries whose state grows with the input: keep state on disk and checkpoint only the changes.
LARGE_STATE_CONFIG = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]


def read_input_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive in ``input_dir``."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.format("parquet").load(input_dir)


def build_checkpointed_writer(
    stream: DataFrame, root: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints under ``root`` and resumes from that checkpoint.

    ``every`` is the trigger interval, such as "5 minutes". If it is None, the query processes all
    available input and stops.
    """
    writer = stream.writeStream.option("checkpointLocation", f"{root}/progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_merge_stream(
    stream: DataFrame,
    table: PartitionedMergeTable,
    merge_fn: BatchHandler,
    root: str,
    every: str | None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``merge_fn``, unless ``table`` already merged it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_merged(batch_id):
            # A replayed batch must still be fully consumed, or the state store is not committed.
            batch_df.write.format("noop").mode("append").save()
        else:
            merge_fn(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream, root, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a batch to a Parquet table idempotently: a replay overwrites the earlier attempt."""
    batch_df.write.parquet(f"{path}/batch={batch_id}", mode="overwrite")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by ``write_batch``, or an empty DataFrame if there are none."""
    paths = [path] if StorageDirectory(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths).drop("batch")
