"""Streaming jobs that track the publisher's change feed and join it to delivered records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdesk.operators.articles import with_publish_date
from newsdesk.operators.edits import EDIT_ORDER, edits_to_versions
from newsdesk.operators.joins import tiled_skew_join
from newsdesk.session import default_settings
from newsdesk.storage.change_table import ChangeLogTable
from newsdesk.storage.scratch import staged
from newsdesk.streaming.feeds import (
    LARGE_STATE_CONFIG,
    read_batches,
    build_checkpointed_writer,
    start_merge_stream,
    write_batch,
)

# Number of salt buckets used to spread the duplicates of one edit across tasks.
DEDUP_SALT_BUCKETS = 64

# Number of time slots in each period partition of the history table.
PERIOD_SLOTS = 32


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    """Deduplicate edits by ``edit_id``.

    Streaming deduplication has no map-side combine, so a salted first pass prevents skew from
    heavily duplicated edits.
    """
    salted = edits.withColumn("_salt", F.spark_partition_id() % DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates(["edit_id", "_salt"])
        .drop("_salt")
        .dropDuplicates(["edit_id"])
    )


class StreamingEditState:
    """Tracks each link's latest state and edit count, handling duplicate and out-of-order edits."""

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "link STRING, edit_id BIGINT, edited_at TIMESTAMP_NTZ, withdrawn BOOLEAN, "
            "headline STRING, category STRING, publish_date DATE, edits BIGINT"
        )
        self._root = root
        self.table = ChangeLogTable(
            spark, f"{root}/article_states", schema, _merge_edit_states
        )

    def start(self, edits: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of edits. The state store only tracks seen edit IDs."""
        versions = with_publish_date(edits_to_versions(edits)).drop("date_text")
        deduplicated = _deduplicate_edits(versions).withColumn("edits", F.lit(1))

        def append_batch(batch_df: DataFrame, batch: int) -> None:
            self.table.append(batch, batch_df)

        with default_settings(edits.sparkSession, LARGE_STATE_CONFIG):
            return start_merge_stream(
                deduplicated, self.table.segments, append_batch, self._root, every
            )

    def read(self) -> DataFrame:
        """Return the current state of every edited link."""
        return self.table.read()


def _merge_edit_states(states: DataFrame) -> DataFrame:
    state = F.struct(
        *(name for name in states.columns if name not in ("link", "edits"))
    )
    return (
        states.groupBy("link")
        .agg(
            F.max_by(state, F.struct(*EDIT_ORDER)).alias("state"),
            F.sum("edits").alias("edits"),
        )
        .select("link", "state.*", "edits")
    )


class QuickCorrectionDetector:
    """Flags records that are corrected or withdrawn within ``hours`` of their delivery.

    Late data must never be dropped, so both sides are retained indefinitely in tables partitioned
    by period rather than in join state. Each batch is joined to the affected periods on link and
    time slot, and join keys that are skewed on either side are split across tasks.
    """

    def __init__(self, spark: SparkSession, root: str, hours: int = 24):
        self._spark = spark
        self._root = root
        self._hours = hours
        self._path = f"{root}/quick_corrections"

    def start(
        self, records: DataFrame, edits: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of news records and edits; either side may arrive first."""
        record_events = records.where(F.col("link").isNotNull()).select(
            "link",
            self._slot("received_at").alias("slot"),
            "record_id",
            "received_at",
            F.col("headline").alias("old_headline"),
            F.col("category").alias("old_category"),
        )
        slot = self._slot("edited_at")
        edit_events = edits_to_versions(edits, ("headline", "category")).withColumn(
            "slot", F.explode(F.array(slot - 1, slot))
        )

        def process_batch(batch_df: DataFrame, batch: int) -> None:
            history = self._with_history(batch_df, batch)
            join_sides = (
                history.where(F.col(time_col).isNotNull()).select(
                    *side.columns, "is_new"
                )
                for side, time_col in (
                    (record_events, "received_at"),
                    (edit_events, "edited_at"),
                )
            )
            write_batch(self._new_matches(*join_sides), self._path, batch)

        events = record_events.unionByName(
            edit_events, allowMissingColumns=True
        ).dropna(subset="slot")
        return (
            build_checkpointed_writer(events, self._root, every)
            .foreachBatch(process_batch)
            .start()
        )

    def read(self) -> DataFrame:
        """Return one row per matched record and edit, with the delay and ``change`` type."""
        schema = "record_id BIGINT, edit_id BIGINT, link STRING, delay_seconds BIGINT, change STRING"
        return read_batches(self._spark, self._path, schema)

    def _slot(self, time_col: str) -> Column:
        epoch_hours = F.unix_date(F.col(time_col).cast("date")) * 24 + F.hour(time_col)
        return F.floor(epoch_hours / self._hours)

    def _with_history(self, batch_df: DataFrame, batch: int) -> DataFrame:
        """Write the batch and return all rows in its periods, flagging its own with ``is_new``."""
        path = f"{self._root}/history"
        with_partition_cols = batch_df.withColumns(
            {"period": F.floor(F.col("slot") / PERIOD_SLOTS), "batch": F.lit(batch)}
        )
        with staged(with_partition_cols) as staged_df:
            writer = staged_df.hint("rebalance", "period").write.partitionBy(
                "period", "batch"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                path, mode="overwrite"
            )
            periods = staged_df.agg(F.collect_set("period")).first()[0]
        reader = self._spark.read.schema(with_partition_cols.schema).option(
            "basePath", path
        )
        history = reader.parquet(*(f"{path}/period={period}" for period in periods))
        return history.withColumn("is_new", F.col("batch") == batch)

    def _new_matches(self, records: DataFrame, edits: DataFrame) -> DataFrame:
        """Join new records to all edits, and earlier records only to previously unseen edits."""
        edit_cols = [name for name in edits.columns if name != "is_new"]
        join_flags = F.when(F.bool_and("is_new"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        edits = edits.groupBy(*edit_cols).agg(F.explode(join_flags).alias("is_new"))
        delay = F.col("edited_at") - F.col("received_at")
        change_type = (
            F.when(F.col("withdrawn"), "withdrawn")
            .when(~F.col("headline").eqNullSafe(F.col("old_headline")), "headline")
            .when(~F.col("category").eqNullSafe(F.col("old_category")), "category")
            .otherwise("other")
        )
        return (
            tiled_skew_join(records, edits, ["link", "slot", "is_new"])
            .where(delay.between(timedelta(0), timedelta(hours=self._hours)))
            .select(
                "record_id",
                "edit_id",
                "link",
                delay.cast("long").alias("delay_seconds"),
                change_type.alias("change"),
            )
        )
