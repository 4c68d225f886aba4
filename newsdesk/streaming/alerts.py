"""Detect coverage bursts: headlines that match a saved search in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdesk.operators.search import match_searches
from newsdesk.storage.merged_table import PartitionedMergeTable
from newsdesk.streaming.feeds import start_merge_stream


class SearchBurstAlerts:
    """Sessionizes each search's matches into bursts, with one alert per burst.

    A gap of more than ``gap_hours`` starts a new burst. Matches in the same tumbling window of
    that length always share a burst, so each batch is pre-aggregated to one row per search and
    window. These rows are then sessionized with the existing bursts, so a late record can merge
    two bursts, and the row count per search is bounded by the time range, not the match count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        searches: DataFrame,
        stopwords: DataFrame,
        gap_hours: int = 6,
    ):
        schema = (
            "search_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, matches BIGINT, "
            "first_record_id BIGINT"
        )
        self._root = root
        self._searches = searches
        self._stopwords = stopwords
        self._gap_hours = gap_hours
        self.table = PartitionedMergeTable(spark, f"{root}/search_bursts", schema)

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of news records."""
        headlines = records.select("record_id", "received_at", "headline")
        matches = match_searches(headlines, self._searches, self._stopwords).select(
            "search_id",
            F.col("received_at").alias("first_at"),
            F.col("received_at").alias("last_at"),
            F.lit(1).alias("matches"),
            F.col("record_id").alias("first_record_id"),
        )
        return start_merge_stream(matches, self.table, self._merge, self._root, every)

    def read(self) -> DataFrame:
        """Return all detected bursts, including those still open."""
        return self.table.read()

    def _merge(self, matches: DataFrame, batch_id: int) -> None:
        new_spans = _merge_spans(
            matches, F.window("first_at", f"{self._gap_hours} hours")
        )
        self.table.merge(batch_id, new_spans, self._chain)

    def _chain(self, bursts: DataFrame, new_spans: DataFrame) -> DataFrame:
        search_window = Window.partitionBy("search_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            search_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_gap = F.make_dt_interval(hours=F.lit(self._gap_hours))
        sessionized = (
            bursts.unionByName(new_spans)
            .withColumn("after_gap", F.col("first_at") > previous_end + max_gap)
            .withColumn("burst", F.count_if("after_gap").over(search_window))
        )
        return _merge_spans(sessionized, F.col("burst"))


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("search_id", group_key.alias("group"))
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("matches").alias("matches"),
            F.min("first_record_id").alias("first_record_id"),
        )
        .drop("group")
    )
