"""Apply publisher edits (corrections, new articles and withdrawals) to stored tables."""

from __future__ import annotations

import uuid
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.operators.articles import drop_undated, select_scored, with_publish_date
from newsdesk.operators.counts import category_counts, sum_counts
from newsdesk.operators.edits import (
    EDIT_ORDER,
    count_category_changes,
    effective_category,
    get_latest_edits,
    get_initial_versions,
    build_version_history,
)
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ranking import latest_per_key
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.schemas import (
    CATEGORY_STATS,
    SCORED_COLUMNS,
    SCORED_SCHEMA,
    WAREHOUSE_SCHEMAS,
)
from newsdesk.sources.tables import write_table
from newsdesk.storage.change_table import ChangeLogTable
from newsdesk.storage.merged_table import BatchId, PartitionedMergeTable
from newsdesk.storage.scratch import materialize

_START = "start"


class CurrentArticles:
    """Table of the latest scored version of each article, keyed by link and stored under ``root``.

    Withdrawn and undated articles are retained as tombstones, along with their latest edit, and
    filtered out on read. Edit batches can therefore arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, root: str, dictionary: SentimentDictionary):
        schema = (
            f"link STRING, edited_at TIMESTAMP_NTZ, edit_id BIGINT, {SCORED_SCHEMA}"
        )
        deduplicate = partial(latest_per_key, key="link", order=EDIT_ORDER)
        self._table = ChangeLogTable(
            spark, f"{root}/current_articles", schema, deduplicate
        )
        self._dictionary = dictionary
        self.unlinked_edits_path = f"{root}/unlinked_edits"

    def start_from(self, records: DataFrame) -> None:
        """Initialize the table with the latest record per link. No-op if already initialized."""
        versions = get_initial_versions(records).withColumns(
            dict.fromkeys(EDIT_ORDER, F.lit(None))
        )
        self._table.compact(_START, self._scored(versions))

    def merge(self, batch_id: BatchId, edits: DataFrame) -> None:
        """Upsert a batch of edits. Only the edited articles are scored and written."""
        batch_name = f"edits-{batch_id}"
        if self._table.segments.has_merged(batch_name):
            return
        unlinked_df = edits.where(F.col("link").isNull())
        write_table(
            unlinked_df,
            self.unlinked_edits_path,
            f"batch={quote(str(batch_id), safe='')}",
        )
        self._table.append(batch_name, self._scored(get_latest_edits(edits)))

    def read(self) -> DataFrame:
        """Return the current articles, each with the ``edit_id`` of its latest edit, if any."""
        return drop_undated(self._table.read()).select(
            "link", *SCORED_COLUMNS, "edit_id"
        )

    def _scored(self, versions: DataFrame) -> DataFrame:
        scored_df = sentiment_score(with_publish_date(versions), self._dictionary)
        return select_scored(scored_df, ["link", *EDIT_ORDER])


def category_stats_table(spark: SparkSession, root: str) -> PartitionedMergeTable:
    """Return the ``(category, count)`` table ``update_category_stats`` maintains under ``root``."""
    return PartitionedMergeTable(
        spark, f"{root}/edited_category_stats", WAREHOUSE_SCHEMAS[CATEGORY_STATS]
    )


def update_category_stats(records: DataFrame, edits: DataFrame, root: str) -> DataFrame:
    """Write the initial link counts per category, merge the edits, and return a change summary.

    Categories whose count drops to zero are deleted from the stored table.
    """
    table = category_stats_table(records.sparkSession, root)
    run_id = uuid.uuid4().hex
    initial_df = materialize(get_initial_versions(records, ("category", "date_text")))
    categories_df = initial_df.select(effective_category().alias("category"))
    table.rewrite(f"{_START}-{run_id}", None, category_counts(categories_df))
    before_df = table.read().withColumnRenamed("count", "count_before")

    def apply_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        return sum_counts(existing.unionByName(deltas), "category").where(
            F.col("count") != 0
        )

    changes_df = materialize(count_category_changes(initial_df, edits))
    deltas_df = changes_df.select(
        "category", (F.col("added") - F.col("removed")).alias("count")
    )
    table.merge(f"edits-{run_id}", deltas_df, apply_deltas)
    after_df = table.read().withColumnRenamed("count", "count_after")

    metric_cols = ("count_before", "added", "removed", "count_after")
    return (
        before_df.unionByName(changes_df, allowMissingColumns=True)
        .unionByName(after_df, allowMissingColumns=True)
        .groupBy("category")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )


def store_version_history(records: DataFrame, edits: DataFrame, root: str) -> DataFrame:
    """Overwrite ``article_versions`` under ``root`` with the ``build_version_history`` result."""
    return write_table(build_version_history(records, edits), root, "article_versions")
