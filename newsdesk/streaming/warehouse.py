"""A streaming warehouse for the dashboard that applies deliveries, corrections and withdrawals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdesk.operators.articles import drop_undated, select_scored, with_publish_date
from newsdesk.operators.counts import category_counts, daily_counts
from newsdesk.operators.edits import CONTENT_COLUMNS, EDIT_ORDER, edits_to_versions
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ranking import latest_per_key
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.schemas import CATEGORY_STATS, SCORED_SCHEMA
from newsdesk.storage.change_table import ChangeLogTable
from newsdesk.storage.scratch import materialize
from newsdesk.streaming.feeds import start_merge_stream

# Nulls sort first, so any edit takes precedence over all delivered records.
_VERSION_ORDER = (*EDIT_ORDER, "record_id")


@dataclass(frozen=True)
class WarehouseView:
    """The three warehouse tables, derived from one immutable snapshot of the articles."""

    articles: DataFrame

    def read_table(self, table_name: str) -> DataFrame:
        return (
            category_counts(self.articles)
            if table_name == CATEGORY_STATS
            else self.articles
        )

    def daily_counts(self) -> DataFrame:
        return daily_counts(self.articles)

    def latest_mark(self) -> None:
        return None


class StreamingWarehouse:
    """Maintains the current scored version of every article under ``root``.

    A link's current version is its latest edit, or its latest delivery if it has no edits. Each
    record with a null link is a separate article. A batch scores and appends only its own versions
    in one atomic commit. All three tables derive from these, so readers never see a partial batch.
    """

    def __init__(self, spark: SparkSession, root: str, dictionary: SentimentDictionary):
        schema = (
            "article STRUCT<link: STRING, record_id: BIGINT>, "
            f"edited_at TIMESTAMP_NTZ, edit_id BIGINT, record_id BIGINT, {SCORED_SCHEMA}"
        )
        self._root = root
        self._dictionary = dictionary
        self.table = ChangeLogTable(
            spark, f"{root}/article_versions", schema, _get_latest_versions
        )

    def start(
        self, records: DataFrame, edits: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on record and edit streams, allowing duplicate and out-of-order rows."""
        fallback_key = F.when(F.col("link").isNull(), F.col("record_id")).alias(
            "record_id"
        )
        versions = (
            records.select("link", "record_id", *CONTENT_COLUMNS)
            .unionByName(edits_to_versions(edits), allowMissingColumns=True)
            .withColumn("article", F.struct("link", fallback_key))
        )
        return start_merge_stream(
            versions, self.table.segments, self._add, self._root, every
        )

    def read(self) -> WarehouseView:
        """Return a snapshot as of the last committed batch, for ``report`` or ``Dashboard``."""
        return WarehouseView(
            materialize(select_scored(drop_undated(self.table.read())))
        )

    def _add(self, versions: DataFrame, batch_id: int) -> None:
        scored = sentiment_score(with_publish_date(versions), self._dictionary)
        self.table.append(batch_id, select_scored(scored, ["article", *_VERSION_ORDER]))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, "article", _VERSION_ORDER)
