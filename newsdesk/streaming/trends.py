"""Streaming aggregations over news records: daily volume, sentiment and monthly top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdesk.functions.dates import is_late
from newsdesk.functions.labels import NEGATIVE, label_counts
from newsdesk.operators.articles import filter_dated_articles
from newsdesk.operators.counts import order_by_count_desc
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ranking import top_k
from newsdesk.operators.selection import filter_categories
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.operators.words import word_counts
from newsdesk.session import default_settings
from newsdesk.storage.merged_table import PartitionedMergeTable
from newsdesk.streaming.feeds import LARGE_STATE_CONFIG, start_merge_stream


class StreamingDailyTrend:
    """Counts articles per category and day, updating past days as late records arrive.

    The state store holds one row per category and day, regardless of record volume.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = (
            "category STRING, publish_date DATE, count BIGINT, late_count BIGINT, "
            "last_received_at TIMESTAMP_NTZ"
        )
        self._root = root
        self.table = PartitionedMergeTable(
            spark, f"{root}/daily_trend", schema, F.year("publish_date")
        )

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of news records."""
        keys = ["category", "publish_date"]
        is_late_record = is_late(F.col("publish_date"), F.col("received_at"))
        daily_stats = (
            filter_dated_articles(records)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("count"),
                F.count_if(is_late_record).alias("late_count"),
                F.max("received_at").alias("last_received_at"),
            )
        )
        return start_merge_stream(
            daily_stats,
            self.table,
            lambda df, batch_id: self.table.upsert(batch_id, df, keys),
            self._root,
            every,
        )

    def read(self) -> DataFrame:
        """Return the current daily counts per category."""
        return self.table.read()


class StreamingSentimentTrend:
    """Aggregates volume and sentiment per category over sliding windows of delivery time.

    Records are pre-aggregated per slide interval, so only the partial sums are replicated across
    overlapping windows. Scores are summed as decimals, so means do not depend on batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: SentimentDictionary,
        slide_hours: int = 6,
        slides_per_window: int = 4,
    ):
        schema = (
            "window_start TIMESTAMP_NTZ, category STRING, count BIGINT, negative BIGINT, "
            "score_sum DECIMAL(18,4)"
        )
        self._root = root
        self._dictionary = dictionary
        self._slide = f"{slide_hours} hours"
        self._length = f"{slide_hours * slides_per_window} hours"
        self.table = PartitionedMergeTable(
            spark, f"{root}/mood_windows", schema, F.year("window_start")
        )

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of news records."""
        articles = filter_categories(filter_dated_articles(records))
        headlines = articles.select("received_at", "category", "headline")
        return start_merge_stream(headlines, self.table, self._add, self._root, every)

    def read(self) -> DataFrame:
        """Return ``count``, ``negative`` and ``mean_sentiment`` per window and category."""
        mean = F.col("score_sum").cast("double") / F.col("count")
        return self.table.read().withColumn("mean_sentiment", mean).drop("score_sum")

    def _add(self, articles: DataFrame, batch_id: int) -> None:
        window_deltas = (
            sentiment_score(articles, self._dictionary)
            .groupBy(
                F.window("received_at", self._slide)["start"].alias("slide"), "category"
            )
            .agg(
                F.count("*").alias("count"),
                *label_counts(NEGATIVE),
                F.sum(F.col("sentiment").cast("decimal(5,4)")).alias("score_sum"),
            )
            .withColumn(
                "window_start", F.window("slide", self._length, self._slide)["start"]
            )
            .drop("slide")
        )
        self.table.add(batch_id, window_deltas, ["window_start", "category"])


class StreamingTopWords:
    """Maintains the ``k`` most frequent content words per publication month.

    Counts only increase, so a month's new top-k can be computed from its previous top-k and the
    words updated in the batch. The full counts stay in the state store and are never scanned.
    """

    def __init__(
        self, spark: SparkSession, root: str, stopwords: DataFrame, k: int = 30
    ):
        schema = "month_end DATE, rank INT, word STRING, count BIGINT"
        self._root = root
        self._stopwords = stopwords
        self._k = k
        self.table = PartitionedMergeTable(
            spark, f"{root}/top_words", schema, F.year("month_end")
        )

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of news records."""
        articles = filter_categories(filter_dated_articles(records))
        with_month = articles.withColumn("month_end", F.last_day("publish_date"))
        counts = word_counts(with_month, self._stopwords, ["month_end"])

        def merge_batch(updated_counts: DataFrame, batch_id: int) -> None:
            self.table.merge(
                batch_id, self._leaders(updated_counts), self._refresh_lists
            )

        with default_settings(records.sparkSession, LARGE_STATE_CONFIG):
            return start_merge_stream(
                counts, self.table, merge_batch, self._root, every
            )

    def read(self) -> DataFrame:
        """Return the current top words for each month."""
        return self.table.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_k(counts, order_by_count_desc("word"), self._k, ["month_end"])

    def _refresh_lists(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = existing.unionByName(updates).groupBy("month_end", "word")
        return self._leaders(candidates.agg(F.max("count").alias("count")))
