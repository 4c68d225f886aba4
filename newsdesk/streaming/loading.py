"""Streaming ingestion of records into an articles table, and of JSON lines into category counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsdesk.functions.labels import label_counts
from newsdesk.jobs.intake import (
    QUARANTINE,
    classify_lines,
    select_loaded_articles,
    select_quarantined_lines,
)
from newsdesk.operators.articles import enrich_articles, with_publish_date
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.selection import filter_categories
from newsdesk.schemas import SCORED_SCHEMA
from newsdesk.storage.merged_table import PartitionedMergeTable
from newsdesk.storage.scratch import staged
from newsdesk.streaming.feeds import (
    read_batches,
    build_checkpointed_writer,
    start_merge_stream,
    write_batch,
)


class StreamingArticleLoader:
    """Scores incoming records, writes them under ``root``, and quarantines undated records."""

    def __init__(self, spark: SparkSession, root: str, dictionary: SentimentDictionary):
        self._spark = spark
        self._root = root
        self._dictionary = dictionary
        self._articles_path = f"{root}/articles"
        self.quarantine_path = f"{root}/{QUARANTINE}"

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream of news records."""
        return (
            build_checkpointed_writer(records, self._root, every)
            .foreachBatch(self._store)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the scored articles loaded so far, including ``record_id``."""
        return read_batches(
            self._spark, self._articles_path, f"record_id BIGINT, {SCORED_SCHEMA}"
        )

    def _store(self, records: DataFrame, batch: int) -> None:
        undated = with_publish_date(records).where(F.col("publish_date").isNull())
        write_batch(undated.drop("publish_date"), self.quarantine_path, batch)
        articles = enrich_articles(records, self._dictionary, keep=["record_id"])
        write_batch(articles, self._articles_path, batch)


class StreamingCategoryStats:
    """Counts articles and sentiment labels in incoming JSON lines and quarantines invalid lines."""

    def __init__(self, spark: SparkSession, root: str, dictionary: SentimentDictionary):
        schema = "category STRING, count BIGINT, positive BIGINT, neutral BIGINT, negative BIGINT"
        self._root = root
        self._dictionary = dictionary
        self.table = PartitionedMergeTable(spark, f"{root}/live_category_stats", schema)
        self.quarantine_path = f"{root}/{QUARANTINE}"

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on a stream returned by ``stream_lines``."""
        return start_merge_stream(lines, self.table, self._count, self._root, every)

    def read(self) -> DataFrame:
        """Return the running counts per category."""
        return self.table.read()

    def _count(self, lines: DataFrame, batch: int) -> None:
        with staged(classify_lines(lines, self._dictionary)) as classified:
            write_batch(
                select_quarantined_lines(classified, lines.columns),
                self.quarantine_path,
                batch,
            )
            articles = filter_categories(select_loaded_articles(classified))
            counts = articles.groupBy("category").agg(
                F.count("*").alias("count"), *label_counts()
            )
            self.table.add(batch, counts, ["category"])
