"""Access to a data directory's input tables and the derived DataFrames shared by queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.jobs.etl import publish_warehouse
from newsdesk.operators.articles import filter_dated_articles, enrich_articles
from newsdesk.operators.lexicon import SentimentDictionary, resolve_lexicon
from newsdesk.operators.selection import filter_categories
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.sources.tables import read_input
from newsdesk.sources.warehouse import ParquetWarehouse
from newsdesk.storage.scratch import make_scratch_path


class InputTables:
    """Reads the tables in ``data_dir`` on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = data_dir
        self._dictionary = None

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self._data_dir, name)

    def records(self) -> DataFrame:
        """Return all raw news records."""
        return self.table("news_records")

    def headlines(self) -> DataFrame:
        """Return ``(record_id, headline)`` for all records, including those with no valid date."""
        return self.records().select("record_id", "headline")

    def articles(self) -> DataFrame:
        """Return the records with a valid date."""
        return filter_dated_articles(self.records())

    def categorised(self) -> DataFrame:
        """Return the articles with a non-null category, the only ones the dashboard can show."""
        return filter_categories(self.articles())

    def scored(self) -> DataFrame:
        """Return the categorised articles with ``sentiment`` and ``sentiment_label`` columns."""
        return sentiment_score(self.categorised(), self.dictionary())

    def lexicon(self) -> DataFrame:
        return resolve_lexicon(self.table("lexicon_entries"))

    def dictionary(self) -> SentimentDictionary:
        if self._dictionary is None:
            self._dictionary = SentimentDictionary(
                self.lexicon(), self.table("rule_words")
            )
        return self._dictionary

    def stopwords(self) -> DataFrame:
        return self.table("stop_words")

    def filters(self) -> DataFrame:
        return self.table("dashboard_filters")

    def load_warehouse(self, keep_record_ids: bool = False) -> ParquetWarehouse:
        """Load all articles into a new warehouse in the session's shared scratch directory."""
        key_schema = "record_id BIGINT" if keep_record_ids else None
        warehouse = ParquetWarehouse(
            self.spark, make_scratch_path(self.spark, "warehouse"), key_schema
        )
        articles = enrich_articles(
            self.records(), self.dictionary(), keep=warehouse.key_columns
        )
        publish_warehouse(articles, warehouse)
        return warehouse
