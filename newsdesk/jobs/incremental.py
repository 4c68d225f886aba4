"""Incremental batch loads that append new records without rewriting existing ones."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.dates import DAY_FORMAT
from newsdesk.functions.labels import NEGATIVE, POSITIVE, label_counts
from newsdesk.jobs.load_marks import changing
from newsdesk.operators.articles import enrich_articles
from newsdesk.operators.counts import order_by_count_desc, sum_counts
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ranking import top_k
from newsdesk.operators.selection import filter_categories
from newsdesk.operators.terms import CLOUD_TERMS, term_counts, word_spelling_counts
from newsdesk.schemas import CATEGORY_STATS, RAW_NEWS, SENTIMENT_NEWS
from newsdesk.sources.tables import write_table
from newsdesk.sources.warehouse import BATCH_COLUMN, ParquetWarehouse
from newsdesk.storage.merged_table import BatchId, PartitionedMergeTable
from newsdesk.storage.scratch import ScratchDirectory

log = logging.getLogger(__name__)

DAILY_SUMMARY = "daily_summary"
_COUNTS_SCHEMA = (
    "category STRING, publish_date DATE, count BIGINT, positive BIGINT, negative BIGINT"
)


@contextmanager
def yearly_batches(records: DataFrame) -> Iterator[list[tuple[int, DataFrame]]]:
    """Split a backlog into one batch per calendar year of ``received_at``, oldest first.

    The records are partitioned to scratch storage in one pass, so each batch scans only its own
    rows. The batches are valid only inside the ``with`` block.
    """
    spark = records.sparkSession
    with ScratchDirectory(spark, "batches") as tmp_dir:
        with_year = records.withColumn("received", F.year("received_at"))
        with_year.write.partitionBy("received").parquet(tmp_dir.path)
        yield [
            (
                year,
                spark.read.schema(records.schema).parquet(
                    (tmp_dir / f"received={year}").path
                ),
            )
            for year in sorted(map(int, tmp_dir.partition_values("received")))
        ]


class IncrementalLoader:
    """Appends batches of records to a warehouse and maintains its ``daily_summary`` table.

    Loads are idempotent: each write overwrites any earlier attempt at the same batch, and the
    batch is marked as loaded last. After a failure, retry the batch. A later full refresh is
    assumed to include previously loaded batches, so they remain marked as loaded.
    """

    def __init__(self, warehouse: ParquetWarehouse, dictionary: SentimentDictionary):
        self._warehouse = warehouse
        self._dictionary = dictionary
        self._loaded = warehouse.root / "loaded_batches"
        self._summary = warehouse.root / DAILY_SUMMARY

    def loaded_batches(self) -> list[str]:
        """Return the IDs of the fully loaded batches."""
        return self._loaded.names()

    def load(
        self,
        batch_id: BatchId,
        records: DataFrame,
        formats: Sequence[str] = (DAY_FORMAT,),
    ) -> bool:
        """Score and append a batch. Skip it and return False if it is already loaded."""
        batch_id = str(batch_id)
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", batch_id):
            raise ValueError(
                f"a batch name may hold letters, digits and _.- only, not {batch_id!r}"
            )
        if batch_id in self.loaded_batches():
            log.info("batch %s is loaded already", batch_id)
            return False
        warehouse = self._warehouse
        partition = f"delivery-{batch_id}"
        articles = enrich_articles(
            records, self._dictionary, formats, warehouse.key_columns
        )
        with changing(warehouse, f"batch {batch_id}"):
            warehouse.append_batch(articles, RAW_NEWS, partition)
            scored = warehouse.read_with_partitions(RAW_NEWS).where(
                F.col(BATCH_COLUMN) == partition
            )
            warehouse.append_batch(scored, SENTIMENT_NEWS, partition)
            self._merge_counts(partition)
        self._loaded.add_note(batch_id)
        return True

    def daily_summary(self) -> DataFrame:
        """Return the article, label and source batch counts per category and day."""
        schema = f"{_COUNTS_SCHEMA}, batches INT"
        return self._warehouse.spark.read.schema(schema).parquet(self._summary.path)

    def _merge_counts(self, partition: str) -> None:
        """Write this batch's counts, then aggregate all batches into the two summary tables.

        A full refresh, backfill or rescoring invalidates the stored counts, so the next batch
        recomputes them once from the stored labels.
        """
        warehouse = self._warehouse
        counts_dir = (
            warehouse.root / "batch_counts" / f"revision-{warehouse.revision()}"
        )
        counted = [
            name
            for name in counts_dir.partition_values(BATCH_COLUMN)
            if name != partition
        ]
        (
            warehouse.read_with_partitions(SENTIMENT_NEWS)
            .where(~F.col(BATCH_COLUMN).isin(counted))
            .groupBy(BATCH_COLUMN, "category", "publish_date")
            .agg(F.count("*").alias("count"), *label_counts(POSITIVE, NEGATIVE))
            .write.partitionBy(BATCH_COLUMN)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(counts_dir.path, mode="overwrite")
        )
        summary = (
            warehouse.spark.read.schema(_COUNTS_SCHEMA)
            .parquet(counts_dir.path)
            .groupBy("category", "publish_date")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("count", "positive", "negative")
                ),
                F.count("*").cast("int").alias("batches"),
            )
        )
        daily = filter_categories(
            write_table(summary, warehouse.root.path, DAILY_SUMMARY)
        )
        warehouse.replace_table(sum_counts(daily, "category"), CATEGORY_STATS)


class WordStatistics:
    """Persisted running counts per spelling, from which the top terms are computed on demand.

    Spellings are stored rather than terms because a plural's singular form may only appear in a
    later batch.
    """

    def __init__(self, spark: SparkSession, path: str, stopwords: DataFrame):
        self._table = PartitionedMergeTable(
            spark, path, "spelling STRING, count BIGINT"
        )
        self._stopwords = stopwords

    def add(self, batch_id: BatchId, articles: DataFrame) -> None:
        """Merge a batch's headline word counts, unless the batch has already been merged."""
        if not self._table.has_merged(batch_id):
            counts = self._table.read().unionByName(
                word_spelling_counts(articles, self._stopwords)
            )
            self._table.rewrite(batch_id, None, sum_counts(counts, "spelling"))

    def leading_terms(self, k: int = CLOUD_TERMS) -> DataFrame:
        """Return ``(rank, term, count)`` for the ``k`` most frequent single-word terms so far."""
        top_terms = top_k(
            term_counts(self._table.read()), order_by_count_desc("term"), k
        )
        return top_terms.select("rank", "term", "count")
