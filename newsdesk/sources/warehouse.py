"""Warehouse protocols and Parquet storage for raw_news, sentiment_news and category_stats."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsdesk.operators.counts import daily_counts
from newsdesk.schemas import ARTICLE_TABLES, RAW_NEWS, WAREHOUSE_SCHEMAS
from newsdesk.storage.files import StorageDirectory
from newsdesk.storage.scratch import ScratchDirectory

YEAR_COLUMN = "publish_year"
BATCH_COLUMN = "load_batch"
_REWRITES_DIR = "_rewrites"
_MARKERS_DIR = "_marks"


class ReadableWarehouse(Protocol):
    """Read-only warehouse interface used by dashboards."""

    def read_table(self, name: str) -> DataFrame:
        """Read a full table."""

    def daily_counts(self) -> DataFrame:
        """Count articles per category and day, pushing the aggregation down to the backend."""

    def latest_mark(self) -> tuple[int, str] | None:
        """Return the number and text of the latest load marker, or None if there is none."""


class Warehouse(ReadableWarehouse, Protocol):
    """Read-write warehouse interface used by loads and checks."""

    def table_names(self) -> list[str]:
        """List the warehouse tables that exist."""

    def drafted(self, articles: DataFrame) -> AbstractContextManager[DataFrame]:
        """Materialize and stage articles for ``replace_table`` without modifying any table."""

    def replace_table(self, df: DataFrame, name: str) -> None:
        """Overwrite the table with the rows of ``df``."""

    def read_query(self, sql: str) -> DataFrame:
        """Run a SQL query against the warehouse tables."""

    def add_mark(self, number: int, text: str) -> None:
        """Write a load marker atomically."""


class ParquetWarehouse:
    """Warehouse backed by a directory of plain Parquet tables.

    The article tables are partitioned by publication year and load batch, so a single year or
    batch can be overwritten without affecting other partitions.
    ``key_schema`` declares key columns to store with each article alongside the standard five.
    """

    def __init__(self, spark: SparkSession, root: str, key_schema: str | None = None):
        self.spark = spark
        self.root = StorageDirectory(spark, root)
        self.key_columns = StructType.fromDDL(key_schema).names if key_schema else []
        self._schemas = {
            name: (
                f"{key_schema}, {schema}"
                if key_schema and name in ARTICLE_TABLES
                else schema
            )
            for name, schema in WAREHOUSE_SCHEMAS.items()
        }
        self._drafts: dict[DataFrame, StorageDirectory] = {}

    def table_names(self) -> list[str]:
        return [name for name in self.root.names() if name in self._schemas]

    @contextmanager
    def drafted(self, articles: DataFrame) -> Iterator[DataFrame]:
        """Stage articles in the table layout, so the first ``replace_table`` only moves files."""
        with ScratchDirectory(self.spark, "_draft", self.root) as staging_dir:
            self._article_writer(articles, RAW_NEWS, "full").parquet(staging_dir.path)
            staged_df = self.spark.read.schema(self._schemas[RAW_NEWS]).parquet(
                staging_dir.path
            )
            self._drafts = {staged_df: staging_dir}
            yield staged_df

    def replace_table(self, df: DataFrame, name: str) -> None:
        table_dir = self.root / name
        staging_dir = self._drafts.pop(df, None)
        if name in ARTICLE_TABLES:
            self._note_rewrite(name)
            writer = self._article_writer(
                df.limit(0) if staging_dir else df, name, "full"
            )
        else:
            writer = df.select(self._columns(name)).write
        writer.parquet(table_dir.path, mode="overwrite")
        for year_partition in staging_dir.names() if staging_dir else []:
            (staging_dir / year_partition).move_to(table_dir / year_partition)

    def read_table(self, name: str) -> DataFrame:
        if name in ARTICLE_TABLES:
            return self.read_with_partitions(name).drop(YEAR_COLUMN, BATCH_COLUMN)
        return self.spark.read.schema(self._schemas[name]).parquet(
            (self.root / name).path
        )

    def read_query(self, sql: str) -> DataFrame:
        existing_tables = self.table_names()
        for name in self._schemas:
            if name in existing_tables:
                self.read_table(name).createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)
        return self.spark.sql(sql)

    def daily_counts(self) -> DataFrame:
        return daily_counts(self.read_table(RAW_NEWS))

    def latest_mark(self) -> tuple[int, str] | None:
        names = (self.root / _MARKERS_DIR).names()
        return (
            (int(names[-1]), (self.root / _MARKERS_DIR).read_note(names[-1]))
            if names
            else None
        )

    def add_mark(self, number: int, text: str) -> None:
        (self.root / _MARKERS_DIR).add_note(f"{number:010d}", text)

    def read_with_partitions(self, name: str) -> DataFrame:
        """Read an article table with ``publish_year`` and ``load_batch`` for partition pruning."""
        schema = f"{self._schemas[name]}, {YEAR_COLUMN} INT, {BATCH_COLUMN} STRING"
        return self.spark.read.schema(schema).parquet((self.root / name).path)

    def revision(self) -> int:
        """Return a counter that increases when articles are overwritten, but not on appends."""
        return len((self.root / _REWRITES_DIR).names())

    def append_batch(self, articles: DataFrame, name: str, batch: str) -> None:
        """Append a batch to an article table. A retry overwrites the earlier attempt."""
        writer = self._article_writer(articles, name, batch)
        self._overwrite_written_partitions(writer, name)

    def replace_partitions(self, df: DataFrame, name: str) -> None:
        """Overwrite the partitions in ``df``: complete partitions from ``read_with_partitions``."""
        self._note_rewrite(name)
        writer = df.select(
            *self._columns(name), YEAR_COLUMN, BATCH_COLUMN
        ).write.partitionBy(YEAR_COLUMN, BATCH_COLUMN)
        self._overwrite_written_partitions(writer, name)

    def replace_year(self, articles: DataFrame, name: str, year: int) -> None:
        """Overwrite the ``year`` partition with ``articles``, clearing it if they are empty."""
        self._note_rewrite(name)
        (
            articles.select(self._columns(name))
            .withColumn(BATCH_COLUMN, F.lit("backfill"))
            .write.partitionBy(BATCH_COLUMN)
            .option("partitionOverwriteMode", "static")
            .parquet(
                (self.root / name / f"{YEAR_COLUMN}={year}").path, mode="overwrite"
            )
        )

    def _note_rewrite(self, name: str) -> None:
        if (self.root / name).exists():
            (self.root / _REWRITES_DIR).add_note(str(self.revision()))

    def _columns(self, name: str) -> Sequence[str]:
        return StructType.fromDDL(self._schemas[name]).names

    def _article_writer(
        self, articles: DataFrame, name: str, batch: str
    ) -> DataFrameWriter:
        return (
            articles.select(self._columns(name))
            .withColumns(
                {YEAR_COLUMN: F.year("publish_date"), BATCH_COLUMN: F.lit(batch)}
            )
            .write.partitionBy(YEAR_COLUMN, BATCH_COLUMN)
            .option("partitionOverwriteMode", "static")
        )

    def _overwrite_written_partitions(self, writer: DataFrameWriter, name: str) -> None:
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            (self.root / name).path, mode="overwrite"
        )
