"""Partial warehouse updates: backfilling one year and rescoring after a lexicon change."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.dates import DATE_FORMATS
from newsdesk.functions.text import lowercase_words, split_tokens
from newsdesk.jobs.load_marks import changing
from newsdesk.operators.articles import enrich_articles
from newsdesk.operators.columns import with_column_once
from newsdesk.operators.counts import category_counts
from newsdesk.operators.lexicon import SentimentDictionary, update_lexicon
from newsdesk.operators.lookup import WordSet
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.schemas import ARTICLE_TABLES, CATEGORY_STATS, RAW_NEWS, SENTIMENT_NEWS
from newsdesk.sources.warehouse import BATCH_COLUMN, YEAR_COLUMN, ParquetWarehouse
from newsdesk.sources.word_lists import write_lexicon
from newsdesk.storage.scratch import materialize, staged


def backfill_year(
    records: DataFrame,
    dictionary: SentimentDictionary,
    warehouse: ParquetWarehouse,
    year: int,
    formats: Iterable[str] = DATE_FORMATS.values(),
) -> None:
    """Reload one publication year from ``records``, accepting dates in any of ``formats``.

    Only that year's headlines are scored, and other years' partitions are left untouched.
    """
    candidates = records.where(F.col("date_text").contains(f"{year:04d}"))
    articles = enrich_articles(candidates, dictionary, formats, warehouse.key_columns)
    year_articles = articles.where(F.year("publish_date") == year)
    with staged(year_articles) as staged_articles, changing(
        warehouse, f"backfill of {year}"
    ):
        for table_name in ARTICLE_TABLES:
            warehouse.replace_year(staged_articles, table_name, year)
        warehouse.replace_table(
            category_counts(warehouse.read_table(RAW_NEWS)), CATEGORY_STATS
        )


def apply_lexicon_updates(
    warehouse: ParquetWarehouse,
    lexicon: DataFrame,
    updates: DataFrame,
    new_lexicon_path: str,
    rule_words: DataFrame | None = None,
) -> DataFrame:
    """Rescore stored articles with the updated lexicon, and write it to ``new_lexicon_path``.

    Only headlines containing an updated token are rescored, and only partitions with a changed
    score are rewritten. Returns the changed articles with ``old_sentiment``, ``old_label``,
    ``new_sentiment`` and ``new_label``. Changes are detected against sentiment_news, which is
    written last, so a failed run is safe to retry.
    """
    new_lexicon = materialize(update_lexicon(lexicon, updates))
    dictionary = SentimentDictionary(new_lexicon, rule_words)
    updated_tokens = WordSet(updates.select(F.col("token").alias("word")))

    existing = warehouse.read_with_partitions(SENTIMENT_NEWS).withColumnsRenamed(
        {"sentiment": "old_sentiment", "sentiment_label": "old_label"}
    )
    tokenized = existing.withColumn(
        "_updated", lowercase_words(split_tokens(F.col("headline")))
    )
    with_affected_text = with_column_once(
        updated_tokens.keep(tokenized, "_updated"),
        "_affected_text",
        F.when(F.size("_updated") > 0, F.col("headline")),
    )
    is_unaffected = F.col("_affected_text").isNull()
    rescored = sentiment_score(with_affected_text, dictionary, "_affected_text").select(
        *existing.columns,
        *(
            F.when(is_unaffected, F.col(old)).otherwise(F.col(new)).alias(new)
            for old, new in (
                ("old_sentiment", "sentiment"),
                ("old_label", "sentiment_label"),
            )
        ),
    )

    changes = materialize(rescored.where(F.col("sentiment") != F.col("old_sentiment")))
    partition_key = F.concat_ws("/", YEAR_COLUMN, BATCH_COLUMN)
    in_changed_partition = partition_key.isin(
        changes.agg(F.collect_set(partition_key)).first()[0]
    )
    with changing(warehouse, "rescoring"):
        warehouse.replace_partitions(rescored.where(in_changed_partition), RAW_NEWS)
        warehouse.replace_partitions(
            warehouse.read_with_partitions(RAW_NEWS).where(in_changed_partition),
            SENTIMENT_NEWS,
        )
    write_lexicon(new_lexicon, new_lexicon_path)
    return changes.drop(YEAR_COLUMN, BATCH_COLUMN).withColumnsRenamed(
        {"sentiment": "new_sentiment", "sentiment_label": "new_label"}
    )
