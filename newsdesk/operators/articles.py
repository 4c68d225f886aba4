"""Transform raw records into articles. An article is a record with a valid publication date."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.dates import (
    DATE_FORMATS,
    DAY_FORMAT,
    date_to_timestamp,
    parse_publish_date,
    parse_timestamp,
    to_publish_date,
)
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.schemas import ARTICLE_COLUMNS, SCORED_COLUMNS


def with_publish_date(
    records: DataFrame, formats: Iterable[str] = (DAY_FORMAT,)
) -> DataFrame:
    """Parse ``date_text`` into ``publish_date``, which is null if none of ``formats`` match."""
    return records.withColumn(
        "publish_date", parse_publish_date(F.col("date_text"), formats)
    )


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``publish_date``. A load keeps all other rows, including duplicates."""
    return df.where(F.col("publish_date").isNotNull())


def filter_dated_articles(
    records: DataFrame, formats: Iterable[str] = (DAY_FORMAT,)
) -> DataFrame:
    """Return the records with a parseable date, keeping all columns and adding ``publish_date``."""
    return drop_undated(with_publish_date(records, formats))


def select_articles(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the unscored article columns."""
    return df.select(*keep, *ARTICLE_COLUMNS)


def select_scored(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the columns of the warehouse article tables."""
    return df.select(*keep, *SCORED_COLUMNS)


def select_labels(df: DataFrame) -> DataFrame:
    """Select the columns needed for the sentiment breakdown."""
    return df.select("category", "sentiment_label")


def select_headlines(df: DataFrame) -> DataFrame:
    """Select the columns needed for the word cloud."""
    return df.select("category", "headline")


def enrich_articles(
    records: DataFrame,
    dictionary: SentimentDictionary,
    formats: Iterable[str] = (DAY_FORMAT,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run a load's transform step: parse dates, project, score and label, without a shuffle."""
    articles = select_articles(filter_dated_articles(records, formats), keep)
    return select_scored(sentiment_score(articles, dictionary), keep)


def classify_dates(
    records: DataFrame, formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Add the name of the first of ``formats`` matching ``date_text``, and the parsed values.

    ``kept`` flags the records that the standard load accepts. Other records with a non-null
    ``date_form`` could be recovered by accepting more formats.
    """
    timestamps = {
        name: parse_timestamp(F.col("date_text"), fmt) for name, fmt in formats.items()
    }
    matched_format = F.coalesce(
        *(F.when(ts.isNotNull(), name) for name, ts in timestamps.items())
    )
    standard_formats = [name for name, fmt in formats.items() if fmt == DAY_FORMAT]
    return (
        records.withColumns(
            {
                "date_form": matched_format,
                "published_at": F.coalesce(*timestamps.values()),
            }
        )
        .withColumn("publish_date", to_publish_date(F.col("published_at")))
        .withColumn("day_start", date_to_timestamp(F.col("publish_date")))
        .withColumn("kept", F.col("date_form").isin(standard_formats).eqNullSafe(True))
    )
