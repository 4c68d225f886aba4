"""Article counts and rankings by category, day and label. Ties are broken by ascending key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from newsdesk.operators.ranking import SortOrder, top_k, with_rank
from newsdesk.operators.selection import Categories, filter_categories

TOP_CATEGORIES = 5
BUSIEST_DAYS = 10
PREVIEW_DAYS = 5


def order_by_count_desc(tie_breaker: str) -> SortOrder:
    """Return the sort order for all rankings here: ``count`` descending, then ``tie_breaker``."""
    return [F.desc("count"), tie_breaker]


def sum_counts(counts: DataFrame, *by: str) -> DataFrame:
    """Roll up the ``count`` column to the coarser grouping ``by``."""
    return counts.groupBy(*by).agg(F.sum("count").alias("count"))


def record_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_count`` of ``df``."""
    return df.agg(F.count("*").alias("row_count"))


def observe_record_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return an observed ``df`` and a function that gets its row count after an action has run.

    Rows are counted during the action, which avoids a second scan.
    """
    observation = Observation()

    def get_row_count() -> int:
        try:
            return observation.get["rows"]
        except (KeyError, Py4JJavaError):
            # Spark loses the observed metric when it prunes an empty stage from the plan.
            return record_count(df).first()["row_count"]

    return df.observe(observation, F.count("*").alias("rows")), get_row_count


def category_counts(articles: DataFrame) -> DataFrame:
    """Return ``(category, count)``, excluding articles without a category."""
    return filter_categories(articles).groupBy("category").count()


def daily_counts(articles: DataFrame) -> DataFrame:
    """Return ``(category, publish_date, count)``, treating the null category as its own group."""
    return articles.groupBy("category", "publish_date").count()


def sentiment_by_category(scored: DataFrame) -> DataFrame:
    """Return ``(category, sentiment_label, count)`` for the combinations present in the data."""
    return scored.groupBy("category", "sentiment_label").count()


def sentiment_totals(label_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the output of ``sentiment_by_category`` per label."""
    return sum_counts(label_counts, *by, "sentiment_label")


def day_totals(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the output of ``daily_counts`` per day."""
    return sum_counts(daily, *by, "publish_date")


def rank_categories(stats: DataFrame) -> DataFrame:
    """Return all categories with their ``rank``, sorted by rank."""
    return with_rank(stats, order_by_count_desc("category")).orderBy("rank")


def top_categories(
    stats: DataFrame, k: int = TOP_CATEGORIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` categories by count, with their ``rank``."""
    return top_k(stats, order_by_count_desc("category"), k, by)


def top_selected_categories(
    stats: DataFrame, categories: Categories, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top ``k`` of the selected categories by count."""
    return top_categories(filter_categories(stats, categories), k)


def sort_chronologically(series: DataFrame) -> DataFrame:
    """Sort a time series by date and category for plotting."""
    return series.orderBy("publish_date", "category")


def busiest_days(
    daily: DataFrame, k: int = BUSIEST_DAYS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` days with the most articles, with their ``rank``."""
    return top_k(day_totals(daily, by), order_by_count_desc("publish_date"), k, by)
