"""Compute the five dashboard panels from a single warehouse load.

The panels show article counts per category, article volume over time, sentiment distribution, the
busiest days, and the most frequent headline terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.jobs.load_marks import one_load
from newsdesk.operators import counts, terms, trends
from newsdesk.operators.articles import select_headlines, select_labels
from newsdesk.operators.selection import (
    Categories,
    distinct_categories,
    filter_categories,
    first_headlines,
    expand_by_filter,
)
from newsdesk.schemas import CATEGORY_STATS, RAW_NEWS, SCORED_COLUMNS, SENTIMENT_NEWS
from newsdesk.sources.warehouse import ReadableWarehouse
from newsdesk.storage.scratch import materialize

# Maps each panel name to its grouping column other than category.
PANEL_ITEMS = {
    "category": None,
    "trend": "publish_date",
    "sentiment": "sentiment_label",
    "busiest_day": "publish_date",
    "term": "term",
}

Panels = dict[str, DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """Article counts per category, per category and day, and per category and label."""

    categories: DataFrame
    trend: DataFrame
    labels: DataFrame


def load_snapshot(
    warehouse: ReadableWarehouse, categories: Categories = None
) -> Snapshot:
    """Materialize the counts from a single completed load, or raise if that is not possible.

    Later loads do not affect the snapshot. If ``categories`` is given, only those are read;
    otherwise all categories are counted, including null.
    """
    with one_load(warehouse):
        labels = counts.sentiment_by_category(
            select_labels(warehouse.read_table(SENTIMENT_NEWS))
        )
        dfs = [warehouse.read_table(CATEGORY_STATS), warehouse.daily_counts(), labels]
        if categories is not None:
            dfs = [filter_categories(df, categories) for df in dfs]
        return Snapshot(*map(materialize, dfs))


class Dashboard:
    """Serves panels for any category selection and resolution without rescanning the articles.

    In addition to the snapshot, it caches each category's headline unigram and bigram counts and
    its first 100 headlines. Headlines are ordered by the warehouse's key columns if it has any,
    and otherwise by date.
    """

    def __init__(self, warehouse: ReadableWarehouse, stopwords: DataFrame):
        self._stopwords = stopwords
        self.refresh(warehouse)

    def refresh(self, warehouse: ReadableWarehouse | None = None) -> None:
        """Reload the cached data from the current warehouse, or from a newer release if given.

        If the data does not come from a single completed load, raise and leave the cache unchanged.
        """
        warehouse = warehouse or self._warehouse
        with one_load(warehouse):
            articles = filter_categories(warehouse.read_table(RAW_NEWS))
            key_cols = [name for name in articles.columns if name not in SCORED_COLUMNS]
            sort_cols = [*key_cols, "publish_date", "headline"]
            headlines = materialize(
                first_headlines(articles, sort_cols, by=["category"])
            )
            spellings = materialize(
                terms.spelling_counts(articles, self._stopwords, ["category"])
            )
            snapshot = load_snapshot(warehouse)
        self._warehouse, self.snapshot, self._spellings = warehouse, snapshot, spellings
        self._first_headlines, self._order = headlines, sort_cols

    def options(self) -> DataFrame:
        """Return the categories available for filtering."""
        return distinct_categories(self.snapshot.categories)

    def report(self, categories: Categories = None, resolution: str = "day") -> Panels:
        """Return the five panels for one selection, keyed by the names in ``PANEL_ITEMS``."""
        spellings = counts.sum_counts(
            filter_categories(self._spellings, categories), "spelling"
        )
        return _build_panels(self.snapshot, spellings, categories, resolution)

    def previews(
        self, categories: Categories = None, resolution: str = "day"
    ) -> Panels:
        """Return a preview of each of the five panels for one selection.

        The previews contain the top five categories, the time series of the first selected
        category that exists (falling back to the largest), the label totals, the five busiest
        days, and 30 terms from the first 100 headlines.
        """
        snapshot = self.snapshot
        series = trends.trend(snapshot.trend, categories, resolution)
        daily_counts = filter_categories(snapshot.trend, categories)
        headlines = filter_categories(self._first_headlines, categories)
        return {
            "category": counts.top_selected_categories(snapshot.categories, categories),
            "trend": trends.category_series(series, self._first_known(categories)),
            "sentiment": counts.sentiment_totals(
                filter_categories(snapshot.labels, categories)
            ),
            "busiest_day": counts.busiest_days(daily_counts, counts.PREVIEW_DAYS),
            "term": terms.preview_terms(headlines, self._stopwords, self._order),
        }

    def _first_known(self, categories: Categories) -> str | None:
        if not categories:
            return None
        known = {
            row["category"]
            for row in filter_categories(self.options(), categories).collect()
        }
        return next((name for name in categories if name in known), None)

    def report_per_filter(self, filters: DataFrame) -> Panels:
        """Return the five panels for all ``(filter_id, categories, resolution)`` rows at once."""
        snapshot = self.snapshot
        daily_counts = expand_by_filter(snapshot.trend, filters)
        return {
            "category": expand_by_filter(snapshot.categories, filters),
            "trend": trends.resample(daily_counts, F.col("resolution"), ["filter_id"]),
            "sentiment": expand_by_filter(snapshot.labels, filters),
            "busiest_day": counts.busiest_days(daily_counts, by=["filter_id"]),
            "term": terms.cloud_terms_per_filter(self._spellings, filters),
        }


def report(
    warehouse: ReadableWarehouse,
    stopwords: DataFrame,
    categories: Categories = None,
    resolution: str = "day",
) -> Panels:
    """Return the five panels for one selection, reading only its rows from one completed load."""
    with one_load(warehouse):
        headlines = filter_categories(
            select_headlines(warehouse.read_table(RAW_NEWS)), categories
        )
        spellings = terms.spelling_counts(headlines, stopwords)
        # Building the word cloud materializes its counts, so no panel reads the warehouse later.
        return _build_panels(
            load_snapshot(warehouse, categories), spellings, categories, resolution
        )


def _build_panels(
    snapshot: Snapshot, spellings: DataFrame, categories: Categories, resolution: str
) -> Panels:
    return {
        "category": filter_categories(snapshot.categories, categories),
        "trend": trends.trend(snapshot.trend, categories, resolution),
        "sentiment": filter_categories(snapshot.labels, categories),
        "busiest_day": counts.busiest_days(
            filter_categories(snapshot.trend, categories)
        ),
        "term": terms.cloud_terms(spellings),
    }


def sort_for_display(name: str, panel: DataFrame) -> DataFrame:
    """Sort a panel for display: the trend by date, all others by count descending."""
    if name == "trend":
        return counts.sort_chronologically(panel)
    return panel.orderBy(F.desc("count"), *panel.columns)


def union_panels(panels: Panels, by: Sequence[str] = ()) -> DataFrame:
    """Union the panels into one ``(panel, category, item, count)`` table, null where unused."""

    def align_schema(name: str, panel: DataFrame) -> DataFrame:
        category, item = (
            (F.col(column) if column in panel.columns else F.lit(None)).cast("string")
            for column in ("category", PANEL_ITEMS[name])
        )
        return panel.select(
            *by,
            F.lit(name).alias("panel"),
            category.alias("category"),
            item.alias("item"),
            "count",
        )

    return reduce(
        DataFrame.unionByName, (align_schema(*entry) for entry in panels.items())
    )
