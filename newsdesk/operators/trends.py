"""Time series of article counts.

All operators build on ``daily_counts``, so a category's window partition holds at most one row
per day, regardless of how many articles the category has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.operators.counts import sum_counts, top_categories
from newsdesk.operators.selection import Categories, filter_categories

# Length of each calendar period in months. Any other resolution is treated as daily.
PERIOD_MONTHS = {"month": 1, "year": 12}


def _period_months(resolution: Column) -> Column:
    months_by_resolution = F.create_map(
        *(F.lit(item) for pair in PERIOD_MONTHS.items() for item in pair)
    )
    return F.try_element_at(months_by_resolution, resolution)


def fill_missing_periods(
    series: DataFrame,
    by: Sequence[str],
    end_col: str,
    value_cols: Sequence[str],
    months: Column,
) -> DataFrame:
    """Insert the missing periods between each group's first and last, with null ``value_cols``.

    ``end_col`` holds the last day of a period that is ``months`` long. Groups for which
    ``months`` is null are left unchanged.
    """
    next_end = F.lead(end_col).over(Window.partitionBy(*by).orderBy(end_col))
    num_missing = F.coalesce(
        (F.months_between(next_end, end_col) / months).cast("int") - 1, F.lit(0)
    )
    is_filled = F.col("_step") > 0
    filled_end = F.last_day(F.add_months(end_col, F.col("_step") * months))
    return (
        series.withColumn("_missing", num_missing)
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_missing")))
        .withColumn(end_col, F.when(is_filled, filled_end).otherwise(F.col(end_col)))
        .withColumns({name: F.when(~is_filled, F.col(name)) for name in value_cols})
        .drop("_missing", "_step")
    )


def resample(daily: DataFrame, resolution: Column, by: Sequence[str] = ()) -> DataFrame:
    """Resample each category's series to ``resolution``, which may differ per ``by`` group.

    Months and years are labelled with their last day, and missing periods between the category's
    first and last are zero-filled. A daily series is not gap-filled.
    """
    months = F.col("_months")
    period_end = F.last_day(
        F.add_months(
            F.call_function("trunc", F.col("publish_date"), resolution), months - 1
        )
    )
    periods = daily.withColumn("_months", _period_months(resolution)).withColumn(
        "publish_date", F.coalesce(period_end, "publish_date")
    )
    totals = sum_counts(periods, *by, "category", "_months", "publish_date")
    filled = fill_missing_periods(
        totals, [*by, "category"], "publish_date", ["count"], months
    )
    return filled.fillna(0, ["count"]).drop("_months")


def trend(
    daily: DataFrame, categories: Categories = None, resolution: str = "day"
) -> DataFrame:
    """Return the time series of the selected categories by day, month or year."""
    selected = filter_categories(daily, categories)
    return (
        resample(selected, F.lit(resolution))
        if resolution in PERIOD_MONTHS
        else selected
    )


def monthly_trend(daily: DataFrame) -> DataFrame:
    """Return article counts per category and calendar month."""
    return trend(daily, resolution="month")


def yearly_trend(daily: DataFrame) -> DataFrame:
    """Return article counts per category and calendar year."""
    return trend(daily, resolution="year")


def category_series(series: DataFrame, category: str | None = None) -> DataFrame:
    """Return the time series of one category, defaulting to the largest."""
    if category is not None:
        return series.where(F.col("category") == category)
    top_category = top_categories(
        sum_counts(filter_categories(series), "category"), k=1
    )
    return series.join(F.broadcast(top_category), "category", "left_semi")


def rolling_volume(daily: DataFrame, days: int = 7) -> DataFrame:
    """Zero-fill the daily series and add a trailing mean over ``days`` and a ``running_total``."""
    category_window = Window.partitionBy("category").orderBy("publish_date")
    missing_days = (
        F.datediff(F.lead("publish_date").over(category_window), "publish_date") - 1
    )
    return (
        daily.withColumn("_silent", F.coalesce(missing_days, F.lit(0)))
        .withColumn("_step", F.explode(F.sequence(F.lit(0), "_silent")))
        .select(
            "category",
            F.date_add("publish_date", F.col("_step")).alias("publish_date"),
            F.when(F.col("_step") == 0, F.col("count")).otherwise(0).alias("count"),
        )
        .select(
            "*",
            F.avg("count")
            .over(category_window.rowsBetween(1 - days, 0))
            .alias(f"mean_{days}d"),
            F.sum("count").over(category_window).alias("running_total"),
        )
    )


def detect_volume_spikes(
    daily: DataFrame, baseline_days: int = 28, deviations: int = 3, min_count: int = 3
) -> DataFrame:
    """Return days whose count is more than ``deviations`` standard deviations above the baseline.

    The baseline is the preceding ``baseline_days`` calendar days, with missing days counted as 0,
    so a category needs at least that much history. Both sides of the comparison are squared and
    scaled to integers, which makes it exact.
    """
    category_window = Window.partitionBy("category").orderBy("_day")
    baseline_window = category_window.rangeBetween(-baseline_days, -1)
    count = F.col("count").cast("decimal(15,0)")
    total = F.col("_total").cast("decimal(17,0)")
    sum_squares = F.col("_squares")
    scaled_diff = count * baseline_days - total
    scaled_variance = sum_squares * baseline_days - total * total
    return (
        daily.withColumn("_day", F.unix_date("publish_date"))
        .withColumns(
            {
                "_total": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)),
                "_squares": F.coalesce(
                    F.sum(count * count).over(baseline_window), F.lit(0)
                ),
                "_age": F.col("_day") - F.min("_day").over(category_window),
            }
        )
        .where((F.col("count") >= min_count) & (F.col("_age") >= baseline_days))
        .where(
            (scaled_diff > 0)
            & (scaled_diff * scaled_diff > scaled_variance * deviations**2)
        )
        .select(
            "category",
            "publish_date",
            "count",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def yearly_shares(daily: DataFrame) -> DataFrame:
    """Return each category's yearly article ``share``, ``rank`` and year-over-year ``growth``."""
    yearly = sum_counts(
        daily.withColumn("year", F.year("publish_date")), "year", "category"
    )
    previous_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    year_window = Window.partitionBy("year")
    count = F.col("count")
    previous_count = F.col("previous_count")
    return yearly.withColumn(
        "previous_count", F.coalesce(F.sum(count).over(previous_year_window), F.lit(0))
    ).select(
        "year",
        "category",
        "count",
        (count / F.sum(count).over(year_window)).alias("share"),
        F.rank().over(year_window.orderBy(count.desc())).alias("rank"),
        "previous_count",
        F.try_divide(count - previous_count, previous_count).alias("growth"),
    )
