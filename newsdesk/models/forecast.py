"""Forecast monthly article counts per category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.operators.counts import sum_counts
from newsdesk.operators.trends import fill_missing_periods
from newsdesk.storage.scratch import materialize

# Hyperparameter grid, searched by backtesting. The half-life, in months, sets the exponential
# decay of a month's weight in the level. The prior is a pseudo-count of articles with no
# seasonality, which shrinks each seasonal factor towards 1.
HALF_LIVES = (1, 2, 3, 6, 12, 24)
SEASON_PRIORS = (1, 5, 20, 100, 500, 10_000)

_HYPERPARAMETERS = ("half_life", "season_prior")


def monthly_counts(daily: DataFrame) -> DataFrame:
    """Aggregate daily counts to ``(category, month_end, count)`` for months with articles."""
    months = daily.withColumn("month_end", F.last_day("publish_date"))
    return sum_counts(months, "category", "month_end")


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Return ``(category, month_end, forecast)`` for ``year``, using only earlier months.

    The forecast is the category's recent deseasonalised level times the month's seasonal factor.
    Hyperparameters are selected by backtesting on the previous year.
    """
    history = monthly.where(F.year("month_end") < year)
    abs_error = F.abs(F.col("forecast") - F.zeroifnull("count"))
    best_params = (
        _forecast_grid(history, year - 1, HALF_LIVES, SEASON_PRIORS)
        .join(history, ["category", "month_end"], "left")
        .groupBy(*_HYPERPARAMETERS)
        .agg(F.round(F.sum(abs_error), 6).alias("error"))
        .orderBy("error", *_HYPERPARAMETERS)
        .first()
    )
    half_life, prior = (
        best_params[:2] if best_params else (max(HALF_LIVES), max(SEASON_PRIORS))
    )
    return _forecast_grid(history, year, [half_life], [prior]).drop(*_HYPERPARAMETERS)


def _forecast_grid(
    monthly: DataFrame, year: int, half_lives: Sequence[int], priors: Sequence[int]
) -> DataFrame:
    """Forecast ``year`` for every combination of half-life and seasonal prior."""
    year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    history = monthly.where(F.col("month_end") < year_start)
    # Append a sentinel row to each series so that gap filling extends to the end of the history.
    sentinels = history.select(
        "category", F.last_day(year_start).alias("month_end")
    ).distinct()
    series = (
        fill_missing_periods(
            history.unionByName(sentinels, allowMissingColumns=True),
            ["category"],
            "month_end",
            ["count"],
            F.lit(1),
        )
        .where(F.col("month_end") < year_start)
        .fillna(0, ["count"])
    )
    year_window = Window.partitionBy("category", F.year("month_end"))
    age_months = F.months_between(F.date_sub(year_start, 1), "month_end")
    prior = F.col("season_prior")
    seasonal_stats = (
        series.withColumn("usual", F.avg("count").over(year_window))
        .withColumn("half_life", F.explode(F.lit(list(half_lives))))
        .withColumn("season_prior", F.explode(F.lit(list(priors))))
        .withColumn("weight", F.pow(0.5, age_months / F.col("half_life")))
        .groupBy("category", *_HYPERPARAMETERS, F.month("month_end").alias("month"))
        .agg(
            ((F.sum("count") + prior) / (F.sum("usual") + prior)).alias("factor"),
            F.sum(F.col("weight") * F.col("count")).alias("weighted_count"),
            F.sum("weight").alias("weight"),
        )
    )
    seasonal_factor = F.coalesce(F.try_element_at("factors", "month"), F.lit(1.0))
    return (
        seasonal_stats.groupBy("category", *_HYPERPARAMETERS)
        .agg(
            (F.sum("weighted_count") / F.sum(F.col("weight") * F.col("factor"))).alias(
                "level"
            ),
            F.map_from_entries(F.collect_list(F.struct("month", "factor"))).alias(
                "factors"
            ),
        )
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "category",
            *_HYPERPARAMETERS,
            F.last_day(F.add_months(year_start, F.col("month") - 1)).alias("month_end"),
            (F.col("level") * seasonal_factor).alias("forecast"),
        )
    )


def backtest_latest_year(daily: DataFrame) -> DataFrame:
    """Return the latest year's forecast alongside the ``actual`` and ``last_year`` counts."""
    monthly = materialize(monthly_counts(daily))
    latest_year = monthly.agg(F.year(F.max("month_end"))).first()[0] or 1
    lagged = monthly.withColumn("month_end", F.last_day(F.add_months("month_end", 12)))
    join_keys = ["category", "month_end"]
    return (
        forecast_year(monthly, latest_year)
        .join(monthly.withColumnRenamed("count", "actual"), join_keys, "left")
        .join(lagged.withColumnRenamed("count", "last_year"), join_keys, "left")
        .fillna(0, ["actual", "last_year"])
        .select(*join_keys, "actual", "last_year", "forecast")
    )
