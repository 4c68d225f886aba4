"""Tests for filters, counts, rankings and time series on a small set of sample articles."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from newsdesk.operators import counts, selection, trends
from newsdesk.operators.articles import enrich_articles
from tests.support import assert_rows_equal, create_df

DAILY_COUNT_SCHEMA = "category STRING, publish_date DATE, count BIGINT"

RECORDS = [
    ("good", "POLITICS", "2020-01-31"),
    ("bad", "POLITICS", "2020-01-31"),
    ("not good", "POLITICS", "2020-04-01"),
    ("", "POLITICS", "2020-04-30"),
    ("very good", "ARTS", "2020-02-29"),
    ("very good", "ARTS", "2020-02-29"),
    (None, "SPORTS", "2018-12-31"),
    ("good but bad", "SPORTS", "2020-01-31"),
    ("good", None, "2020-01-31"),
    ("impossible date", "SPORTS", "2021-02-30"),
    ("unreadable date", "TRAVEL", "nope"),
    ("missing date", "TRAVEL", None),
]


@pytest.fixture(scope="module")
def articles(spark, dictionary):
    records_df = create_df(
        spark, RECORDS, "headline STRING, category STRING, date_text STRING"
    )
    return enrich_articles(records_df, dictionary)


@pytest.fixture(scope="module")
def daily(articles):
    return counts.daily_counts(articles)


def test_drops_only_records_without_valid_date(articles):
    assert_rows_equal(counts.record_count(articles), [(9,)])


def test_ranks_categories_by_count_then_name(articles):
    stats_df = counts.category_counts(articles)
    ranking = [tuple(row) for row in counts.rank_categories(stats_df).collect()]
    assert ranking == [("POLITICS", 4, 1), ("ARTS", 2, 2), ("SPORTS", 2, 3)]
    assert_rows_equal(
        counts.top_selected_categories(stats_df, ["SPORTS", "ARTS"], k=1),
        [("ARTS", 2, 1)],
    )


def test_category_filter_defaults_to_all_and_empty_list_matches_nothing(articles):
    assert selection.filter_categories(articles).count() == 8
    assert selection.filter_categories(articles, ["ARTS", "arts", None]).count() == 2
    assert not selection.has_rows(selection.filter_categories(articles, []))
    assert_rows_equal(
        selection.distinct_categories(articles), [("ARTS",), ("POLITICS",), ("SPORTS",)]
    )


def test_aggregates_and_filters_by_sentiment_label(articles):
    by_category_df = counts.sentiment_by_category(selection.filter_categories(articles))
    expected_totals = [("Negative", 3), ("Neutral", 2), ("Positive", 3)]
    assert_rows_equal(counts.sentiment_totals(by_category_df), expected_totals)
    expected_positive = [("ARTS", "Positive", 2), ("POLITICS", "Positive", 1)]
    assert_rows_equal(
        selection.filter_by_label(by_category_df, "Positive"), expected_positive
    )


def test_daily_series_is_chronological_and_not_gap_filled(daily):
    days = [row["publish_date"] for row in counts.sort_chronologically(daily).collect()]
    assert days == sorted(days) and len(days) == 7
    assert trends.trend(daily).count() == 6


def test_missing_periods_are_zero_filled(daily):
    monthly_df = trends.trend(daily, ["POLITICS"], "month").drop("category")
    month_ends = [
        date(2020, 1, 31),
        date(2020, 2, 29),
        date(2020, 3, 31),
        date(2020, 4, 30),
    ]
    assert_rows_equal(monthly_df, zip(month_ends, [2, 0, 0, 2], strict=True))
    yearly_df = trends.category_series(trends.yearly_trend(daily), "SPORTS").drop(
        "category"
    )
    assert_rows_equal(
        yearly_df,
        [(date(2018, 12, 31), 1), (date(2019, 12, 31), 0), (date(2020, 12, 31), 1)],
    )


def test_category_series_defaults_to_largest_category(daily):
    assert_rows_equal(
        trends.category_series(daily).select("category").distinct(), [("POLITICS",)]
    )


def test_busiest_days_breaks_ties_by_date(daily):
    busiest_df = counts.busiest_days(selection.filter_categories(daily), k=3)
    expected = [
        (date(2020, 1, 31), 3, 1),
        (date(2020, 2, 29), 2, 2),
        (date(2018, 12, 31), 1, 3),
    ]
    assert_rows_equal(busiest_df, expected)


def test_preview_preserves_position_of_null_headline(spark):
    df = create_df(
        spark, [(3, "c"), (2, None), (1, "a"), (4, "d")], "id INT, headline STRING"
    )
    assert_rows_equal(
        selection.concat_headlines(selection.first_headlines(df, ["id"], 3)),
        [(3, "a  c")],
    )


def test_spike_threshold_is_exclusive_for_large_counts(spark):
    start, scale = date(2020, 1, 1), 10**10
    baseline = [(start + timedelta(day), 2 * scale) for day in range(0, 28, 2)]
    spike_date = start + timedelta(28)
    rows = [
        (category, *point)
        for category, count in (("at limit", 4 * scale), ("above", 4 * scale + 1))
        for point in [*baseline, (spike_date, count)]
    ]
    spikes_df = trends.detect_volume_spikes(create_df(spark, rows, DAILY_COUNT_SCHEMA))
    assert_rows_equal(
        spikes_df, [("above", spike_date, 4 * scale + 1, float(scale), float(scale))]
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.dates(date(1999, 1, 1), date(2005, 1, 1))),
        st.integers(1, 9),
        min_size=3,
    )
)
def test_resampling_matches_pandas(spark, daily_counts):
    rows = [(*key, count) for key, count in daily_counts.items()]
    pandas_df = pd.DataFrame(rows, columns=["category", "day", "count"]).astype(
        {"day": "M8[ns]"}
    )
    for resolution, freq in (("month", "ME"), ("year", "YE")):
        expected = (
            pandas_df.set_index("day").groupby("category")["count"].resample(freq).sum()
        )
        assert_rows_equal(
            trends.trend(
                create_df(spark, rows, DAILY_COUNT_SCHEMA), resolution=resolution
            ),
            [
                (category, period_end.date(), count)
                for (category, period_end), count in expected.items()
            ],
        )
