"""Tests for the date, label and text column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsdesk.functions import dates, labels, text
from tests import brute_force
from tests.support import create_df


def evaluate_expression(spark, column_fn, values, data_type="STRING"):
    df = create_df(spark, enumerate(values), f"n INT, value {data_type}")
    return [
        result
        for _, result in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def test_parses_only_valid_dates_in_exact_format(spark):
    valid = ["2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        None,
        "",
        "2021-02-29",
        "0000-01-01",
        "2020-1-05",
        " 2020-01-05",
        "2020-01-05\n",
        "2020",
    ]
    parsed = evaluate_expression(spark, dates.parse_publish_date, valid + invalid)
    assert parsed == [*map(date.fromisoformat, valid), *[None] * len(invalid)]


def test_timestamp_parsing_ignores_session_time_zone_and_rejects_leap_seconds(spark):
    texts = [
        "2022-03-13 02:30:00",
        "2022-01-05 24:00:00",
        "2022-01-05 23:59:60",
        "2022-01-05",
    ]
    parsed = evaluate_expression(
        spark, lambda c: dates.parse_timestamp(c, "yyyy-MM-dd HH:mm:ss"), texts
    )
    assert parsed == [datetime(2022, 3, 13, 2, 30), None, None, None]


def test_supports_custom_date_formats(spark):
    formats = ["dd.MM.yyyy", "yyyy-MM-ddTHH:mm:ssZ"]
    texts = ["31.12.2020", "2020-12-31T23:00:00Z", "31x12x2020", "2020-12-31"]
    parsed = evaluate_expression(
        spark, lambda c: dates.parse_publish_date(c, formats), texts
    )
    assert parsed == [date(2020, 12, 31), date(2020, 12, 31), None, None]
    with pytest.raises(ValueError, match="needs the fields"):
        dates.parse_timestamp(F.lit(""), "yy-MM-dd")


def test_dates_cast_to_midnight_and_format_with_zero_padding(spark):
    days = [date(2022, 3, 13), date(987, 1, 2)]
    assert evaluate_expression(spark, dates.format_day, days, "DATE") == [
        "2022-03-13",
        "0987-01-02",
    ]
    assert evaluate_expression(spark, dates.date_to_timestamp, days[:1], "DATE") == [
        datetime(2022, 3, 13)
    ]


def test_label_thresholds_are_exclusive(spark):
    scores = [0.0501, -0.0501, 0.05, -0.05, 0.0, float("nan"), None]
    expected = ["Positive", "Negative", *["Neutral"] * 5]
    assert (
        evaluate_expression(spark, labels.sentiment_label, scores, "DOUBLE") == expected
    )


def test_label_abbreviations_and_colours(spark):
    names = ["POLITICS", "ENTERTAINMENT", "CAFÉ 🔥 SOCIETY", None]
    abbreviations = ["POLITICS", "ENTERTAI..", "CAFÉ 🔥 S..", None]
    assert evaluate_expression(spark, labels.abbreviate, names) == abbreviations
    input_labels = [*labels.LABELS, "Mixed", None]
    assert evaluate_expression(spark, labels.label_prefix, input_labels) == [
        "Pos",
        "Neu",
        "Neg",
        "Mix",
        None,
    ]
    assert evaluate_expression(spark, labels.label_colour, input_labels) == [
        "green",
        "gray",
        "red",
        "blue",
        "blue",
    ]


def test_split_tokens_preserves_contractions_and_emoticons(spark):
    headline = 'good!! isn\'t\N{NO-BREAK SPACE}:) (good) "good" good... a 🔥 -ok a!'
    expected = ["good", "isn't", ":)", "(good)", '"good"', "good...", "ok", "a!"]
    assert evaluate_expression(spark, text.split_tokens, [headline, None]) == [
        expected,
        [],
    ]


def test_split_words_removes_possessives_and_numbers(spark):
    texts = ["Cat's 2020 re-run", "1990's 3rd it's's dogs'", None]
    words = evaluate_expression(spark, text.split_words, texts)
    assert words == [["Cat", "re", "run"], ["3rd", "it's", "dogs'"], []]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.text("asSé7٣_'’ \t\N{NO-BREAK SPACE}!?.-(🔥", max_size=14), min_size=100
    )
)
def test_tokenization_matches_python_reference(spark, texts):
    assert evaluate_expression(spark, text.split_tokens, texts) == list(
        map(brute_force.tokens, texts)
    )
    assert evaluate_expression(spark, text.split_words, texts) == list(
        map(brute_force.words, texts)
    )
