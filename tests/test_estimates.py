"""Tests that approximate aggregations stay within their error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsdesk.operators.estimates import frequent_words, sample_per_category
from newsdesk.plans import estimates
from newsdesk.plans.mood import SENTIMENT_BY_CATEGORY_SQL
from newsdesk.plans.sql_parts import ARTICLES_CTE, SELECTED_CTE, content_words_sql
from tests.support import assert_rows_equal, data_dir, collect_sorted_rows, run_sql


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def test_frequent_words_are_complete_and_within_error_bound(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""WITH {ARTICLES_CTE}
        SELECT category, word, count(*), sum(count(*)) OVER (PARTITION BY category)
        FROM {content_words_sql("categorised")} GROUP BY category, word""",
    )
    approx_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_frequent_words(spark, folder))
    }
    for category, word, count, total in exact_rows:
        if (category, word) in approx_counts:
            estimate, total_words = approx_counts.pop((category, word))
            assert (
                total_words == total and abs(estimate - count) <= total / 400 <= count
            )
        else:
            assert count < total / 200
    assert not approx_counts


def test_finds_word_at_frequency_threshold_in_high_cardinality_data(spark):
    id_col = F.col("id")
    word_col = F.when(id_col % 200 == 0, "enough").when(id_col % 402 == 1, "too rare")
    words_df = spark.range(400_000).select(
        F.coalesce(word_col, id_col.cast("string")).alias("word")
    )
    assert_rows_equal(frequent_words(words_df, []).select("word"), [("enough",)])


def test_vocabulary_sizes_are_within_five_percent(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""WITH {ARTICLES_CTE}, {SELECTED_CTE}
        SELECT filter_id, year(publish_date), count(*), count(DISTINCT word)
        FROM {content_words_sql("selected")} GROUP BY ALL""",
    )
    approx_rows = sorted(
        collect_sorted_rows(estimates.approx_vocabulary_size(spark, folder))
    )
    for (*actual, estimate), (*expected, exact_size) in zip(
        approx_rows, sorted(exact_rows), strict=True
    ):
        assert actual == expected and abs(estimate - exact_size) <= max(
            2, 0.05 * exact_size
        )


def test_sampled_shares_are_within_tolerance_and_exact_for_small_categories(
    spark, folder
):
    exact_counts = {
        row[:2]: row[2] for row in run_sql(folder, SENTIMENT_BY_CATEGORY_SQL)[1]
    }
    shares = collect_sorted_rows(estimates.sampled_sentiment_shares(spark, folder))
    assert len(shares) == 3 * len({category for category, _ in exact_counts})
    for category, label, article_count, sample_size, share in shares:
        assert article_count == sum(
            count for key, count in exact_counts.items() if key[0] == category
        )
        assert sample_size == min(article_count, 1_000)
        tolerance = 0.08 if sample_size < article_count else 1e-12
        assert share == pytest.approx(
            exact_counts.get((category, label), 0) / article_count, abs=tolerance
        )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    articles_df = (
        spark.range(50_000).select("id", F.lit("A")).toDF("record_id", "category")
    )
    sampled_rows = collect_sorted_rows(
        sample_per_category(articles_df, 500).select("record_id")
    )
    assert (
        len(sampled_rows) == 500
        and 200 < sum(record_id < 25_000 for (record_id,) in sampled_rows) < 300
    )
    assert_rows_equal(
        sample_per_category(articles_df.repartition(7), 500).select("record_id"),
        sampled_rows,
    )
