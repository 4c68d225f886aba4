"""Validate built-in queries against their reference SQL and check key physical plans."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest
from pyspark.sql import functions as F

from newsdesk.cli import discover_queries
from newsdesk.plans import (
    dashboard,
    estimates,
    loading,
    mood,
    scoring,
    searches,
    terms,
    upkeep,
    vocabulary,
    volume,
)
from tests.support import assert_matches_sql, data_dir

SQL_BY_QUERY = {
    dashboard.dashboard_previews: dashboard.DASHBOARD_PREVIEWS_SQL,
    dashboard.dashboard_report: dashboard.DASHBOARD_REPORT_SQL,
    dashboard.dashboard_report_by_filter: dashboard.DASHBOARD_REPORT_BY_FILTER_SQL,
    dashboard.dashboard_snapshot: dashboard.DASHBOARD_SNAPSHOT_SQL,
    dashboard.filter_match_counts: dashboard.FILTER_MATCH_COUNTS_SQL,
    dashboard.headline_preview_text: dashboard.HEADLINE_PREVIEW_TEXT_SQL,
    dashboard.preview_terms: dashboard.PREVIEW_TERMS_SQL,
    dashboard.sentiment_totals: dashboard.SENTIMENT_TOTALS_SQL,
    dashboard.top_categories_by_filter: dashboard.TOP_CATEGORIES_BY_FILTER_SQL,
    dashboard.trend_preview_by_filter: dashboard.TREND_PREVIEW_BY_FILTER_SQL,
    estimates.approx_sentiment_quantiles: estimates.SENTIMENT_QUANTILES_SQL,
    loading.incremental_term_counts: loading.INCREMENTAL_TERM_COUNTS_SQL,
    loading.jsonl_etl_with_quarantine: loading.LINE_OUTCOMES_SQL,
    mood.category_sentiment_profile: mood.CATEGORY_SENTIMENT_PROFILE_SQL,
    mood.lexicon_coverage: mood.LEXICON_COVERAGE_SQL,
    mood.monthly_sentiment_trend: mood.MONTHLY_SENTIMENT_TREND_SQL,
    mood.most_polar_headlines: mood.MOST_POLAR_HEADLINES_SQL,
    mood.sentiment_by_category: mood.SENTIMENT_BY_CATEGORY_SQL,
    mood.sentiment_pulling_words: mood.SENTIMENT_PULLING_WORDS_SQL,
    mood.sentiment_rating_agreement: mood.SENTIMENT_RATING_AGREEMENT_SQL,
    mood.sentiment_summary_cube: mood.SENTIMENT_SUMMARY_CUBE_SQL,
    scoring.contextual_valence: scoring.CONTEXTUAL_VALENCE_SQL,
    scoring.custom_scorer_sentiment: scoring.CUSTOM_SCORER_SENTIMENT_SQL,
    scoring.headline_sentiment: scoring.HEADLINE_SENTIMENT_SQL,
    scoring.modified_valence: scoring.MODIFIED_VALENCE_SQL,
    scoring.scorer_differences: scoring.SCORER_DIFFERENCES_SQL,
    scoring.sentiment_tokens: scoring.SENTIMENT_TOKENS_SQL,
    scoring.token_valence: scoring.TOKEN_VALENCE_SQL,
    searches.headline_search: searches.HEADLINE_SEARCH_SQL,
    searches.search_mention_trend: searches.SEARCH_MENTION_TREND_SQL,
    terms.collocations: terms.COLLOCATIONS_SQL,
    terms.content_words: terms.CONTENT_WORDS_SQL,
    terms.term_counts: terms.TERM_COUNTS_SQL,
    terms.top_terms: terms.TOP_TERMS_SQL,
    terms.top_terms_by_category: terms.TOP_TERMS_BY_CATEGORY_SQL,
    terms.top_terms_by_sentiment: terms.TOP_TERMS_BY_SENTIMENT_SQL,
    terms.word_tokens: terms.WORD_TOKENS_SQL,
    upkeep.article_upsert: upkeep.CURRENT_ARTICLES_SQL,
    upkeep.article_version_history: upkeep.ARTICLE_VERSION_HISTORY_SQL,
    upkeep.category_stats_after_edits: upkeep.CATEGORY_STATS_AFTER_EDITS_SQL,
    upkeep.feed_quality_profile: upkeep.FEED_QUALITY_PROFILE_SQL,
    upkeep.publish_date_parsing: upkeep.PUBLISH_DATE_PARSING_SQL,
    upkeep.rescore_after_lexicon_update: upkeep.RESCORED_ARTICLES_SQL,
    upkeep.warehouse_load_check: upkeep.WAREHOUSE_LOAD_CHECK_SQL,
    upkeep.year_backfill: upkeep.YEAR_BACKFILL_SQL,
    vocabulary.category_vocabulary_similarity: vocabulary.CATEGORY_VOCABULARY_SIMILARITY_SQL,
    vocabulary.distinctive_words_by_category: vocabulary.DISTINCTIVE_WORDS_SQL,
    vocabulary.frequent_word_sets: vocabulary.FREQUENT_WORD_SETS_SQL,
    vocabulary.keyword_rank: vocabulary.KEYWORD_RANK_SQL,
    vocabulary.lexicon_propagation: vocabulary.LEXICON_PROPAGATION_SQL,
    vocabulary.trending_words_by_month: vocabulary.TRENDING_WORDS_SQL,
    volume.busiest_days: volume.BUSIEST_DAYS_SQL,
    volume.busiest_days_explained: volume.BUSIEST_DAYS_EXPLAINED_SQL,
    volume.category_distribution_export: volume.CATEGORY_DISTRIBUTION_SQL,
    volume.category_share_by_year: volume.CATEGORY_SHARE_BY_YEAR_SQL,
    volume.daily_trend: volume.DAILY_TREND_SQL,
    volume.monthly_trend: volume.MONTHLY_TREND_SQL,
    volume.rolling_daily_volume: volume.ROLLING_DAILY_VOLUME_SQL,
    volume.volume_spike_days: volume.VOLUME_SPIKE_DAYS_SQL,
    volume.yearly_trend: volume.YEARLY_TREND_SQL,
}

QUERIES_WITH_LOOKUP_TABLES = [
    searches.headline_search,
    searches.search_mention_trend,
    terms.top_terms_by_category,
    upkeep.rescore_after_lexicon_update,
    vocabulary.distinctive_words_by_category,
    vocabulary.frequent_word_sets,
    vocabulary.keyword_rank,
    vocabulary.lexicon_propagation,
]


CASES = [
    *(("sample", query) for query in SQL_BY_QUERY),
    *(("odd", query) for query in SQL_BY_QUERY),
    *(("empty", query) for query in discover_queries().values()),
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def check(spark, folder, query):
    result_df = query(spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    if query in SQL_BY_QUERY:
        assert_matches_sql(result_df, folder, SQL_BY_QUERY[query])
    else:
        assert result_df.isEmpty()


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir):
    """Return a cached function that checks the selected queries against a given dataset.

    The checks run concurrently because each one spends most of its time waiting.
    """
    dataset_dirs = {"sample": data_dir("sf0.001"), "odd": odd_dir, "empty": empty_dir}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]

    @cache
    def run_checks(dataset):
        queries = [case["query"] for case in cases if case["tables"] == dataset]
        with ThreadPoolExecutor(6) as pool:
            return {
                query: pool.submit(check, spark, dataset_dirs[dataset], query)
                for query in queries
            }

    return run_checks


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_result(outcomes, tables, query):
    outcomes(tables)[query].result()


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUP_TABLES)
def test_matches_sql_when_lookup_tables_exceed_memory_limit(
    spark, odd_dir, nothing_fits, query
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, SQL_BY_QUERY[query])


def test_filtered_scoring_tokenizes_once_without_shuffle_or_python_udf(spark, odd_dir):
    scored_df = scoring.headline_sentiment(spark, odd_dir)
    plan = get_physical_plan(scored_df.where(F.col("sentiment_label") == "Positive"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<record_id:bigint,headline:string>" in plan


def test_monthly_trend_uses_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(volume.monthly_trend(spark, odd_dir))
    assert "ReadSchema: struct<category:string,date_text:string>" in plan
    assert "PushedFilters: [IsNotNull(category)" in plan


def test_headline_preview_applies_window_group_limit_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(dashboard.headline_preview_text(spark, odd_dir))
    assert re.search(
        r"WindowGroupLimit \[category#\d+, _salt#\d+\].*100, Partial", plan
    )
