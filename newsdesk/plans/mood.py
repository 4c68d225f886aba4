"""Sentiment aggregates by category, month and word, and evaluation against reader ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import counts, mood, ratings
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import (
    ARTICLES_CTE,
    LABEL_COUNTS_SQL,
    LEXICON_CTE,
    hits_sql,
    label_sql,
    resampled_sql,
    scored_sql,
    tokens_sql,
)
from newsdesk.storage.scratch import store_scratch

_SCORED_CTE = f"{ARTICLES_CTE}, {LEXICON_CTE}, scored AS {scored_sql('categorised')}"


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, neutral and negative articles per category."""
    return counts.sentiment_by_category(InputTables(spark, data_dir).scored())


SENTIMENT_BY_CATEGORY_SQL = f"""
WITH {_SCORED_CTE} SELECT category, sentiment_label, count(*) AS count FROM scored GROUP BY ALL"""


def category_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories from most positive to most negative, with their label counts."""
    return mood.category_profile(InputTables(spark, data_dir).scored())


CATEGORY_SENTIMENT_PROFILE_SQL = f"""
WITH {_SCORED_CTE}
SELECT *, row_number() OVER (ORDER BY net_share DESC, category)::INT AS rank
FROM (
    SELECT category, count(*) AS articles, {LABEL_COUNTS_SQL},
           (positive - negative) / articles AS net_share, avg(sentiment) AS mean_sentiment
    FROM scored GROUP BY category)"""


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by category and month, filling in missing months."""
    return mood.monthly_sentiment(InputTables(spark, data_dir).scored())


MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH {_SCORED_CTE}, series AS (SELECT 0 AS grp, 'month' AS resolution, * FROM categorised)
SELECT m.category, m.publish_date AS month_end, {LABEL_COUNTS_SQL}, avg(sentiment) AS mean_sentiment
FROM {resampled_sql("series")} m
LEFT JOIN scored s ON s.category = m.category AND last_day(s.publish_date) = m.publish_date
GROUP BY ALL"""


def sentiment_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a cube of counts and mean scores by category, year and label."""
    inputs = InputTables(spark, data_dir)
    cube = mood.summary_cube(inputs.categorised(), inputs.dictionary())
    return store_scratch(cube, "sentiment_summary")


SENTIMENT_SUMMARY_CUBE_SQL = f"""
WITH {_SCORED_CTE}
SELECT category, year, sentiment_label, count(*) AS count,
       count(DISTINCT headline) AS distinct_headlines, avg(sentiment) AS mean_sentiment
FROM (SELECT *, year(publish_date)::INT AS year FROM scored)
GROUP BY CUBE (category, year, sentiment_label) HAVING count(*) > 0"""


def most_polar_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative headlines per category."""
    return mood.most_polar(InputTables(spark, data_dir).scored())


MOST_POLAR_HEADLINES_SQL = f"""
WITH {_SCORED_CTE}
SELECT category, sentiment_label,
       row_number() OVER (
           PARTITION BY category, sentiment_label
           ORDER BY abs(sentiment) DESC, min(publish_date), headline)::INT AS rank,
       headline, sentiment, count(*) AS articles, min(publish_date) AS first_date
FROM scored WHERE sentiment_label <> 'Neutral'
GROUP BY category, sentiment_label, headline, sentiment QUALIFY rank <= 5"""


def sentiment_pulling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten positive and top ten negative words by total valence."""
    inputs = InputTables(spark, data_dir)
    return mood.top_contributing_words(inputs.categorised(), inputs.dictionary())


SENTIMENT_PULLING_WORDS_SQL = f"""
WITH {ARTICLES_CTE}, {LEXICON_CTE},
totals AS (
    SELECT category, word, count(*) AS hits, sum(contextual::DECIMAL(28, 12)) AS total
    FROM categorised JOIN {hits_sql("categorised")} USING (headline) GROUP BY ALL)
SELECT category, if(total > 0, 'up', 'down') AS direction,
       row_number() OVER (
           PARTITION BY category, total > 0 ORDER BY abs(total) DESC, word)::INT AS rank,
       word AS token, hits, total::DOUBLE AS total_valence
FROM totals WHERE total <> 0 QUALIFY rank <= 10"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lexicon's coverage of headline tokens in each category."""
    inputs = InputTables(spark, data_dir)
    return mood.lexicon_coverage(inputs.categorised(), inputs.dictionary())


LEXICON_COVERAGE_SQL = f"""
WITH {_SCORED_CTE},
found AS (SELECT * FROM categorised JOIN {hits_sql("categorised")} USING (headline)),
by_article AS (
    SELECT category, count(*) AS articles,
           count(*) FILTER (NOT has_hit) AS neutral_without_hits,
           count(*) FILTER (has_hit AND sentiment_label = 'Neutral') AS neutral_with_hits
    FROM (SELECT *, record_id IN (SELECT record_id FROM found) AS has_hit FROM scored)
    GROUP BY ALL),
by_token AS (SELECT category, count(*) AS n FROM {tokens_sql("categorised")} GROUP BY ALL),
by_hit AS (SELECT category, count(*) AS n, count(DISTINCT word) AS words FROM found GROUP BY ALL)
SELECT category, articles, coalesce(t.n, 0) AS tokens, coalesce(h.n, 0) AS hits,
       coalesce(h.words, 0) AS distinct_hits, coalesce(h.n, 0) / t.n AS hit_rate,
       neutral_without_hits, neutral_with_hits
FROM by_article LEFT JOIN by_token t USING (category) LEFT JOIN by_hit h USING (category)"""


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of reader labels versus lexicon labels at four thresholds."""
    inputs = InputTables(spark, data_dir)
    rated_df = ratings.rated_headlines(
        inputs.records(), inputs.table("headline_ratings")
    )
    return ratings.rating_agreement(rated_df, inputs.dictionary())


SENTIMENT_RATING_AGREEMENT_SQL = f"""
WITH {LEXICON_CTE},
rated AS (
    SELECT record_id, headline,
           CASE WHEN avg(rating) >= 0.5 THEN 'Positive' WHEN avg(rating) <= -0.5 THEN 'Negative'
                ELSE 'Neutral' END AS reader_label
    FROM (SELECT DISTINCT * FROM headline_ratings WHERE rating BETWEEN -4 AND 4)
    JOIN news_records USING (record_id) GROUP BY record_id, headline),
judged AS (
    SELECT record_id, threshold_pct, reader_label,
           {label_sql("sentiment", "threshold_pct / 100")} AS sentiment_label
    FROM (SELECT *, unnest([5, 10, 25, 50]) AS threshold_pct FROM {scored_sql("rated")})),
cells AS (
    SELECT *, unnest(['Positive', 'Neutral', 'Negative']) AS sentiment_label
    FROM (
        SELECT *, unnest(['Positive', 'Neutral', 'Negative']) AS reader_label
        FROM (SELECT unnest([5, 10, 25, 50]) AS threshold_pct)))
SELECT threshold_pct, reader_label, sentiment_label, count(record_id) AS records
FROM cells LEFT JOIN judged USING (threshold_pct, reader_label, sentiment_label) GROUP BY ALL"""
