"""Sentiment reports by category, month and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.labels import NEUTRAL, label_counts
from newsdesk.functions.valence import VALENCE_DECIMAL_TYPE
from newsdesk.operators.counts import (
    BUSIEST_DAYS,
    busiest_days,
    daily_counts,
    order_by_count_desc,
)
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ranking import top_k, with_rank
from newsdesk.operators.sentiment import (
    contextual_valence,
    explain_score,
    sentiment_score,
)
from newsdesk.operators.trends import fill_missing_periods
from newsdesk.operators.words import word_counts
from newsdesk.storage.scratch import materialize

# Target number of articles per task when counting distinct headlines in the summary cube.
CUBE_TASK_ARTICLES = 200_000


def category_profile(scored: DataFrame) -> DataFrame:
    """Pivot label counts by category and rank the categories from most to least positive."""
    profile = scored.groupBy("category").agg(
        F.count("*").alias("articles"),
        *label_counts(),
        F.avg("sentiment").alias("mean_sentiment"),
    )
    net_share = (F.col("positive") - F.col("negative")) / F.col("articles")
    profile = profile.select(
        *profile.columns[:-1], net_share.alias("net_share"), "mean_sentiment"
    )
    return with_rank(profile, [F.desc("net_share"), "category"])


def monthly_sentiment(scored: DataFrame) -> DataFrame:
    """Return label counts and mean score per category and month; empty months have a null mean."""
    monthly = scored.groupBy(
        "category", F.last_day("publish_date").alias("month_end")
    ).agg(*label_counts(), F.avg("sentiment").alias("mean_sentiment"))
    count_cols = ["positive", "neutral", "negative"]
    filled = fill_missing_periods(
        monthly, ["category"], "month_end", [*count_cols, "mean_sentiment"], F.lit(1)
    )
    return filled.fillna(0, count_cols)


def summary_cube(articles: DataFrame, dictionary: SentimentDictionary) -> DataFrame:
    """Build a cube of counts and mean scores over category, year and label; null means all values.

    A plain cube with a distinct count would shuffle every headline eight times. Partitioning by
    headline instead lets each one be counted once per grouping set within a single task. Since a
    headline has only one label, distinct counts are additive across labels. The partition count
    scales with the number of articles to keep per-task memory bounded.
    """
    counts = articles.groupBy(
        "headline", "category", F.year("publish_date").alias("year")
    ).count()
    num_partitions = math.ceil(articles.count() / CUBE_TASK_ARTICLES)
    if num_partitions > articles.sparkSession.sparkContext.defaultParallelism:
        counts = counts.repartition(num_partitions, "headline")
    else:
        counts = counts.repartition("headline")
    additive_aggs = [
        F.sum("count").alias("count"),
        F.sum("score_sum").alias("score_sum"),
    ]

    def add_rollup_rows(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(dimension, F.explode(F.array(dimension, F.lit(None))))

    scored = sentiment_score(counts, dictionary).withColumn(
        "score_sum", F.col("sentiment") * F.col("count")
    )
    by_label = (
        add_rollup_rows(add_rollup_rows(scored, "category"), "year")
        .groupBy("headline", "category", "year", "sentiment_label")
        .agg(*additive_aggs)
        .groupBy("category", "year", "sentiment_label")
        .agg(*additive_aggs, F.count("headline").alias("distinct_headlines"))
    )
    return (
        add_rollup_rows(by_label, "sentiment_label")
        .groupBy("category", "year", "sentiment_label")
        .agg(
            F.sum("count").alias("count"),
            F.sum("distinct_headlines").alias("distinct_headlines"),
            (F.sum("score_sum") / F.sum("count")).alias("mean_sentiment"),
        )
    )


def most_polar(scored: DataFrame, k: int = 5) -> DataFrame:
    """Return each category's ``k`` most positive and ``k`` most negative distinct headlines."""
    headlines = (
        scored.where(F.col("sentiment_label") != NEUTRAL)
        .groupBy("category", "sentiment_label", "headline", "sentiment")
        .agg(F.count("*").alias("articles"), F.min("publish_date").alias("first_date"))
    )
    order = [F.abs("sentiment").desc(), "first_date", "headline"]
    return top_k(headlines, order, k, ["category", "sentiment_label"]).select(
        "category",
        "sentiment_label",
        "rank",
        "headline",
        "sentiment",
        "articles",
        "first_date",
    )


def top_contributing_words(
    articles: DataFrame, dictionary: SentimentDictionary, k: int = 10
) -> DataFrame:
    """Return each category's top ``k`` positive and top ``k`` negative words by total valence."""
    total_valence = F.col("total_valence")
    word_totals = (
        contextual_valence(articles.select("category", "headline"), dictionary)
        .groupBy("category", F.lower("token").alias("token"))
        .agg(
            F.count("*").alias("hits"),
            F.sum(F.col("valence").cast(VALENCE_DECIMAL_TYPE)).alias("total_valence"),
        )
        .where(total_valence != 0)
        .withColumn("direction", F.when(total_valence > 0, "up").otherwise("down"))
    )
    return top_k(
        word_totals,
        [F.abs(total_valence).desc(), "token"],
        k,
        ["category", "direction"],
    ).select(
        "category", "direction", "rank", "token", "hits", total_valence.cast("double")
    )


def lexicon_coverage(articles: DataFrame, dictionary: SentimentDictionary) -> DataFrame:
    """Return each category's dictionary hit rate and its Neutral counts with and without hits."""
    explained = explain_score(articles.select("category", "headline"), dictionary)
    # Each article explodes to one row per hit, or a single null-word row if it has none.
    # Article-level metrics use only its first row to avoid double counting.
    exploded = explained.select(
        "category",
        "tokens",
        "sentiment_label",
        F.posexplode_outer("hit_words").alias("index", "word"),
    )
    is_first_hit = F.col("index") == 0
    has_no_hits = F.col("word").isNull()
    per_word = exploded.groupBy("category", "word").agg(
        F.count_if(has_no_hits | is_first_hit).alias("articles"),
        F.sum(F.when(has_no_hits | is_first_hit, F.col("tokens"))).alias("tokens"),
        F.count("word").alias("hits"),
        F.count_if(has_no_hits).alias("without_hits"),
        F.count_if(is_first_hit & (F.col("sentiment_label") == NEUTRAL)).alias(
            "with_hits"
        ),
    )
    return per_word.groupBy("category").agg(
        F.sum("articles").alias("articles"),
        F.sum("tokens").alias("tokens"),
        F.sum("hits").alias("hits"),
        F.count("word").alias("distinct_hits"),
        F.try_divide(F.sum("hits"), F.sum("tokens")).alias("hit_rate"),
        F.sum("without_hits").alias("neutral_without_hits"),
        F.sum("with_hits").alias("neutral_with_hits"),
    )


def explain_busiest_days(
    articles: DataFrame,
    dictionary: SentimentDictionary,
    stopwords: DataFrame,
    k: int = BUSIEST_DAYS,
    words: int = 5,
) -> DataFrame:
    """Return the ``k`` busiest days with their top category, mean score and most frequent words.

    ``words`` is the number of words reported per day. Only headlines from those days are scored
    and tokenized.
    """
    daily = materialize(daily_counts(articles))
    top_days = materialize(busiest_days(daily, k))
    top_dates = F.broadcast(top_days.select("publish_date"))
    top_category = F.min(F.struct((-F.col("count")).alias("rarity"), "category"))[
        "category"
    ]
    top_categories = (
        daily.join(top_dates, "publish_date")
        .groupBy("publish_date")
        .agg(top_category.alias("lead_category"), F.max("count").alias("lead_count"))
    )
    headlines = articles.select("publish_date", "headline").join(
        top_dates, "publish_date"
    )
    daily_sentiment = (
        sentiment_score(headlines, dictionary)
        .groupBy("publish_date")
        .agg(F.avg("sentiment").alias("mean_sentiment"))
    )
    daily_word_counts = word_counts(headlines, stopwords, ["publish_date"])
    top_words = (
        top_k(daily_word_counts, order_by_count_desc("word"), words, ["publish_date"])
        .groupBy("publish_date")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias(
                "top_words"
            )
        )
    )
    return (
        top_days.join(top_categories, "publish_date")
        .join(daily_sentiment, "publish_date")
        .join(top_words, "publish_date", "left")
        .select(
            "rank",
            "publish_date",
            "count",
            "lead_category",
            "lead_count",
            "mean_sentiment",
            F.coalesce("top_words", F.array()).alias("top_words"),
        )
    )
