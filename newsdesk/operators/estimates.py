"""Approximate aggregations based on bounded-size sketches, histograms and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.labels import LABELS
from newsdesk.operators.counts import category_counts
from newsdesk.operators.joins import join_side_table
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.ranking import top_k
from newsdesk.operators.selection import expand_by_filter
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.storage.scratch import materialize

# The count error of a frequent-items sketch tracking n items is below this factor * input size / n.
FREQUENT_ITEMS_ERROR = 3.5

# A HyperLogLog sketch with 2**14 registers uses at most 16 KB and has a typical error of 0.8%.
VOCABULARY_SKETCH_BITS = 14


def frequent_words(
    words: DataFrame, by: Sequence[str], inverse_support: int = 200
) -> DataFrame:
    """Return each group's frequent words, with their approximate count in ``estimate``.

    The minimum support is ``1 / inverse_support`` of the group's words. Only sketches are
    shuffled, never the vocabulary. They are sized to keep the error below a quarter of the minimum
    support, and the cutoff is three quarters of it. As a result there are no false negatives, and
    no word below half the minimum support is reported.
    """
    max_tracked = math.ceil(4 * inverse_support * FREQUENT_ITEMS_ERROR)
    top_words = F.call_function(
        "approx_top_k", F.col("word"), F.lit(2 * inverse_support), F.lit(max_tracked)
    )
    return (
        words.groupBy(*by)
        .agg(top_words.alias("leaders"), F.count("*").alias("total_words"))
        .select(*by, F.inline("leaders").alias("word", "estimate"), "total_words")
        .where(F.col("estimate") * 4 * inverse_support >= F.col("total_words") * 3)
    )


def vocabulary_sketches(words: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the words per category and year."""
    return words.groupBy("category", F.year("publish_date").alias("year")).agg(
        F.count("*").alias("total_words"),
        F.hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"),
    )


def vocabulary_size_per_filter(sketches: DataFrame, filters: DataFrame) -> DataFrame:
    """Return ``total_words`` and estimated ``distinct_words`` per filter and year."""
    return (
        expand_by_filter(sketches, filters)
        .groupBy("filter_id", "year")
        .agg(
            F.sum("total_words").alias("total_words"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_words"),
        )
    )


def sentiment_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return each category's sentiment score at the given percentiles.

    Scores have four decimals, so a category's histogram has at most 20,001 bins. That is as small
    as a quantile sketch, merges by addition, and has no rank error.
    """
    category_window = Window.partitionBy("category")
    return (
        scored.groupBy("category", "sentiment")
        .count()
        .withColumn("so_far", F.sum("count").over(category_window.orderBy("sentiment")))
        .withColumn("articles", F.sum("count").over(category_window))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .where(F.col("so_far") * 100 >= F.col("articles") * F.col("percent"))
        .groupBy("category", "percent", "articles")
        .agg(F.min("sentiment").alias("sentiment"))
    )


def sample_per_category(articles: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Randomly sample ``size`` rows per category, adding the category total as ``articles``.

    Each ``record_id`` is hashed to a uniform sort key and the smallest keys are selected, so the
    sample is reproducible. Rows with keys too large to be selected are filtered out before the
    shuffle. The margin is ten standard deviations, so the probability of an undersized sample is
    below 10**-21 (Meng, ICML 2013).
    """
    totals = materialize(
        category_counts(articles).withColumnRenamed("count", "articles")
    )
    random_key = F.xxhash64("record_id", F.lit(seed)) / 2.0**64 + 0.5
    candidates = (
        join_side_table(articles, totals, ["category"])
        .withColumn("_draw", random_key)
        .where(F.col("_draw") * F.col("articles") <= size + 10 * math.sqrt(size) + 100)
    )
    return top_k(candidates, ["_draw", "record_id"], size, ["category"]).drop(
        "_draw", "rank"
    )


def sampled_label_shares(
    articles: DataFrame,
    dictionary: SentimentDictionary,
    size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate each label's ``share`` per category by scoring a sample of the articles."""
    sample = sample_per_category(
        articles.select("record_id", "category", "headline"), size, seed
    )
    shares = [
        F.avg((F.col("sentiment_label") == label).cast("int")).alias(label)
        for label in LABELS
    ]
    return (
        sentiment_score(sample, dictionary)
        .groupBy("category", "articles")
        .agg(F.count("*").alias("sampled"), *shares)
        .unpivot(
            ["category", "articles", "sampled"],
            list(LABELS),
            "sentiment_label",
            "share",
        )
        .select("category", "sentiment_label", "articles", "sampled", "share")
    )
