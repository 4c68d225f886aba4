"""Vocabulary comparisons: category versus corpus, month over month, and between categories."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.operators.joins import join_side_table
from newsdesk.operators.ranking import top_k, with_rank
from newsdesk.operators.words import with_word_set
from newsdesk.storage.scratch import materialize

# Tile size for comparing category vectors: width in categories, and approximate cell count.
TILE_CATEGORIES = 1_024
TILE_CELLS = 4_000_000


def distinctive_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """Return each category's ``k`` most over-represented words, from ``(category, word, count)``.

    The ``score`` is the word's contribution to the KL divergence of the category's word
    distribution from the overall one, so a word must be both frequent and unusual to rank highly.
    """
    counts = materialize(counts)
    category_totals = counts.groupBy("category").agg(
        F.sum("count").alias("category_words")
    )
    # A word has one row per category, so the number of categories bounds each window partition.
    with_totals = join_side_table(counts, category_totals, ["category"]).withColumns(
        {
            "total_count": F.sum("count").over(Window.partitionBy("word")),
            "all_words": counts.agg(F.sum("count")).scalar(),
        }
    )
    p_category = F.col("count") / F.col("category_words")
    p_overall = F.col("total_count") / F.col("all_words")
    scored = with_totals.where(p_category > p_overall).withColumn(
        "score", p_category * F.log(p_category / p_overall)
    )
    return top_k(scored, [F.desc("score"), "word"], k, ["category"]).select(
        "category", "rank", "word", "count", "total_count", "score"
    )


def trending_words(
    articles: DataFrame, stopwords: DataFrame, k: int = 10, min_articles: int = 3
) -> DataFrame:
    """Return each month's top ``k`` words by month-over-month growth in article count."""
    monthly = (
        with_word_set(articles.select("publish_date", "headline"), stopwords)
        .select(
            F.last_day("publish_date").alias("month_end"),
            F.explode("words").alias("word"),
        )
        .groupBy("month_end", "word")
        .agg(F.count("*").alias("articles"))
    )
    month_index = F.year("month_end") * 12 + F.month("month_end")
    previous_month_window = (
        Window.partitionBy("word").orderBy(month_index).rangeBetween(-1, -1)
    )
    count = F.col("articles")
    previous_count = F.col("previous_articles")
    trending = (
        monthly.withColumn(
            "previous_articles",
            F.coalesce(F.sum(count).over(previous_month_window), F.lit(0)),
        )
        .where((count >= min_articles) & (count > previous_count))
        .withColumn("growth", (count + 1) / (previous_count + 1))
    )
    return top_k(
        trending, [F.desc("growth"), count.desc(), "word"], k, ["month_end"]
    ).select("month_end", "rank", "word", "articles", "previous_articles", "growth")


def category_similarity(counts: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` and ``shared_words`` of each category pair's word counts.

    The word-by-category matrix is split into tiles that are multiplied within tasks. This
    produces rows only for the category pairs in the result, rather than one per shared word.
    """
    counts = materialize(counts)
    l2_norm = F.sqrt(F.sum(F.pow("count", 2))).alias("length")
    categories = materialize(
        with_rank(counts.groupBy("category").agg(l2_norm), ["category"])
    )
    num_categories = categories.count()
    cells = join_side_table(counts, categories.select("category", "rank"), ["category"])
    products = _column_inner_products(
        cells, num_categories, counts.agg(F.approx_count_distinct("word")).first()[0]
    )
    similarity = F.col("product") / (F.col("length_a") * F.col("length_b"))
    return (
        categories.where(F.col("rank") < num_categories)
        .toDF("category_a", "length_a", "a")
        .withColumn("b", F.explode(F.sequence(F.col("a") + 1, F.lit(num_categories))))
        .join(categories.toDF("category_b", "length_b", "b"), "b")
        .join(products, ["a", "b"], "left")
        .fillna(0, ["shared_words", "product"])
        .select(
            "category_a", "category_b", "shared_words", similarity.alias("similarity")
        )
    )


def _column_inner_products(cells: DataFrame, columns: int, words: int) -> DataFrame:
    """Compute inner products of the columns ``a < b`` of a sparse ``(word, rank, count)`` matrix."""
    tile_width = TILE_CATEGORIES
    num_bands = max(math.ceil(words * min(columns, 2 * tile_width) / TILE_CELLS), 1)

    def multiply_tiles(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, left_tile, right_tile = key
        row_indices, distinct_words = pd.factorize(pdf["word"])
        ranks, col_indices = np.unique(pdf["rank"].to_numpy(), return_inverse=True)
        matrix = np.zeros((len(distinct_words), len(ranks)))
        matrix[row_indices, col_indices] = pdf["count"].to_numpy()
        indicator = np.sign(matrix)
        shared_counts = np.triu(indicator.T @ indicator, 1)
        shared_counts *= np.outer(
            ranks // tile_width == left_tile, ranks // tile_width == right_tile
        )
        a, b = np.nonzero(shared_counts)
        return pd.DataFrame(
            {
                "a": ranks[a],
                "b": ranks[b],
                "shared_words": shared_counts[a, b].astype("int64"),
                "product": (matrix.T @ matrix)[a, b],
            }
        )

    tile_index = F.floor(F.col("rank") / tile_width)
    return (
        cells.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(columns // tile_width)))
        )
        .select(
            F.pmod(F.xxhash64("word"), F.lit(num_bands)).alias("band"),
            F.least(tile_index, "other").alias("left_tile"),
            F.greatest(tile_index, "other").alias("right_tile"),
            "word",
            "rank",
            "count",
        )
        .groupBy("band", "left_tile", "right_tile")
        .applyInPandas(
            multiply_tiles, "a INT, b INT, shared_words BIGINT, product DOUBLE"
        )
        .groupBy("a", "b")
        .agg(
            F.sum("shared_words").alias("shared_words"),
            F.sum("product").alias("product"),
        )
    )
