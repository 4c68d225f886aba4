"""Frequent itemset mining: word pairs and triples that co-occur in headlines, adjacent or not."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.joins import fits_broadcast, join_side_table
from newsdesk.operators.lookup import WordSet
from newsdesk.operators.words import with_word_set
from newsdesk.storage.scratch import materialize

# Maximum words per block. A task pairs up two blocks of a headline at a time.
BLOCK_WORDS = 256


def frequent_word_sets(
    articles: DataFrame,
    stopwords: DataFrame,
    min_articles: int = 3,
    one_in: int = 2_000,
) -> DataFrame:
    """Find word pairs and triples in at least ``min_articles`` articles with support >= 1/``one_in``.

    Uses the Apriori property: a set can only be frequent if its subsets are (Agrawal and Srikant,
    VLDB 1994). Headlines with the same words are merged and pruned to their frequent words, whose
    number ``one_in`` bounds regardless of data size. Triples are built from frequent pairs only.
    """
    baskets = materialize(
        with_word_set(articles.select("headline"), stopwords)
        .groupBy("words")
        .agg(F.count("*").alias("articles"))
        .withColumn("basket", F.monotonically_increasing_id())
    )
    total_articles = baskets.agg(F.sum("articles")).first()[0] or 0
    min_support_count = max(min_articles, math.ceil(total_articles / one_in))

    def find_frequent(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*item_cols).agg(
            F.sum("articles").alias("articles")
        )
        return counts.where(F.col("articles") >= min_support_count)

    frequent_words = WordSet(
        find_frequent(baskets.withColumn("word", F.explode("words")), "word")
    )
    candidate_pairs = explode_pairs(
        materialize(frequent_words.keep(baskets, "words")), "words", "first", "second"
    )
    pairs = materialize(find_frequent(candidate_pairs, "first", "second"))
    can_broadcast = fits_broadcast(pairs)

    def filter_frequent_pairs(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        pair_keys = pairs.select("first", "second").toDF(*item_cols)
        return join_side_table(
            occurrences, pair_keys, item_cols, "left_semi", can_broadcast
        )

    prefix_groups = materialize(
        filter_frequent_pairs(candidate_pairs, "first", "second")
        .groupBy("basket", "articles", "first")
        .agg(F.sort_array(F.collect_list("second")).alias("partners"))
        .where(F.size("partners") > 1)
    )
    candidate_triples = explode_pairs(prefix_groups, "partners", "second", "third")
    triples = find_frequent(
        filter_frequent_pairs(candidate_triples, "second", "third"),
        "first",
        "second",
        "third",
    )
    return pairs.unionByName(triples, allowMissingColumns=True).select(
        F.concat_ws(" ", "first", "second", "third").alias("words"),
        F.when(F.col("third").isNull(), 2).otherwise(3).alias("size"),
        "articles",
        (F.col("articles") / total_articles).alias("support"),
    )


def explode_pairs(df: DataFrame, array_col: str, first: str, second: str) -> DataFrame:
    """Explode a sorted array into its pairs. Long arrays are spread across tasks as block pairs."""
    other_cols = [name for name in df.columns if name != array_col]
    is_long = F.size(array_col) > BLOCK_WORDS

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.size(array_col), F.lit(BLOCK_WORDS)))

    block_pairs = (
        df.where(is_long)
        .withColumn(first, explode_block_starts(F.lit(1)))
        .withColumn(second, explode_block_starts(F.col(first)))
        .select(
            *other_cols,
            *(
                F.slice(array_col, side, BLOCK_WORDS).alias(side)
                for side in (first, second)
            ),
        )
        # An explicit partition count stops AQE coalescing these small but costly rows into one task.
        .repartition(df.sparkSession.sparkContext.defaultParallelism, first, second)
    )
    return (
        block_pairs.union(df.where(~is_long).select(*other_cols, array_col, array_col))
        .withColumn(first, F.explode(first))
        .withColumn(second, F.explode(second))
        .where(F.col(first) < F.col(second))
    )
