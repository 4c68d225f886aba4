"""Matching headlines against saved searches of ``(search_id, query_text)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.joins import broadcast_if_small, join_side_table
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.operators.lookup import WordSet
from newsdesk.operators.ranking import top_k
from newsdesk.operators.sentiment import sentiment_score
from newsdesk.operators.words import with_lower_words, with_word_list, with_word_set
from newsdesk.storage.scratch import materialize

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length
# normalization.
BM25_K1 = 1.2
BM25_B = 0.75
TIE_DECIMALS = 6


def tokenize_searches(searches: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each search's non-stopword terms as ``(search_id, wanted)``, dropping empty ones."""
    return materialize(
        with_word_set(searches, stopwords, "query_text")
        .where(F.size("words") > 0)
        .select("search_id", F.col("words").alias("wanted"))
    )


def match_searches(
    df: DataFrame, searches: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Return each row once per ``search_id`` whose terms all appear in its headline.

    The join key is the search's longest term, which is likely the most selective; the remaining
    terms are checked after the join. ``df`` is never aggregated, so it may be a stream.
    """
    longest_term = F.array_max(
        F.transform("wanted", lambda word: F.struct(F.length(word), word.alias("word")))
    )
    keyed_searches = tokenize_searches(searches, stopwords).withColumn(
        "word", longest_term["word"]
    )
    return (
        with_lower_words(df)
        .withColumn("word", F.explode(F.array_distinct("words")))
        .join(broadcast_if_small(keyed_searches), "word")
        .where(F.size(F.array_except("wanted", "words")) == 0)
        .select("search_id", *df.columns)
    )


def mention_trend(
    articles: DataFrame,
    searches: DataFrame,
    stopwords: DataFrame,
    dictionary: SentimentDictionary,
) -> DataFrame:
    """Return ``mentions``, their ``share`` of all articles and mean score per search and month."""
    monthly = articles.select(F.last_day("publish_date").alias("month_end"), "headline")
    return (
        sentiment_score(match_searches(monthly, searches, stopwords), dictionary)
        .groupBy("search_id", "month_end")
        .agg(F.count("*").alias("mentions"), F.avg("sentiment").alias("mean_sentiment"))
        .join(monthly.groupBy("month_end").count(), "month_end")
        .withColumn("share", F.col("mentions") / F.col("count"))
        .select("search_id", "month_end", "mentions", "share", "mean_sentiment")
    )


def rank_by_bm25(
    articles: DataFrame, searches: DataFrame, stopwords: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most relevant articles per search, ranked by BM25.

    Headlines are tokenized once and reduced to their length and the query terms they contain.
    Each score is computed within a single row, and headlines are joined back only for the top
    results.
    """
    query_terms = tokenize_searches(searches, stopwords).select(
        "search_id", F.explode("wanted").alias("word")
    )
    tokenized = with_word_list(articles.select("record_id", "headline"), stopwords)
    docs = materialize(
        WordSet(query_terms)
        .keep(tokenized.withColumn("length", F.size("words")), "words")
        .drop("headline")
    )
    num_docs, avg_doc_length = docs.agg(F.count("*"), F.avg("length")).first()
    postings = docs.withColumn("word", F.explode(F.array_distinct("words")))

    doc_freq = F.count("*")
    idf = postings.groupBy("word").agg(
        F.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight")
    )
    weighted_searches = materialize(
        query_terms.join(idf, "word")
        .groupBy("search_id")
        .agg(F.sort_array(F.collect_list(F.struct("word", "weight"))).alias("terms"))
        .withColumn("word", F.explode("terms.word"))
    )

    def add_term(score: Column, term: Column) -> Column:
        tf = F.size("words") - F.size(F.array_remove("words", term["word"]))
        length_norm = 1 - BM25_B + BM25_B * F.col("length") / F.lit(avg_doc_length)
        return score + term["weight"] * (BM25_K1 + 1) * tf / (
            tf + BM25_K1 * length_norm
        )

    # The join yields one row per shared term. Deduplicate each (search, article) pair by keeping
    # the row of its lexicographically first shared term.
    scored = (
        join_side_table(postings, weighted_searches, ["word"])
        .where(F.col("word") == F.array_min(F.array_intersect("words", "terms.word")))
        .select(
            "search_id",
            "record_id",
            F.aggregate("terms", F.lit(0.0), add_term).alias("score"),
        )
        .withColumn("rounded", F.round("score", TIE_DECIMALS))
    )
    top_results = materialize(
        top_k(scored, [F.desc("rounded"), "record_id"], k, ["search_id"])
    )
    return articles.join(broadcast_if_small(top_results), "record_id").select(
        "search_id", "rank", "record_id", "headline", "score"
    )
