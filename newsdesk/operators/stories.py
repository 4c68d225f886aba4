"""Story threading: clustering articles that share phrases and are published close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.operators.components import connected_components
from newsdesk.operators.joins import join_side_table
from newsdesk.operators.words import content_ngrams
from newsdesk.storage.scratch import materialize, staged


def assign_story_threads(
    articles: DataFrame,
    stopwords: DataFrame,
    phrase_words: int = 3,
    max_gap_days: int = 2,
) -> DataFrame:
    """Assign each article to a thread, returning the thread's ID, size and date range.

    Two articles are linked if they share a phrase and are at most ``max_gap_days`` apart. A
    thread is a connected component, identified by its smallest ``record_id``.
    """
    dates = articles.select("record_id", "publish_date")
    ngrams = content_ngrams(
        articles.select(*dates.columns, "headline"), stopwords, phrase_words
    )
    with staged(
        ngrams.select(*dates.columns, F.array_join("run", " ").alias("phrase"))
    ) as occurrences:
        components = connected_components(_build_edges(occurrences, max_gap_days)).toDF(
            "record_id", "component"
        )
    threads = materialize(
        dates.join(components, "record_id")
        .groupBy("component")
        .agg(
            F.min("record_id").alias("thread_id"),
            F.count("*").alias("thread_size"),
            F.min("publish_date").alias("first_date"),
            F.max("publish_date").alias("last_date"),
        )
    )
    members = join_side_table(components, threads, ["component"])
    return dates.join(members, "record_id", "left").select(
        "record_id",
        F.coalesce("thread_id", "record_id").alias("thread_id"),
        F.coalesce("thread_size", F.lit(1)).alias("thread_size"),
        F.coalesce("first_date", "publish_date").alias("first_date"),
        F.coalesce("last_date", "publish_date").alias("last_date"),
    )


def _build_edges(occurrences: DataFrame, max_gap_days: int) -> DataFrame:
    """Build edges ``(a, b)`` that connect all linked articles without enumerating every pair.

    Each phrase's dates are sessionized on gaps longer than ``max_gap_days``. All articles in a
    session are connected, so each needs only one edge, to the session's smallest ``record_id``.
    """
    phrase_window = Window.partitionBy("phrase").orderBy("publish_date")
    session_window = Window.partitionBy("phrase", "spell")
    gap_days = F.datediff("publish_date", F.lag("publish_date").over(phrase_window))
    session_roots = materialize(
        occurrences.groupBy("phrase", "publish_date")
        .agg(F.min("record_id").alias("first"), F.max("record_id").alias("last"))
        .withColumn("after_gap", gap_days > max_gap_days)
        .withColumn("spell", F.count_if("after_gap").over(phrase_window))
        .withColumns(
            {
                "first": F.min("first").over(session_window),
                "last": F.max("last").over(session_window),
            }
        )
        .where(F.col("first") != F.col("last"))
        .select("phrase", "publish_date", "first")
    )
    return (
        join_side_table(occurrences, session_roots, ["phrase", "publish_date"])
        .where(F.col("record_id") != F.col("first"))
        .select(F.col("first").alias("a"), F.col("record_id").alias("b"))
        .distinct()
    )
