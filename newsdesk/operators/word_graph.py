"""Iterative word graph algorithms: TextRank centrality and valence propagation via headlines.

Both iterate over a graph of word IDs that is materialized once; only the table of word values
changes. That table is broadcast if the vocabulary is small enough. Otherwise the graph is salted
and partitioned once, and the values are shuffled to match. No iteration shuffles the graph.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.operators.joins import SkewedJoiner, fits_broadcast, join_side_table
from newsdesk.operators.lookup import WordTable
from newsdesk.operators.words import with_word_set, content_ngrams
from newsdesk.session import CODEGEN_REUSE_SETTINGS, default_settings
from newsdesk.storage.scratch import clustered, materialize, staged

# Lineage is truncated after this many iterations, which keeps plans short and retries cheap.
CHECKPOINT_INTERVAL = 5


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    with default_settings(state.sparkSession, CODEGEN_REUSE_SETTINGS):
        for iteration in range(1, iterations + 1):
            state = step(state)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                state = materialize(state)
    return state


def _with_stable_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ID column, materialized before use because the IDs depend on row order."""
    return materialize(df.withColumn(name, F.monotonically_increasing_id()))


def keyword_rank(
    articles: DataFrame,
    stopwords: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``(word, strength, score)`` from PageRank over the graph of adjacent content words.

    This is TextRank (Mihalcea and Tarau, EMNLP 2004). ``strength`` is the word's weighted degree,
    i.e. how often it is adjacent to a different content word. The scores sum to 1.
    """
    pairs = materialize(
        content_ngrams(articles.select("headline"), stopwords, 2)
        .groupBy(F.array_min("run").alias("low"), F.array_max("run").alias("high"))
        .agg(F.count("*").alias("weight"))
        .where(F.col("low") != F.col("high"))
    )
    both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "word", "neighbour"
    )
    edges = pairs.select(both_directions, "weight")
    words = _with_stable_ids(
        edges.groupBy("word").agg(F.sum("weight").alias("strength")), "id"
    )
    uniform_score = 1 / max(words.count(), 1)
    can_broadcast = fits_broadcast(words)

    targets = words.select("word", "id").toDF("neighbour", "target")
    edges = join_side_table(edges, words, ["word"], small=can_broadcast)
    edges = join_side_table(edges, targets, ["neighbour"], small=can_broadcast)
    transitions = edges.select(
        "id", "target", (F.col("weight") / F.col("strength")).alias("share")
    )
    incoming_score = F.sum(F.col("score") * F.col("share"))
    score = ((1 - damping) * uniform_score + damping * incoming_score).alias("score")

    # Sort by target so contributions are summed map-side; range partitioning splits hot keys.
    with (
        staged(transitions.orderBy("target", "id")) as graph,
        SkewedJoiner(graph, ["id"]).settled(can_broadcast) as edge_joiner,
    ):

        def step(scores: DataFrame) -> DataFrame:
            contributions = edge_joiner.join(scores, small=can_broadcast)
            return contributions.groupBy("target").agg(score).toDF("id", "score")

        scores = _iterate(
            words.select("id", F.lit(uniform_score).alias("score")), step, iterations
        )
    return words.join(scores, "id").drop("id")


def propagate_valence(
    articles: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    iterations: int = 10,
    min_articles: int = 5,
) -> DataFrame:
    """Infer the valence of words missing from the lexicon, as ``(word, articles, leaning)``.

    Each iteration sets every headline to the mean value of its words, then every unknown word to
    the mean value of its headlines. Known words keep their valence; unknown words start at 0.
    """
    occurrences = _unknown_word_occurrences(articles, lexicon, stopwords)
    words = _with_stable_ids(
        occurrences.groupBy("word").agg(F.sum("count").alias("articles")), "id"
    )
    can_broadcast = fits_broadcast(words)
    occurrences = join_side_table(
        occurrences, words.drop("articles"), ["word"], small=can_broadcast
    ).drop("word")

    headline_mean = (F.col("known_sum") + F.col("unknown_sum")) / F.col("size")
    word_valence = (F.sum(headline_mean * F.col("count")) / F.sum("count")).alias(
        "leaning"
    )

    with (
        clustered(occurrences, "word_set") as by_headline,
        SkewedJoiner(by_headline, ["id"]).settled(can_broadcast) as word_joiner,
    ):

        def step(valences: DataFrame) -> DataFrame:
            joined = word_joiner.join(valences, small=can_broadcast)
            valence_sum = F.sum("leaning")
            if can_broadcast:
                headline_window = Window.partitionBy("word_set")
                with_sums = joined.withColumn(
                    "unknown_sum", valence_sum.over(headline_window)
                )
            else:
                headline_sums = joined.groupBy("word_set").agg(
                    valence_sum.alias("unknown_sum")
                )
                with_sums = by_headline.join(headline_sums.hint("merge"), "word_set")
            return with_sums.groupBy("id").agg(word_valence)

        valences = _iterate(
            words.select("id", F.lit(0.0).alias("leaning")), step, iterations
        )
    return (
        words.where(F.col("articles") >= min_articles).join(valences, "id").drop("id")
    )


def _unknown_word_occurrences(
    articles: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Return one row per unknown ``word`` and distinct ``word_set``, with the set's fixed stats."""
    valence_lookup = WordTable(lexicon.select("token", "valence").toDF("word", "value"))
    word_sets = (
        with_word_set(articles.select("headline"), stopwords).groupBy("words").count()
    )
    unknown_words = F.zip_with(
        "words", "valences", lambda word, valence: F.when(valence.isNull(), word)
    )
    set_stats = valence_lookup.attach(word_sets, "words", "valences").select(
        "count",
        F.size("words").alias("size"),
        F.aggregate(
            F.array_compact("valences"), F.lit(0.0), lambda acc, x: acc + x
        ).alias("known_sum"),
        F.array_compact(unknown_words).alias("unknown"),
    )
    return (
        _with_stable_ids(set_stats, "word_set")
        .withColumn("word", F.explode("unknown"))
        .drop("unknown")
    )
