"""Unsupervised theme models: headline clustering and article topic modelling.

A model stores one weight per word and theme, sharded so that it covers the full vocabulary. Each
iteration reads all texts. Texts with the same words are deduplicated so that a recurring headline
does not become a theme. Initialisation is hash-based, and results are independent of row order.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.models.word_blocks import Block, WordBlocks, to_list_array, word_blocks
from newsdesk.operators.counts import order_by_count_desc
from newsdesk.operators.joins import join_side_table
from newsdesk.operators.ranking import top_k
from newsdesk.operators.words import with_article_words, with_word_set
from newsdesk.storage.scratch import IterationCheckpoint, staged, store_scratch

log = logging.getLogger(__name__)

# Convergence threshold on the relative change in the objective between iterations.
TOLERANCE = 1e-3
MAX_ITERATIONS = 60

# Additive smoothing for the document-topic and topic-word counts.
DOC_TOPIC_PRIOR = 0.1
TOPIC_WORD_PRIOR = 0.01

# Number of updates to each text's topic mixture per iteration.
MIXTURE_UPDATES = 8

_TOPICS_SCHEMA = "topic INT, leading_words ARRAY<STRING>, month_end DATE, share DOUBLE"


class _WeightTotals(NamedTuple):
    """Per-theme sums of weights and squared weights, plus the vocabulary size."""

    sums: np.ndarray
    squares: np.ndarray
    words: int


class _ThemeModel:
    """Packed model ``weights``, with each theme initialised from the words of one seed text."""

    def __init__(self, texts: DataFrame, blocks: WordBlocks, k: int):
        self._blocks = blocks
        self._state = IterationCheckpoint("themes")
        self._k = k
        seeds = top_k(texts, ["text"], k).select(
            "rank", F.explode("words").alias("word")
        )
        indicators = (
            F.expr(f"DOUBLE(count_if(rank = {rank}))") for rank in range(1, k + 1)
        )
        self._adopt(
            blocks.pack(seeds.groupBy("word").agg(F.array(*indicators).alias("vector")))
        )

    def fit(self, update_fn: Callable[[Block, _WeightTotals], np.ndarray]) -> None:
        """Iterate to convergence. ``update_fn`` returns new weights and an objective per word."""
        prev_objective = np.inf
        for iteration in range(1, MAX_ITERATIONS + 1):
            block_fn = partial(update_fn, totals=self._totals)
            [objective] = self._adopt(
                self._blocks.sum_packed(self.weights, block_fn, self._k + 1)
            )
            if abs(objective - prev_objective) <= TOLERANCE * abs(objective):
                log.info("the themes converged in %d passes", iteration)
                return
            prev_objective = objective
        log.warning("the themes still moved after %d passes", MAX_ITERATIONS)

    def apply(self, block_fn: Callable[..., dict], schema: str) -> DataFrame:
        return self._blocks.apply(
            self.weights, partial(block_fn, totals=self._totals), schema
        )

    def _adopt(self, packed_model: DataFrame) -> np.ndarray:
        """Checkpoint a model, refresh its totals and return the sums of dimensions beyond ``k``."""
        self.weights = self._state.advance(packed_model)
        shard_totals = sorted(
            self.weights.select("shard", "sums", "squares", "words").collect()
        )
        _, sums, squares, vocab_size = (
            np.sum(column, axis=0) for column in zip(*shard_totals)
        )
        theme_totals = np.maximum([sums[: self._k], squares[: self._k]], 1e-12)
        self._totals = _WeightTotals(*theme_totals, int(vocab_size))
        return sums[self._k :]


def cluster_headlines(
    articles: DataFrame, stopwords: DataFrame, k: int = 40, seed: int = 0
) -> DataFrame:
    """Return the articles that have content words, with their ``words`` and ``cluster``.

    Runs k-means with cosine similarity on the headlines' TF-IDF vectors.
    """

    def predict_clusters(block: Block, totals: _WeightTotals) -> dict:
        clusters = np.empty(len(block.texts), np.int32)
        for text_indices, word_ids in block.strips():
            clusters[text_indices] = _assign_clusters(block, word_ids, totals)[1]
        return {"text": block.texts, "cluster": clusters}

    tokenized = _with_text_hash(with_word_set(articles, stopwords), seed).drop(
        "headline"
    )
    with staged(tokenized) as docs, staged(_deduplicate_texts(docs)) as texts:
        if docs.isEmpty():
            return tokenized.drop("text").withColumn("cluster", F.lit(0))
        with word_blocks(texts, k) as blocks:
            model = _ThemeModel(texts, blocks, k)
            model.fit(_update_centroids)
            clusters = store_scratch(
                model.apply(predict_clusters, "text BIGINT, cluster INT"), "clusters"
            )
        return store_scratch(
            join_side_table(docs, clusters, ["text"]).drop("text"), "clustered"
        )


def describe_clusters(clustered: DataFrame, words: int = 10) -> DataFrame:
    """Return each cluster's ``size`` and most frequent words (``leading_words``)."""
    counts = (
        clustered.withColumn("word", F.explode("words"))
        .groupBy("cluster", "word")
        .count()
    )
    top_words = _top_words(counts, "cluster", words)
    return (
        clustered.groupBy("cluster")
        .agg(F.count("*").alias("size"))
        .join(top_words, "cluster")
    )


def monthly_topics(
    articles: DataFrame,
    stopwords: DataFrame,
    k: int = 20,
    words: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit ``k`` topics and return monthly shares as ``(topic, leading_words, month_end, share)``.

    Uses probabilistic latent semantic analysis (Hofmann, UAI 1999) with small priors, fitted by
    expectation-maximisation and initialised from k-means clusters. Every article with a content
    word is modelled as a mixture of topics, and each month's shares sum to 1.
    """

    def predict_mixtures(block: Block, totals: _WeightTotals) -> dict:
        word_probs = _topic_word_probabilities(block, totals)
        mixtures = np.empty((len(block.texts), k), np.float32)
        for text_indices, word_ids in block.strips():
            mixtures[text_indices] = _infer_topic_mixtures(word_probs, word_ids)[0].T
        return {"text": block.texts, "mixture": to_list_array(mixtures)}

    tokenized = with_article_words(articles, stopwords).select(
        F.last_day("publish_date").alias("month_end"),
        F.sort_array(F.array_distinct("words")).alias("words"),
    )
    with staged(_with_text_hash(tokenized, seed)) as docs, staged(
        _deduplicate_texts(docs)
    ) as texts:
        if docs.isEmpty():
            return articles.sparkSession.createDataFrame([], _TOPICS_SCHEMA)
        with word_blocks(texts, k) as blocks:
            model = _ThemeModel(texts, blocks, k)
            model.fit(_update_centroids)
            model.fit(_update_topics)
            mixtures = model.apply(
                predict_mixtures, "text BIGINT, mixture ARRAY<FLOAT>"
            )
            mixtures = store_scratch(mixtures, "mixtures")
            weights = store_scratch(blocks.unpack(model.weights), "topic_weights")
        monthly_totals = store_scratch(
            join_side_table(docs.drop("words"), mixtures, ["text"])
            .select("month_end", F.posexplode("mixture").alias("topic", "amount"))
            .groupBy("month_end", "topic")
            .agg(F.sum("amount").alias("amount")),
            "topic_amounts",
        )
    topic_counts = F.posexplode("vector").alias("topic", "count")
    share = F.col("amount") / F.sum("amount").over(Window.partitionBy("month_end"))
    return (
        _top_words(weights.select("word", topic_counts), "topic", words)
        .join(monthly_totals.withColumn("share", share), "topic")
        .select("topic", "leading_words", "month_end", "share")
    )


def _with_text_hash(tokenized: DataFrame, seed: int) -> DataFrame:
    return tokenized.where(F.size("words") > 0).withColumn(
        "text", F.xxhash64("words", F.lit(seed))
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    return docs.groupBy("text").agg(F.min("words").alias("words"))


def _top_words(counts: DataFrame, group_col: str, words: int) -> DataFrame:
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    ranked = top_k(counts, order_by_count_desc("word"), words, [group_col])
    return ranked.groupBy(group_col).agg(sorted_words.alias("leading_words"))


def _assign_clusters(
    block: Block, words: np.ndarray, totals: _WeightTotals
) -> tuple[np.ndarray, ...]:
    """Return unit vectors, nearest centroids and cosine similarities for a batch of texts."""
    weights = block.rarity[words]
    weights /= np.sqrt((weights**2).sum(axis=0))
    similarities = np.einsum("wt,wtc->tc", weights, block.vectors.take(words, axis=0))
    similarities /= np.sqrt(totals.squares)
    nearest = similarities.argmax(axis=1)
    return weights, nearest, similarities[np.arange(len(nearest)), nearest]


def _update_centroids(block: Block, totals: _WeightTotals) -> np.ndarray:
    """Run one k-means step. Texts are skipped until they share a word with some centroid."""
    objective = np.zeros(len(block.vectors))
    new_weights = np.zeros((len(objective), len(totals.squares) + 1))
    for _, word_ids in block.strips():
        weights, nearest, similarities = _assign_clusters(block, word_ids, totals)
        flat_indices = word_ids * new_weights.shape[1] + nearest
        np.add.at(
            new_weights.ravel(),
            flat_indices.ravel(),
            (weights * (similarities > 0)).ravel(),
        )
        np.add.at(objective, word_ids[0], similarities)
    new_weights[:, -1] = objective
    return new_weights


def _topic_word_probabilities(block: Block, totals: _WeightTotals) -> np.ndarray:
    """Return the smoothed probability of each word given each topic."""
    probs = (block.vectors + TOPIC_WORD_PRIOR) / (
        totals.sums + TOPIC_WORD_PRIOR * totals.words
    )
    return probs.astype(np.float32)


def _infer_topic_mixtures(
    word_probs: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a batch's per-text topic mixtures and per-entry responsibilities and likelihoods."""
    probs = word_probs.take(words, axis=0).transpose(0, 2, 1).copy()
    mixtures = np.full(probs.shape[1:], 1 / probs.shape[1], np.float32)
    for _ in range(MIXTURE_UPDATES):
        previous = mixtures
        likelihoods = np.einsum("wkt,kt->wt", probs, previous)
        mixtures = (
            previous * np.einsum("wkt,wt->kt", probs, 1 / likelihoods) + DOC_TOPIC_PRIOR
        )
        mixtures /= mixtures.sum(axis=0)
    return mixtures, probs * previous / likelihoods[:, None], likelihoods


def _update_topics(block: Block, totals: _WeightTotals) -> np.ndarray:
    word_probs = _topic_word_probabilities(block, totals)
    counts = np.zeros(word_probs.shape)
    objective = np.zeros(len(block.vectors))
    topic_ids = np.arange(counts.shape[1])
    for _, word_ids in block.strips():
        _, responsibilities, likelihoods = _infer_topic_mixtures(word_probs, word_ids)
        flat_indices = word_ids[:, :, None] * len(topic_ids) + topic_ids
        expected_counts = responsibilities.transpose(0, 2, 1).astype(float, order="C")
        np.add.at(counts.ravel(), flat_indices.ravel(), expected_counts.ravel())
        np.add.at(objective, word_ids[0], np.log(likelihoods).sum(axis=0, dtype=float))
    return np.column_stack([counts, objective])
