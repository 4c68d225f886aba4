"""Predict a category from an article's text, for uncategorised and miscategorised articles."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.models.blocking import block_count, assign_block, strips
from newsdesk.models.holdout import TEST, TRAIN, filter_by_role, with_split_role
from newsdesk.operators.joins import join_side_table
from newsdesk.operators.words import with_article_words
from newsdesk.storage.scratch import materialize, staged, store_scratch

log = logging.getLogger(__name__)

SMOOTHING = 0.25

# Weights are stored as fixed-point multiples of this, so their sums are order-independent.
WEIGHT_PRECISION = 1e-9

# Approximate number of words per scoring task, and number of categories scored at a time.
BLOCK_ENTRIES = 2_000_000
TILE_CATEGORIES = 64

_WEIGHTS_SCHEMA = "word STRING, label BIGINT, weight BIGINT"
_CATEGORIES_SCHEMA = "label BIGINT, category STRING, articles BIGINT, per_word BIGINT"


def train_classifier(train_df: DataFrame, model_path: str) -> None:
    """Fit a model to ``(words, category)`` rows and save it as two tables in a new directory.

    Uses complement naive Bayes (Rennie et al., ICML 2003), which trains by aggregation and is not
    biased towards large categories. Articles are length-normalised so that a very long one cannot
    dominate. A category scores its ``per_word`` for each in-vocabulary word, plus a ``weight`` for
    each word seen with that category in training, so only observed pairs are stored.
    """
    features = train_df.select(
        F.xxhash64("category").alias("label"), _distinct_words().alias("words")
    )
    word_label_totals = (
        features.withColumn("own", F.pow(F.size("words"), -0.5))
        .select("label", "own", F.explode("words").alias("word"))
        .groupBy("word", "label")
        .agg(F.sum("own").alias("own"))
    )
    with staged(word_label_totals) as pairs:
        word_totals = materialize(pairs.groupBy("word").agg(F.sum("own").alias("all")))
        ratio = (F.col("all") + SMOOTHING) / (F.col("all") - F.col("own") + SMOOTHING)
        weights = join_side_table(pairs, word_totals, ["word"]).withColumn(
            "weight", _fixed_point_log(ratio)
        )
        weights.select("word", "label", "weight").write.parquet(f"{model_path}/weights")

        total = word_totals.agg(F.sum(F.col("all") + SMOOTHING)).first()[0] or 1.0
        (
            train_df.groupBy(F.xxhash64("category").alias("label"), "category")
            .agg(F.count("*").alias("articles"))
            .join(
                pairs.groupBy("label").agg(F.sum("own").alias("own")), "label", "left"
            )
            .withColumn("per_word", _fixed_point_log(total - F.zeroifnull("own")))
            .drop("own")
            .write.parquet(f"{model_path}/categories")
        )


def predict_categories(df: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``predicted_category`` to rows with a ``record_id`` and ``words``.

    Rows with no in-vocabulary words get the most frequent category, and ties are broken by name.
    Rows are partitioned into blocks, and each block receives the weights of each of its words
    once, so per-category scores are never shuffled.
    """
    reader = df.sparkSession.read
    weights = reader.schema(_WEIGHTS_SCHEMA).parquet(f"{model_path}/weights")
    categories = reader.schema(_CATEGORIES_SCHEMA).parquet(f"{model_path}/categories")
    sorted_categories = categories.orderBy("category").toArrow()

    def predict(rows: pa.Table, word_weights: pa.Table) -> pa.Table:
        indices = _predict_category_indices(
            rows["words"].combine_chunks(), word_weights, sorted_categories
        )
        predicted = rows.append_column(
            "predicted_category", sorted_categories["category"].take(indices)
        )
        return predicted.drop_columns("_block")

    num_blocks = block_count(df, BLOCK_ENTRIES)
    blocked_df = df.withColumn("_block", assign_block(num_blocks, "record_id", "words"))
    label_weight = F.struct("label", "weight")
    weights_by_word = weights.groupBy("word").agg(
        F.collect_list(label_weight).alias("votes")
    )
    block_words = blocked_df.select(
        "_block", F.explode("words").alias("word")
    ).distinct()
    block_weights = block_words.join(
        weights_by_word.hint("merge"), "word"
    ).withColumnRenamed("_block", "block")
    blocks = blocked_df.repartitionById(num_blocks, "_block").groupBy("_block")
    schema = df.withColumn("predicted_category", F.lit(None).cast("string")).schema
    cogrouped = blocks.cogroup(
        block_weights.repartitionById(num_blocks, "block").groupBy("block")
    )
    return cogrouped.applyInArrow(predict, schema)


def _predict_category_indices(
    texts: pa.ListArray, word_weights: pa.Table, categories: pa.Table
) -> np.ndarray:
    """Return the index in ``categories`` of each text's highest-scoring category."""
    best_indices = np.full(len(texts), categories["articles"].to_numpy().argmax())
    if not len(word_weights):
        return best_indices
    sizes, entries = _encode_known_words(texts, word_weights["word"])
    weight_lists = word_weights["votes"].combine_chunks()
    labels, weights = weight_lists.flatten().flatten()
    word_idx = weight_lists.value_parent_indices().to_numpy()
    weights = weights.to_numpy()
    category_idx = pc.index_in(labels, categories["label"]).to_numpy()
    per_word = categories["per_word"].to_numpy()
    best_scores = np.full(len(texts), np.iinfo(np.int64).min)
    for start in range(0, len(categories), TILE_CATEGORIES):
        tile = np.tile(
            per_word[start : start + TILE_CATEGORIES], (len(word_weights), 1)
        )
        in_tile = (start <= category_idx) & (category_idx < start + TILE_CATEGORIES)
        tile[word_idx[in_tile], category_idx[in_tile] - start] += weights[in_tile]
        for text_indices, words in strips(sizes, entries):
            scores = tile.take(words, axis=0).sum(axis=0)
            improved = scores.max(axis=1) > best_scores[text_indices]
            text_indices = text_indices[improved]
            scores = scores[improved]
            best_indices[text_indices], best_scores[text_indices] = (
                start + scores.argmax(axis=1),
                scores.max(axis=1),
            )
    return best_indices


def _encode_known_words(
    texts: pa.ListArray, vocabulary: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of distinct ``vocabulary`` words, and their concatenated indices."""
    word_idx = pc.index_in(texts.flatten(), vocabulary).fill_null(-1).to_numpy()
    pairs = np.sort(
        (texts.value_parent_indices().to_numpy() * len(vocabulary) + word_idx)[
            word_idx >= 0
        ]
    )
    text_idx, entries = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], len(vocabulary)
    )
    return np.bincount(text_idx, minlength=len(texts)), entries


def _distinct_words() -> Column:
    return F.array_distinct("words")


def _fixed_point_log(ratio: Column) -> Column:
    return F.round(F.log(ratio) / WEIGHT_PRECISION).cast("long")


def classify_articles(
    articles: DataFrame, stopwords: DataFrame, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on 80% of the categorised articles and predict a category for every article.

    Returns ``(record_id, role, category, predicted_category)`` and the accuracy on the held-out
    20%. If the training set is empty, the predictions are null.
    """
    split_df = with_split_role(
        with_article_words(articles, stopwords), F.col("category"), "unlabelled"
    )
    with staged(split_df.select("record_id", "role", "category", "words")) as dataset:
        if filter_by_role(dataset, TRAIN).isEmpty():
            predicted = dataset.withColumn(
                "predicted_category", F.lit(None).cast("string")
            )
        else:
            train_classifier(filter_by_role(dataset, TRAIN), model_path)
            predicted = predict_categories(dataset, model_path)
        predicted = store_scratch(predicted.drop("words"), "predicted_categories")
    is_correct = (F.col("category") == F.col("predicted_category")).cast("int")
    accuracy = filter_by_role(predicted, TEST).agg(F.avg(is_correct)).first()[0]
    log.info("accuracy on the held-out articles: %s", accuracy)
    return predicted, accuracy
