"""Word embeddings trained on word co-occurrence in headlines.

The vectors span the leading eigenvectors of the positive pointwise mutual information (PPMI)
matrix, which is what skip-gram training approximates (Levy and Goldberg, NIPS 2014). They are
computed by subspace iteration with both the matrix and the vectors held in DataFrames, so the
vocabulary size is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.functions.text import with_next_words
from newsdesk.operators.columns import with_column_once
from newsdesk.operators.joins import SkewedJoiner, fits_broadcast, join_side_table
from newsdesk.operators.words import with_word_list
from newsdesk.storage.scratch import materialize, staged


def train_word_vectors(
    articles: DataFrame,
    stopwords: DataFrame,
    dimensions: int = 48,
    min_count: int = 5,
    window_size: int = 4,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return unit-length ``(word, vector)`` for content words seen at least ``min_count`` times.

    Words co-occur if they are at most ``window_size`` content words apart. Headlines are
    deduplicated so that a recurring headline does not inflate the association between its words.
    """
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    with staged(
        _build_association_matrix(articles, stopwords, min_count, window_size)
    ) as matrix:
        vectors = (
            matrix.select("word")
            .distinct()
            .selectExpr(
                "word",
                *(f"xxhash64(word, '{x}', {seed}) / 9e18 AS {x}" for x in dim_cols),
            )
        )
        joiner = SkewedJoiner(matrix, ["word"])
        can_broadcast = fits_broadcast(vectors)
        for _ in range(iterations):
            product = materialize(
                joiner.join(vectors, small=can_broadcast)
                .groupBy(F.col("context").alias("word"))
                .agg(*(F.expr(f"sum(weight * {x}) AS {x}") for x in dim_cols))
            )
            vectors = _orthonormalise(product, dim_cols)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        with_column_once(
            vectors.select("word", F.array(*dim_cols).alias("vector")), "length", norm
        )
        .where(F.col("length") > 0)
        .select(
            "word", F.transform("vector", lambda x: x / F.col("length")).alias("vector")
        )
    )


def _build_association_matrix(
    articles: DataFrame, stopwords: DataFrame, min_count: int, window_size: int
) -> DataFrame:
    """Build the symmetric PPMI matrix as ``(word, context, weight)``, discounting rare pairs."""
    headlines = materialize(
        with_word_list(articles.select("headline"), stopwords)
        .select("words")
        .distinct()
    )
    word_counts = (
        headlines.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    vocabulary = materialize(word_counts.where(F.col("count") >= min_count))
    context_cols = [f"after{offset}" for offset in range(window_size)]
    pairs = (
        headlines.select(
            F.inline(with_next_words(F.col("words"), window_size)).alias(
                "word", *context_cols
            )
        )
        .select("word", F.explode(F.array(*context_cols)).alias("context"))
        .where(F.col("word") != F.col("context"))
        .select(F.least("word", "context"), F.greatest("word", "context"))
        .toDF("low", "high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("together"))
    )
    can_broadcast = fits_broadcast(vocabulary)
    for side in ("low", "high"):
        pairs = join_side_table(
            pairs, vocabulary.toDF(side, f"{side}_uses"), [side], small=can_broadcast
        )
    size = F.size("words")
    span = F.least(F.size("words"), F.lit(window_size))
    total_words, total_pairs = headlines.agg(
        F.sum(size), F.sum(span * (size - (span + 1) / 2))
    ).first()
    low_prob = F.col("low_uses") / total_words
    high_prob = F.col("high_uses") / total_words
    expected = 2 * low_prob * high_prob * total_pairs
    weight = (
        F.log(F.col("together") / expected)
        * F.col("together")
        / (F.col("together") + 2)
    )
    return pairs.where(F.col("together") > expected).select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("word", "context"),
        weight.alias("weight"),
    )


def _orthonormalise(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Change the basis so that the ``dim_cols`` columns are orthonormal."""

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros((len(dim_cols), len(dim_cols)))
        for batch in batches:
            product += batch.to_numpy().T @ batch.to_numpy()
        yield pd.DataFrame({"cell": range(product.size), "value": product.ravel()})

    partials = vectors.select(dim_cols).mapInPandas(
        compute_partial_gram, "cell INT, value DOUBLE"
    )
    gram = np.zeros((len(dim_cols), len(dim_cols)))
    for flat_index, value in partials.groupBy("cell").sum("value").collect():
        gram.flat[flat_index] = value
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > eigenvalues.max() * 1e-12
    basis = (
        eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1.0))
    )

    def change_basis(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            projected = pd.DataFrame(
                batch[dim_cols].to_numpy() @ basis, columns=dim_cols
            )
            yield projected.assign(word=batch["word"])

    return vectors.mapInPandas(change_basis, vectors.schema)
