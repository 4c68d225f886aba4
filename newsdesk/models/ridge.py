"""Learn a lexicon by ridge regression of reader ratings on binary bag-of-words features."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.models.word_blocks import Block, WordBlocks, word_blocks
from newsdesk.operators.words import with_word_set
from newsdesk.storage.scratch import IterationCheckpoint, materialize, staged

# MLlib collects the full weight vector to the driver in each of its hundreds of iterations.
# Larger vocabularies use a solver that keeps the weights in a distributed table.
MAX_VECTOR_WORDS = 50_000

# Target maximum distance of any weight from its optimal value.
WEIGHT_TOLERANCE = 0.01
MAX_ITERATIONS = 500

# Relative loss changes below this are indistinguishable from floating-point error.
MIN_LOSS_CHANGE = 1e-13


def _to_reg_param(penalty: float, num_rows: int, label_stddev: float) -> float:
    """Return the ``regParam`` that makes MLlib minimise SSE + ``penalty`` * squared weights.

    MLlib averages the errors, and divides the parameter by the label's standard deviation.
    """
    return penalty * label_stddev / num_rows


def learn_lexicon(
    rated: DataFrame, stopwords: DataFrame, min_records: int = 5, penalty: float = 5.0
) -> DataFrame:
    """Learn ``(word, records, learned_valence)`` from ``(record_id, headline, mean_rating)`` rows.

    A headline's rating is modelled as the sum of the valences of its distinct words.
    """
    tokenized = with_word_set(rated, stopwords).select(
        "record_id", "words", "mean_rating"
    )
    return fit_word_weights(tokenized, min_records, penalty)


def fit_word_weights(
    tokenized: DataFrame, min_records: int, penalty: float
) -> DataFrame:
    """Fit the ``learn_lexicon`` model to rows already tokenized into distinct ``words``."""
    with staged(tokenized) as headlines:
        with_length = headlines.withColumn("length", F.array_size("words"))
        vocabulary = materialize(
            with_length.select(
                "mean_rating", "length", F.explode("words").alias("word")
            )
            .groupBy("word")
            .agg(
                F.count("*").alias("records"),
                F.sum("mean_rating").alias("rating_sum"),
                F.sum("length").alias("length_sum"),
            )
            .where(F.col("records") >= min_records)
        )
        weights = _solve_with_mllib(headlines, vocabulary.count(), min_records, penalty)
        if weights is None:
            texts = headlines.select(
                F.xxhash64("record_id", "words").alias("text"), "words"
            )
            mean_length = with_length.agg(F.avg("length")).first()[0] or 1.0
            with word_blocks(texts.where(F.size("words") > 0), width=1) as blocks:
                weights = _solve_conjugate_gradient(
                    blocks, vocabulary, penalty, mean_length
                )
    return vocabulary.join(weights, "word").select("word", "records", "learned_valence")


def _solve_with_mllib(
    headlines: DataFrame, words: int, min_records: int, penalty: float
) -> DataFrame | None:
    """Solve with MLlib, or return None if the problem is too large or the loss too flat for it.

    MLlib stops when the relative change in loss is small. A single inaccurate weight affects the
    loss less as the number of headlines grows, so the tolerance shrinks with the data.
    """
    rating = F.col("mean_rating")
    num_rows, label_stddev, initial_loss = headlines.agg(
        F.count("*"), F.stddev(rating), F.sum(rating**2)
    ).first()
    if not (label_stddev and 0 < words <= MAX_VECTOR_WORDS):
        return None
    loss_tolerance = penalty * WEIGHT_TOLERANCE**2 / initial_loss
    if loss_tolerance < MIN_LOSS_CHANGE:
        return None
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", minDF=min_records, vocabSize=words
    ).fit(headlines)
    model = LinearRegression(
        labelCol="mean_rating",
        regParam=_to_reg_param(penalty, num_rows, label_stddev),
        fitIntercept=False,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
        tol=loss_tolerance,
    ).fit(vectorizer.transform(headlines))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        return None
    weights = {
        "word": vectorizer.vocabulary,
        "learned_valence": model.coefficients.toArray(),
    }
    return headlines.sparkSession.createDataFrame(pa.table(weights))


def _solve_conjugate_gradient(
    blocks: WordBlocks, vocabulary: DataFrame, penalty: float, mean_length: float
) -> DataFrame:
    """Solve the normal equations by conjugate gradient with a diagonal preconditioner.

    The preconditioner weights headlines by length, since very long ones would slow convergence.
    The solver is matrix-free: a matrix-vector product is a sum per headline, then a sum per word.
    The matrix's eigenvalues are at least ``penalty``, so the residual bounds every weight's error.
    """
    weight, residual, direction, matvec, diagonal = map(
        F.col, ("learned_valence", "residual", "direction", "image", "diagonal")
    )
    state = vocabulary.select(
        "word",
        F.lit(0.0).alias("learned_valence"),
        F.col("rating_sum").alias("residual"),
        (F.col("length_sum") / mean_length + penalty).alias("diagonal"),
        F.lit(0.0).alias("direction"),
    )
    residual_norm_sq, rho = state.agg(
        F.sum(residual**2), F.sum(residual**2 / diagonal)
    ).first()
    # The next residual's squared norms are quadratic in the step size, so a single aggregation
    # gives both the step size and the norms.
    terms = [residual * residual, residual * matvec, matvec * matvec]
    terms = [direction * matvec, *terms, *(term / diagonal for term in terms)]
    checkpoint = IterationCheckpoint("solver")
    prev_rho = math.inf
    for _ in range(MAX_ITERATIONS):
        if (residual_norm_sq or 0.0) <= (WEIGHT_TOLERANCE * penalty) ** 2:
            return state.select("word", "learned_valence")
        next_direction = residual / diagonal + rho / prev_rho * direction
        state = state.withColumn("direction", next_direction)
        sums = blocks.sum_by_word(
            state.withColumn("vector", F.array(direction)), _gram_matvec, 1
        )
        state = checkpoint.advance(
            state.join(sums.hint("merge"), "word")
            .withColumn("image", F.col("vector")[0] + penalty * direction)
            .drop("vector")
        )
        curvature, *moments = state.agg(*map(F.sum, terms)).first()
        step, prev_rho = rho / curvature, rho
        residual_norm_sq, rho = (
            np.reshape(moments, (2, 3)) @ [1, -2 * step, step**2]
        ).tolist()
        state = state.withColumns(
            {
                "learned_valence": weight + step * direction,
                "residual": residual - step * matvec,
            }
        ).drop("image")
    raise RuntimeError(f"the lexicon did not converge in {MAX_ITERATIONS} iterations")


def _gram_matvec(block: Block) -> np.ndarray:
    """Compute ``X.T @ X @ v`` for a block's headline-word matrix ``X`` and word values ``v``."""
    values = block.vectors.ravel()
    sums = np.zeros(len(block.vectors))
    for _, words in block.strips():
        np.add.at(sums, words.ravel(), np.tile(values[words].sum(axis=0), len(words)))
    return sums[:, None]
