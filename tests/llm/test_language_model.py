"""Tests for the Pitman-Yor language model."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsdesk.llm import queries, shared_totals
from newsdesk.llm.arrays import group_indices_by_value, splitmix64
from newsdesk.llm.language_model import score_texts
from newsdesk.llm.parcels import HashCodebook
from newsdesk.llm.restaurants import (
    RestaurantFranchise,
    PitmanYorPrior,
    sample_table_counts,
)
from newsdesk.llm.table_counts import log_stirling_at
from tests.llm.support import (
    TEXT_SCHEMA,
    generate_random_text,
    read_table_rows,
    split_words,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    data_dir,
    create_df,
    collect_shuffle_metrics,
)

COUNT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
THREE_LEVEL_PRIORS = [
    PitmanYorPrior(0.5, 1.0),
    PitmanYorPrior(0.6, 2.0),
    PitmanYorPrior(0.7, 0.5),
]


def compute_expected_counts(docs: list[tuple]) -> list[tuple]:
    """Compute the expected ``COUNT_COLUMNS`` values for ``(id, text, held_out)`` rows."""
    tokenized_docs = [[*split_words(text), None] for _, text, _ in docs]
    counts = Counter(
        token
        for doc, tokens in zip(docs, tokenized_docs)
        if not doc[2]
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            bool(held_out),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for (doc_id, _, held_out), tokens in zip(docs, tokenized_docs)
    ]


class SequentialSampler:
    """Reference Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, priors: list[PitmanYorPrior], vocab_size: int):
        self.priors = priors
        self.outcomes = vocab_size
        self.rng = random.Random(0)
        self.tables = defaultdict(lambda: defaultdict(list))

    def weights(self, context: tuple, word: int) -> list[float]:
        """Return the sampling weight of each of the word's tables, followed by that of a new table."""
        prior = self.priors[len(context)]
        tables = self.tables[context]
        backoff_prob = (
            self.probability(context[:-1], word) if context else 1 / self.outcomes
        )
        new_table_weight = prior.strength + prior.discount * sum(
            map(len, tables.values())
        )
        return [size - prior.discount for size in tables[word]] + [
            new_table_weight * backoff_prob
        ]

    def probability(self, context: tuple, word: int) -> float:
        num_customers = sum(map(sum, self.tables[context].values()))
        return sum(self.weights(context, word)) / (
            self.priors[len(context)].strength + num_customers
        )

    def add(self, context: tuple, word: int) -> None:
        weights = self.weights(context, word)
        sizes = self.tables[context][word]
        [table] = self.rng.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if context:
                self.add(context[:-1], word)
        sizes[table] += 1

    def remove(self, context: tuple, word: int) -> None:
        sizes = self.tables[context][word]
        [table] = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if context:
                self.remove(context[:-1], word)


def test_blocked_sampler_matches_sequential_sampler():
    rng = np.random.default_rng(0)
    tokens = rng.choice([5, 6, 7, 8], 42, p=[0.6, 0.25, 0.1, 0.05])
    ngram_columns = [tokens[2:], tokens[1:-1], tokens[:-2]]
    events = [
        ((prev1, prev2), word)
        for word, prev1, prev2 in zip(*(column.tolist() for column in ngram_columns))
    ]
    reference = SequentialSampler(THREE_LEVEL_PRIORS, len(set(ngram_columns[0])) + 1)
    encoded_columns = [
        np.unique(column, return_inverse=True) for column in ngram_columns
    ]
    franchise = RestaurantFranchise(
        encoded_columns, np.ones(40, bool), THREE_LEVEL_PRIORS, np.zeros(0, np.int64)
    )
    franchise.learn_totals(franchise.own_totals())
    for event in events:
        reference.add(*event)
    expected_probs, actual_probs = [], []
    for _ in range(1_500):
        franchise.sweep(rng)
        for event in events:
            reference.remove(*event)
            reference.add(*event)
        expected_probs.append([reference.probability(*event) for event in events])
        actual_probs.append(franchise.probabilities()[franchise.dish_of_event])
    assert np.mean(actual_probs, axis=0) == pytest.approx(
        np.mean(expected_probs, axis=0), abs=0.01
    )


def compute_log_stirling_row(num_customers: int, discount: float) -> np.ndarray:
    """Compute the log generalized Stirling numbers for 1 to ``num_customers`` tables by recurrence."""
    log_weights = np.zeros(1)
    for num_seated in range(1, num_customers):
        log_join_weights = log_weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_join_weights, -np.inf), np.append(-np.inf, log_weights)
        )
    return log_weights


@pytest.mark.parametrize("discount", [0.1, 0.7, 0.9])
@pytest.mark.parametrize("customers", [512, 513, 4_000])
def test_table_counts_for_frequent_ngrams_match_exact_distribution(customers, discount):
    rng = np.random.default_rng(0)
    num_samples = 2_000
    log_stirling = compute_log_stirling_row(customers, discount)
    for new_table_weight in (1e-9, 0.5, 100.0, 3_000.0, 1e6, 1e12):
        log_weights = log_stirling + np.arange(1, customers + 1) * math.log(
            new_table_weight
        )
        exact_cdf = np.exp(log_weights - np.logaddexp.reduce(log_weights)).cumsum()
        samples = sample_table_counts(
            np.full(num_samples, customers),
            np.full(num_samples, new_table_weight),
            discount,
            rng,
        )
        empirical_cdf = (
            np.bincount(samples - 1, minlength=customers).cumsum() / num_samples
        )
        assert np.abs(empirical_cdf - exact_cdf).max() < 2.2 / math.sqrt(num_samples)


@pytest.mark.parametrize("discount", [0.01, 0.5, 0.9, 0.99])
def test_pointwise_stirling_numbers_match_recurrence(discount):
    log_stirling = log_stirling_at(np.full(3_000, 3_000), np.arange(1, 3_001), discount)
    assert log_stirling == pytest.approx(
        compute_log_stirling_row(3_000, discount), abs=1e-6
    )


def test_probabilities_sum_to_one_with_hot_ngram_across_shards(spark):
    rng = random.Random(0)
    docs = [
        (n, generate_random_text(rng, 30, 6) + " w1" * 20, False) for n in range(60)
    ]
    words = ["w1", "w2", "w3", "w4", "w5", "unseen"]
    test_texts = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    docs += [(100 + n, text, True) for n, text in enumerate(test_texts)]
    docs_df = create_df(spark, docs, f"{TEXT_SCHEMA}, test BOOLEAN")
    rows = score_texts(docs_df, F.col("test"), shard_tokens=400).collect()
    assert_rows_equal(
        spark.createDataFrame(rows).select(COUNT_COLUMNS), compute_expected_counts(docs)
    )
    text_probs = {
        test_texts[row["doc_id"] - 100]: 10 ** row["score"]
        for row in rows
        if row["held_out"]
    }
    # In a bigram model, these determine the probability of every text, and the total must be 1.
    one_word_probs = np.array([text_probs[word] for word in words])
    transitions = (
        np.array([[text_probs[f"{a} {b}"] for b in words] for a in words])
        / one_word_probs[:, None]
    )
    total_prob = (
        text_probs[""]
        + (one_word_probs @ np.linalg.inv(np.eye(len(words)) - transitions)).sum()
    )
    assert total_prob == pytest.approx(1, abs=1e-9)


def test_longer_context_lowers_perplexity(spark):
    docs_df = create_df(
        spark, [(n, "a x b x c x " * 10) for n in range(20)], TEXT_SCHEMA
    )
    bigram_row, trigram_row = (
        score_texts(docs_df, F.col("doc_id") == 0, priors, shard_tokens=300)
        .where("held_out")
        .first()
        for priors in (THREE_LEVEL_PRIORS[:2], THREE_LEVEL_PRIORS)
    )
    assert trigram_row["perplexity"] < 1.2 < 1.7 < bigram_row["perplexity"]


def test_query_uses_trigram_model(spark, tmp_path):
    docs = [(n, "a x b x c x " * 10) for n in range(200)]
    pq.write_table(
        create_arrow_table(docs, TEXT_SCHEMA), tmp_path / "documents.parquet"
    )
    scored_df = queries.language_model_scores(spark, str(tmp_path))
    # Three words are equally likely after "x", so a bigram model's perplexity would be about sqrt(3).
    assert scored_df.where("held_out").first()["perplexity"] < 1.2


def test_total_shuffle_bytes_per_token_are_bounded(spark):
    rng = random.Random(0)
    docs_df = create_df(
        spark, [(n, generate_random_text(rng, 999)) for n in range(200)], TEXT_SCHEMA
    )
    scored_df = score_texts(
        docs_df, F.col("doc_id") < 20, THREE_LEVEL_PRIORS, shard_tokens=50_000
    )
    assert (
        sum(
            size
            for size, _ in collect_shuffle_metrics(scored_df, "shuffleBytesWritten")
        )
        < 12 * 200_000
    )


def test_shards_receive_global_key_totals_regardless_of_word_encoding():
    vocabulary = splitmix64(np.arange(10, 70))
    tokens = vocabulary[(60 ** np.random.default_rng(0).random(3_000)).astype(int) - 1]
    codebook = HashCodebook(vocabulary[:10], vocabulary[5:30])
    hot_words = vocabulary[:2]
    expected = defaultdict(int)
    messages_by_bucket = defaultdict(list)
    for _, event_indices in group_indices_by_value(tokens[3:] % 3):
        encoded_columns = [
            np.unique(tokens[event_indices + offset], return_inverse=True)
            for offset in (3, 2, 1, 0)
        ]
        shard = RestaurantFranchise(
            encoded_columns,
            event_indices % 10 > 0,
            [PitmanYorPrior(0.5, 1.0)] * 4,
            hot_words,
        )
        totals = shard.own_totals()
        buckets = shared_totals.assign_buckets(shard, hot_words, 3)
        stacked_totals = np.array([totals, totals * 3, totals * 2])
        for index, key in enumerate(shard.keys):
            expected[key] += stacked_totals[:, :, index]
        directories = shared_totals.encode_key_directories(shard, buckets, codebook)
        for (bucket, indices), directory in zip(
            group_indices_by_value(buckets), directories, strict=True
        ):
            payload = shared_totals.pack_totals(stacked_totals[:, :, indices])
            messages_by_bucket[bucket].append((directory, payload, shard.keys[indices]))
    for directories, payloads, requested_keys in (
        zip(*messages) for messages in messages_by_bucket.values()
    ):
        for keys, response in zip(
            requested_keys,
            shared_totals.sum_shard_totals(directories, payloads, codebook),
        ):
            expected_totals = np.stack([expected[key] for key in keys], axis=2)
            assert np.array_equal(
                shared_totals.unpack_totals(response), expected_totals
            )


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    rows = [
        (1, None, False),
        (2, "", True),
        (None, "No ID", None),
        (3, "no\xa0id É", True),
    ]
    rows += [(4, "twice é", False), (4, "twice é", False), (4, "twice é", True)]
    rows += [(5, generate_random_text(random.Random(0), 200_000), False)]
    docs_df = create_df(
        spark,
        [(*row, 0, 0) for row in rows],
        f"{TEXT_SCHEMA}, test BOOLEAN, id INT, score INT",
    )
    assert_rows_equal(
        score_texts(docs_df, F.col("test")).select(COUNT_COLUMNS),
        compute_expected_counts(rows),
    )
    assert_rows_equal(
        score_texts(docs_df, F.lit(True)).select("score", "n_known").distinct(),
        [(0.0, 0)],
    )
    assert score_texts(docs_df.limit(0), F.col("test")).isEmpty()


def test_query_beats_unigram_baseline_on_held_out_documents(spark):
    docs = [
        (row["doc_id"], row["text"], zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        for row in read_table_rows("sf0.01", "documents")
    ]
    scored_df = queries.language_model_scores(spark, data_dir("sf0.01"))
    assert_rows_equal(scored_df.select(COUNT_COLUMNS), compute_expected_counts(docs))
    model_score, baseline_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < model_score < 0
