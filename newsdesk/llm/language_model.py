"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus.

The model grows with the number of n-grams in the corpus, so it stays distributed:

1. Each token is shuffled, with its context and document, to the shard of its word. To limit skew,
   hot words are further partitioned by context, and hot n-grams by document.
2. Each shard runs Gibbs sampling over its seating arrangement (see ``restaurants``). Restaurant
   totals are aggregated across shards between rounds (see ``shared_totals``); within a round,
   the other shards' totals are held fixed.
3. The last round retains several samples. Their totals are also aggregated, so that each is a
   normalized distribution, and a token's probability is the mean over the samples.

All rounds form one lazy plan that rereads the shuffled tokens. A shard's random draws depend only
on its content, so recomputing a lost task gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.arrays import (
    RaggedArray,
    factorize,
    hash_isin,
    group_indices_by_value,
    splitmix64,
    iter_text_chunks,
)
from newsdesk.llm.columns import column_type_string
from newsdesk.llm.parcels import HashCodebook, pack, unpack, unpack_narrow
from newsdesk.llm.restaurants import RestaurantFranchise, PitmanYorPrior, ngram_keys
from newsdesk.llm.shared_totals import (
    sum_shard_totals,
    assign_buckets,
    encode_key_directories,
    pack_totals,
    unpack_totals,
)
from newsdesk.llm.word_hashes import extend_hashes, split_words
from newsdesk.session import ITERATIVE_JOB_SETTINGS, default_settings
from newsdesk.storage.scratch import staged

# Priors for the unigram and bigram levels. Each additional prior adds one word of context.
PRIORS = (
    PitmanYorPrior(discount=0.7, strength=100.0),
    PitmanYorPrior(discount=0.9, strength=10.0),
)
TRIGRAM_PRIORS = (*PRIORS, PitmanYorPrior(discount=0.9, strength=10.0))

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

SHARD_TOKENS = 2_000_000
CHUNK_BYTES = 2**22

# An n-gram is hot, and is split across shards, if it would fill more than HOT_NGRAM_RATIO of one.
# To detect hot n-grams, each chunk reports those occurring at least MIN_REPORTED_COUNT times, and
# only the MAX_HOT_NGRAMS most frequent are considered.
HOT_NGRAM_RATIO = 1 / 16
MIN_REPORTED_COUNT = 3
MAX_HOT_NGRAMS = 500_000

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = 2, 3

# Partial log probabilities are shuffled in fixed point, as integer multiples of this unit.
_SCORE_UNIT = -(2.0**-32)

_MESSAGE_SCHEMA = "shard INT, bucket INT, parcel BINARY"
_SCORE_SCHEMA = (
    "row_key BIGINT, tokens BIGINT, unknown BIGINT, base_score DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs schedule: ``rounds`` rounds of ``sweeps`` sweeps, averaging the last ``samples``."""

    rounds: int = 2
    sweeps: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (self.rounds >= 1 and 1 <= self.samples <= self.sweeps):
            raise ValueError(
                "sampling needs a round, and between one sample and one per sweep"
            )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    priors: Sequence[PitmanYorPrior] = PRIORS,
    sampling: SamplingConfig = SamplingConfig(),
    shard_tokens: int = SHARD_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score every row.

    A text is tokenized into words, with A-Z lowercased, followed by one end-of-text token. Each
    output row has the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), the
    corpus-wide ``train_tokens``, the log10 probabilities ``base_score`` (smoothed unigram
    baseline) and ``score`` (the model), and the model's ``perplexity``. All out-of-vocabulary
    words are treated as a single outcome.

    A null or empty text has only the end-of-text token, and long texts are never truncated. A null
    ``held_out`` is treated as false. Rows with a null id are scored normally, and duplicate rows
    are trained on and returned once per occurrence. Other columns are ignored, and empty input
    gives empty output. Words are compared by 64-bit hash.

    A task needs about 120 bytes of memory per token in ``shard_tokens``. For terabyte-scale
    corpora, raise it as far as memory allows: fewer shards exchange fewer, larger payloads.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        F.col(id_col).alias("id"),
        _row_key(docs, id_col, F.col(text_col), held_out).alias("row_key"),
        held_out.alias("held_out"),
        F.col(text_col).alias("text"),
    )
    job = _plan_job(texts, tuple(priors), sampling, shard_tokens)
    score_sums = job.run(texts.drop("id"))
    return (
        texts.groupBy("row_key", "id", "held_out")
        .agg(F.count("*").alias("copies"))
        .join(score_sums, "row_key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            F.col("id").alias(id_col),
            "held_out",
            F.expr("tokens DIV copies").alias("n_tokens"),
            F.expr("(tokens - unknown) DIV copies").alias("n_known"),
            F.lit(job.train_tokens).cast("long").alias("train_tokens"),
            *(
                (F.col(name) / F.col("copies")).alias(name)
                for name in ("base_score", "score")
            ),
            F.pow(10, -F.col("score") / F.col("tokens")).alias("perplexity"),
        )
    )


def _row_key(docs: DataFrame, id_col: str, *content_cols: Column) -> Column:
    """Return a row key, preferring unique integer ids because they pack smaller than hashes."""
    if column_type_string(docs, id_col) in ("int", "bigint"):
        if docs.agg(F.count_distinct(id_col) == F.count("*")).first()[0]:
            return F.col(id_col).cast("long")
    return F.xxhash64(id_col, *content_cols)


def _tokenize_chunk(
    chunk: pa.RecordBatch, order: int
) -> tuple[RaggedArray, list[np.ndarray]]:
    """Return each text's tokens, and columns of each token and its context, nearest word first."""
    words = split_words(RaggedArray.from_texts(chunk["text"])).hashes
    with_end_tokens = np.insert(words.values, words.offsets[1:], _END)
    tokens = RaggedArray.from_lengths(with_end_tokens, words.lengths + 1)
    return tokens, _build_context_columns(tokens, order, _START)


def _build_context_columns(
    tokens: RaggedArray, order: int, start_token: int
) -> list[np.ndarray]:
    columns = [tokens.values]
    for _ in range(order - 1):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][tokens.offsets[:-1]] = start_token
    return columns


def _plan_job(
    texts: DataFrame,
    priors: tuple[PitmanYorPrior, ...],
    sampling: SamplingConfig,
    shard_tokens: int,
) -> _ScoringJob:
    """Count tokens and detect hot n-grams, which affect only how tokens are partitioned."""
    column_names = ["length", "key", "uses"]

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            tokens, words = _tokenize_chunk(chunk, len(priors))
            held_out = chunk["held_out"].to_numpy(zero_copy_only=False).astype(np.int64)
            # Two lengths are sentinels: 0 holds token counts keyed by the held-out flag, and -1
            # holds repeated words that are so rare that they only qualify for a long code.
            counts_by_length = {0: (held_out, tokens.lengths)}
            for length, ngrams in enumerate(ngram_keys(words), 1):
                keys, frequencies = np.unique(ngrams, return_counts=True)
                is_frequent = frequencies >= MIN_REPORTED_COUNT
                counts_by_length[length] = keys[is_frequent], frequencies[is_frequent]
                if length == 1:
                    is_rare = (frequencies > 1) & ~is_frequent
                    counts_by_length[-1] = keys[is_rare], frequencies[is_rare]
            for length, (keys, frequencies) in counts_by_length.items():
                yield pa.record_batch(
                    [np.full(len(keys), length), keys, frequencies], column_names
                )

    schema = ", ".join(f"{name} BIGINT" for name in column_names)
    chunk_counts = texts.select("held_out", "text").mapInArrow(count_ngrams, schema)
    total_counts = chunk_counts.groupBy("length", "key").agg(
        F.sum("uses").alias("uses")
    )
    with default_settings(texts.sparkSession, ITERATIVE_JOB_SETTINGS), staged(
        total_counts
    ) as counts:

        def collect_top_keys(condition: Column, limit: int) -> np.ndarray:
            top_ngrams = (
                counts.where(condition).orderBy(F.desc("uses"), "key").limit(limit)
            )
            return top_ngrams.select("key").toArrow()["key"].to_numpy()

        tokens_by_held_out = dict(
            counts.where("length = 0").select("key", "uses").collect()
        )
        is_hot = (F.col("length") > 0) & (
            F.col("uses") > shard_tokens * HOT_NGRAM_RATIO
        )
        codebook = HashCodebook(
            collect_top_keys(F.col("length") == 1, HashCodebook.CODES),
            _select_recurring_words(counts),
        )
        return _ScoringJob(
            priors=priors,
            sampling=sampling,
            shards=max(math.ceil(sum(tokens_by_held_out.values()) / shard_tokens), 1),
            chunk_bytes=CHUNK_BYTES * max(shard_tokens // SHARD_TOKENS, 1),
            train_tokens=tokens_by_held_out.get(0, 0),
            spread=collect_top_keys(is_hot, MAX_HOT_NGRAMS),
            shorthand=texts.sparkSession.sparkContext.broadcast(codebook),
        )


def _select_recurring_words(counts: DataFrame) -> np.ndarray:
    """Select the words that get long codes. The choice affects payload size but not results."""
    words = (
        counts.where("abs(length) = 1").groupBy("key").agg(F.sum("uses").alias("uses"))
    )
    excess_fraction = 1 - HashCodebook.LONG_CODES / max(words.count(), 1)
    if excess_fraction > 0:
        words = words.where(
            F.col("uses") > words.approxQuantile("uses", [excess_fraction], 1e-4)[0]
        )
    return (
        words.select("key").limit(HashCodebook.LONG_CODES).toArrow()["key"].to_numpy()
    )


@dataclass(frozen=True)
class _ScoringJob:
    """The task logic of one scoring job, and the small amount of state shared by all tasks.

    ``spread`` holds the hot n-gram keys, and ``shorthand`` is the broadcast word codebook.

    Shards communicate through messages. A message with a non-negative bucket holds totals for that
    bucket's keys; one with a negative bucket carries a shard's sampler state to its own next round.
    The initial messages also include a ``directory`` of their keys, which is reread every round.
    """

    priors: tuple[PitmanYorPrior, ...]
    sampling: SamplingConfig
    shards: int
    chunk_bytes: int
    train_tokens: int
    spread: np.ndarray
    shorthand: Broadcast[HashCodebook]

    def run(self, texts: DataFrame) -> DataFrame:
        """Return the token counts and log probabilities summed per row key."""
        tokens_by_shard = texts.mapInArrow(
            self._deal_tokens, "shard INT, parcel BINARY"
        ).groupBy("shard")

        # Wrap methods in lambdas: Spark would count ``self`` and also pass the grouping key.
        initial_by_bucket = tokens_by_shard.applyInArrow(
            lambda tokens: self._first_seating(tokens),
            f"{_MESSAGE_SCHEMA}, directory BINARY",
        ).groupBy("bucket")

        def apply_per_shard(
            responses: DataFrame, step: Callable[..., pa.Table]
        ) -> DataFrame:
            cogrouped = tokens_by_shard.cogroup(responses.groupBy("shard"))
            return cogrouped.applyInArrow(
                lambda tokens, inbox: step(tokens, inbox), _MESSAGE_SCHEMA
            )

        responses = initial_by_bucket.applyInArrow(
            lambda initial: self._add_up(initial, initial), _MESSAGE_SCHEMA
        )
        for round_index in range(self.sampling.rounds):
            messages = apply_per_shard(responses, partial(self._round, round_index))
            responses = initial_by_bucket.cogroup(
                messages.groupBy("bucket")
            ).applyInArrow(
                lambda initial, latest: self._add_up(initial, latest), _MESSAGE_SCHEMA
            )
        partial_scores = apply_per_shard(responses, self._score)
        return partial_scores.groupBy("bucket").applyInArrow(
            _aggregate_document_scores, _SCORE_SCHEMA
        )

    def _deal_tokens(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        codebook = self.shorthand.value
        for chunk in iter_text_chunks(batches, self.chunk_bytes):
            tokens, words = _tokenize_chunk(chunk, len(self.priors))
            row_keys = chunk["row_key"].to_numpy()
            doc_indices = tokens.owners
            is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            token_codes = RaggedArray(codebook.look_up(tokens.values), tokens.offsets)
            code_columns = _build_context_columns(token_codes, len(words), 0)
            shards, payloads = [], []
            for shard, indices in group_indices_by_value(
                self._route([*words, row_keys[doc_indices]])
            ):
                docs, lengths = np.unique(doc_indices[indices], return_counts=True)
                arrays = [row_keys[docs], is_train[docs], lengths]
                for hashes, codes in zip(words, code_columns, strict=True):
                    arrays += codebook.spell(hashes, codes, indices)
                shards.append(shard)
                payloads.append(pack(*arrays))
            yield pa.record_batch(
                {"shard": pa.array(shards, pa.int32()), "parcel": payloads}
            )

    def _first_seating(self, tokens: pa.Table) -> pa.Table:
        franchise, _, _ = self._open(tokens)
        buckets = self._buckets(franchise)
        directories = pa.array(
            [None, *encode_key_directories(franchise, buckets, self.shorthand.value)]
        )
        return _build_messages(
            tokens, buckets, [_serialize_state(franchise)]
        ).append_column("directory", directories)

    def _round(self, round_index: int, tokens: pa.Table, inbox: pa.Table) -> pa.Table:
        sampling = self.sampling
        num_samples = sampling.samples if round_index == sampling.rounds - 1 else 1
        franchise = next(self._seatings(self._open(tokens)[0], inbox))
        rng = np.random.default_rng(
            [sampling.seed, round_index, tokens["shard"][0].as_py()]
        )
        snapshots = []
        for sweeps_left in reversed(range(sampling.sweeps)):
            franchise.sweep(rng)
            if sweeps_left < num_samples:
                snapshots.append(_serialize_state(franchise))
        return _build_messages(tokens, self._buckets(franchise), snapshots)

    def _score(self, tokens: pa.Table, inbox: pa.Table) -> pa.Table:
        """Compute this shard's partial sums per document, bucketed by row key."""
        franchise, row_keys, lengths = self._open(tokens)
        prob_sums = sum(
            sample.probabilities() for sample in self._seatings(franchise, inbox)
        )
        counts = franchise.word_counts()
        normalizer = self.train_tokens + BASELINE_SMOOTHING * (franchise.vocabulary + 1)
        starts = np.cumsum(lengths) - lengths
        dish_indices = franchise.dish_of_event
        columns = [
            row_keys,
            lengths,
            np.add.reduceat((counts == 0)[dish_indices], starts),
        ]
        for probs in (
            (counts + BASELINE_SMOOTHING) / normalizer,
            prob_sums / self.sampling.samples,
        ):
            log_probs = np.add.reduceat(np.log10(probs)[dish_indices], starts)
            columns.append(np.rint(log_probs / _SCORE_UNIT))
        order = np.argsort(row_keys)
        payloads = {
            bucket: pack(*(column[order[indices]] for column in columns))
            for bucket, indices in group_indices_by_value(
                splitmix64(row_keys[order]) % self.shards
            )
        }
        return _build_message_table(
            [0] * len(payloads), list(payloads), list(payloads.values())
        )

    def _route(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Assign each token a shard, extending its partition key by a column while it is hot."""
        keys = columns[0].copy()
        hot_indices = np.arange(len(columns[0]))
        for column in columns[1:]:
            hot_indices = hot_indices[hash_isin(keys[hot_indices], self.spread)]
            keys[hot_indices] = extend_hashes(keys[hot_indices], column[hot_indices])
        return keys % self.shards

    def _open(
        self, tokens: pa.Table
    ) -> tuple[RestaurantFranchise, np.ndarray, np.ndarray]:
        """Decode a shard into its franchise and its documents' row keys and token run lengths."""
        # Arrow would otherwise retain the hash table memory from this worker's earlier steps.
        pa.default_memory_pool().release_unused()
        unpacked = (unpack_narrow(payload.as_py()) for payload in tokens["parcel"])
        row_keys, is_train, lengths, *words = map(np.concatenate, zip(*unpacked))
        words = list(
            map(self.shorthand.value.enumerate, words[::3], words[1::3], words[2::3])
        )
        row_keys = row_keys.astype(np.int64)
        lengths = lengths.astype(np.int64)
        is_train = np.repeat(is_train.astype(bool), lengths)
        return (
            RestaurantFranchise(words, is_train, self.priors, self.spread),
            row_keys,
            lengths,
        )

    def _buckets(self, franchise: RestaurantFranchise) -> np.ndarray:
        return assign_buckets(franchise, self.spread, self.shards)

    def _add_up(self, initial_messages: pa.Table, messages: pa.Table) -> pa.Table:
        """Respond to each message in a bucket with its totals summed across all shards."""
        if messages["bucket"][0].as_py() < 0:
            return messages.select(["shard", "bucket", "parcel"])
        directories = initial_messages.sort_by("shard")["directory"].to_pylist()
        messages = messages.sort_by("shard")
        responses = sum_shard_totals(
            directories, messages["parcel"].to_pylist(), self.shorthand.value
        )
        return _build_message_table(
            messages["shard"].to_numpy(), messages["bucket"].to_numpy(), responses
        )

    def _seatings(
        self, franchise: RestaurantFranchise, inbox: pa.Table
    ) -> Iterator[RestaurantFranchise]:
        """Yield the franchise restored in place to each sample in the inbox, with global totals."""
        packed_states, *responses = inbox.sort_by("bucket")["parcel"].to_pylist()
        totals_by_bucket = list(map(unpack_totals, responses))
        inverse_order = np.empty(len(franchise.keys), np.intp)
        inverse_order[np.argsort(self._buckets(franchise), kind="stable")] = np.arange(
            len(inverse_order)
        )
        levels = unpack(packed_states)
        for sample in zip(*totals_by_bucket):
            franchise.restore([next(levels) for _ in self.priors])
            franchise.learn_totals(
                np.concatenate(sample, axis=1).take(inverse_order, axis=1)
            )
            yield franchise


def _aggregate_document_scores(messages: pa.Table) -> pa.Table:
    unpacked = (unpack(payload.as_py()) for payload in messages["parcel"])
    row_keys, *partial_sums = map(np.concatenate, zip(*unpacked))
    row_keys, row_indices = factorize(row_keys)
    tokens, unknown, base_score, score = (
        np.bincount(row_indices, column) for column in partial_sums
    )
    return pa.table(
        {
            "row_key": row_keys,
            "tokens": tokens.astype(np.int64),
            "unknown": unknown.astype(np.int64),
            "base_score": base_score * _SCORE_UNIT,
            "score": score * _SCORE_UNIT,
        }
    )


def _serialize_state(franchise: RestaurantFranchise) -> tuple[bytes, np.ndarray]:
    return pack(*franchise.seating()), franchise.own_totals()


def _build_messages(
    tokens: pa.Table, buckets: np.ndarray, snapshots: list[tuple]
) -> pa.Table:
    shard = tokens["shard"][0].as_py()
    packed_states, totals = zip(*snapshots)
    payloads = {~shard: b"".join(packed_states)}
    for bucket, indices in group_indices_by_value(buckets):
        payloads[bucket] = pack_totals(
            np.stack([sample.take(indices, axis=1) for sample in totals])
        )
    return _build_message_table(
        [shard] * len(payloads), list(payloads), list(payloads.values())
    )


def _build_message_table(
    shards: Sequence[int], buckets: Sequence[int], payloads: list[bytes]
) -> pa.Table:
    key_columns = [pa.array(column, pa.int32()) for column in (shards, buckets)]
    return pa.table(
        [*key_columns, pa.array(payloads, pa.binary())], ["shard", "bucket", "parcel"]
    )
