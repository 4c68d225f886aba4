"""Per-shard Chinese restaurant franchise for a hierarchical Pitman-Yor model (Teh, ACL 2006).

In the standard terminology, each context is a restaurant, each word following it is a dish, and
each occurrence is a customer. Each table contributes one customer to the restaurant of the next
shorter context. Predictions depend on the seating arrangement only through the table count of each
dish, so only those counts are stored.

Data is sharded by word: a shard holds all dishes of its words at every level, so it needs only its
restaurants' totals from other shards. Totals are arrays with one row for customers, one row for
tables, and one column for each of the shard's ``keys``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from newsdesk.llm.arrays import factorize, hash_isin, group_indices_by_value, splitmix64
from newsdesk.llm.table_counts import rejection_sample_table_counts
from newsdesk.llm.word_hashes import extend_hashes

# Seating weights are precomputed for dishes with up to this many customers. Larger dishes are
# sampled from the same distribution by ``table_counts``, which computes only the weights it needs.
MAX_TABULATED_CUSTOMERS = 512
_LOG_STIRLING_CACHE: dict[float, np.ndarray] = {}

# Fixed-point scale: a word split across shards adds a fraction to the vocabulary size from each.
_WHOLE_WORD = 2**24
_VOCABULARY_KEY = 1

CUSTOMERS, TABLES = range(2)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Hyperparameters shared by all restaurants with the same context length."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "a discount must lie in (0, 1), and a strength must be positive"
            )


def ngram_keys(words: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Hash n-grams of increasing order, given the target word and its context, nearest first."""
    keys = [words[0]]
    for context_word in words[1:]:
        keys.append(extend_hashes(keys[-1], context_word))
    return keys


def log_stirling_numbers(discount: float) -> np.ndarray:
    """Tabulate, at ``[c, t]``, the log total weight of all seatings of c customers at t tables."""
    log_stirling = np.full(
        (MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf
    )
    log_stirling[1, 1] = 0.0
    for customers in range(1, MAX_TABULATED_CUSTOMERS):
        tables = np.arange(1, customers + 1)
        log_stirling[customers + 1, tables] = log_stirling[customers, tables] + np.log(
            customers - discount * tables
        )
        log_stirling[customers + 1, 1:] = np.logaddexp(
            log_stirling[customers + 1, 1:], log_stirling[customers, :-1]
        )
    return log_stirling


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and the weight of a new table.

    This is a blocked Gibbs step over a dish's whole seating: the weight of t tables is the total
    weight of all such seatings times ``new_table_weight ** t``.
    """
    if discount not in _LOG_STIRLING_CACHE:
        _LOG_STIRLING_CACHE[discount] = log_stirling_numbers(discount)
    new_table_weight = np.maximum(new_table_weight, 1e-300)
    log_stirling = _LOG_STIRLING_CACHE[discount]
    tables = np.empty(len(customers), np.int64)
    is_large = customers > MAX_TABULATED_CUSTOMERS
    if is_large.any():
        tables[is_large] = rejection_sample_table_counts(
            customers[is_large], new_table_weight[is_large], discount, rng
        )
    tabulated_idx = np.flatnonzero(~is_large)
    for bits, group_idx in group_indices_by_value(
        np.frexp(customers[tabulated_idx] - 1)[1]
    ):
        dish_idx = tabulated_idx[group_idx]
        weights = np.outer(
            np.arange(1, 2**bits + 1), np.log(new_table_weight[dish_idx])
        )
        weights += log_stirling[customers[dish_idx], 1 : 2**bits + 1].T
        weights = np.exp(weights - weights.max(axis=0)).cumsum(axis=0)
        tables[dish_idx] = 1 + (weights < rng.random(len(dish_idx)) * weights[-1]).sum(
            axis=0
        )
    return tables


class FranchiseLevel:
    """The shard's dishes in all restaurants with the same context length.

    ``split`` indexes the dishes that also appear in other shards, whose totals are shared as well.
    """

    def __init__(
        self,
        prior: PitmanYorPrior,
        restaurant: np.ndarray,
        parent: np.ndarray,
        uses: np.ndarray,
        split: np.ndarray,
        keys: np.ndarray,
    ):
        self.prior = prior
        self.restaurant = restaurant
        self.parent = parent
        self.split, self.keys = split, keys
        self.restaurants = len(keys) - len(split)
        self.uses = self.customers = self.tables = uses
        self.elsewhere = np.zeros((2, len(keys)), np.int64)
        # A dish that occurs once always has one customer at one table, so its counts are fixed.
        self.repeated = np.flatnonzero(uses > 1)
        singletons = np.flatnonzero(uses == 1)
        self._fixed_totals = np.bincount(restaurant[singletons], minlength=len(keys))
        self._fixed_sent = np.bincount(
            parent[singletons], minlength=parent.max(initial=0) + 1
        )

    def own_totals(self, row: int) -> np.ndarray:
        counts = (self.customers, self.tables)[row]
        totals = self._fixed_totals.copy()
        np.add.at(totals, self.restaurant[self.repeated], counts[self.repeated])
        totals[self.restaurants :] = counts[self.split]
        return totals

    def sent_to_parents(self) -> np.ndarray:
        """Return the parent level's customer count per dish, summed from this level's tables."""
        customers = self._fixed_sent.copy()
        np.add.at(customers, self.parent[self.repeated], self.tables[self.repeated])
        return customers

    def in_restaurants(self, row: int) -> np.ndarray:
        """Return the customer or table count per restaurant, summed over all shards."""
        return (self.own_totals(row) + self.elsewhere[row])[: self.restaurants]

    def of_dishes(self, row: int) -> np.ndarray:
        """Return the customer or table count per dish, summed over all shards."""
        counts = (self.customers, self.tables)[row].copy()
        counts[self.split] += self.elsewhere[row, self.restaurants :]
        return counts

    def predict(self, parent_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each dish's probability given its parent's, as a numerator and a denominator."""
        discount = self.prior.discount
        strength = self.prior.strength
        weights = (strength + discount * self.in_restaurants(TABLES)).take(
            self.restaurant
        )
        weights *= parent_probs.take(self.parent)
        weights += self.of_dishes(CUSTOMERS) - discount * self.of_dishes(TABLES)
        return weights, (strength + self.in_restaurants(CUSTOMERS)).take(
            self.restaurant
        )


class RestaurantFranchise:
    """All levels of one shard, starting at the empty context, initialised to one table per dish.

    ``words`` holds the events' target words followed by their context words, nearest first, each as
    a pair of distinct hashes and per-event indices into them. ``split_keys`` are the n-grams whose
    events are spread across multiple shards.

    The ``pairs`` slice selects the keys of two-word contexts. For each of them, ``near`` holds the
    index of the nearer word in ``keys``, and ``far`` holds the hash of the other word.
    """

    def __init__(
        self,
        words: Sequence[tuple[np.ndarray, np.ndarray]],
        train_mask: np.ndarray,
        priors: Sequence[PitmanYorPrior],
        split_keys: np.ndarray,
    ):
        dish_keys, self.dish_of_event = words[0]
        context_keys = np.zeros(1, np.int64)
        restaurant = parent = np.zeros(len(dish_keys), np.int32)
        split = np.arange(len(dish_keys))
        self.levels: list[FranchiseLevel] = []
        self.pairs = slice(0, 0)
        self.near = context_keys[:0]
        self.far = context_keys[:0]
        for depth, prior in enumerate(priors):
            if depth:
                word_hashes, word_idx = words[depth]
                split_positions = np.full(len(parent), -1, np.int32)
                split_positions[split] = np.arange(len(split))
                parent, word_idx, self.dish_of_event = _factorize_pairs(
                    self.dish_of_event, word_idx
                )
                # A dish can only be split across shards if its parent is.
                split = np.flatnonzero((split_positions >= 0).take(parent))
                dish_keys = dish_keys[split_positions[parent[split]]]
                dish_keys = extend_hashes(dish_keys, word_hashes[word_idx[split]])
                if depth == 1:
                    restaurant = word_idx
                    context_keys = extend_hashes(context_keys, word_hashes)
                else:
                    parent_context, added_words, restaurant = _factorize_pairs(
                        restaurant.take(parent), word_idx
                    )
                    added_words = word_hashes[added_words]
                    context_keys = extend_hashes(
                        context_keys[parent_context], added_words
                    )
                if depth == 2:
                    offset = sum(len(level.keys) for level in self.levels)
                    self.pairs = slice(offset, offset + len(context_keys))
                    self.near = parent_context + len(self.levels[0].keys)
                    self.far = added_words
            uses = np.bincount(self.dish_of_event[train_mask], minlength=len(parent))
            is_split = hash_isin(dish_keys, split_keys)
            split = split[is_split]
            dish_keys = dish_keys[is_split]
            # One-word contexts are keyed by the word's own hash, which may have a short code.
            keys = np.concatenate(
                [word_hashes if depth == 1 else context_keys, ~splitmix64(dish_keys)]
            )
            self.levels.append(
                FranchiseLevel(prior, restaurant, parent, uses, split, keys)
            )
        # The trailing keys track split-word counts and the vocabulary size, identical in both rows.
        word_keys = np.append(splitmix64(self.levels[0].keys[1:]), _VOCABULARY_KEY)
        self.keys = np.concatenate([*(level.keys for level in self.levels), word_keys])
        self.vocabulary, self._word_uses = 0, self.levels[0].uses.copy()
        self.restore([0] * len(priors))

    def seating(self) -> list[np.ndarray]:
        """Return, for each level, the table count minus one of each repeated dish."""
        return [level.tables[level.repeated] - 1 for level in self.levels]

    def restore(self, seating: Sequence[np.ndarray | int]) -> None:
        customers = self.levels[-1].uses
        for level, extra_tables in zip(self.levels[::-1], seating[::-1], strict=True):
            level.customers, level.tables = customers, np.minimum(customers, 1)
            level.tables[level.repeated] += extra_tables
            customers = level.sent_to_parents()

    def own_totals(self) -> np.ndarray:
        root = self.levels[0]
        scaled_vocab_size = np.rint(
            _WHOLE_WORD * (root.uses / np.maximum(self._word_uses, 1))
        ).sum()
        word_totals = np.append(root.uses[root.split], int(scaled_vocab_size))
        totals = np.empty((2, len(self.keys)), np.int64)
        for row in (CUSTOMERS, TABLES):
            level_totals = [level.own_totals(row) for level in self.levels]
            np.concatenate([*level_totals, word_totals], out=totals[row])
        return totals

    def learn_totals(self, totals: np.ndarray) -> None:
        """Update global counts from ``own_totals`` summed over all shards for the current seating."""
        level_ends = np.cumsum([len(level.keys) for level in self.levels])
        for level, remote_totals in zip(
            self.levels, np.split(totals - self.own_totals(), level_ends, axis=1)
        ):
            level.elsewhere = remote_totals
        self._word_uses[self.levels[0].split] = totals[CUSTOMERS, level_ends[-1] : -1]
        self.vocabulary = round(int(totals[CUSTOMERS, -1]) / _WHOLE_WORD)

    def sweep(self, rng: np.random.Generator) -> None:
        """Run one Gibbs sweep, resampling the table count of every dish.

        First samples the parent word probabilities and an auxiliary gamma variable per restaurant.
        Given those, the dishes of a level are conditionally independent and are sampled together.
        """
        sampled_probs = [np.array([1 / (self.vocabulary + 1)])]
        for level in self.levels[:-1]:
            weights, totals = level.predict(sampled_probs[-1])
            sampled_probs.append(
                rng.beta(
                    np.maximum(weights, 1e-12), np.maximum(totals - weights, 1e-12)
                )
            )
        customers = self.levels[-1].uses
        for level, parent_probs in zip(
            self.levels[::-1], sampled_probs[::-1], strict=True
        ):
            discount = level.prior.discount
            strength = level.prior.strength
            gammas = rng.standard_gamma(
                strength / discount + level.in_restaurants(TABLES)
            )
            level.customers, level.tables = customers, np.minimum(customers, 1)
            resample_idx = np.flatnonzero(customers > 1)
            local_fraction = (
                customers[resample_idx] / level.of_dishes(CUSTOMERS)[resample_idx]
            )
            restaurant_weight = discount * gammas.take(level.restaurant[resample_idx])
            new_table_weight = (
                restaurant_weight
                * parent_probs.take(level.parent[resample_idx])
                * local_fraction
            )
            level.tables[resample_idx] = sample_table_counts(
                customers[resample_idx], new_table_weight, discount, rng
            )
            customers = level.sent_to_parents()

    def probabilities(self) -> np.ndarray:
        """Return the predictive probability of each dish at the highest-order level."""
        probs = np.array([1 / (self.vocabulary + 1)])
        for level in self.levels:
            probs = np.divide(*level.predict(probs))
        return probs

    def word_counts(self) -> np.ndarray:
        """Return the training count of each dish's word at the highest-order level."""
        counts = self._word_uses
        for level in self.levels[1:]:
            counts = counts[level.parent]
        return counts


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs of small integers as two arrays, plus inverse indices."""
    second_bits = int(second.max(initial=0)).bit_length()
    index_bits = len(first).bit_length()
    pairs = first.astype(np.int64)
    pairs <<= second_bits
    pairs |= second
    if int(first.max(initial=0)).bit_length() + second_bits + index_bits < 64:
        # Pack each pair's index into its low bits so that an in-place sort suffices, with no copy.
        pairs <<= index_bits
        pairs |= np.arange(len(pairs), dtype=np.int32)
        pairs.sort()
        order = pairs & (2**index_bits - 1)
        pairs >>= index_bits
        is_first = np.ones(len(pairs), bool)
        inverse = np.empty(len(pairs), np.int32)
        np.not_equal(pairs[1:], pairs[:-1], out=is_first[1:])
        inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
        pairs = pairs.compress(is_first)
    else:
        pairs, inverse = factorize(pairs)
    return (
        (pairs >> second_bits).astype(np.int32),
        pairs.astype(np.int32) & (2**second_bits - 1),
        inverse,
    )
