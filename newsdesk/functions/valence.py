"""VADER sentiment rules, implemented as column expressions over a text's tokens.

Based on Hutto and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014). A *hit* is a token with a valence in the sentiment dictionary. Each
hit's valence is adjusted for the surrounding tokens, and the sum is normalized to [-1, 1].
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdesk.functions.text import shouts

# VADER weights. Tuples hold the values for 1, 2 and 3 tokens before a hit.
ALL_CAPS_INCREMENT = 0.733
BOOSTER_INCREMENT = 0.293
BOOSTER_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
NEVER_SO_FACTOR = (None, 1.5, 1.25)
BEFORE_BUT_FACTOR = 0.5
AFTER_BUT_FACTOR = 1.5
EXCLAMATION_INCREMENT = 0.292
MAX_EXCLAMATIONS = 4
QUESTION_INCREMENT = 0.18
MANY_QUESTIONS_INCREMENT = 0.96
NORMALIZATION_ALPHA = 15
SCORE_DECIMALS = 4

# Sum valences as decimals. In floating point, hits that cancel out would leave a rounding error,
# which a single exclamation mark would amplify into a non-neutral label.
VALENCE_DECIMAL_TYPE = "decimal(28,12)"


@dataclass(frozen=True)
class TokenContext:
    """Input columns for applying the sentiment rules to one text.

    ``tokens``, ``words`` (the lowercased tokens) and ``entries`` (each word's sentiment dictionary
    entry, or null) are arrays of equal length. ``all_shout`` is true if every token is all caps,
    and ``but_index`` is the index of the first "but", or -1 if there is none. The methods take the
    zero-based index of a hit.
    """

    tokens: Column
    words: Column
    entries: Column
    all_shout: Column
    but_index: Column

    def is_hit(self, index: Column) -> Column:
        """Return whether a token has a valence, excluding "kind" in the hedge "kind of"."""
        is_kind_of = (self._word(index) == "kind") & self._word(index + 1).eqNullSafe(
            "of"
        )
        return self.dictionary_valence(index).isNotNull() & ~is_kind_of

    def dictionary_valence(self, hit: Column) -> Column:
        """Return the hit's unadjusted valence from the dictionary."""
        return F.get(self.entries, hit)["valence"]

    def modified_valence(self, hit: Column) -> Column:
        """Return the valence adjusted for all caps and prior boosters, dampeners and negators."""
        initial = _boost_valence(self.dictionary_valence(hit), self._shout_push(hit))
        modifier_indices = F.filter(
            F.array(hit - 1, hit - 2, hit - 3), self._may_modify
        )
        return F.aggregate(
            modifier_indices, initial, lambda acc, i: self._modify(acc, hit, i)
        )

    def contextual_valence(self, hit: Column) -> Column:
        """Return the hit's final valence after applying the idiom, "least" and "but" rules."""
        valence = F.coalesce(self._idiom_valence(hit), self.modified_valence(hit))
        return valence * self._least_factor(hit) * self._but_factor(hit)

    def _word(self, index: Column) -> Column:
        return F.get(self.words, index)

    def _in_lexicon(self, index: Column) -> Column:
        return F.get(self.entries, index)["in_lexicon"].eqNullSafe(True)

    def _shout_push(self, index: Column) -> Column:
        is_emphasized = ~self.all_shout & shouts(F.get(self.tokens, index))
        return F.when(is_emphasized, ALL_CAPS_INCREMENT).otherwise(0.0)

    def _may_modify(self, index: Column) -> Column:
        """Return whether a token is a candidate modifier: a rule word not in the lexicon."""
        word = self._word(index)
        is_builtin_modifier = (word == "never") | word.contains("n't")
        return F.coalesce(
            ~F.get(self.entries, index)["in_lexicon"], is_builtin_modifier
        )

    def _modify(self, valence: Column, hit: Column, index: Column) -> Column:
        word = self._word(index)
        entry = F.get(self.entries, index)

        def get_distance_weight(weights: tuple) -> Column:
            return F.element_at(F.lit(list(weights)), hit - index)

        boost = (entry["push"] + self._shout_push(index)) * get_distance_weight(
            BOOSTER_DECAY
        )
        is_never_so = (word == "never") & self._word(index + 1).isin("so", "this")
        factor = F.coalesce(
            F.when(is_never_so, get_distance_weight(NEVER_SO_FACTOR)),
            F.when(entry["negates"] | word.contains("n't"), NEGATION_FACTOR).otherwise(
                1.0
            ),
        )
        return _boost_valence(valence, F.coalesce(boost, F.lit(0.0))) * factor

    def _idiom_valence(self, hit: Column) -> Column:
        """Return the valence of the first idiom in the hit's entry that matches its context."""

        def matches_context(idiom: Column) -> Column:
            start = hit - idiom["words_before"]
            context_words = F.transform(
                idiom["words"], lambda _, i: self._word(start + i)
            )
            return context_words == idiom["words"]

        return F.get(F.filter(F.get(self.entries, hit)["idioms"], matches_context), 0)[
            "valence"
        ]

    def _least_factor(self, hit: Column) -> Column:
        follows_least = (self._word(hit - 1) == "least") & ~self._in_lexicon(hit - 1)
        is_exempt = F.coalesce(self._word(hit - 2).isin("at", "very"), F.lit(False))
        return F.when(follows_least & ~is_exempt, NEGATION_FACTOR).otherwise(1.0)

    def _but_factor(self, hit: Column) -> Column:
        return (
            F.when((self.but_index < 0) | (hit == self.but_index), 1.0)
            .when(hit < self.but_index, BEFORE_BUT_FACTOR)
            .otherwise(AFTER_BUT_FACTOR)
        )


def _boost_valence(valence: Column, boost: Column) -> Column:
    return valence + boost * F.signum(valence)


def _count_punctuation(text: Column, char: str) -> Column:
    occurrences = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char)))
    return F.when(text.contains(char), occurrences).otherwise(0)


def punctuation_emphasis(text: Column) -> Column:
    """Return the sentiment intensity added by a text's exclamation and question marks."""
    exclamation_count = F.least(_count_punctuation(text, "!"), F.lit(MAX_EXCLAMATIONS))
    question_count = _count_punctuation(text, "?")
    return exclamation_count * EXCLAMATION_INCREMENT + (
        F.when(question_count < 2, 0.0)
        .when(question_count <= 3, question_count * QUESTION_INCREMENT)
        .otherwise(MANY_QUESTIONS_INCREMENT)
    )


def exact_sum(valences: Column) -> Column:
    """Sum an array of valences using decimal arithmetic, so opposite values cancel exactly."""

    def add(acc: Column, valence: Column) -> Column:
        return (acc + valence.cast(VALENCE_DECIMAL_TYPE)).cast(VALENCE_DECIMAL_TYPE)

    return F.aggregate(valences, F.lit(0).cast(VALENCE_DECIMAL_TYPE), add).cast(
        "double"
    )


def compound_score(valence_sum: Column, text: Column) -> Column:
    """Apply punctuation emphasis to ``valence_sum`` and normalize it to a score in [-1, 1]."""
    raw_score = _boost_valence(valence_sum, punctuation_emphasis(text))
    normalized = raw_score / F.sqrt(raw_score * raw_score + NORMALIZATION_ALPHA)
    return F.when(valence_sum == 0, 0.0).otherwise(F.round(normalized, SCORE_DECIMALS))
