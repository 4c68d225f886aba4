"""Tests for sentiment scoring: individual rules, combined rules and custom scorers."""

from __future__ import annotations

import importlib.util
import random

import pytest
from pyspark.sql import functions as F

from newsdesk.operators import lookup, scorers, sentiment
from newsdesk.operators.lexicon import SentimentDictionary, update_lexicon
from newsdesk.schemas import INPUT_SCHEMAS, LEXICON_SCHEMA
from tests import brute_force
from tests.odd_tables import LEXICON, RULE_WORDS, generate_edge_case_headline
from tests.support import assert_rows_equal, create_df

EXPECTED_SCORES = {
    None: 0.0,
    "plain report": 0.0,
    "good": 0.4588,
    "bad": -0.5423,
    "GOOD day": 0.5766,
    "GOOD DAY": 0.4588,
    "very good": 0.5095,
    "slightly good": 0.4033,
    "very long good": 0.507,
    "not good": -0.357,
    "not very good": -0.4013,
    "never so good": 0.664,
    "at least good": 0.4588,
    "least good": -0.357,
    "kind of plain": 0.0,
    "good but bad": -0.5789,
    "good!!": 0.555,
    "good??": 0.5204,
    "report!!": 0.0,
    "faint fair dull!": 0.0,
}


def headlines(spark, texts):
    return create_df(spark, [(text,) for text in texts], "headline STRING")


def test_each_rule_with_default_rule_words(spark, lexicon):
    scored_df = sentiment.sentiment_score(
        headlines(spark, EXPECTED_SCORES), SentimentDictionary(lexicon)
    )
    assert_rows_equal(scored_df.drop("sentiment_label"), EXPECTED_SCORES.items())


def test_idiom_matching_prefers_earliest_then_longest(spark, dictionary):
    cases = {
        "the bomb": 3.0,
        "bomb squad": 0.5,
        "the bomb squad": -1.0,
        "not the bomb squad": -3.5,
    }
    df = headlines(spark, cases).withColumn("case", F.col("headline"))
    valences_df = sentiment.contextual_valence(df, dictionary)
    assert_rows_equal(valences_df.select("case", "valence"), cases.items())


def assert_matches_brute_force(spark, dictionary):
    rng = random.Random(3)
    texts = [None, "", *(generate_edge_case_headline(rng) for _ in range(3_000))]
    df = create_df(spark, enumerate(texts), "n INT, text STRING")
    assert_rows_equal(
        sentiment.contextual_valence(df, dictionary, "text").drop("token"),
        [
            (n, position, float(valence))
            for n, text in enumerate(texts)
            for position, valence in brute_force.valences(
                text, LEXICON, RULE_WORDS
            ).items()
        ],
    )
    assert_rows_equal(
        sentiment.sentiment_score(df, dictionary, "text").select("n", "sentiment"),
        [
            (n, brute_force.score_sentiment(text, LEXICON, RULE_WORDS))
            for n, text in enumerate(texts)
        ],
    )


def test_inlined_dictionary_matches_brute_force(spark, dictionary):
    assert dictionary.is_inlined
    assert_matches_brute_force(spark, dictionary)


def test_dictionary_too_large_to_inline_matches_brute_force(
    spark, lexicon, rule_words, nothing_fits
):
    joined_dictionary = SentimentDictionary(lexicon, rule_words)
    assert not joined_dictionary.is_inlined
    assert_matches_brute_force(spark, joined_dictionary)


def test_word_table_is_inlined_only_within_byte_limit(spark, monkeypatch):
    entries_df = create_df(
        spark, [("x" * 40, 1), ("y" * 40, 2)], "word STRING, value INT"
    )
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 60)
    assert lookup.WordTable(entries_df.limit(1)).is_inlined
    assert not lookup.WordTable(entries_df).is_inlined


def test_scores_long_text_without_truncation(spark, dictionary):
    text = "FAINT FAIR DULL " * 30_000 + "GOOD"
    scored_df = sentiment.sentiment_score(headlines(spark, [text]), dictionary)
    assert_rows_equal(scored_df.drop("headline"), [(0.4588, "Positive")])


def test_update_lexicon_upserts_and_deletes_tokens(spark):
    lexicon_df = create_df(
        spark, [("kept", 1.0), ("set", 1.0), ("gone", 1.0)], LEXICON_SCHEMA
    )
    update_rows = [(2, "set", 3.0), (1, "set", None), (3, "gone", float("nan"))]
    update_rows += [(4, "new", 0.0), (5, "", 1.0)]
    updated_df = update_lexicon(
        lexicon_df, create_df(spark, update_rows, INPUT_SCHEMAS["lexicon_updates"])
    )
    assert_rows_equal(updated_df, [("kept", 1.0), ("set", 3.0), ("new", 0.0)])


def test_custom_scorer_is_initialized_once_per_task(spark):
    init_count = spark.sparkContext.accumulator(0)

    def make_scorer():
        init_count.add(1)
        return {"": 0.5, "down": -1, "nan": float("nan")}.get

    df = headlines(spark, [None, "down", "nan", "unknown"] * 6_000).repartition(1)
    labelled_df = (
        sentiment.apply_text_scorer(df, make_scorer).drop("sentiment").distinct()
    )
    expected = [(None, "Positive"), ("down", "Negative")]
    expected += [("nan", "Neutral"), ("unknown", "Neutral")]
    assert_rows_equal(labelled_df, expected)
    assert init_count.value == 1


def test_word_sum_scorers_support_oversized_lexicon(spark, lexicon, nothing_fits):
    df = headlines(spark, [None, "Good  good good", "good\tbad good"])
    python_scored_df = sentiment.apply_text_scorer(
        df, scorers.make_word_sum_scorer(lexicon)
    )
    for scored_df in (python_scored_df, scorers.word_sum_score(df, lexicon)):
        assert_rows_equal(scored_df.select("sentiment"), [(0.0,), (1.0,), (0.5,)])


@pytest.mark.skipif(
    importlib.util.find_spec("nltk") is not None, reason="nltk is installed"
)
def test_nltk_scorer_reports_missing_dependency():
    with pytest.raises(ImportError, match="optional nltk"):
        scorers.make_nltk_scorer()
