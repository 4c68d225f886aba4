"""Tests that story threads match a brute-force pairwise comparison of articles."""

from __future__ import annotations

from itertools import combinations_with_replacement

import pytest

from newsdesk.plans.inputs import InputTables
from newsdesk.plans.vocabulary import story_threads
from tests import brute_force
from tests.support import assert_rows_equal, data_dir, collect_sorted_rows


def brute_force_threads(inputs):
    stopwords = [word for (word,) in collect_sorted_rows(inputs.stopwords())]
    dates, trigrams = {}, {}
    articles_df = inputs.articles().select("record_id", "publish_date", "headline")
    for record_id, publish_date, headline in collect_sorted_rows(articles_df):
        words = brute_force.mask_stopwords(headline, stopwords)
        dates[record_id] = publish_date
        trigrams[record_id] = {
            trigram
            for trigram in zip(words, words[1:], words[2:])
            if None not in trigram
        }
    edges = [
        (a, b)
        for a, b in combinations_with_replacement(dates, 2)
        if a == b
        or (abs((dates[a] - dates[b]).days) <= 2 and trigrams[a] & trigrams[b])
    ]
    return [
        (
            record_id,
            min(thread),
            len(thread),
            min(map(dates.get, thread)),
            max(map(dates.get, thread)),
        )
        for thread in brute_force.find_connected_components(edges)
        for record_id in thread
    ]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_story_threads_match_brute_force(spark, odd_dir, scale):
    input_dir = odd_dir if scale == "odd" else data_dir(scale)
    expected = brute_force_threads(InputTables(spark, input_dir))
    assert max(size for _, _, size, _, _ in expected) > 2
    assert_rows_equal(story_threads(spark, input_dir), expected)


def test_story_threads_match_brute_force_without_broadcast(
    spark, odd_dir, nothing_fits
):
    assert_rows_equal(
        story_threads(spark, odd_dir), brute_force_threads(InputTables(spark, odd_dir))
    )
