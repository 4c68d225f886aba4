"""Tests for how the sentiment summary cube is partitioned across tasks."""

from __future__ import annotations

from datetime import date

import pytest

from newsdesk.operators import mood
from tests.support import create_df, collect_sorted_rows, collect_shuffle_metrics


@pytest.mark.parametrize("articles", [300, 600])
def test_task_count_scales_with_article_count(spark, dictionary, monkeypatch, articles):
    monkeypatch.setattr(mood, "CUBE_TASK_ARTICLES", 50)
    rows = [
        (f"owl {n // 2}", f"c{n % 2}", date(2020 + n % 3, 1, 1))
        for n in range(articles)
    ]
    articles_df = create_df(
        spark, rows, "headline STRING, category STRING, publish_date DATE"
    )
    cube_df = mood.summary_cube(articles_df, dictionary)
    assert (articles, articles // 50) in collect_shuffle_metrics(cube_df)
    assert (None, None, None, articles, articles // 2, 0.0) in collect_sorted_rows(
        cube_df
    )
