"""End-to-end CLI tests, from file ingestion to reporting."""

from __future__ import annotations

import sys
from types import SimpleNamespace

import pytest

from newsdesk.cli import main
from newsdesk.streaming.loading import StreamingCategoryStats
from tests.odd_tables import MALFORMED_JSON_LINES
from tests.support import assert_rows_equal

JSON_LINES = [
    '{"headline": "The good owl", "category": "NEWS", "date": "2020-01-31"}',
    '{"headline": "Hardly good", "category": "NEWS", "date": "01/31/2021"}',
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temp directory containing a feed and word lists."""
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "news.jsonl").write_text("\n".join(JSON_LINES))
    (tmp_path / "lexicon").write_text("good\t2.0\n")
    (tmp_path / "rules").write_text("hardly\tnegator\n")
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_load_append_backfill_and_report(spark, run, tmp_path):
    common_args = "@/feed @/warehouse --lexicon @/lexicon --rule-words @/rules"
    run(f"load {common_args}")
    run(f"append {common_args} --batch again")
    run(f"backfill {common_args} --year 2021")
    run("report @/warehouse --categories NEWS --resolution month --output @/report")
    sentiment_df = spark.read.parquet(f"{tmp_path}/report/sentiment")
    assert_rows_equal(sentiment_df, [("NEWS", "Positive", 2), ("NEWS", "Negative", 1)])
    term_counts_df = spark.read.parquet(f"{tmp_path}/report/term").select(
        "term", "count"
    )
    assert_rows_equal(term_counts_df, [("good", 3), ("owl", 2), ("Hardly", 1)])
    assert spark.read.parquet(f"{tmp_path}/report/trend").count() == 13


def test_release_with_quarantine_passes_check(run, tmp_path, capsys):
    (tmp_path / "feed" / "bad.jsonl").write_text(MALFORMED_JSON_LINES[0])
    run("load @/feed @/warehouse --lexicon @/lexicon --releases --quarantine @")
    run("check @/warehouse --releases")
    assert "top_category" in capsys.readouterr().out


def test_watch_processes_available_files_and_exits(spark, dictionary, run, tmp_path):
    run("watch @/feed @/live --lexicon @/lexicon")
    counts_df = StreamingCategoryStats(spark, f"{tmp_path}/live", dictionary).read()
    assert_rows_equal(counts_df, [("NEWS", 1, 1, 0, 0)])


def test_parity_reports_only_mismatched_headlines(spark, run, tmp_path, monkeypatch):
    class StubAnalyzer:
        """Stub for the sentiment analyzer from the optional NLTK dependency."""

        def polarity_scores(self, text):
            return {"compound": 0.4588}

    stub_module = SimpleNamespace(SentimentIntensityAnalyzer=StubAnalyzer)
    monkeypatch.setitem(sys.modules, "nltk.sentiment.vader", stub_module)
    run("parity @/feed --lexicon @/lexicon --rule-words @/rules --output @")
    parity_df = spark.read.parquet(f"{tmp_path}/parity")
    differences_df = parity_df.select("headline", "difference", "label_changes")
    assert_rows_equal(differences_df, [("Hardly good", -0.8158, True)])


def test_runs_predefined_query_by_name(run, odd_dir, capsys):
    run(f"query busiest_days {odd_dir}")
    assert "2023-01-01" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(f"query no_such_query {odd_dir}")
