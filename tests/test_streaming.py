"""Tests for streaming jobs with late, duplicate and out-of-order input, and for crash recovery."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from newsdesk.jobs.dashboard import report
from newsdesk.operators import joins
from newsdesk.schemas import INPUT_SCHEMAS
from newsdesk.sources.jsonl import stream_lines
from newsdesk.storage.merged_table import PartitionedMergeTable
from newsdesk.streaming import corrections, loading, trends
from newsdesk.streaming.alerts import SearchBurstAlerts
from newsdesk.streaming.feeds import STATE_STORE_PROVIDER_KEY, read_input_stream
from newsdesk.streaming.warehouse import StreamingWarehouse
from tests.odd_tables import MALFORMED_JSON_LINES
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_df,
    inject_failure,
)

# Daylight saving time starts on this day in the test time zone, skipping an hour.
MIDNIGHT = datetime(2022, 3, 13)


def make_timestamp(hours, microseconds=0):
    return MIDNIGHT + timedelta(hours=hours, microseconds=microseconds)


def make_record(
    record_id, headline="good", received=MIDNIGHT, day="2022-03-13", link="a"
):
    return (record_id, link, headline, "NEWS", None, None, day, received)


def make_edit(edit_id, edited_at, edit_type="upsert", headline="good", link="a"):
    return (edit_id, link, edit_type, headline, "NEWS", "2022-03-13", edited_at)


class LandingDirectory:
    """A landing directory for one input table, read as a file stream."""

    def __init__(self, spark, base_dir, name):
        self._folder, self._name = base_dir / name, name
        self._folder.mkdir()
        self.stream = read_input_stream(
            spark, str(self._folder), name, files_per_batch=1
        )

    def deliver(self, *rows):
        table = create_arrow_table(rows, INPUT_SCHEMAS[self._name])
        pq.write_table(table, self._folder / f"{uuid.uuid4().hex}.parquet")


@pytest.fixture
def records(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "news_records")


@pytest.fixture
def edits(spark, tmp_path):
    return LandingDirectory(spark, tmp_path, "news_edits")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def run_to_completion(job, *streams):
    job.start(*streams).awaitTermination()


def crash_and_resume(job, *streams, after=(PartitionedMergeTable, "rewrite", 1)):
    """Fail the job after the batch is written but before its checkpoint commit, then restart it."""
    with inject_failure(*after, once_done=True), pytest.raises(StreamingQueryException):
        run_to_completion(job, *streams)
    run_to_completion(job, *streams)


def test_each_record_is_stored_or_quarantined_exactly_once(
    spark, dictionary, records, root
):
    job = loading.StreamingArticleLoader(spark, root, dictionary)
    records.deliver(make_record(1), make_record(2, day="soon"))
    crash_and_resume(job, records.stream, after=(loading, "write_batch", 2))
    records.deliver(make_record(3, "bad", day="1999-01-01"))
    run_to_completion(job, records.stream)
    assert_rows_equal(
        job.read().select("record_id", "sentiment"), [(1, 0.4588), (3, -0.5423)]
    )
    assert_rows_equal(
        spark.read.parquet(job.quarantine_path).drop("batch"),
        [make_record(2, day="soon")],
    )


def test_invalid_lines_are_quarantined_without_rejecting_the_file(
    spark, dictionary, tmp_path, root
):
    line = '{"headline": "good", "category": "NEWS", "date": "2022-03-13"}'
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = loading.StreamingCategoryStats(spark, root, dictionary)
    (landing_dir / "first").write_text(
        f"{line}\n{MALFORMED_JSON_LINES[0]}\n\n{{}}\n{line}"
    )
    crash_and_resume(job, stream_lines(spark, str(landing_dir)))
    (landing_dir / "second").write_text(line.replace("good", "bad"))
    run_to_completion(job, stream_lines(spark, str(landing_dir)))
    assert_rows_equal(job.read(), [("NEWS", 3, 2, 0, 1)])
    quarantine_df = spark.read.parquet(job.quarantine_path).drop("batch")
    assert_rows_equal(
        quarantine_df,
        [("first", MALFORMED_JSON_LINES[0], "malformed"), ("first", "{}", "undated")],
    )


def test_record_arriving_years_late_updates_daily_aggregate(spark, records, root):
    job = trends.StreamingDailyTrend(spark, root)
    records.deliver(
        make_record(1),
        make_record(2, day="2024-01-01", received=datetime(2024, 1, 8, 23)),
    )
    crash_and_resume(job, records.stream)
    records.deliver(make_record(3, received=datetime(2025, 1, 1)))
    run_to_completion(job, records.stream)
    expected = [
        ("NEWS", date(2022, 3, 13), 2, 1, datetime(2025, 1, 1)),
        ("NEWS", date(2024, 1, 1), 1, 0, datetime(2024, 1, 8, 23)),
    ]
    assert_rows_equal(job.read(), expected)


def test_article_is_counted_in_four_sliding_windows(spark, dictionary, records, root):
    job = trends.StreamingSentimentTrend(spark, root, dictionary)
    records.deliver(make_record(1, "good", make_timestamp(6)))
    crash_and_resume(job, records.stream)
    records.deliver(make_record(2, "bad", make_timestamp(6, -1)))
    run_to_completion(job, records.stream)
    shared_windows = [
        (make_timestamp(hours), 2, 1, (0.4588 - 0.5423) / 2) for hours in (-12, -6, 0)
    ]
    expected = [
        (make_timestamp(-18), 1, 1, -0.5423),
        *shared_windows,
        (make_timestamp(6), 1, 0, 0.4588),
    ]
    assert_rows_equal(job.read().drop("category"), expected)


def test_unranked_word_can_enter_top_k_in_later_batch(spark, stopwords, records, root):
    job = trends.StreamingTopWords(spark, root, stopwords, k=1)
    records.deliver(
        make_record(1, "owl owl owl the fox fox"),
        make_record(2, "elk", day="2022-04-01"),
    )
    crash_and_resume(job, records.stream)
    records.deliver(make_record(3, "Fox fox"))
    run_to_completion(job, records.stream)
    assert_rows_equal(
        job.read(), [(date(2022, 3, 31), 1, "fox", 4), (date(2022, 4, 30), 1, "elk", 1)]
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_stale_edit_does_not_restore_withdrawn_article(spark, edits, root):
    job = corrections.StreamingEditState(spark, root)
    edits.deliver(
        make_edit(2, make_timestamp(5), "withdraw"),
        make_edit(9, make_timestamp(1), link=None),
    )
    crash_and_resume(job, edits.stream)
    edits.deliver(
        make_edit(1, make_timestamp(5)),
        make_edit(3, make_timestamp(4)),
        make_edit(2, make_timestamp(5), "withdraw"),
    )
    run_to_completion(job, edits.stream)
    assert_rows_equal(
        job.read(), [("a", 2, make_timestamp(5), True, None, None, None, 3)]
    )


@pytest.mark.parametrize("tile", [1, 1_000])
def test_corrections_match_regardless_of_arrival_order(
    spark, records, edits, root, monkeypatch, tile
):
    monkeypatch.setattr(joins, "TILE_ROWS", tile)
    job = corrections.QuickCorrectionDetector(spark, root)
    records.deliver(
        make_record(1, received=make_timestamp(1), link="b"), make_record(2, link=None)
    )
    edits.deliver(
        make_edit(1, make_timestamp(25), "withdraw"),
        make_edit(2, make_timestamp(25, 1)),
        make_edit(3, make_timestamp(1, -1)),
    )
    crash_and_resume(
        job, records.stream, edits.stream, after=(corrections, "write_batch", 1)
    )
    records.deliver(make_record(3, received=make_timestamp(1)))
    edits.deliver(
        make_edit(1, make_timestamp(25), "withdraw"),
        make_edit(4, make_timestamp(4, -1), headline=None, link="b"),
        make_edit(5, make_timestamp(1)),
    )
    run_to_completion(job, records.stream, edits.stream)
    expected = [
        (3, 1, 86_400, "withdrawn"),
        (1, 4, 10_799, "headline"),
        (3, 5, 0, "other"),
    ]
    assert_rows_equal(job.read().drop("link"), expected)


def test_join_on_skewed_link_is_split_across_tasks(
    spark, records, edits, root, many_partitions
):
    job = corrections.QuickCorrectionDetector(spark, root)
    records.deliver(
        *(
            make_record(n, link="a" if n % 3 == 0 else f"link {n}")
            for n in range(24_000)
        )
    )
    edits.deliver(make_edit(1, make_timestamp(1)), make_edit(2, make_timestamp(2)))
    run_to_completion(job, records.stream, edits.stream)
    rows_per_file = [
        count for _, count in job.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 16_000 and len(rows_per_file) > 2


def test_dashboard_reflects_edits_across_batches(
    spark, dictionary, stopwords, records, edits, root
):
    job = StreamingWarehouse(spark, root, dictionary)
    records.deliver(
        make_record(1),
        make_record(2, link=None),
        make_record(3, link=None),
        make_record(4, link="b"),
    )
    edits.deliver(make_edit(1, make_timestamp(2), headline="bad", link="c"))
    crash_and_resume(job, records.stream, edits.stream)
    before = report(job.read(), stopwords)
    records.deliver(make_record(5, "owl", link="b"), make_record(6, link="c"))
    edits.deliver(
        make_edit(2, make_timestamp(1), "withdraw"),
        make_edit(3, make_timestamp(1), link="c"),
        make_edit(4, make_timestamp(1), link=None),
    )
    run_to_completion(job, records.stream, edits.stream)
    after = report(job.read(), stopwords)
    assert_rows_equal(
        before["sentiment"], [("NEWS", "Positive", 4), ("NEWS", "Negative", 1)]
    )
    assert_rows_equal(
        after["term"].select("term", "count"), [("good", 2), ("owl", 1), ("bad", 1)]
    )
    assert_rows_equal(after["category"], [("NEWS", 4)])


def test_late_match_merges_two_bursts(spark, stopwords, records, root):
    searches_df = create_df(
        spark, [(7, "the GOOD"), (8, "the")], INPUT_SCHEMAS["saved_searches"]
    )
    job = SearchBurstAlerts(spark, root, searches_df, stopwords)
    records.deliver(
        make_record(5),
        make_record(6, received=make_timestamp(12)),
        make_record(7, received=make_timestamp(18, 1)),
    )
    crash_and_resume(job, records.stream)
    assert job.read().count() == 3
    records.deliver(
        make_record(4, received=make_timestamp(6), day=None),
        make_record(3, "bad", make_timestamp(15)),
    )
    run_to_completion(job, records.stream)
    assert_rows_equal(
        job.read(),
        [
            (7, make_timestamp(0), make_timestamp(12), 3, 4),
            (7, make_timestamp(18, 1), make_timestamp(18, 1), 1, 7),
        ],
    )
