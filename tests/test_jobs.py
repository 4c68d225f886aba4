"""Tests for the batch jobs: stored output, bad input handling, recovery and idempotency."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newsdesk.jobs import corrections, etl, intake, repair
from newsdesk.jobs.dashboard import Dashboard
from newsdesk.jobs.incremental import IncrementalLoader, WordStatistics
from newsdesk.operators.articles import enrich_articles
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.upkeep import CURRENT_ARTICLES_SQL
from newsdesk.schemas import CATEGORY_STATS, INPUT_SCHEMAS, SENTIMENT_NEWS
from newsdesk.sources.warehouse import ParquetWarehouse
from newsdesk.sources.word_lists import load_lexicon
from tests.odd_tables import MALFORMED_JSON_LINES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
)

FEED_RECORDS = [
    ("good", "NEWS", "2020-01-31"),
    ("bad", "NEWS", "2021-03-01"),
    ("good", "ARTS", "2021-03-01"),
    ("best", "ARTS", "03/02/2021"),
    ("best", "LATE", "03/02/2020"),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def inputs(spark, odd_dir):
    return InputTables(spark, odd_dir)


def records(spark, rows=FEED_RECORDS):
    return create_df(spark, rows, "headline STRING, category STRING, date_text STRING")


def json_line(record):
    return json.dumps(dict(zip(("headline", "category", "date"), record, strict=True)))


def get_file_mtimes(warehouse, pattern="**/*.parquet"):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root.path).glob(pattern)
    }


def test_etl_uses_custom_date_formats(spark, dictionary, warehouse, tmp_path):
    source = tmp_path / "feed.jsonl"
    formats = ["MM/dd/yyyy"]
    source.write_text("\n".join(map(json_line, FEED_RECORDS)))
    job_args = (spark, str(source), dictionary, warehouse)
    assert etl.run_etl(*job_args, formats=formats) == etl.LoadReport(
        5, [("ARTS", 1), ("LATE", 1)]
    )

    source.write_text(
        "\n".join([*map(json_line, FEED_RECORDS), "", MALFORMED_JSON_LINES[0]])
    )
    report, outcomes = intake.run_tolerant_etl(
        *job_args, str(tmp_path), str(tmp_path), formats
    )
    assert report == etl.LoadReport(6, [("ARTS", 1), ("LATE", 1)])
    assert outcomes == {"loaded": 2, "undated": 3, "malformed": 1}
    assert_rows_equal(
        etl.read_category_ranking(spark, str(tmp_path)),
        [("ARTS", 1, 1), ("LATE", 1, 2)],
    )


def test_reports_malformed_line_number_across_file_splits(spark, tmp_path):
    valid_line = json_line(FEED_RECORDS[0])
    source = tmp_path / "in"
    source.mkdir()
    (source / "clean").write_text(f"{valid_line}\n\n{valid_line}\n")
    (source / "broken").write_text(
        "\n".join([valid_line, ""] * 150 + [MALFORMED_JSON_LINES[1], valid_line] * 40)
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        file_status_df = intake.ingest_valid_files(spark, str(source), str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        file_status_df, [("clean", True, None, 2), ("broken", False, 301, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/accepted_records"),
        [("clean", *FEED_RECORDS[0])] * 2,
    )


def test_quarantine_stores_file_name_raw_text_and_reason(
    spark, dictionary, warehouse, tmp_path
):
    lines = [
        json_line(FEED_RECORDS[0]),
        json_line(FEED_RECORDS[3]),
        MALFORMED_JSON_LINES[2],
        " ",
    ]
    lines_df = create_df(
        spark, [("f", line) for line in lines], "file_name STRING, json_text STRING"
    )
    intake.load_with_quarantine(lines_df, dictionary, warehouse, str(tmp_path))
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_rows_equal(
        quarantine_df, [("f", lines[1], "undated"), ("f", lines[2], "malformed")]
    )
    expected = [("good", "NEWS", date(2020, 1, 31), 0.4588, "Positive")]
    assert_rows_equal(warehouse.read_table(SENTIMENT_NEWS), expected)


def test_dashboard_serves_snapshot_until_refreshed(
    spark, dictionary, stopwords, warehouse
):
    etl.publish_warehouse(enrich_articles(records(spark), dictionary), warehouse)
    dashboard = Dashboard(warehouse, stopwords)
    dashboard.report()
    etl.publish_warehouse(
        enrich_articles(records(spark, FEED_RECORDS[2:]), dictionary), warehouse
    )

    panels = dashboard.report(["NEWS"], "year")
    assert_rows_equal(
        panels["trend"],
        [("NEWS", date(2020, 12, 31), 1), ("NEWS", date(2021, 12, 31), 1)],
    )
    assert_rows_equal(panels["term"].select("term", "count"), [("bad", 1), ("good", 1)])
    assert all(panel.isEmpty() for panel in dashboard.report([]).values())
    dashboard.refresh()
    assert_rows_equal(dashboard.options(), [("ARTS",)])


def test_preview_cards_apply_category_filter(spark, dictionary, stopwords, warehouse):
    etl.publish_warehouse(enrich_articles(records(spark), dictionary), warehouse)
    cards = Dashboard(warehouse, stopwords).previews(
        ["unknown", "ARTS", "NEWS"], "year"
    )
    assert_rows_equal(cards["category"], [("NEWS", 2, 1), ("ARTS", 1, 2)])
    assert_rows_equal(cards["trend"], [("ARTS", date(2021, 12, 31), 1)])
    assert_rows_equal(cards["sentiment"], [("Positive", 2), ("Negative", 1)])
    assert_rows_equal(
        cards["busiest_day"], [(date(2021, 3, 1), 2, 1), (date(2020, 1, 31), 1, 2)]
    )
    assert_rows_equal(cards["term"].select("term", "count"), [("good", 2), ("bad", 1)])


def test_incremental_load_after_full_refresh_and_backfill(spark, dictionary, warehouse):
    etl.publish_warehouse(
        enrich_articles(records(spark, FEED_RECORDS[:2]), dictionary), warehouse
    )
    loader = IncrementalLoader(warehouse, dictionary)
    loader.load("007", records(spark, FEED_RECORDS[2:]))
    repair.backfill_year(records(spark), dictionary, warehouse, 2021)
    loader.load("008", records(spark, FEED_RECORDS[:1]))
    assert_rows_equal(warehouse.read_table(CATEGORY_STATS), [("NEWS", 3), ("ARTS", 2)])
    assert ("NEWS", date(2020, 1, 31), 2, 2, 0, 2) in collect_sorted_rows(
        loader.daily_summary()
    )
    with pytest.raises(ValueError, match="batch name"):
        loader.load("../up", records(spark))


def test_backfill_and_incremental_load_preserve_record_ids(inputs):
    warehouse = inputs.load_warehouse(keep_record_ids=True)
    repair.backfill_year(
        inputs.records(), inputs.dictionary(), warehouse, 2022, ["yyyy-MM-dd"]
    )
    IncrementalLoader(warehouse, inputs.dictionary()).load("again", inputs.records())
    record_ids = collect_sorted_rows(inputs.articles().select("record_id"))
    assert_rows_equal(
        warehouse.read_table(SENTIMENT_NEWS).select("record_id"), record_ids * 2
    )


def test_plural_merges_into_singular_from_later_batch(spark, stopwords, tmp_path):
    word_stats = WordStatistics(spark, str(tmp_path), stopwords)
    for _ in range(2):
        word_stats.add(1, create_df(spark, [("Cats and Cats",)], "headline STRING"))
    assert_rows_equal(word_stats.leading_terms(), [(1, "Cats", 2)])
    word_stats.add(2, create_df(spark, [("cat",)], "headline STRING"))
    assert_rows_equal(word_stats.leading_terms(), [(1, "Cat", 3)])


def test_edit_merge_is_order_independent_and_idempotent(
    spark, inputs, odd_dir, tmp_path
):
    current_articles = corrections.CurrentArticles(
        spark, str(tmp_path), inputs.dictionary()
    )
    edits_df = inputs.table("news_edits")
    edit_year = F.year("edited_at")
    current_articles.start_from(inputs.records())
    current_articles.merge("new", edits_df.where(edit_year == 2023))
    current_articles.merge("old", edits_df.where(edit_year == 2022))
    unlinked_df = spark.read.parquet(current_articles.unlinked_edits_path).drop("batch")
    assert_rows_equal(
        unlinked_df, collect_sorted_rows(edits_df.where(F.col("link").isNull()))
    )
    assert_matches_sql(current_articles.read(), odd_dir, CURRENT_ARTICLES_SQL)
    current_articles.merge("again", edits_df)
    current_articles.start_from(inputs.records())
    assert_matches_sql(current_articles.read(), odd_dir, CURRENT_ARTICLES_SQL)


def test_merge_writes_only_edited_articles(spark, dictionary, tmp_path):
    now = datetime(2020, 1, 2)
    initial_rows = [
        (n, f"l{n}", "good", "A", None, None, "2020-01-01", now) for n in range(5_000)
    ]
    edit_rows = [
        (n, f"l{n * 99}", "upsert", "bad", "A", "2020-01-01", now) for n in range(20)
    ]
    current_articles = corrections.CurrentArticles(spark, str(tmp_path), dictionary)
    current_articles.start_from(
        create_df(spark, initial_rows, INPUT_SCHEMAS["news_records"])
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    current_articles.merge(1, create_df(spark, edit_rows, INPUT_SCHEMAS["news_edits"]))
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 20
    assert_rows_equal(
        current_articles.read().groupBy("headline").count(),
        [("good", 4_980), ("bad", 20)],
    )


def test_category_stats_drop_category_with_zero_count(spark, tmp_path):
    now = datetime(2020, 1, 2)
    initial_rows = [(1, "a", "h", "OLD", None, None, "2020-01-01", now)]
    edit_rows = [(1, "a", "upsert", "h", "NEW", "2020-01-01", now)] * 2
    changes_df = corrections.update_category_stats(
        create_df(spark, initial_rows, INPUT_SCHEMAS["news_records"]),
        create_df(spark, edit_rows, INPUT_SCHEMAS["news_edits"]),
        str(tmp_path),
    )
    assert_rows_equal(changes_df, [("OLD", 1, 0, 1, 0), ("NEW", 0, 1, 0, 1)])
    assert_rows_equal(
        corrections.category_stats_table(spark, str(tmp_path)).read(), [("NEW", 1)]
    )
