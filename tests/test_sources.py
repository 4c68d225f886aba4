"""Tests for reading input files and word lists, and for table storage."""

from __future__ import annotations

import gzip
import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from newsdesk.jobs.dashboard import report
from newsdesk.jobs.etl import publish_warehouse
from newsdesk.operators.counts import daily_counts, sum_counts
from newsdesk.schemas import LEXICON_SCHEMA
from newsdesk.sources import jsonl, word_lists
from newsdesk.sources.warehouse import ParquetWarehouse
from newsdesk.storage import change_table, scratch
from newsdesk.storage.change_table import ChangeLogTable
from newsdesk.storage.merged_table import PartitionedMergeTable
from tests.odd_tables import MALFORMED_JSON_LINES, LEXICON
from tests.support import assert_rows_equal, create_df

ARTICLES = [
    ("  padded\n🔥 ", "NEWS", date(2020, 1, 1), 0.5, "Positive"),
    ("x" * 40_000, "NEWS ", date(2020, 1, 1), 0.0, "Neutral"),
    (None, "", date(2021, 6, 1), 0.0, "Neutral"),
    ("", None, date(2024, 2, 29), -0.1234, "Negative"),
]


@pytest.fixture
def parquet(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path))


def test_parse_lines_requires_single_standard_json_object(spark):
    valid_cases = {
        ' {"headline": "\\u00e9", "extra": {"date": [1]}}\t': ("é", None, None),
        '{"headline": 404, "category": true, "Date": "x"}': ("404", "true", None),
        '{"date": "2020", "headline": null}': (None, None, "2020"),
    }
    lines_df = create_df(
        spark,
        [(line,) for line in [*valid_cases, *MALFORMED_JSON_LINES, "", " \t"]],
        "json_text STRING",
    )
    expected = [(line, False, *fields) for line, fields in valid_cases.items()]
    expected += [(line, True, None, None, None) for line in MALFORMED_JSON_LINES]
    assert_rows_equal(jsonl.parse_lines(lines_df), expected)


def test_read_jsonl_fails_on_malformed_line_even_when_filtered(spark, tmp_path):
    (tmp_path / "feed.jsonl").write_text(
        f'{{"date": "2020-01-01"}}\n{MALFORMED_JSON_LINES[0]}\n'
    )
    with pytest.raises(PySparkException, match="malformed JSON line in feed.jsonl"):
        jsonl.read_jsonl(spark, str(tmp_path)).dropna(subset="date_text").count()


def test_read_lines_supports_single_files_and_part_directories(spark, tmp_path):
    root = tmp_path / "in box"
    (root / "large").mkdir(parents=True)
    (root / "a b+c.jsonl").write_bytes(b"1\r\n2")
    (root / "large" / "part-0.gz").write_bytes(gzip.compress(b"3\n"))
    single_file_rows = [("a b+c.jsonl", "1"), ("a b+c.jsonl", "2")]
    assert_rows_equal(
        jsonl.read_lines(spark, str(root)).drop("place"),
        [*single_file_rows, ("large", "3")],
    )
    assert_rows_equal(
        jsonl.read_lines(spark, f"file://{root}/a b+c.jsonl").drop("place"),
        single_file_rows,
    )


def test_load_lexicon_keeps_last_valid_entry_per_token(spark, tmp_path):
    lines = [
        "good\t1.0\t0.9\t[1, 2]",
        '"q\t2',
        "# \t0",
        "good\t2.5",
        "good\tNaN",
        "good\tx",
        "\t1",
    ]
    (tmp_path / "lexicon.txt").write_text("\n".join(lines))
    lexicon_df = word_lists.load_lexicon(spark, str(tmp_path / "lexicon.txt"))
    assert_rows_equal(lexicon_df, [("good", 2.5, 2), ('"q', 2.0, 1), ("# ", 0.0, 1)])


def test_lexicon_write_read_round_trip(spark, tmp_path):
    path = str(tmp_path / "lexicon")
    entries = [*LEXICON.items(), ("bad\t4\ngood", 0.0)]
    word_lists.write_lexicon(create_df(spark, entries, LEXICON_SCHEMA), path)
    assert_rows_equal(
        word_lists.load_lexicon(spark, path).drop("entries"), LEXICON.items()
    )


def test_change_log_table_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_table, "SEGMENTS_PER_TIER", 2)
    schema = "name STRING, count BIGINT"
    table = ChangeLogTable(
        spark, str(tmp_path), schema, lambda df: sum_counts(df, "name")
    )
    segment_counts = []
    for batch_id in (1, 2, 3, 3, 4, 5):
        table.append(
            batch_id, create_df(spark, [("all", 1), (str(batch_id), 1)], schema)
        )
        segment_counts.append(len(table.segments.partitions()))
    table.compact("tidy")
    assert [*segment_counts, len(table.segments.partitions())] == [1, 1, 2, 2, 1, 2, 1]
    assert_rows_equal(table.read(), [("all", 5), *((name, 1) for name in "12345")])


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint("test")
    first_df = checkpoint.advance(spark.range(3))
    previous_file = Path(first_df.inputFiles()[0].removeprefix("file://"))
    assert (
        checkpoint.advance(first_df.where("id > 0")).count() == 2
        and not previous_file.exists()
    )


def test_merge_table_writes_are_idempotent_and_atomic(spark, tmp_path):
    schema = "year INT, name STRING, count BIGINT"
    table = PartitionedMergeTable(spark, str(tmp_path), schema, F.col("year"))
    keys = ["year", "name"]
    assert_rows_equal(table.read(), [])
    initial_rows = [(2020, None, 1), (2021, "a", 1), (None, "a", 1)]
    table.add("a/b", create_df(spark, initial_rows, schema), keys)
    snapshot_df = table.read()

    with pytest.raises(PySparkException):
        table.rewrite(
            2, None, snapshot_df.withColumn("count", F.raise_error("stopped"))
        )
    assert_rows_equal(table.read(), initial_rows)

    for batch_id in ("a/b", 2, 2):
        table.add(batch_id, create_df(spark, [(2020, None, 10)], schema), keys)
    assert_rows_equal(table.read(["2020"]), [(2020, None, 11)])
    table.upsert(3, create_df(spark, [(2020, None, 7)], schema), keys)
    assert_rows_equal(table.read(), [(2020, None, 7), *initial_rows[1:]])
    assert_rows_equal(snapshot_df, initial_rows)
    assert [Path(path).name for path in table.obsolete_paths()] == [
        "partition=2020"
    ] * 2


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists()
        assert staged_file.is_relative_to(
            scratch.get_checkpoint_dir(spark).path.removeprefix("file:")
        )
    assert not staged_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
