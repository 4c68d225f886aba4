"""Tests for removing boilerplate lines that appear on many sites."""

from __future__ import annotations

from newsdesk.llm import queries
from newsdesk.llm.line_dedup import remove_boilerplate, find_frequent_lines
from tests.llm.support import TEXT_SCHEMA, assert_matches_sql
from tests.support import assert_rows_equal, data_dir, create_df

DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, source STRING"


def test_threshold_counts_distinct_sites_not_occurrences(spark, nothing_fits):
    rows = [(n, f"motto\nstory {n}\n\n menu\r", "big") for n in range(30)]
    rows += [(30, "menu\nmotto", "other"), (31, "menu\n\nend\nmenu", None)]
    expected = [(n, f"motto\nstory {n}\n", 4, 1) for n in range(30)]
    expected += [(30, "motto", 2, 1), (31, "\nend", 4, 2)]
    assert_rows_equal(
        remove_boilerplate(create_df(spark, rows, DOCUMENT_SCHEMA), 3).drop("source"),
        expected,
    )


def test_lines_near_threshold_are_counted_exactly(spark):
    site_counts = [1, 40, *range(290, 311), 2_000]
    occurrences = [
        (line, f"site {line}.{site}") for line in site_counts for site in range(line)
    ]
    occurrences = create_df(
        spark, occurrences * 2, "line_hash BIGINT, site STRING"
    ).repartition(3)
    frequent_lines = {
        row["line_hash"]: row
        for row in find_frequent_lines(occurrences, 300, sketch_bits=8).collect()
    }
    assert not frequent_lines.pop(2_000)["exact"]
    assert sorted(map(tuple, frequent_lines.values())) == [
        (line, line, True) for line in range(300, 311)
    ]


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(40_000))
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "", "b"),
        (None, "menu", "a"),
        (4, long_text, "b"),
    ]
    rows += [(5, "own\nmenu", "a"), (5, "own\nmenu", "a"), (5, "menu\nother", "a")]
    schema = f"{DOCUMENT_SCHEMA}, row_key INT, places INT, site INT, n_lines STRING"
    docs_df = create_df(spark, [(*row, 7, 8, 9, "x") for row in rows], schema)
    cleaned_df = remove_boilerplate(docs_df, 2)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed"),
        [(1, None, 0, 0), (2, "", 1, 0), (3, "", 1, 0), (None, "", 1, 1)]
        + [(4, long_text.replace("\nmenu", ""), 80_000, 40_000)]
        + [(5, "own", 2, 1), (5, "own", 2, 1), (5, "other", 2, 1)],
    )
    assert_rows_equal(
        cleaned_df.select("row_key", "places", "site").distinct(), [(7, 8, 9)]
    )
    assert remove_boilerplate(docs_df.limit(0)).isEmpty()


def test_query_matches_reference_sql(spark):
    data_path = data_dir("sf0.01")
    cleaned_df = queries.texts_without_boilerplate(spark, data_path)
    assert_matches_sql(cleaned_df, data_path, queries.TEXTS_WITHOUT_BOILERPLATE_SQL)
