"""Tests for URL filtering rules. All URLs are synthetic."""

from __future__ import annotations

from newsdesk.llm import queries
from newsdesk.llm.url_filter import index_rules, apply_url_rules
from tests.llm.support import assert_matches_sql
from tests.support import assert_rows_equal, data_dir, create_df

URL_SCHEMA = "page_id BIGINT, url STRING"
RULE_SCHEMA = "rule STRING, pattern STRING, verdict STRING"
RULES = [
    ("net", "||net/", "block"),
    ("english", "||Example.net/en/", "allow"),
    ("adverts", "^ads^", "block"),
    ("archives", "/files/*.zip|", "block"),
    ("gambling", "casino", "block"),
    ("front", "|shop.example.com/|", "allow"),
    ("tie allowed", "/a+b/", "allow"),
    ("tie blocked", "/(c)/", "block"),
    ("no pattern", None, "block"),
    ("empty", "", "block"),
    ("no verdict", "||example.com/", None),
]
EXPECTED_RULE_BY_URL = {
    "http://net/": "net",
    "https://WWW.Example.NET/en/1?x#y": "english",
    "https://example.net/EN/1": "net",
    "https://badexample.net/en/1": "net",
    "https://example.net": None,
    "https://example.net:80/en/": None,
    "https://example.com/a.net/": None,
    "https://example.com?a.net/": None,
    "https://example.com/ads?x=1": "adverts",
    "https://example.com/ads": "adverts",
    "https://example.com/loads/ads.html": None,
    "https://example.com/files/a\nb.zip#top": "archives",
    "https://example.com/files/b.zip.html": None,
    "https://bigcasinos.example.com/": "gambling",
    "https://shop.example.com/": "front",
    "https://my.shop.example.com/": None,
    "https://example.com/a+b/": "tie allowed",
    "https://example.com/aab/c/": None,
    "https://example.com/a+b/(c)/": "tie blocked",
    "https://example.com/" + "x/" * 50_000 + "ads/": "adverts",
}


def assert_urls_match_expected_rules(spark):
    pages_df = create_df(spark, enumerate(EXPECTED_RULE_BY_URL), URL_SCHEMA)
    result_df = apply_url_rules(pages_df, create_df(spark, RULES, RULE_SCHEMA))
    assert dict(result_df.select("url", "rule").collect()) == EXPECTED_RULE_BY_URL


def test_longest_matching_pattern_takes_precedence(spark):
    assert_urls_match_expected_rules(spark)


def test_results_are_unchanged_when_rules_exceed_broadcast_limit(spark, nothing_fits):
    assert_urls_match_expected_rules(spark)


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = ["example"] * 5 + ["net"] * 2 + ["en"] * 3 + ["zip"]
    index_df = index_rules(
        create_df(spark, RULES, RULE_SCHEMA),
        create_df(spark, zip(tokens), "token STRING"),
    )
    token_by_rule = dict(index_df.select("rule", "token").collect())
    assert (
        token_by_rule["english"],
        token_by_rule["archives"],
        token_by_rule["gambling"],
    ) == ("net", "files", "")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a.net/"),
        (None, "x://É.NET/"),
        *[(4, "x://a.net/")] * 2,
    ]
    schema = f"{URL_SCHEMA}, row_key INT, Winner INT, token INT, verdict INT"
    pages_df = create_df(spark, [(*row, 7, 8, 9, 0) for row in rows], schema)
    rules_df = create_df(spark, RULES * 2, RULE_SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df)
    assert_rows_equal(
        result_df.select("page_id", "host", "path", "rule", "verdict"),
        [(page_id, "", "", None, "allow") for page_id in (1, 2, 3)]
        + [
            (None, "É.net", "/", "net", "block"),
            *[(4, "a.net", "/", "net", "block")] * 2,
        ],
    )
    assert_rows_equal(
        result_df.select("row_key", "Winner", "token").distinct(), [(7, 8, 9)]
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert_rows_equal(
        apply_url_rules(pages_df, rules_df.limit(0), "block").select("verdict"),
        [("block",)] * 6,
    )


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.url_verdicts(spark, input_dir), input_dir, queries.URL_VERDICTS_SQL
    )
