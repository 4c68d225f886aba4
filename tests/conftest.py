"""Shared fixtures: one Spark session and the small dictionaries used by handwritten test cases."""

from __future__ import annotations

import pytest

from newsdesk.operators import joins, lookup
from newsdesk.operators.lexicon import SentimentDictionary
from newsdesk.schemas import INPUT_SCHEMAS, LEXICON_SCHEMA
from newsdesk.session import build_session
from tests import odd_tables
from tests.support import create_df


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "2g",
        "spark.sql.ui.retainedExecutions": "5",
        # Use a time zone with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("newsdesk-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lexicon(spark):
    return create_df(spark, odd_tables.LEXICON.items(), LEXICON_SCHEMA)


@pytest.fixture(scope="session")
def rule_words(spark):
    return create_df(spark, odd_tables.RULE_WORDS, INPUT_SCHEMAS["rule_words"])


@pytest.fixture(scope="session")
def dictionary(lexicon, rule_words):
    return SentimentDictionary(lexicon, rule_words)


@pytest.fixture(scope="session")
def stopwords(spark):
    return create_df(
        spark, [(word,) for word in odd_tables.STOP_WORDS], INPUT_SCHEMAS["stop_words"]
    )


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of input tables populated with edge cases."""
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory of empty input tables."""
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def nothing_fits(monkeypatch):
    """Treat every lookup table as too large to inline or broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "MAX_INLINE_ENTRIES", -1)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
