"""Explicit schemas for everything the library reads, so no read relies on schema inference."""

INPUT_SCHEMAS = {
    "news_records": (
        "record_id BIGINT, link STRING, headline STRING, category STRING, "
        "short_description STRING, authors STRING, date_text STRING, received_at TIMESTAMP_NTZ"
    ),
    "news_lines": "line_id BIGINT, file_name STRING, json_text STRING",
    "news_edits": (
        "edit_id BIGINT, link STRING, edit_kind STRING, headline STRING, category STRING, "
        "date_text STRING, edited_at TIMESTAMP_NTZ"
    ),
    "headline_ratings": "record_id BIGINT, rater_id BIGINT, rating INT",
    "lexicon_entries": "entry_id BIGINT, token STRING, valence DOUBLE",
    "lexicon_updates": "update_id BIGINT, token STRING, valence DOUBLE",
    "rule_words": "phrase STRING, rule_kind STRING, valence DOUBLE",
    "stop_words": "word STRING",
    "dashboard_filters": "filter_id BIGINT, categories ARRAY<STRING>, resolution STRING",
    "saved_searches": "search_id BIGINT, query_text STRING",
}

# Fields parsed from each JSON line; all others are ignored.
JSON_RECORD_SCHEMA = "headline STRING, category STRING, date STRING"

LEXICON_SCHEMA = "token STRING, valence DOUBLE"

RAW_NEWS = "raw_news"
SENTIMENT_NEWS = "sentiment_news"
CATEGORY_STATS = "category_stats"
ARTICLE_TABLES = (RAW_NEWS, SENTIMENT_NEWS)

ARTICLE_COLUMNS = ("headline", "category", "publish_date")
SCORED_COLUMNS = (*ARTICLE_COLUMNS, "sentiment", "sentiment_label")
SCORED_SCHEMA = "headline STRING, category STRING, publish_date DATE, sentiment DOUBLE, sentiment_label STRING"

WAREHOUSE_SCHEMAS = {
    RAW_NEWS: SCORED_SCHEMA,
    SENTIMENT_NEWS: SCORED_SCHEMA,
    CATEGORY_STATS: "category STRING, count BIGINT",
}
