"""Query plans for vocabulary analysis: keywords, trends, similarity and word co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdesk.operators import stories, vocabulary, word_graph, word_sets
from newsdesk.operators.words import word_counts
from newsdesk.plans.inputs import InputTables
from newsdesk.plans.sql_parts import ARTICLES_CTE, LEXICON_CTE, content_words_sql

_CATEGORY_WORDS_CTE = f"""{ARTICLES_CTE},
counts AS (
    SELECT category, word, count(*) AS count
    FROM {content_words_sql("categorised")} GROUP BY ALL)"""

_ARTICLE_WORDS_CTE = f"""{ARTICLES_CTE},
content AS MATERIALIZED (
    SELECT record_id, publish_date, position, word FROM {content_words_sql("articles")}),
members AS MATERIALIZED (SELECT DISTINCT record_id, publish_date, word FROM content)"""


def _load_category_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return word_counts(inputs.categorised(), inputs.stopwords(), ["category"])


def distinctive_words_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's 20 most distinctive words relative to the whole corpus."""
    return vocabulary.distinctive_words(_load_category_word_counts(spark, data_dir))


DISTINCTIVE_WORDS_SQL = f"""
WITH {_CATEGORY_WORDS_CTE},
shares AS (
    SELECT *, sum(count) OVER (PARTITION BY word)::BIGINT AS total_count,
           count / sum(count) OVER (PARTITION BY category) AS p,
           total_count / sum(count) OVER () AS q
    FROM counts)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY p * ln(p / q) DESC, word)::INT AS rank,
       word, count, total_count, p * ln(p / q) AS score
FROM shares WHERE p > q QUALIFY rank <= 20"""


def trending_words_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten words with the highest month-over-month growth."""
    inputs = InputTables(spark, data_dir)
    return vocabulary.trending_words(inputs.articles(), inputs.stopwords())


TRENDING_WORDS_SQL = f"""
WITH {_ARTICLE_WORDS_CTE},
monthly AS (
    SELECT last_day(publish_date) AS month_end, word, count(*) AS articles
    FROM members GROUP BY ALL),
rising AS (
    SELECT m.*, coalesce(p.articles, 0) AS previous_articles,
           (m.articles + 1) / (previous_articles + 1) AS growth
    FROM monthly m
    LEFT JOIN monthly p ON p.word = m.word AND last_day(p.month_end + 1) = m.month_end
    WHERE m.articles >= 3 AND m.articles > previous_articles)
SELECT month_end,
       row_number() OVER (
           PARTITION BY month_end ORDER BY growth DESC, articles DESC, word)::INT AS rank,
       word, articles, previous_articles, growth
FROM rising QUALIFY rank <= 10"""


def category_vocabulary_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of headline word counts for each pair of categories."""
    return vocabulary.category_similarity(_load_category_word_counts(spark, data_dir))


CATEGORY_VOCABULARY_SIMILARITY_SQL = f"""
WITH {_CATEGORY_WORDS_CTE},
lengths AS (SELECT category, sqrt(sum(count * count)) AS length FROM counts GROUP BY ALL),
products AS (
    SELECT x.category AS a, y.category AS b, count(*) AS shared, sum(x.count * y.count) AS product
    FROM counts x JOIN counts y USING (word) GROUP BY ALL)
SELECT x.category AS category_a, y.category AS category_b, coalesce(shared, 0) AS shared_words,
       coalesce(product, 0) / (x.length * y.length) AS similarity
FROM lengths x JOIN lengths y ON x.category < y.category
LEFT JOIN products ON a = x.category AND b = y.category"""


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three words that co-occur in headlines."""
    inputs = InputTables(spark, data_dir)
    return word_sets.frequent_word_sets(inputs.articles(), inputs.stopwords())


FREQUENT_WORD_SETS_SQL = f"""
WITH {_ARTICLE_WORDS_CTE},
needed AS (SELECT greatest(3, count(*) / 2000) FROM articles),
pair_uses AS MATERIALIZED (
    SELECT record_id, x.word AS a, y.word AS b
    FROM members x JOIN members y USING (record_id) WHERE x.word < y.word
    QUALIFY count(*) OVER (PARTITION BY a, b) >= (FROM needed)),
sets AS (
    SELECT concat_ws(' ', a, b) AS words, 2 AS size FROM pair_uses
    UNION ALL
    SELECT concat_ws(' ', x.a, x.b, y.b), 3
    FROM pair_uses x JOIN pair_uses y ON x.record_id = y.record_id AND x.b = y.a)
SELECT words, size, count(*) AS articles, count(*) / (SELECT count(*) FROM articles) AS support
FROM sets GROUP BY words, size HAVING count(*) >= (FROM needed)"""


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to a story thread by linking shared phrases across days."""
    inputs = InputTables(spark, data_dir)
    return stories.assign_story_threads(inputs.articles(), inputs.stopwords())


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each word by weighted PageRank on the word adjacency graph."""
    inputs = InputTables(spark, data_dir)
    return word_graph.keyword_rank(inputs.articles(), inputs.stopwords())


_PAGERANK_STEPS_CTE = "".join(f""",
scores{step + 1} AS MATERIALIZED (
    SELECT b AS word, sum(weight)::BIGINT AS strength,
           0.15 / (SELECT count(*) FROM scores0) + 0.85 * sum(s.score * weight / s.strength)
               AS score
    FROM edges JOIN scores{step} s ON s.word = a GROUP BY b)""" for step in range(20))

KEYWORD_RANK_SQL = f"""
WITH {_ARTICLE_WORDS_CTE},
edges AS MATERIALIZED (
    SELECT a, b, count(*) AS weight
    FROM (
        SELECT unnest([x.word, y.word]) AS a, unnest([y.word, x.word]) AS b
        FROM content x JOIN content y ON x.record_id = y.record_id AND x.position + 1 = y.position)
    WHERE a <> b GROUP BY ALL),
scores0 AS MATERIALIZED (
    SELECT a AS word, sum(weight) AS strength, 1 / count(*) OVER () AS score FROM edges GROUP BY a)
{_PAGERANK_STEPS_CTE}
SELECT * FROM scores20"""


def lexicon_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the valence of words missing from the lexicon by label propagation."""
    inputs = InputTables(spark, data_dir)
    return word_graph.propagate_valence(
        inputs.articles(), inputs.lexicon(), inputs.stopwords()
    )


_PROPAGATION_STEPS_CTE = "".join(f""",
leanings{step + 1} AS MATERIALIZED (
    SELECT word, count(*) AS articles, avg(mean) AS leaning
    FROM (
        SELECT word, valence, avg(coalesce(valence, leaning)) OVER (PARTITION BY record_id) AS mean
        FROM valued LEFT JOIN leanings{step} USING (word))
    WHERE valence IS NULL GROUP BY word)""" for step in range(10))

LEXICON_PROPAGATION_SQL = f"""
WITH {_ARTICLE_WORDS_CTE}, {LEXICON_CTE},
valued AS MATERIALIZED (
    SELECT record_id, word, valence FROM members LEFT JOIN lexicon ON token = word),
leanings0 AS (SELECT DISTINCT word, 0.0::DOUBLE AS leaning FROM valued)
{_PROPAGATION_STEPS_CTE}
SELECT * FROM leanings10 WHERE articles >= 5"""
