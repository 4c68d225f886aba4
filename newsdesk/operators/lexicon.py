"""The sentiment dictionary: a valence lexicon plus the words that trigger the scoring rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.valence import BOOSTER_INCREMENT
from newsdesk.operators.lookup import WordTable
from newsdesk.schemas import INPUT_SCHEMAS

# English rule words, used when the caller supplies none.
DEFAULT_RULE_WORDS = {
    "negator": (
        "cannot despite neither never none nope nor not nothing nowhere rarely seldom without"
    ),
    "booster": (
        "absolutely completely extremely highly hugely incredibly more most really so totally "
        "utterly very"
    ),
    "dampener": "almost barely hardly less little marginally partly scarcely slightly somewhat",
}

_ENTRIES_QUERY = f"""
WITH idioms AS (
    SELECT split(phrase, ' ') AS words, valence FROM {{rule_words}}
    WHERE rule_kind = 'idiom' AND abs(valence) < double('infinity')),
facts (word, valence, push, negates, idiom) AS (
    SELECT token, double(valence), NULL, NULL, NULL FROM {{lexicon}}
    UNION ALL
    SELECT phrase, NULL,
           CASE rule_kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 END * {BOOSTER_INCREMENT}D,
           rule_kind = 'negator', NULL
    FROM {{rule_words}} WHERE rule_kind IN ('booster', 'dampener', 'negator')
    UNION ALL
    SELECT word, NULL, NULL, NULL, struct(words_before, size(words) AS length, words, valence)
    FROM idioms LATERAL VIEW posexplode(words) AS words_before, word
    WHERE size(words) IN (2, 3))
SELECT word, struct(
    if(count(push) = 0, max(valence), NULL) AS valence,
    count(valence) > 0 AS in_lexicon,
    max(push) AS push,
    max(negates) AS negates,
    if(count(valence) > 0 AND count(idiom) > 0, sort_array(collect_set(idiom), false), NULL)
        AS idioms
) AS value
FROM facts GROUP BY word"""


def default_rule_words(spark: SparkSession) -> DataFrame:
    """Return ``DEFAULT_RULE_WORDS`` as a DataFrame of ``(phrase, rule_kind, valence)``."""
    rows = [
        (word, kind, None)
        for kind, words in DEFAULT_RULE_WORDS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(rows, INPUT_SCHEMAS["rule_words"])


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def resolve_lexicon(entries: DataFrame, order_col: str = "entry_id") -> DataFrame:
    """Deduplicate to one ``(token, valence, entries)`` row per token, using its last valid entry.

    An entry is valid if it has a non-empty token and a finite valence. Tokens are matched exactly.
    """
    return (
        entries.where((F.col("token") != "") & _is_finite(F.col("valence")))
        .groupBy("token")
        .agg(
            F.max_by("valence", order_col).alias("valence"),
            F.count("*").alias("entries"),
        )
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest ``(token, valence)`` update per token; a null valence marks a delete."""
    valence = F.when(_is_finite(F.col("valence")), F.col("valence"))
    return (
        updates.where(F.col("token") != "")
        .groupBy("token")
        .agg(F.max_by(valence, "update_id").alias("valence"))
    )


def update_lexicon(lexicon: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the lexicon with the upserts and deletes in ``updates`` applied."""
    latest_updates = get_latest_updates(updates)
    unchanged = lexicon.select("token", "valence").join(
        latest_updates, "token", "left_anti"
    )
    return unchanged.unionByName(latest_updates.where(F.col("valence").isNotNull()))


class SentimentDictionary(WordTable):
    """A lookup table of all per-word sentiment attributes, so each token needs only one lookup.

    Build it once from a lexicon of ``(token, valence)`` and rule words of ``(phrase, rule_kind,
    valence)``, and reuse it across DataFrames. Each entry has these fields:

    - ``valence``: the lexicon value; null for boosters and dampeners, which never count as hits
    - ``in_lexicon``: whether the word is in the lexicon; if so, it does not modify later hits
    - ``push``: the intensity adjustment that a booster or dampener applies to a hit
    - ``negates``: whether the word is a negator
    - ``idioms``: the idioms in which it can be a hit, ordered by earliest start, then longest
    """

    def __init__(self, lexicon: DataFrame, rule_words: DataFrame | None = None):
        if rule_words is None:
            rule_words = default_rule_words(lexicon.sparkSession)
        entries = lexicon.sparkSession.sql(
            _ENTRIES_QUERY, lexicon=lexicon, rule_words=rule_words
        )
        super().__init__(entries)
