"""File I/O for the word lists used by the jobs: the lexicon, rule words and stop words."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.operators.lexicon import resolve_lexicon
from newsdesk.schemas import INPUT_SCHEMAS, LEXICON_SCHEMA
from newsdesk.sources.jsonl import line_position


def _read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    # Disable quoting because emoticons can contain quote characters.
    return spark.read.csv(path, schema=schema, sep="\t", quote="")


def load_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Load ``(token, valence, entries)`` from a TSV file of tokens and valences.

    Extra fields and invalid lines are ignored. Duplicate tokens keep their last entry.
    """
    entries = _read_tsv(spark, path, LEXICON_SCHEMA).withColumn(
        "place", line_position()
    )
    return resolve_lexicon(entries, "place")


def write_lexicon(lexicon: DataFrame, path: str) -> None:
    """Write ``(token, valence)`` rows in order to a new directory readable by ``load_lexicon``.

    Tokens containing a tab or line break are skipped: the format cannot represent them, and they
    never occur in tokenized text.
    """
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("token", "valence")
    )
    writable_entries = lexicon.where(
        ~F.col("token").rlike(r"[\t\r\n]").eqNullSafe(True)
    )
    writable_entries.select(F.concat_ws("\t", *fields)).write.text(path)


def load_rule_words(spark: SparkSession, path: str) -> DataFrame:
    """Load rule words from a TSV file of phrase, rule kind and (for idioms) valence."""
    return _read_tsv(spark, path, INPUT_SCHEMAS["rule_words"])


def load_stopwords(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load stop words from ``path``, one per line, defaulting to Spark's English list."""
    if path:
        return spark.read.text(path).toDF("word")
    words = [(word,) for word in StopWordsRemover.loadDefaultStopWords("english")]
    return spark.createDataFrame(words, INPUT_SCHEMAS["stop_words"])
