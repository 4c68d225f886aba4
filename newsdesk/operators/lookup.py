"""Element-wise lookups on word array columns that preserve the array structure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.joins import join_side_table

# A word table within both limits is inlined in the query plan as a literal.
MAX_INLINE_ENTRIES = 50_000
MAX_INLINE_BYTES = 4 * 2**20

WordMapper = Callable[[Column, Column], Column]


class WordTable:
    """A ``(word, value)`` lookup table with one row per word.

    A small table is inlined in the query plan, so lookups need no explode, shuffle or row key.
    A larger table falls back to a join, with the same result.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("word", "value").where(F.col("word").isNotNull())
        self._value_type = self._entries.schema["value"].dataType.simpleString()
        self._shelves = self._inline()

    @property
    def is_inlined(self) -> bool:
        return self._shelves is not None

    def attach(self, df: DataFrame, words_col: str, values_col: str) -> DataFrame:
        """Add an array column with the value of each word in ``words_col``, or null if unknown."""
        if not self.is_inlined:
            return self._attach_by_join(df, words_col, values_col)
        return df.withColumn(
            values_col, F.transform(words_col, lambda word: self._value(word))
        )

    def rework(
        self,
        df: DataFrame,
        words_col: str,
        array_function: Callable,
        mapper: WordMapper,
    ) -> DataFrame:
        """Apply ``F.filter`` or ``F.transform`` to ``words_col`` with ``mapper(word, value)``."""
        if self.is_inlined:
            new_words = array_function(
                words_col, lambda word: mapper(word, self._value(word))
            )
            return df.withColumn(words_col, new_words)
        new_words = array_function(
            words_col, lambda word, i: mapper(word, F.get("_values", i))
        )
        return (
            self.attach(df, words_col, "_values")
            .withColumn(words_col, new_words)
            .drop("_values")
        )

    def _inline(self) -> Column | None:
        """Return the table as a literal array of small maps, or None if it is too large to inline.

        Spark map lookups are linear scans, so the words are hashed into buckets, one map each.
        """
        entry_json = F.to_json(F.create_map("word", "value")).alias("text")
        fits_inline = (F.count("*") <= MAX_INLINE_ENTRIES) & (
            F.zeroifnull(F.sum(F.octet_length("text"))) <= MAX_INLINE_BYTES
        )
        [[rows]] = (
            self._entries.select(F.hash("word").alias("hash"), entry_json)
            .limit(MAX_INLINE_ENTRIES + 1)
            .agg(F.when(fits_inline, F.collect_list(F.struct("hash", "text"))))
            .collect()
        )
        if rows is None:
            return None
        buckets = [[] for _ in range(len(rows) + 1)]
        for word_hash, text in rows:
            buckets[word_hash % len(buckets)].append(
                text.removeprefix("{").removesuffix("}")
            )
        maps_json = ",".join("{" + ",".join(bucket) + "}" for bucket in buckets)
        return F.from_json(
            F.lit(f"[{maps_json}]"), f"array<map<string,{self._value_type}>>"
        )

    def _value(self, word: Column) -> Column:
        bucket = F.get(self._shelves, F.pmod(F.hash(word), F.size(self._shelves)))
        return F.try_element_at(bucket, word)

    def _attach_by_join(
        self, df: DataFrame, words_col: str, values_col: str
    ) -> DataFrame:
        keyed = df.withColumn("_text_key", F.sha2(F.to_json(words_col), 256))
        exploded = keyed.select(
            "_text_key", F.posexplode(words_col).alias("index", "word")
        )
        values = (
            join_side_table(exploded.distinct(), self._entries, ["word"], "left")
            .groupBy("_text_key")
            .agg(
                F.sort_array(F.collect_list(F.struct("index", "value"))).alias("found")
            )
            .select("_text_key", F.col("found.value").alias(values_col))
        )
        empty_array = F.array().cast(f"array<{self._value_type}>")
        return join_side_table(
            keyed, values, ["_text_key"], "left", small=False
        ).select(*df.columns, F.coalesce(values_col, empty_array).alias(values_col))


class WordSet:
    """A set of words for filtering word arrays, built from a DataFrame with a ``word`` column."""

    def __init__(self, words: DataFrame):
        self._table = WordTable(
            words.select("word").distinct().withColumn("value", F.lit(True))
        )

    def keep(self, df: DataFrame, words_col: str) -> DataFrame:
        """Filter ``words_col`` to the words in the set, preserving order."""
        return self._table.rework(
            df, words_col, F.filter, lambda _, found: found.isNotNull()
        )

    def drop(self, df: DataFrame, words_col: str) -> DataFrame:
        """Filter ``words_col`` to the words not in the set, preserving order."""
        return self._table.rework(
            df, words_col, F.filter, lambda _, found: found.isNull()
        )

    def blank_out(self, df: DataFrame, words_col: str) -> DataFrame:
        """Replace the set's words in ``words_col`` with null, preserving array positions."""
        return self._table.rework(
            df, words_col, F.transform, lambda word, found: F.when(found.isNull(), word)
        )
