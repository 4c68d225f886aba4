"""Distinguish versions of the same text from different texts that merely share some lines.

Each shared line has a representative text (the ``model`` column): among the texts containing the
line, the one with the most exact duplicates, then the highest fraction of shared lines. A text is
compared only with the representatives of its lines, so large duplicate clusters take linear work.
Everything here runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.columns import fingerprint
from newsdesk.llm.jaccard_join import SHINGLE_WORDS
from newsdesk.operators.joins import broadcast_if_small, join_side_table
from newsdesk.storage.scratch import IterationCheckpoint, staged, materialize_narrow

# Minimum Jaccard similarity of two versions' shingles. It is lower than the near-duplicate
# threshold; otherwise heavily edited copies would get their original's lines marked as boilerplate.
VERSION_SIMILARITY_THRESHOLD = 0.5


def group_versions(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return ``(key, original)`` for each text that appears in ``occurrences``.

    ``texts`` has ``(key, text)`` and ``occurrences`` has ``(key, place, line_hash)``. Each text
    links to the highest-ranked representative it is a version of, and ``original`` is the key at
    the root of that chain. Identical texts always have the same ``original``.
    """
    shared_counts = occurrences.groupBy("key").agg(
        F.size(F.collect_set("place")).alias("shared")
    )
    shared_ratio = F.col("shared") / F.greatest(
        F.regexp_count("text", F.lit(r"\S[^\n]*")), F.lit(1)
    )
    text_stats = materialize_narrow(
        texts.join(
            broadcast_if_small(materialize_narrow(shared_counts, "shared_lines")), "key"
        ).select(
            "key", fingerprint("text").alias("content"), shared_ratio.alias("share")
        ),
        "sharing_rows",
    )
    rank = F.struct(
        F.count("*").alias("copies"),
        F.max("share").alias("share"),
        F.min("key").alias("key"),
    )
    ranks = materialize_narrow(
        text_stats.groupBy("content").agg(rank.alias("rank")), "ranked_texts"
    )
    ranked_lines = occurrences.join(ranks.select("rank.key", "rank"), "key").select(
        "line_hash", "rank"
    )
    with staged(ranked_lines) as lines:
        originals = _resolve_roots(_find_best_originals(texts, lines))
    by_content = (
        ranks.select("content", "rank.key")
        .join(originals, "key", "left")
        .select("content", F.coalesce("original", "key").alias("original"))
    )
    grouped = join_side_table(
        text_stats, materialize_narrow(by_content, "originals"), ["content"]
    )
    return grouped.select("key", "original").distinct()


def _find_best_originals(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return ``(key, original)`` links from texts to their best matching representatives.

    A representative always outranks the texts that link to it.
    """
    representatives = materialize_narrow(
        lines.groupBy("line_hash").agg(F.max("rank").alias("model")), "models"
    )
    candidates = materialize_narrow(
        join_side_table(lines, representatives, ["line_hash"])
        .where(F.col("rank.key") != F.col("model.key"))
        .groupBy(F.col("rank.key").alias("key"))
        .agg(F.collect_set("model").alias("models")),
        "model_pairs",
    )
    representative_keys = candidates.select(
        F.explode("models.key").alias("key")
    ).distinct()
    representative_shingles = (
        texts.join(broadcast_if_small(representative_keys), "key")
        .dropDuplicates(["key"])
        .select(F.col("key").alias("original"), _shingles("text").alias("theirs"))
    )
    candidate_pairs = (
        texts.join(broadcast_if_small(candidates), "key")
        .select("key", "models", _shingles("text").alias("ours"))
        .select("key", "ours", F.explode("models").alias("model"))
        .withColumn("original", F.col("model.key"))
    )
    overlap = F.size(F.array_intersect("ours", "theirs"))
    total_size = F.size("ours") + F.size("theirs")
    with staged(representative_shingles) as staged_shingles:
        return materialize_narrow(
            join_side_table(candidate_pairs, staged_shingles, ["original"])
            .where(
                (1 + VERSION_SIMILARITY_THRESHOLD) * overlap
                >= VERSION_SIMILARITY_THRESHOLD * total_size
            )
            .groupBy("key")
            .agg(F.max("model")["key"].alias("original")),
            "best_models",
        )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each ``original`` to the root of its chain by pointer jumping."""
    checkpoint = IterationCheckpoint("version_links")
    while True:
        parent_links = links.select(
            F.col("key").alias("original"), F.col("original").alias("next")
        )
        hops = join_side_table(links, parent_links, ["original"], "left")
        if hops.where(F.col("next").isNotNull()).isEmpty():
            return links
        links = checkpoint.advance(
            hops.select("key", F.coalesce("next", "original").alias("original"))
        )


def _shingles(text_col: str) -> Column:
    """Return a text's distinct word shingle hashes; a text shorter than a shingle yields one."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, SHINGLE_WORDS))
        )

    # Bind the words to a lambda argument so the text is tokenized once, not once per shingle.
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"\S+"), 0)
    return F.array_distinct(F.transform(F.array(words), hash_shingles)[0])
