"""Remove boilerplate: lines shared by many different sites.

Raw line frequency is a poor signal, since one site may repeat its own sentence a million times.
Lines are instead judged by their number of distinct sites. Each task builds a HyperLogLog sketch
of the sites per line and the aggregation merges them, so even a ubiquitous line shuffles only one
small sketch per task. Exact counts are computed only for lines whose estimate is too close to the
threshold to be reliable.

Lines are split on line feeds and compared by a 64-bit hash, ignoring surrounding whitespace.
Everything here runs inside the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdesk.llm.columns import fingerprint, unique_column_name
from newsdesk.llm.versions import group_versions
from newsdesk.operators.joins import broadcast_if_small, join_side_table
from newsdesk.storage.scratch import staged, store_scratch

MIN_SITES = 5

# A sketch has at most 2 ** SKETCH_BITS registers.
SKETCH_BITS = 10

# An estimate is trusted when it lies more than this many standard errors from the threshold.
SKETCH_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    lines_col: str = "n_lines",
    removed_col: str = "n_removed",
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites from every text.

    Every row is returned, with its original and removed line counts. The remaining lines keep
    their order and content, regardless of text length. Blank lines are never removed, a null text
    stays null with zero lines, and a text that is all boilerplate becomes empty. Rows with a null
    site count as one site. Duplicate rows do not increase site counts; they and rows with a null id
    are cleaned normally. Existing ``lines_col`` and ``removed_col`` columns are overwritten, and
    all others are preserved. Empty input gives empty output.

    With ``spare_copies``, a line must also appear in ``min_sites`` distinct texts, counting all
    copies and versions of a text as one. This preserves the content of widely syndicated texts.
    """
    key_col = unique_column_name(docs, "row_key")
    positions_col = unique_column_name(docs, "places")
    lines = F.split(text_col, "\n")
    hashed = docs.select(
        fingerprint(id_col, text_col).alias(key_col),
        F.col(site_col).alias("site"),
        F.transform(lines, line_hash).alias("hashes"),
    )
    with staged(hashed) as staged_hashes:
        occurrences = staged_hashes.select(
            key_col, "site", F.posexplode("hashes").alias("place", "line_hash")
        )
        occurrences = occurrences.where(F.col("line_hash").isNotNull())
        boilerplate = find_frequent_lines(occurrences, min_sites).select("line_hash")
        if spare_copies:
            texts = docs.select(fingerprint(id_col, text_col), text_col).toDF(
                "key", "text"
            )
            candidates = join_side_table(
                occurrences, boilerplate, ["line_hash"], "left_semi"
            )
            candidates = candidates.select(
                F.col(key_col).alias("key"), "place", "line_hash"
            )
            boilerplate = _filter_by_distinct_texts(texts, candidates, min_sites)
        removals = store_scratch(
            join_side_table(occurrences, boilerplate, ["line_hash"], "left_semi")
            .groupBy(key_col)
            .agg(F.collect_set("place").alias(positions_col)),
            "boilerplate_places",
        )
    cleaned = F.array_join(_remove_at_indices(lines, F.col(positions_col)), "\n")
    output_columns = {
        text_col: F.when(F.col(positions_col).isNull(), F.col(text_col)).otherwise(
            cleaned
        ),
        lines_col: F.coalesce(F.array_size(lines), F.lit(0)),
        removed_col: F.coalesce(F.array_size(positions_col), F.lit(0)),
    }
    return (
        docs.withColumn(key_col, fingerprint(id_col, text_col))
        .join(broadcast_if_small(removals), key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, positions_col)
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``(line_hash, sites, exact)`` for lines on at least ``min_sites`` distinct sites.

    ``occurrences`` has ``(line_hash, site)``. ``exact`` is false where ``sites`` is an estimate.
    """
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    margin = math.ceil(SKETCH_MARGIN_STD_ERRORS * standard_error * min_sites)
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    estimates = (
        occurrences.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(sketch).alias("sites"), F.count("*").alias("uses"))
        .where((F.col("uses") >= min_sites) & (F.col("sites") >= min_sites - margin))
        .select(
            "line_hash", "sites", (F.col("sites") <= min_sites + margin).alias("exact")
        )
    )
    with staged(estimates) as candidates:
        borderline = candidates.where("exact").select("line_hash")
        exact_counts = (
            join_side_table(
                occurrences.select("line_hash", "site"),
                borderline,
                ["line_hash"],
                "left_semi",
            )
            .distinct()
            .groupBy("line_hash")
            .agg(F.count("*").alias("sites"), F.lit(True).alias("exact"))
            .where(F.col("sites") >= min_sites)
        )
        return store_scratch(
            candidates.where("NOT exact").unionByName(exact_counts), "boilerplate"
        )


def line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null for a blank line."""
    trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _filter_by_distinct_texts(
    texts: DataFrame, occurrences: DataFrame, min_texts: int
) -> DataFrame:
    """Return the hashes of lines in at least ``min_texts`` texts, counting versions as one text."""
    with staged(occurrences) as staged_occurrences:
        with_originals = staged_occurrences.join(
            group_versions(texts, staged_occurrences), "key"
        )
        with staged(
            with_originals.select("line_hash", F.col("original").alias("site"))
        ) as by_text:
            return find_frequent_lines(by_text, min_texts).select("line_hash")


def _remove_at_indices(lines: Column, indices: Column) -> Column:
    """Return ``lines`` without the elements at ``indices``, in linear time."""

    def select_remaining(line_array: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(line_array) - 1), indices
        )
        return F.transform(remaining_indices, lambda i: line_array[i])

    # Bind ``lines`` to a lambda argument so the text is split once rather than once per line.
    return F.transform(F.array(lines), select_remaining)[0]
