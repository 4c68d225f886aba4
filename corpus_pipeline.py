"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.columns import unique_column_name
from newsdesk.llm.jaccard_join import JaccardJoin
from newsdesk.llm.line_dedup import remove_boilerplate
from newsdesk.llm.quality import filter_by_quality
from newsdesk.llm.queries import fit_quality_model, read_table, build_sequence_layout
from newsdesk.storage.scratch import store_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scored 0.5 or higher by a model trained on ``labels`` in ``sf_dir``.

    The score depends only on the full text, so duplicate rows are kept or dropped together and
    nulls in other columns have no effect. Null text is scored as an empty string. If there are no
    labels, all documents are kept.
    """
    return filter_by_quality(docs, fit_quality_model(spark, docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that become blank as a result.

    Lines repeated only across copies or versions of the same text are not boilerplate. Such
    documents lose only the lines they share with other texts; the next stage deduplicates them.

    ``n_chars`` is recomputed for modified text. Text that was already null or blank is unchanged,
    rows with a null source count as one source, and duplicate rows are preserved.
    """
    lines_col = unique_column_name(docs, "n_lines")
    removed_col = unique_column_name(docs, "n_removed")
    is_unchanged = F.col(removed_col) == 0
    return (
        remove_boilerplate(
            docs, lines_col=lines_col, removed_col=removed_col, spare_copies=True
        )
        .where(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .drop(lines_col, removed_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near-duplicate documents.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Null ids sort last,
    and duplicate rows are kept once. Texts with no words are not clustered and are always kept.
    """
    return JaccardJoin(docs).deduplicated()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into training sequences, chunking long texts and treating nulls as empty."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_scratch(stage(spark, docs, sf_dir), name)
    return docs
